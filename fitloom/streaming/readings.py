"""Streaming jobs for the flower feed. Readings are deduplicated, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import has_length
from fitloom.functions.numeric import all_finite, varies
from fitloom.operators.columns import decode_label, unpivot_features
from fitloom.plans.flowers.data import (
    FEATURES,
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    READING_FEATURES_SQL,
    STUDY,
    read_species_names,
    with_reading_features,
)
from fitloom.plans.flowers.saved_models import (
    network_probabilities_sql,
    saved_network,
    load_saved_scaler,
)
from fitloom.plans.sql_parts import argmax_sql, format_each
from fitloom.streaming.runtime import Pace, StreamJob, deduplicate_stream


def stream_flower_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate each reading and return its status, plus its features and species if it is 'ok'.

    Appends valid readings to ``accepted``, and invalid ones to ``quarantine`` with their raw values
    and rejection reason.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_flower_ingest", pace)
    species_names = read_species_names(spark, data_dir)
    rejection_reason = (
        F.when(~has_length("measurements", len(MEASUREMENTS)), "bad_length")
        .when(~all_finite(MEASUREMENTS), "bad_value")
        .when(~STUDY.has_class(), "bad_target")
    )
    feed_df = deduplicate_stream(job.source("flower_feed"), "reading_id")
    readings_df = with_reading_features(feed_df).withColumn("reason", rejection_reason)

    def select_valid(df: DataFrame) -> DataFrame:
        valid_df = df.filter(F.isnull("reason")).drop("measurements", "reason")
        return decode_label(valid_df, "target", species_names, "name")

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull("reason")).select(*feed_df.columns, "reason")

    accepted_table = job.table("accepted", select_valid(readings_df).schema)
    quarantine_table = job.table("quarantine", select_invalid(readings_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table.add(batch_id, select_valid(batch_df))
        quarantine_table.add(batch_id, select_invalid(batch_df))

    job.each_batch(readings_df, write_batch)
    return (
        accepted_table.all_rows()
        .select("reading_id", F.lit("ok").alias("status"), *NUMERIC_COLUMNS, "name")
        .unionByName(
            quarantine_table.all_rows().selectExpr("reading_id", "reason AS status"),
            True,
        )
    )


def stream_species_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish running count, mean and standard deviation per species and feature to ``means``."""
    job = StreamJob.open(spark, data_dir, output_dir, "stream_species_means", pace)
    readings_df = _deduplicate_readings(
        job.source("flower_feed").filter(STUDY.has_class()), "target"
    )
    stats_df = (
        unpivot_features(readings_df, FEATURES, keep=["target"])
        .groupBy(F.col("target").alias("name"), "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.when(varies("value"), F.stddev_pop("value"))
            .otherwise(0.0)
            .alias("deviation"),
        )
    )
    decoded_df = decode_label(
        stats_df, "name", read_species_names(spark, data_dir), "name"
    )
    means_table = job.table("means", decoded_df.schema)
    job.each_batch(
        decoded_df,
        lambda batch_df, batch_id: means_table.add(batch_id, batch_df.coalesce(1)),
        "complete",
    )
    return means_table.latest()


def stream_flower_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Predict each reading's species with the saved network and append to ``scored_readings``."""
    job = StreamJob.open(spark, data_dir, output_dir, "stream_flower_scoring", pace)
    scaler = load_saved_scaler(spark, data_dir)
    network = saved_network(spark, data_dir)
    scored_df = network.transform(
        scaler.transform(_deduplicate_readings(job.source("flower_feed")))
    )
    decoded_df = decode_label(
        scored_df, "prediction", read_species_names(spark, data_dir), "predicted_name"
    )
    confidence = F.array_max("probabilities").alias("confidence")
    return job.append(
        decoded_df.select("reading_id", "prediction", "predicted_name", confidence),
        "scored_readings",
    )


def _deduplicate_readings(feed_df: DataFrame, *keep: str) -> DataFrame:
    projected_df = feed_df.select("reading_id", "measurements", *keep)
    return with_reading_features(deduplicate_stream(projected_df, "reading_id"))


VALIDATED_READINGS_SQL = f"""
    SELECT reading_id, status,
           {format_each("CASE WHEN status = 'ok' THEN {0} END AS {0}", [*NUMERIC_COLUMNS, "name"])}
    FROM (SELECT *, CASE WHEN NOT well_formed THEN 'bad_length'
                         WHEN {format_each("{0} IS NULL", MEASUREMENTS, " OR ")} THEN 'bad_value'
                         WHEN target IS NOT NULL AND name IS NULL THEN 'bad_target'
                         ELSE 'ok' END AS status
          FROM {READING_FEATURES_SQL} LEFT JOIN species USING (target))"""

READING_MEANS_SQL = f"""
    SELECT name, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM {READING_FEATURES_SQL} UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
    JOIN species USING (target) GROUP BY name, feature"""

SCORED_READINGS_SQL = f"""
    SELECT reading_id, prediction, name AS predicted_name, confidence
    FROM (SELECT reading_id, {argmax_sql("probabilities")} AS prediction,
                 list_max(probabilities) AS confidence
          FROM {READING_FEATURES_SQL}
          LEFT JOIN ({network_probabilities_sql(READING_FEATURES_SQL, "reading_id")})
                    ON id = reading_id)
    LEFT JOIN species ON target = prediction"""
