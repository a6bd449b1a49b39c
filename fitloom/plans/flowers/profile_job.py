"""Profiling job that builds the plot tables from the raw readings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import has_length
from fitloom.operators.columns import decode_label
from fitloom.plans.flowers.data import (
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    READING_FEATURES_SQL,
    read_species_names,
    with_reading_features,
)
from fitloom.plans.flowers.profile import (
    nullify_unknown_targets,
    histograms_sql,
    non_null_values_sql,
)
from fitloom.plans.runs import open_run
from fitloom.plans.sql_parts import correlations_sql
from fitloom.sources.small import create_local_df
from fitloom.sources.tables import read_table
from fitloom.studies.profiling import profile_table


def flower_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the readings feed and return means, correlations and histograms as one table.

    Writes ``readings`` (deduplicated, with species names and derived features), ``wrong_lengths``
    (counts of rejected readings), ``means``, ``correlations``, ``histograms``, ``densities`` and
    ``pair_counts``. Rerunning the job resumes an interrupted run.
    """
    feed = read_table(spark, data_dir, "flower_feed")
    species_names = read_species_names(spark, data_dir)
    output = open_run(
        spark, data_dir, output_dir, "flower_profile_job", ["flower_feed", "species"]
    )
    readings = output.write("readings", _decode_distinct_readings(feed, species_names))
    output.write("wrong_lengths", _count_invalid_lengths(feed))
    tables = profile_table(
        readings, output, NUMERIC_COLUMNS, by="name", paired=MEASUREMENTS
    )
    means = create_local_df(spark, zip(species_names), "name string").join(
        tables["means"], "name", "left"
    )
    return _summary(means, tables["correlations"], tables["histograms"])


def _decode_distinct_readings(feed: DataFrame, species_names: list[str]) -> DataFrame:
    well_formed = feed.filter(has_length("measurements", len(MEASUREMENTS)))
    features = nullify_unknown_targets(with_reading_features(well_formed))
    deduplicated = features.select("reading_id", *NUMERIC_COLUMNS).distinct()
    return decode_label(deduplicated, "target", species_names, "name")


def _count_invalid_lengths(feed: DataFrame) -> DataFrame:
    malformed = feed.filter(~has_length("measurements", len(MEASUREMENTS)))
    by_length = malformed.groupBy(F.array_size("measurements").alias("length"))
    return by_length.agg(F.count_distinct("reading_id").alias("n_readings"))


def _summary(
    means: DataFrame, correlations: DataFrame, histograms: DataFrame
) -> DataFrame:
    def build_section(
        name: str, df: DataFrame, feature_col: str, item_col: str, value_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col(feature_col).alias("feature"),
            F.col(item_col).cast("string").alias("item"),
            F.col(value_col).cast("double").alias("value"),
        )

    unpivoted_means = means.unpivot("name", NUMERIC_COLUMNS, "feature", "mean")
    return (
        build_section("mean", unpivoted_means, "feature", "name", "mean")
        .union(
            build_section("correlation", correlations, "feature_x", "feature_y", "r")
        )
        .union(build_section("histogram", histograms, "feature", "bin", "n"))
    )


_VALUES_SQL = non_null_values_sql(
    f"{READING_FEATURES_SQL} WHERE well_formed", "reading_id"
)

READING_PROFILE_SQL = f"""
    SELECT 'mean' AS section, f.feature, name AS item, avg(value) AS value
    FROM (SELECT *, unnest({list(NUMERIC_COLUMNS)}) AS feature FROM species) f
    LEFT JOIN ({_VALUES_SQL}) v ON v.feature = f.feature AND code = target GROUP BY ALL
    UNION ALL SELECT 'correlation', feature_x, feature_y, r
    FROM ({correlations_sql(_VALUES_SQL, NUMERIC_COLUMNS)})
    UNION ALL SELECT 'histogram', feature, bin::VARCHAR, n FROM ({histograms_sql(_VALUES_SQL)})"""
