"""Feature engineering: expand raw measurements into columns, then derive and scale features."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.arrays import has_length
from fitloom.operators.columns import decode_label, expand_features
from fitloom.operators.scaling import fit_standard_scaler
from fitloom.plans.flowers.data import (
    FEATURES,
    FLOWER_FEATURES_SQL,
    MEASUREMENTS,
    READING_FEATURES_SQL,
    read_flowers,
    read_species_names,
)
from fitloom.plans.runs import open_run
from fitloom.plans.sql_parts import format_each
from fitloom.sources.tables import read_table


def matrix_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings with the measurements array expanded into named columns."""
    feed = expand_features(
        read_table(spark, data_dir, "flower_feed"), "measurements", MEASUREMENTS
    )
    well_formed = has_length("measurements", len(MEASUREMENTS)).alias("well_formed")
    return feed.select("reading_id", well_formed, *MEASUREMENTS, "target").distinct()


def decode_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's species name, or null if its class code is missing or unknown."""
    flowers = read_table(spark, data_dir, "flowers").select("flower_id", "target")
    return decode_label(flowers, "target", read_species_names(spark, data_dir), "name")


def petal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's petal area and length-to-width ratio."""
    return read_flowers(spark, data_dir).select(
        "flower_id", "petal_area", "petal_ratio"
    )


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all flower features to zero mean and unit variance, and write the ``scaler``."""
    output = open_run(spark, data_dir, output_dir, "standard_scaling", ["flowers"])
    flowers = read_flowers(spark, data_dir).select("flower_id", *FEATURES)
    scaler = fit_standard_scaler(flowers, FEATURES)
    output.write("scaler", scaler.to_table(spark))
    return scaler.transform(flowers)


MATRIX_TO_TABLE_SQL = f"""
    SELECT reading_id, well_formed, {", ".join(MEASUREMENTS)}, target FROM {READING_FEATURES_SQL}"""

DECODE_SPECIES_SQL = (
    "SELECT flower_id, target, name FROM flowers LEFT JOIN species USING (target)"
)

PETAL_FEATURES_SQL = (
    f"SELECT flower_id, petal_area, petal_ratio FROM {FLOWER_FEATURES_SQL}"
)

_STANDARDISED_SQL = """
    CASE WHEN min({0}) OVER () = max({0}) OVER () THEN {0} - {0}
         ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}"""

STANDARD_SCALING_SQL = f"""
    SELECT flower_id, {format_each(_STANDARDISED_SQL, FEATURES)} FROM {FLOWER_FEATURES_SQL}"""
