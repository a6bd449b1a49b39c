"""Table readers and feature definitions for the flower study."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import expand_features, with_product, with_ratio
from fitloom.plans.sql_parts import format_each, finite_sql
from fitloom.sources.small import collect_at_most
from fitloom.sources.tables import read_table
from fitloom.studies.classification import ClassificationStudy

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FEATURES = (*MEASUREMENTS, "petal_area", "petal_ratio")
NUMERIC_COLUMNS = (*FEATURES, "target")
NUM_CLASSES = 3

STUDY = ClassificationStudy("flower_id", FEATURES, "target", NUM_CLASSES)


def read_species_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the species names, ordered by class code."""
    names = dict(
        collect_at_most(read_table(spark, data_dir, "species"), NUM_CLASSES, "species")
    )
    if sorted(names) != list(range(NUM_CLASSES)):
        raise ValueError(
            f"species must have the codes 0 to {NUM_CLASSES - 1}, not {sorted(names)}"
        )
    return [names[code] for code in range(NUM_CLASSES)]


def with_petal_features(df: DataFrame) -> DataFrame:
    """Add petal area and length-to-width ratio, which separate species whose lengths overlap."""
    with_area = with_product(df, "petal_length", "petal_width", "petal_area")
    return with_ratio(with_area, "petal_length", "petal_width", "petal_ratio")


def read_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flowers table with all six features."""
    return with_petal_features(read_table(spark, data_dir, "flowers"))


def with_reading_features(feed: DataFrame) -> DataFrame:
    """Add all six features to raw readings; they are null unless there are four measurements."""
    return with_petal_features(expand_features(feed, "measurements", MEASUREMENTS))


def read_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and return deduplicated rows of ``reading_id`` and the six features."""
    feed = with_reading_features(read_table(spark, data_dir, "flower_feed"))
    return feed.select("reading_id", *FEATURES).distinct()


_PETAL_FEATURES_SQL = f"""
    {finite_sql("petal_length * petal_width")} AS petal_area,
    {finite_sql("petal_length / nullif(petal_width, 0)")} AS petal_ratio"""

FLOWER_FEATURES_SQL = f"""(
    SELECT *, {_PETAL_FEATURES_SQL}
    FROM (SELECT flower_id, target, {format_each(finite_sql("{0}") + " AS {0}", MEASUREMENTS)}
          FROM flowers))"""

READING_FEATURES_SQL = f"""(
    SELECT *, {_PETAL_FEATURES_SQL}
    FROM (SELECT reading_id, target, four IS NOT NULL AS well_formed,
                 {format_each(finite_sql("four[{1}]") + " AS {0}", MEASUREMENTS)}
          FROM (SELECT DISTINCT reading_id, target,
                       CASE WHEN len(measurements) = 4 THEN measurements END AS four
                FROM flower_feed)))"""
