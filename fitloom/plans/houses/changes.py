"""Apply upserts and deletes to the training table and refresh its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.changes import ChangeLog, apply_changes, merge_changes
from fitloom.operators.profile import column_profile
from fitloom.plans.houses.data import NUMERIC_COLUMNS, read_houses
from fitloom.plans.houses.profile import column_profile_sql
from fitloom.sources.folders import OutputFolder
from fitloom.sources.tables import read_table


def house_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored ``houses`` table and return its current rows.

    Rerun with the same ``output_dir`` for each new batch of changes.
    """
    table_folder = OutputFolder.open(spark, output_dir, "house_upsert").child("houses")
    return merge_changes(
        table_folder, read_houses(spark, data_dir), _read_change_log(spark, data_dir)
    )


def scaler_refresh_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute scaling statistics after applying changes and flag columns whose range changed."""
    houses = read_houses(spark, data_dir).select("house_id", *NUMERIC_COLUMNS)
    value_range = F.struct("min_value", "max_value")
    old_ranges = column_profile(houses, NUMERIC_COLUMNS).select(
        "feature", value_range.alias("before")
    )
    new_stats = column_profile(
        apply_changes(houses, _read_change_log(spark, data_dir)), NUMERIC_COLUMNS
    )
    return new_stats.join(old_ranges, "feature").select(
        "feature",
        F.col("n_finite").alias("n"),
        "min_value",
        "max_value",
        "mean",
        "deviation",
        (~value_range.eqNullSafe(F.col("before"))).alias("range_changed"),
    )


def _read_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    changes = read_table(spark, data_dir, "house_changes")
    return ChangeLog(
        changes, "house_id", order=("changed_at", "change_id"), withdrawn="withdrawn"
    )


CURRENT_HOUSES_SQL = """
    SELECT * FROM houses ANTI JOIN house_changes USING (house_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, received_at, withdrawn) FROM house_changes
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND NOT withdrawn"""

REFRESHED_STATISTICS_SQL = f"""
    WITH merged AS ({CURRENT_HOUSES_SQL})
    SELECT feature, a.n_finite AS n, a.min_value, a.max_value, a.mean, a.deviation,
           a.min_value IS DISTINCT FROM b.min_value
           OR a.max_value IS DISTINCT FROM b.max_value AS range_changed
    FROM ({column_profile_sql("merged")}) a
    JOIN ({column_profile_sql("houses")}) b USING (feature)"""
