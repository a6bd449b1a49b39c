"""Preprocess housing data for regression: feature assembly, truncation, splitting and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import all_finite, finite
from fitloom.operators.columns import pack_features, with_truncated
from fitloom.operators.split import fit_holdout, assign_stable_split
from fitloom.plans.houses.data import (
    FEATURES,
    NUMERIC_COLUMNS,
    SPLIT_HOUSES_SQL,
    STUDY,
    TRUNCATED_COLUMNS,
    read_houses,
)
from fitloom.plans.runs import open_run
from fitloom.plans.sql_parts import all_finite_sql, format_each, finite_sql


def house_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's five features as an array, with its price and a completeness flag."""
    return pack_features(read_houses(spark, data_dir), FEATURES, "features").select(
        "house_id",
        "features",
        finite("price").alias("price"),
        all_finite(NUMERIC_COLUMNS).alias("complete"),
    )


def truncate_house_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each house's average age, rooms and bedrooms to integers."""
    houses = with_truncated(read_houses(spark, data_dir), TRUNCATED_COLUMNS)
    return houses.select("house_id", *TRUNCATED_COLUMNS)


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign houses to an exact 70/30 train/test split, marking incomplete rows as 'unused'.

    Writes the houses with their features and price to ``sides``, partitioned by ``side``.
    """
    output = open_run(spark, data_dir, output_dir, "holdout_split", ["houses"])
    houses = read_houses(spark, data_dir)
    is_usable = all_finite(NUMERIC_COLUMNS)
    split = F.when(
        is_usable, fit_holdout(houses.filter(is_usable), "house_id").side()
    ).otherwise("unused")
    split_houses = houses.select("house_id", *NUMERIC_COLUMNS, split.alias("side"))
    return output.write("sides", split_houses, partition_by=["side"]).select(
        "house_id", "side"
    )


def growing_table_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an approximate 70/30 train/test split that is stable under inserts and deletes."""
    return read_houses(spark, data_dir).select(
        "house_id", assign_stable_split("house_id").alias("side")
    )


def minmax_scaling_and_inverse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale both splits using training ranges and inverse-transform the price to dollars.

    Writes the scaling parameters for the features and price to ``scaler``.
    """
    output = open_run(
        spark, data_dir, output_dir, "minmax_scaling_and_inverse", ["houses"]
    )
    scaler, scaled = STUDY.scale(STUDY.split(read_houses(spark, data_dir)))
    output.write("scaler", scaler.to_table(spark))
    restored_price = scaler.restored("price", "price").alias("price_restored")
    return scaled.rows.select("house_id", "side", *NUMERIC_COLUMNS, restored_price)


def truncated_sql(expression: str) -> str:
    return f"try_cast(trunc({expression}) AS BIGINT)"


HOUSE_FEATURE_MATRIX_SQL = f"""
    SELECT house_id, [{format_each(finite_sql("{0}"), FEATURES)}] AS features,
           {finite_sql("price")} AS price,
           coalesce({all_finite_sql(NUMERIC_COLUMNS)}, false) AS complete
    FROM houses"""

TRUNCATED_AVERAGES_SQL = f"""
    SELECT house_id, {truncated_sql("house_age")} AS whole_age,
           {truncated_sql("rooms")} AS whole_rooms, {truncated_sql("bedrooms")} AS whole_bedrooms
    FROM houses"""

HOLDOUT_SPLIT_SQL = f"""
    SELECT house_id, coalesce(side, 'unused') AS side
    FROM houses LEFT JOIN {SPLIT_HOUSES_SQL} USING (house_id)"""

GROWING_TABLE_SPLIT_SQL = """
    SELECT house_id,
           CASE WHEN ('0x' || md5('42:' || house_id)[:15])::BIGINT < 0.3 * pow(16, 15)
                THEN 'test' ELSE 'train' END AS side
    FROM houses"""

_RANGE_SQL = (
    "min({0}) AS {0}_low, coalesce(nullif(max({0}) - min({0}), 0), 1) AS {0}_range"
)

MINMAX_SCALING_SQL = f"""
    SELECT house_id, side, {format_each("({0} - {0}_low) / {0}_range AS {0}", NUMERIC_COLUMNS)},
           h.price AS price_restored
    FROM {SPLIT_HOUSES_SQL} h,
         (SELECT {format_each(_RANGE_SQL, NUMERIC_COLUMNS)}
          FROM {SPLIT_HOUSES_SQL} WHERE side = 'train')"""
