"""Exploratory data analysis of the houses table."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import unpivot_features, select_columns, with_truncated
from fitloom.operators.correlation import correlations
from fitloom.operators.profile import approx_percentiles, column_profile, group_means
from fitloom.operators.sampling import head
from fitloom.plans.houses.data import NUMERIC_COLUMNS, TRUNCATED_COLUMNS, read_houses
from fitloom.plans.houses.features import truncated_sql
from fitloom.plans.sql_parts import correlations_sql, format_each, finite_sql

_MEAN_COLUMNS = ("income", "house_age", "population", "price")


def preview_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five houses with the lowest IDs, exactly as stored."""
    houses = select_columns(
        read_houses(spark, data_dir), ["house_id", *NUMERIC_COLUMNS, "address"]
    )
    return head(houses, "house_id")


def house_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts, range, mean and standard deviation for each numeric column."""
    return column_profile(read_houses(spark, data_dir), NUMERIC_COLUMNS)


def house_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature and price correlation matrix, to check if a linear model is suitable."""
    return correlations(read_houses(spark, data_dir), NUMERIC_COLUMNS)


def price_by_house_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price and neighbourhood statistics by truncated room and bedroom count."""
    keys = ["whole_rooms", "whole_bedrooms"]
    houses = with_truncated(read_houses(spark, data_dir), TRUNCATED_COLUMNS).dropna(
        subset=keys
    )
    means = group_means(houses, keys, _MEAN_COLUMNS, count="n_houses")
    return means.withColumnsRenamed({name: f"mean_{name}" for name in _MEAN_COLUMNS})


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles 1 to 99 of each numeric column, with a rank error of at most 0.1%."""
    long_df = unpivot_features(read_houses(spark, data_dir), NUMERIC_COLUMNS)
    return approx_percentiles(long_df, ["feature"], "value", range(1, 100))


def column_profile_sql(relation: str) -> str:
    template = f"""
        SELECT '{{0}}' AS feature, count(*) - count({{0}}) AS n_null,
               count(*) FILTER (isnan({{0}})) AS n_nan,
               count(*) FILTER (isinf({{0}})) AS n_infinite, count(value) AS n_finite,
               min(value) AS min_value, max(value) AS max_value,
               avg(value) AS mean, stddev_pop(value) AS deviation
        FROM (SELECT {{0}}, {finite_sql("{0}")} AS value FROM {relation})"""
    return format_each(template, NUMERIC_COLUMNS, " UNION ALL ")


PREVIEW_HOUSES_SQL = f"""
    SELECT house_id, {", ".join(NUMERIC_COLUMNS)}, address FROM houses ORDER BY house_id LIMIT 5"""

HOUSE_COLUMN_PROFILE_SQL = column_profile_sql("houses")

_FINITE_VALUES_SQL = f"""
    SELECT house_id AS id, feature, value
    FROM houses UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_COLUMNS)}))
    WHERE isfinite(value)"""

HOUSE_CORRELATIONS_SQL = correlations_sql(_FINITE_VALUES_SQL, NUMERIC_COLUMNS)

PRICE_BY_HOUSE_SIZE_SQL = f"""
    SELECT {truncated_sql("rooms")} AS whole_rooms, {truncated_sql("bedrooms")} AS whole_bedrooms,
           count(*) AS n_houses, {format_each("avg(" + finite_sql("{0}") + ") AS mean_{0}", _MEAN_COLUMNS)}
    FROM houses WHERE whole_rooms IS NOT NULL AND whole_bedrooms IS NOT NULL GROUP BY ALL"""
