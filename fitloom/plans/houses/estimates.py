"""Evaluate external valuation models from their price estimate log.

Evaluation deduplicates redelivered estimates and excludes houses without a finite price.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.numeric import is_finite
from fitloom.operators.joins import deduplicate_and_join
from fitloom.operators.profile import approx_percentiles
from fitloom.operators.regression_metrics import compare_models, regression_errors
from fitloom.plans.houses.data import read_houses
from fitloom.sources.tables import read_table

COMPARED_VALUERS = ("valuer_a", "valuer_b", "valuer_c")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, MSE, RMSE and R-squared against the sale prices."""
    labelled = _join_estimates_to_houses(
        spark, data_dir, _read_priced_houses(spark, data_dir)
    )
    return regression_errors(labelled, "price", "estimate", by=["model_name"]).drop(
        "bias"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in ``COMPARED_VALUERS`` on the houses that all three scored.

    Uses only the latest estimate per model and house.
    """
    estimates = _read_estimates(spark, data_dir).filter(
        F.col("model_name").isin(*COMPARED_VALUERS)
    )
    # Structs compare field by field with nulls first, so max() selects the latest estimate.
    estimate_struct = F.struct("estimated_at", "estimate_id", "estimate")
    latest_estimates = estimates.groupBy("house_id").agg(
        *(
            F.max(F.when(F.col("model_name") == name, estimate_struct))[
                "estimate"
            ].alias(name)
            for name in COMPARED_VALUERS
        )
    )
    common_houses = latest_estimates.dropna().join(
        _read_priced_houses(spark, data_dir), "house_id"
    )
    ranked = compare_models(
        common_houses, "price", {name: name for name in COMPARED_VALUERS}
    )
    return ranked.select(F.col("model").alias("model_name"), "n", "mae", "r2", "rank")


def price_errors_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by town and model, flagging the lowest-MAE model in each town."""
    houses = _read_priced_houses(spark, data_dir).filter(F.isnotnull("town_id"))
    group_cols = ["town_id", "model_name"]
    errors = regression_errors(
        _join_estimates_to_houses(spark, data_dir, houses),
        "price",
        "estimate",
        group_cols,
    )
    rank = F.row_number().over(
        Window.partitionBy("town_id").orderBy("mae", "model_name")
    )
    return errors.select(
        *group_cols, "n", "mae", "rmse", "bias", (rank == 1).alias("best")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's p50, p90, p95 and p99 absolute error, within 0.1% rank error."""
    labelled = _join_estimates_to_houses(
        spark, data_dir, _read_priced_houses(spark, data_dir)
    )
    errors = labelled.withColumn("abs_error", F.abs(F.col("estimate") - F.col("price")))
    return approx_percentiles(errors, ["model_name"], "abs_error", (50, 90, 95, 99))


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_estimates").filter(is_finite("estimate"))


def _read_priced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    houses = read_houses(spark, data_dir).filter(is_finite("price"))
    return houses.select("house_id", "town_id", "price")


def _join_estimates_to_houses(
    spark: SparkSession, data_dir: str, houses: DataFrame
) -> DataFrame:
    estimates = _read_estimates(spark, data_dir).drop("estimated_at")
    return deduplicate_and_join(estimates, houses, "house_id", "estimate_id")


ESTIMATE_ERRORS_SQL = """(
    SELECT *, estimate - price AS error
    FROM (SELECT DISTINCT * FROM price_estimates) JOIN houses USING (house_id)
    WHERE isfinite(estimate) AND isfinite(price))"""

_R2_SQL = """
    CASE WHEN min(price) < max(price) THEN 1 - avg(error * error) / var_pop(price)
         ELSE bool_and(error = 0)::DOUBLE END"""

REGRESSION_METRICS_SQL = f"""
    SELECT model_name, count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse,
           sqrt(mse) AS rmse, {_R2_SQL} AS r2
    FROM {ESTIMATE_ERRORS_SQL} GROUP BY model_name"""

MODEL_COMPARISON_SQL = f"""
    WITH latest AS (
        SELECT * FROM {ESTIMATE_ERRORS_SQL} WHERE model_name IN {COMPARED_VALUERS}
        QUALIFY row_number() OVER (PARTITION BY house_id, model_name
                                   ORDER BY estimated_at DESC NULLS LAST, estimate_id DESC) = 1)
    SELECT model_name, count(*) AS n, avg(abs(error)) AS mae, {_R2_SQL} AS r2,
           row_number() OVER (ORDER BY mae, model_name)::INT AS rank
    FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY house_id) = 3)
    GROUP BY model_name"""

PRICE_ERRORS_BY_TOWN_SQL = f"""
    SELECT town_id, model_name, count(*) AS n, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
           row_number() OVER (PARTITION BY town_id ORDER BY mae, model_name) = 1 AS best
    FROM {ESTIMATE_ERRORS_SQL} WHERE town_id IS NOT NULL GROUP BY town_id, model_name"""
