"""Training, validation and scoring for the least-squares price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import utc_month
from fitloom.functions.hashing import assign_fold
from fitloom.functions.numeric import all_finite
from fitloom.models.examples import NoTrainingRows
from fitloom.models.least_squares import fit_per_group
from fitloom.models.linear_validation import backtest, cross_validate, feature_ablation
from fitloom.plans.houses.data import FEATURES, STUDY, read_houses
from fitloom.plans.runs import empty_without_training_rows, open_run

_FOLDS = 5
_MIN_TOWN_SALES = 30
_MIN_EARLIER_SALES = 100


@empty_without_training_rows("feature string, coefficient double, rank int")
def ranked_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's coefficient (price change per unit), ranked largest first."""
    split = STUDY.split(read_houses(spark, data_dir))
    return STUDY.train_linear(split.train).coefficients(spark)


def least_squares_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation metrics per fold, to show sensitivity to the split."""
    houses = read_houses(spark, data_dir)
    metrics = cross_validate(houses, FEATURES, "price", assign_fold("house_id", _FOLDS))
    return metrics.select(
        F.col("part").alias("fold"), "n_train", "n_test", "mae", "rmse", "r2"
    )


@empty_without_training_rows(
    "left_out string, n_test bigint, mae double, mse double, rmse double, r2 double"
)
def price_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics with all features and without each one, to show its contribution."""
    metrics = feature_ablation(
        STUDY.split(read_houses(spark, data_dir)), FEATURES, "price"
    )
    return metrics.select(
        "left_out", F.col("n").alias("n_test"), "mae", "mse", "rmse", "r2"
    )


def monthly_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a model fitted on all earlier sales, requiring at least 100."""
    houses = read_houses(spark, data_dir)
    metrics = backtest(
        houses, FEATURES, "price", utc_month("sold_at"), _MIN_EARLIER_SALES
    )
    return metrics.select(
        F.col("part").alias("month_start"), "n_train", "n_test", "mae", "r2"
    )


def town_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for every town with at least 30 valid sales."""
    houses = read_houses(spark, data_dir).filter(F.isnotnull("town_id"))
    models_df = fit_per_group(houses, FEATURES, "price", ["town_id"], _MIN_TOWN_SALES)
    coef_cols = (
        F.get("slopes", i).alias(f"coef_{name}") for i, name in enumerate(FEATURES)
    )
    return models_df.select(
        "town_id", F.col("n").alias("n_houses"), "intercept", *coef_cols, "r2"
    )


def value_unpriced_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on all sales and score the unpriced houses. Predictions are null if there are no sales.

    Writes ``model``, which is read back for scoring, and ``valuations``.
    """
    output = open_run(spark, data_dir, output_dir, "value_unpriced_houses", ["houses"])
    houses = read_houses(spark, data_dir)
    try:
        prediction = STUDY.stored_linear(output, houses).prediction()
    except NoTrainingRows:
        prediction = F.lit(None).cast("double")
    unpriced = houses.filter(~all_finite(["price"]))
    return output.write(
        "valuations", unpriced.select("house_id", prediction.alias("prediction"))
    )
