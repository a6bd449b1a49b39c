"""The three price regressors, trained on the same split and evaluated in dollars."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.boosting import BoostingConfig, fit_boosted_grid
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.scoring import Model
from fitloom.operators.regression_metrics import compare_models, regression_errors
from fitloom.operators.split import Split
from fitloom.plans.houses.data import FEATURES, STUDY, read_houses
from fitloom.plans.runs import empty_without_training_rows, open_run
from fitloom.sources.small import create_local_df
from fitloom.studies.stages import stored_split

_PREDICTIONS_SCHEMA = "house_id bigint, price double, prediction double"
_SEARCHED_DEPTHS = (3, 5)
_SEARCHED_RATES = (0.1, 0.3)


@empty_without_training_rows(_PREDICTIONS_SCHEMA)
def least_squares_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set prices with least squares. Writes ``predictions`` and ``errors``."""

    def predict(split: Split, _: CheckpointStore) -> DataFrame:
        return STUDY.train_linear(split.train).transform(split.test)

    return _report_predictions(
        spark, data_dir, output_dir, "least_squares_regressor", predict
    )


@empty_without_training_rows(_PREDICTIONS_SCHEMA)
def neural_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set prices with the neural network. Writes ``predictions`` and ``errors``."""
    predict = partial(_predict_from_scaled, STUDY.train_network)
    return _report_predictions(spark, data_dir, output_dir, "neural_regressor", predict)


@empty_without_training_rows(_PREDICTIONS_SCHEMA)
def boosted_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set prices with boosted trees. Writes ``predictions`` and ``errors``."""
    predict = partial(_predict_from_scaled, STUDY.train_booster)
    return _report_predictions(
        spark, data_dir, output_dir, "boosted_regressor", predict
    )


@empty_without_training_rows(
    "epoch int, n_train bigint, n_test bigint, loss double, mae double, val_loss double, "
    "val_mae double"
)
def regressor_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch network metrics in scaled units. The final model is from the last epoch."""
    with _split_sales(spark, data_dir) as split:
        _, scaled = STUDY.scale(split)
        return STUDY.train_network(scaled).history(spark).drop("kept")


@empty_without_training_rows(
    "max_depth int, learning_rate double, n_train bigint, n_test bigint, mae double, r2 double, "
    "best boolean"
)
def boosted_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates, flagging the lowest test error."""
    split = STUDY.split(read_houses(spark, data_dir))
    grid = {
        f"candidate{i}": BoostingConfig(max_depth=depth, learning_rate=rate)
        for i, (depth, rate) in enumerate(product(_SEARCHED_DEPTHS, _SEARCHED_RATES))
    }
    with stored_split(split) as persisted_split:
        scaler, scaled = STUDY.scale(persisted_split)
        models = fit_boosted_grid(scaled.train, FEATURES, "price", list(grid.values()))
    predictions = STUDY.predict(split.test, scaler, **dict(zip(grid, models)))

    candidates = create_local_df(
        spark,
        (
            (name, cfg.max_depth, cfg.learning_rate, split.n_train)
            for name, cfg in grid.items()
        ),
        "model string, max_depth int, learning_rate double, n_train bigint",
    )
    metrics = compare_models(predictions, "price", {name: name for name in grid})
    return candidates.join(metrics, "model").select(
        "max_depth",
        "learning_rate",
        "n_train",
        F.col("n").alias("n_test"),
        "mae",
        "r2",
        (F.col("rank") == 1).alias("best"),
    )


def _split_sales(spark: SparkSession, data_dir: str) -> AbstractContextManager[Split]:
    return stored_split(STUDY.split(read_houses(spark, data_dir)))


def _predict_from_scaled(
    train: Callable[[Split, CheckpointStore], Model],
    split: Split,
    checkpoints: CheckpointStore,
) -> DataFrame:
    scaler, scaled = STUDY.scale(split)
    return STUDY.predict(split.test, scaler, prediction=train(scaled, checkpoints))


def _report_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    predict: Callable[[Split, CheckpointStore], DataFrame],
) -> DataFrame:
    output = open_run(spark, data_dir, output_dir, job, ["houses"])
    if not output.has("predictions"):
        with _split_sales(spark, data_dir) as split:
            scored = predict(split, CheckpointStore(output.child("progress")))
            output.write(
                "predictions", scored.select("house_id", "price", "prediction")
            )
    predictions = output.read("predictions")
    output.write("errors", regression_errors(predictions, "price"))
    return predictions
