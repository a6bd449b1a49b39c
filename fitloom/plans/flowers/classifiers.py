"""The three flower classifiers, each trained and evaluated on the same standardised split."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.concurrency import run_concurrently
from fitloom.models.deep_forest import DEPTH_CURVE_SCHEMA
from fitloom.models.deep_forest_training import grow_deep_forest
from fitloom.models.scoring import Model
from fitloom.models.trees import TreeEnsemble
from fitloom.operators import classification_metrics as metrics
from fitloom.operators.columns import decode_label
from fitloom.operators.scaling import Scaler, fit_standard_scaler
from fitloom.operators.split import Split, is_test
from fitloom.plans.flowers.data import (
    NUM_CLASSES,
    FEATURES,
    MEASUREMENTS,
    STUDY,
    read_distinct_readings,
    read_flowers,
    read_species_names,
)
from fitloom.plans.runs import (
    empty_without_training_rows,
    null_without_training_rows,
    open_run,
)
from fitloom.sources.small import create_local_df
from fitloom.studies.stages import stored_split

_PREDICTIONS_SCHEMA = (
    "flower_id bigint, target bigint, prediction bigint, predicted_name string"
)
_VARIANTS_SCHEMA = "variant string, n_train bigint, n_test bigint, test_loss double, test_accuracy double"


@empty_without_training_rows(
    "flower_id bigint, side string, target bigint, probabilities array<double>, prediction bigint"
)
def neural_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the neural network and score the train and test sets.

    Writes ``predictions``, the ``loss`` and accuracy of each set, and ``accuracy_gap``.
    """
    output = open_run(spark, data_dir, output_dir, "neural_classifier", ["flowers"])
    if not output.has("predictions"):
        with _standardized_split(spark, data_dir) as split:
            scored = STUDY.train_network(split).transform(split.rows)
            selected = scored.select(
                "flower_id", "side", "target", "probabilities", "prediction"
            )
            output.write("predictions", selected)
    predictions = output.read("predictions")
    STUDY.write_network_scores(output, predictions, "prediction")
    return predictions


@empty_without_training_rows(_PREDICTIONS_SCHEMA)
def forest_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the random forest and classify the test set.

    Writes ``predictions``, ``confusion`` and ``class_report``, which includes the accuracy.
    """
    return _classify_test_set(
        spark, data_dir, output_dir, "forest_classifier", STUDY.train_forest
    )


@empty_without_training_rows(_PREDICTIONS_SCHEMA)
def svm_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the support vector machine and classify the test set.

    Writes ``predictions``, ``confusion`` and ``class_report``, which includes the accuracy.
    """
    return _classify_test_set(
        spark, data_dir, output_dir, "svm_classifier", STUDY.train_svm
    )


@empty_without_training_rows(
    "epoch int, n_train bigint, n_test bigint, loss double, accuracy double, "
    "val_loss double, val_accuracy double, kept boolean"
)
def classifier_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's per-epoch metrics, flagging the epoch whose weights are restored."""
    with _standardized_split(spark, data_dir) as split:
        return STUDY.train_network(split).history(spark)


@empty_without_training_rows("feature string, importance double")
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    with _standardized_split(spark, data_dir) as split:
        return STUDY.train_forest(split.train).importances(spark)


@empty_without_training_rows(DEPTH_CURVE_SCHEMA)
def forest_depth_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an unpruned forest and report its size and train/test accuracy at each depth.

    Once test accuracy stops improving with training accuracy, deeper trees only overfit. Writes
    ``forest`` (the tree nodes) and ``depth_curve``.
    """
    output = open_run(spark, data_dir, output_dir, "forest_depth_curve", ["flowers"])

    def compute_depth_curve() -> DataFrame:
        with _standardized_split(spark, data_dir) as split:
            forest = grow_deep_forest(
                split.train, FEATURES, "target", NUM_CLASSES, output
            )
            return forest.depth_curve(split.rows, "target", is_test())

    return output.table("depth_curve", compute_depth_curve)


@empty_without_training_rows(
    "class_a bigint, class_b bigint, n_train bigint, weights array<double>, intercept double, "
    "objective double"
)
def svm_hyperplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum-margin hyperplane for each pair of species."""
    with _standardized_split(spark, data_dir) as split:
        hyperplanes = STUDY.train_svm(split.train).hyperplanes(spark)
    return hyperplanes.select(
        "class_a", "class_b", "n_train", "weights", "intercept", "objective"
    )


@empty_without_training_rows(_VARIANTS_SCHEMA)
def derived_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scaling and the derived petal features affect the network's test metrics."""
    baseline_study = replace(STUDY, features=MEASUREMENTS)
    with stored_split(STUDY.split(read_flowers(spark, data_dir))) as raw:
        _, scaled = STUDY.scale(raw)
        variants = {
            "raw": partial(baseline_study.train_network, raw),
            "scaled": partial(baseline_study.train_network, scaled),
            "derived": partial(STUDY.train_network, scaled),
        }
        networks = run_concurrently(spark, *variants.values())
    rows = (
        (
            variant,
            raw.n_train,
            raw.n_test,
            network.kept.val_loss,
            network.kept.val_metric,
        )
        for variant, network in zip(variants, networks)
    )
    return create_local_df(spark, rows, _VARIANTS_SCHEMA)


def label_new_flowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a forest on the full dataset and predict the species of every reading in the feed.

    Writes ``model`` (scaler and forest), which is reloaded for scoring, and ``labelled_readings``.
    """
    inputs = ["flowers", "flower_feed", "species"]
    output = open_run(spark, data_dir, output_dir, "label_new_flowers", inputs)
    model_output = output.child("model")
    flowers = read_flowers(spark, data_dir).filter(STUDY.is_usable())

    def predict(readings: DataFrame) -> DataFrame:
        if not model_output.has("forest"):
            scaler = fit_standard_scaler(flowers, FEATURES)
            forest = STUDY.train_forest(scaler.transform(flowers)).ensemble
            model_output.write("scaler", scaler.to_table(spark))
            model_output.write("forest", forest.to_table(spark, "forest"))
        scaler = Scaler.from_table(model_output.read("scaler"), FEATURES)
        forest = TreeEnsemble.from_table(
            model_output.read("forest"), "forest", FEATURES, NUM_CLASSES
        )
        scored = forest.transform(scaler.transform(readings))
        return decode_label(
            scored, "prediction", read_species_names(spark, data_dir), "predicted_name"
        )

    schema = "reading_id bigint, prediction bigint, predicted_name string"
    predictions = null_without_training_rows(
        predict, read_distinct_readings(spark, data_dir), schema
    )
    return output.write("labelled_readings", predictions)


@contextmanager
def _standardized_split(spark: SparkSession, data_dir: str) -> Iterator[Split]:
    with stored_split(STUDY.split(read_flowers(spark, data_dir))) as split:
        _, scaled = STUDY.scale(split)
        yield scaled


def _classify_test_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    train: Callable[[DataFrame], Model],
) -> DataFrame:
    output = open_run(spark, data_dir, output_dir, job, ["flowers", "species"])
    class_names = read_species_names(spark, data_dir)
    if not output.has("predictions"):
        with _standardized_split(spark, data_dir) as split:
            scored = train(split.train).transform(split.test)
            selected = scored.select("flower_id", "target", "prediction")
            output.write(
                "predictions",
                decode_label(selected, "prediction", class_names, "predicted_name"),
            )
    predictions = output.read("predictions")
    matrix = metrics.confusion_matrix(metrics.outcome_counts(predictions, "target"))
    confusion = output.write("confusion", metrics.with_class_names(matrix, class_names))
    output.write("class_report", metrics.classification_report(confusion, class_names))
    return predictions
