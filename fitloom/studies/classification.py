"""Compare a dense network, a random forest and a linear SVM on the same standardised split."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.concurrency import run_concurrently
from fitloom.functions.names import column
from fitloom.functions.numeric import all_finite
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.forest import RandomForestConfig, Forest, fit_random_forest
from fitloom.models.network_training import (
    CLASSIFIER_SCHEDULE,
    TrainingSchedule,
    TrainedNetwork,
    fit_neural_classifier,
)
from fitloom.models.svm import LinearSvm
from fitloom.models.svm_training import fit_linear_svm
from fitloom.models.trees import TreeEnsemble
from fitloom.operators import classification_metrics as metrics
from fitloom.operators.columns import select_columns
from fitloom.operators.scaling import Scaler, fit_standard_scaler
from fitloom.operators.split import Split, is_test, train_test_split
from fitloom.sources.folders import OutputFolder
from fitloom.studies.stages import validate_column_names, store_settings, stored_network

_MODELS = ("network", "forest", "svm")
_GROUP_KEYS = ("model", "scope")
_ADDED_COLUMNS = (
    *_MODELS,
    *_GROUP_KEYS,
    "side",
    "probabilities",
    "votes",
    "margins",
    "prediction",
)


@dataclass(frozen=True)
class ClassificationStudy:
    """A study that predicts ``label``, a class index below ``classes``, per unique ``key``.

    ``scale_on`` selects the rows the scaler is fitted on: 'all' valid rows, or only the 'train' set
    to avoid leaking test data. ``hidden`` and ``schedule`` configure the network, and ``svm_c`` is
    the SVM's regularisation parameter C, which weights errors against the margin.
    """

    key: str
    features: tuple[str, ...]
    label: str
    classes: int
    scale_on: str = "all"
    test_size: float = 0.3
    hidden: tuple[int, ...] = (10, 10)
    schedule: TrainingSchedule = CLASSIFIER_SCHEDULE
    forest: RandomForestConfig = RandomForestConfig()
    svm_c: float = 1.0

    def __post_init__(self) -> None:
        validate_column_names([self.key, *self.features, self.label], _ADDED_COLUMNS)
        if self.scale_on not in ("all", "train"):
            raise ValueError(
                f"scale_on must be 'all' or 'train', not {self.scale_on!r}"
            )

    def has_class(self) -> Column:
        return column(self.label).between(0, self.classes - 1)

    def is_usable(self) -> Column:
        """Return a predicate for valid training rows: all features finite and a known class."""
        return all_finite(self.features) & self.has_class()

    def split(self, df: DataFrame) -> Split:
        """Split the valid, unscaled rows into train and test sets, holding out ``test_size``."""
        valid_df = select_columns(
            df.filter(self.is_usable()), [self.key, *self.features, self.label]
        )
        return train_test_split(valid_df, self.key, self.test_size)

    def scale(self, split: Split) -> tuple[Scaler, Split]:
        """Return the fitted scaler and the split with standardised features."""
        fit_df = split.rows if self.scale_on == "all" else split.train
        scaler = fit_standard_scaler(fit_df, self.features)
        return scaler, split.with_rows(scaler.transform(split.rows))

    def train_network(
        self, split: Split, checkpoints: CheckpointStore | None = None
    ) -> TrainedNetwork:
        """Train with early stopping on the test set, which makes test scores slightly optimistic."""
        fit_args = split.rows, self.features, self.label, self.classes, self.key
        return fit_neural_classifier(
            *fit_args, is_test(), self.hidden, self.schedule, checkpoints
        )

    def train_forest(self, train_df: DataFrame) -> Forest:
        return fit_random_forest(
            train_df, self.features, self.label, self.classes, self.forest
        )

    def train_svm(self, train_df: DataFrame) -> LinearSvm:
        return fit_linear_svm(
            train_df, self.features, self.label, self.classes, self.svm_c
        )

    def run(
        self, df: DataFrame, class_names: Sequence[str], output: OutputFolder
    ) -> DataFrame:
        """Train the three models concurrently and return their metrics on train, test and all rows.

        The persisted stages are:

        - ``settings``, ``row_counts`` (of invalid rows, by reason), ``scaler``, ``prepared``;
        - ``network`` (with history, loss and accuracy gap), ``forest`` (with importances), ``svm``;
        - ``predictions``, ``confusion``, ``class_report`` and ``summary``.
        """
        store_settings(output, self, class_names=list(class_names))
        output.write("row_counts", self._row_counts(df))
        split = Split.of(output.table("prepared", partial(self._prepare, output, df)))
        models = run_concurrently(
            output.spark,
            partial(
                stored_network,
                output.child("network"),
                partial(self.train_network, split),
            ),
            partial(self._stored_forest, output.child("forest"), split),
            partial(self._stored_svm, output.child("svm"), split),
        )
        scored = split.rows
        for name, model in zip(_MODELS, models):
            scored = model.transform(scored, name)
        output_cols = [self.key, "side", self.label, "probabilities", *_MODELS]
        predictions = output.write("predictions", select_columns(scored, output_cols))

        self.write_network_scores(output.child("network"), predictions, "network")
        matrix = metrics.with_class_names(self._confusion(predictions), class_names)
        confusion = output.write("confusion", matrix)
        report = metrics.classification_report(confusion, class_names, _GROUP_KEYS)
        summary = self._summary(confusion, output.write("class_report", report))
        return output.write("summary", summary)

    def write_network_scores(
        self, output: OutputFolder, scored: DataFrame, prediction_col: str
    ) -> None:
        """Write the train and test ``loss`` and accuracy, and the ``accuracy_gap`` between them."""
        output.write(
            "loss", metrics.cross_entropy_and_accuracy(scored, self.label, by=["side"])
        )
        output.write(
            "accuracy_gap", metrics.accuracy_gap(scored, self.label, prediction_col)
        )

    def _row_counts(self, df: DataFrame) -> DataFrame:
        n_rows = F.count("*")
        return df.agg(
            n_rows.alias("n_rows"),
            (n_rows - F.count_if(self.is_usable())).alias("n_unusable"),
            (n_rows - F.count_if(all_finite(self.features))).alias("n_lacking_feature"),
            (n_rows - F.count_if(self.has_class())).alias("n_lacking_class"),
        )

    def _prepare(self, output: OutputFolder, df: DataFrame) -> DataFrame:
        scaler, split = self.scale(self.split(df))
        output.write("scaler", scaler.to_table(output.spark))
        return split.rows

    def _stored_forest(self, folder: OutputFolder, split: Split) -> TreeEnsemble:
        def fit() -> DataFrame:
            forest = self.train_forest(split.train)
            folder.write("importances", forest.importances(folder.spark))
            return forest.ensemble.to_table(folder.spark, "forest")

        nodes = folder.table("trees", fit)
        return TreeEnsemble.from_table(nodes, "forest", self.features, self.classes)

    def _stored_svm(self, folder: OutputFolder, split: Split) -> LinearSvm:
        def fit() -> DataFrame:
            return self.train_svm(split.train).to_table(
                folder.spark, "svm", self.classes
            )

        return LinearSvm.from_table(
            folder.table("units", fit), "svm", self.features, self.classes
        )

    def _confusion(self, predictions: DataFrame) -> DataFrame:
        unpivoted = predictions.unpivot(
            ["side", column(self.label)], _MODELS, "model", "prediction"
        )
        counts = (
            metrics.outcome_counts(unpivoted, self.label, by=["model", "side"])
            .withColumn("scope", F.explode(F.array("side", F.lit("all"))))
            .groupBy(*_GROUP_KEYS, "actual", "predicted")
            .agg(F.sum("n").alias("n"))
        )
        return metrics.confusion_matrix(counts, _GROUP_KEYS)

    def _summary(self, confusion: DataFrame, report: DataFrame) -> DataFrame:
        n_rows = F.sum("n")
        n_correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")))
        totals = confusion.groupBy(*_GROUP_KEYS).agg(
            n_rows.alias("n_rows"),
            n_correct.alias("n_correct"),
            (n_correct / n_rows).alias("accuracy"),
        )
        # A class absent from both labels and predictions has no report row, so its F1 counts as 0.
        class_rows = report.filter(F.isnotnull("name")).groupBy(*_GROUP_KEYS)
        return totals.join(
            class_rows.agg((F.sum("f1") / self.classes).alias("macro_f1")),
            [*_GROUP_KEYS],
        )
