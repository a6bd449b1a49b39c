"""Compare least squares, a dense network and boosted trees on the same train/test split."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.concurrency import run_concurrently
from fitloom.functions.numeric import all_finite
from fitloom.models.boosting import BoostingConfig, fit_boosted_trees
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.least_squares import LinearModel, fit_linear_regression
from fitloom.models.network_training import (
    REGRESSOR_SCHEDULE,
    TrainingSchedule,
    TrainedNetwork,
    fit_neural_regressor,
)
from fitloom.models.scoring import Model
from fitloom.models.trees import TreeEnsemble
from fitloom.operators.columns import select_columns
from fitloom.operators.regression_metrics import compare_models
from fitloom.operators.scaling import Scaler, fit_minmax_scaler
from fitloom.operators.split import Split, is_test, train_test_split
from fitloom.sources.folders import OutputFolder
from fitloom.studies.stages import validate_column_names, store_settings, stored_network

_MODELS = ("linear", "network", "boosted")
_ADDED_COLUMNS = (*_MODELS, "side", "network_scaled", "boosted_scaled")


@dataclass(frozen=True)
class RegressionStudy:
    """A study that predicts a numeric ``label`` for rows with a unique ``key``.

    Least squares uses unscaled values. The network and the trees use features and labels min-max
    scaled on the training set, and their predictions are inverse-transformed. ``hidden`` and
    ``schedule`` configure the network.
    """

    key: str
    features: tuple[str, ...]
    label: str
    test_size: float = 0.3
    hidden: tuple[int, ...] = (12, 8)
    schedule: TrainingSchedule = REGRESSOR_SCHEDULE
    boosting: BoostingConfig = BoostingConfig()

    def __post_init__(self) -> None:
        validate_column_names([self.key, *self.numbers], _ADDED_COLUMNS)

    @property
    def numbers(self) -> tuple[str, ...]:
        return *self.features, self.label

    def split(self, df: DataFrame) -> Split:
        """Split the rows with a finite label and features, holding out ``test_size`` for testing."""
        valid_df = select_columns(
            df.filter(all_finite(self.numbers)), [self.key, *self.numbers]
        )
        return train_test_split(valid_df, self.key, self.test_size)

    def scale(self, split: Split) -> tuple[Scaler, Split]:
        """Fit a scaler on the training features and label, and return it with the scaled split."""
        scaler = fit_minmax_scaler(split.train, self.numbers)
        return scaler, split.with_rows(scaler.transform(split.rows))

    def train_linear(self, rows: DataFrame) -> LinearModel:
        return fit_linear_regression(rows, self.features, self.label)

    def train_network(
        self, scaled_split: Split, checkpoints: CheckpointStore | None = None
    ) -> TrainedNetwork:
        """Train with early stopping on the test set, which makes test scores slightly optimistic."""
        fit_args = scaled_split.rows, self.features, self.label, self.key
        return fit_neural_regressor(
            *fit_args, is_test(), self.hidden, self.schedule, checkpoints
        )

    def train_booster(
        self, scaled_split: Split, checkpoints: CheckpointStore | None = None
    ) -> TreeEnsemble:
        fit_args = scaled_split.train, self.features, self.label
        return fit_boosted_trees(*fit_args, self.boosting, checkpoints)

    def predict(self, rows: DataFrame, scaler: Scaler, **models: Model) -> DataFrame:
        """Scale the features of ``rows``, and apply models that were trained on scaled values.

        Each model adds ``<name>_scaled``, and ``<name>`` in the label's original units.
        """
        scored = scaler.only(self.features).transform(rows)
        for name, model in models.items():
            scored = model.transform(scored, f"{name}_scaled")
        unscaled_cols = {
            name: scaler.restored(f"{name}_scaled", self.label) for name in models
        }
        return scored.withColumns(unscaled_cols)

    def run(self, df: DataFrame, output: OutputFolder) -> DataFrame:
        """Train the three models concurrently and return their test errors in the label's units.

        The persisted stages are:

        - ``settings``, ``prepared`` (the split) and ``scaler``;
        - ``linear`` (with ranked coefficients), ``network`` (with history) and ``boosted``;
        - ``predictions`` and ``comparison``.
        """
        store_settings(output, self)
        split = Split.of(output.table("prepared", lambda: self.split(df).rows))
        scaler, scaled_split = self.scale(split)
        output.write("scaler", scaler.to_table(output.spark))
        linear, network, boosted = run_concurrently(
            output.spark,
            partial(self.stored_linear, output.child("linear"), split.train),
            partial(
                stored_network,
                output.child("network"),
                partial(self.train_network, scaled_split),
            ),
            partial(self._stored_booster, output.child("boosted"), scaled_split),
        )
        output.child("linear").write("coefficients", linear.coefficients(output.spark))

        test_df = linear.transform(split.test, "linear")
        test_df = self.predict(test_df, scaler, network=network, boosted=boosted)
        output_df = select_columns(test_df, [self.key, self.label, *_MODELS])
        predictions = output.write("predictions", output_df)
        metrics = compare_models(
            predictions, self.label, {name: name for name in _MODELS}
        )
        count_cols = F.lit(split.n_train).cast("bigint").alias("n_train"), F.col(
            "n"
        ).alias("n_test")
        comparison = metrics.select("model", *count_cols, "mae", "mse", "rmse", "r2")
        return output.write("comparison", comparison)

    def stored_linear(self, folder: OutputFolder, rows: DataFrame) -> LinearModel:
        """Load the folder's ``model``, first fitting it on ``rows`` and saving it if missing."""
        terms = folder.table(
            "model", lambda: self.train_linear(rows).to_table(folder.spark)
        )
        return LinearModel.from_table(terms, self.features)

    def _stored_booster(
        self, folder: OutputFolder, scaled_split: Split
    ) -> TreeEnsemble:
        def fit() -> DataFrame:
            ensemble = self.train_booster(
                scaled_split, CheckpointStore(folder.child("progress"))
            )
            return ensemble.to_table(folder.spark, "boosted")

        return TreeEnsemble.from_table(
            folder.table("trees", fit), "boosted", self.features
        )
