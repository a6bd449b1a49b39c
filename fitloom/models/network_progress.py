"""Network training state, with checkpointing to resume interrupted runs."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.network import Network
from fitloom.models.network_passes import Learner
from fitloom.sources.small import create_local_df

_RECORD_FIELDS = (
    "number int, n_train bigint, n_test bigint, "
    "loss double, metric double, val_loss double, val_metric double"
)
_PROGRESS_SCHEMA = (
    "features array<string>, widths array<int>, parameters array<double>, "
    "first_moment array<double>, second_moment array<double>, steps bigint, "
    f"best_parameters array<double>, history array<struct<{_RECORD_FIELDS}>>"
)


class EpochMetrics(NamedTuple):
    """Metrics after an epoch or step. The ``val_*`` fields are None without validation rows."""

    number: int
    n_train: int
    n_test: int
    loss: float
    metric: float
    val_loss: float | None = None
    val_metric: float | None = None


@dataclass(frozen=True)
class Progress:
    """Training state: the latest learner, the metrics history and the best network so far."""

    learner: Learner
    history: tuple[EpochMetrics, ...]
    best: Network

    @classmethod
    def start(cls, network: Network) -> "Progress":
        return cls(Learner.start(network), (), network)

    @property
    def best_record(self) -> EpochMetrics:
        """The first record with the lowest validation loss, or the latest without validation."""
        if self.history[-1].val_loss is None:
            return self.history[-1]
        return min(self.history, key=lambda record: record.val_loss)

    def after(self, learner: Learner, record: EpochMetrics) -> "Progress":
        history = (*self.history, record)
        improved = Progress(learner, history, learner.network)
        return (
            improved
            if improved.best_record is record
            else Progress(learner, history, self.best)
        )

    def history_table(self, spark: SparkSession, index_col: str) -> DataFrame:
        """Return the history numbered by ``index_col``, naming the metric accuracy or mae."""
        metric = "accuracy" if self.best.is_classifier else "mae"
        renames = {"number": index_col, "metric": metric, "val_metric": f"val_{metric}"}
        return create_local_df(spark, self.history, _RECORD_FIELDS).withColumnsRenamed(
            renames
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the state needed to resume training to a single-row DataFrame."""
        row = (
            list(self.best.features),
            list(self.best.widths),
            *self.learner.stacked().tolist(),
            self.learner.steps,
            self.best.parameters.tolist(),
            [record._asdict() for record in self.history],
        )
        return create_local_df(spark, [row], _PROGRESS_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Progress":
        row = df.first()
        latest, best = (
            Network(tuple(row.features), tuple(row.widths), np.array(parameters))
            for parameters in (row.parameters, row.best_parameters)
        )
        moments = np.array([row.first_moment, row.second_moment])
        history = tuple(EpochMetrics(*record) for record in row.history)
        return cls(Learner(latest, *moments, row.steps), history, best)

    def save(self, checkpoints: CheckpointStore) -> None:
        checkpoints.save(
            self.history[-1].number, self.to_table(checkpoints.folder.spark)
        )

    @classmethod
    def latest(cls, checkpoints: CheckpointStore | None) -> "Progress | None":
        checkpoint_df = checkpoints and checkpoints.latest()
        return checkpoint_df and cls.from_table(checkpoint_df)
