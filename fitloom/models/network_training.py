"""Dense network training: mini-batch epochs with early stopping, or exact full-batch steps."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.models.blocks import RowBlocks, training_blocks
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.examples import prepare_training_rows
from fitloom.models.network import Network
from fitloom.models.network_passes import run_epoch, evaluate_network, whole_table_step
from fitloom.models.network_progress import Progress, EpochMetrics

_log = logging.getLogger(__name__)

# Full-batch steps use Adam's default learning rate. Epochs use a higher one because each replica
# takes only a fraction of the steps.
STEP_RATE, EPOCH_RATE = 0.001, 0.004


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters and early stopping settings.

    Training stops after ``epochs``, or ``patience`` epochs after the lowest validation loss.
    """

    epochs: int
    restore_best: bool
    patience: int = 10
    batch_size: int = 16
    learning_rate: float = EPOCH_RATE
    seed: int = DEFAULT_SEED

    def is_over(self, progress: Progress) -> bool:
        epoch = len(progress.history)
        return epoch > 0 and epoch >= min(
            self.epochs, progress.best_record.number + self.patience
        )


CLASSIFIER_SCHEDULE = TrainingSchedule(epochs=200, restore_best=True)
REGRESSOR_SCHEDULE = TrainingSchedule(epochs=50, restore_best=False)


@dataclass(frozen=True)
class TrainedNetwork:
    """The selected network, the metrics of its epoch and the final training state."""

    network: Network
    kept: EpochMetrics
    progress: Progress

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return self.network.transform(df, out)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return training and validation metrics per epoch; ``kept`` flags the selected epoch."""
        history_df = self.progress.history_table(spark, "epoch")
        return history_df.withColumn("kept", F.col("epoch") == self.kept.number)


def fit_neural_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    key: str,
    held_out: Column | None = None,
    hidden_widths: Sequence[int] = (10, 10),
    schedule: TrainingSchedule = CLASSIFIER_SCHEDULE,
    checkpoints: CheckpointStore | None = None,
) -> TrainedNetwork:
    """Fit a classifier with cross-entropy loss on labels below ``classes``; see ``fit_network``."""
    if classes < 2:
        raise ValueError(f"a classifier needs at least two classes, got {classes}")
    network = Network.initial(features, (*hidden_widths, classes), schedule.seed)
    return fit_network(df, network, label, key, held_out, schedule, checkpoints)


def fit_neural_regressor(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    held_out: Column | None = None,
    hidden_widths: Sequence[int] = (12, 8),
    schedule: TrainingSchedule = REGRESSOR_SCHEDULE,
    checkpoints: CheckpointStore | None = None,
) -> TrainedNetwork:
    """Fit a regressor with mean squared error loss; see ``fit_network``."""
    network = Network.initial(features, (*hidden_widths, 1), schedule.seed)
    return fit_network(df, network, label, key, held_out, schedule, checkpoints)


def fit_network(
    df: DataFrame,
    network: Network,
    label: str,
    key: str,
    held_out: Column | None,
    schedule: TrainingSchedule,
    checkpoints: CheckpointStore | None = None,
) -> TrainedNetwork:
    """Train from the weights of ``network``, using every training row once per epoch.

    Rows where ``held_out`` is true are used only for validation and early stopping. The unique
    ``key`` makes the result independent of row order and partitioning. With ``checkpoints``, a
    rerun resumes from the last saved epoch and produces the same weights as an uninterrupted run.
    """
    progress = Progress.latest(checkpoints) or Progress.start(network)
    if not schedule.is_over(progress):
        with network_blocks(df, network, label, held_out, key) as blocks:
            progress = _run_epochs(blocks, progress, schedule, checkpoints)
    if schedule.restore_best:
        return TrainedNetwork(progress.best, progress.best_record, progress)
    return TrainedNetwork(progress.learner.network, progress.history[-1], progress)


def train_full_batch(
    df: DataFrame,
    progress: Progress,
    label: str,
    total_steps: int,
    rate: float = STEP_RATE,
) -> Progress:
    """Run full-batch Adam until the step count reaches ``total_steps``.

    Each step appends a history record; a new run also gets record 0 for its initial weights.
    """
    with network_blocks(df, progress.learner.network, label) as blocks:
        learner = progress.learner
        while learner.steps <= total_steps:
            scores, next_learner = whole_table_step(blocks, learner, rate)
            if learner.steps == len(progress.history):
                record = EpochMetrics(learner.steps, blocks.n_train, 0, *scores)
                progress = progress.after(learner, record)
            learner = next_learner
    return progress


def network_blocks(
    df: DataFrame,
    network: Network,
    label: str,
    held_out: Column | None = None,
    key: str | None = None,
) -> AbstractContextManager[RowBlocks]:
    """Return the ``training_blocks`` context manager for a network's inputs."""
    classes = network.widths[-1] if network.is_classifier else None
    return training_blocks(
        prepare_training_rows(df, network.features, label, classes, held_out, key)
    )


def _run_epochs(
    blocks: RowBlocks,
    progress: Progress,
    schedule: TrainingSchedule,
    checkpoints: CheckpointStore | None,
) -> Progress:
    """Run epochs until the schedule ends, saving checkpoints when due.

    The pass that evaluates one epoch also trains the next, which is discarded on early stopping.
    """
    hyperparams = (schedule.batch_size, schedule.learning_rate, schedule.seed)
    *_, next_learner = run_epoch(blocks, progress.learner, *hyperparams)
    while not schedule.is_over(progress):
        learner = next_learner
        epoch = len(progress.history) + 1
        if epoch < schedule.epochs:
            train_scores, val_scores, next_learner = run_epoch(
                blocks, learner, *hyperparams
            )
        else:
            train_scores, val_scores = evaluate_network(blocks, learner.network)
        record = EpochMetrics(
            epoch, blocks.n_train, blocks.n_held_out, *train_scores, *val_scores
        )
        progress = progress.after(learner, record)
        _log.info("epoch %d of at most %d: %s", epoch, schedule.epochs, record)
        if checkpoints and (schedule.is_over(progress) or checkpoints.is_due()):
            progress.save(checkpoints)
    return progress
