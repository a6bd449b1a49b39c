"""Checkpointing for iterative training, so that an interrupted run can resume."""

import time

from pyspark.sql import DataFrame

from fitloom.sources.folders import OutputFolder

_CHECKPOINT_PREFIX = "after="


class CheckpointStore:
    """A folder of checkpoints for one training run. ``seconds`` is the checkpoint interval."""

    def __init__(self, folder: OutputFolder, seconds: float = 60.0):
        self.folder = folder
        self._seconds = seconds
        self._saved_at = time.monotonic()

    def is_due(self) -> bool:
        return time.monotonic() - self._saved_at >= self._seconds

    def save(self, iteration: int, state_df: DataFrame) -> None:
        """Save the training state after the given iteration (epoch, step or pass)."""
        self.folder.write(f"{_CHECKPOINT_PREFIX}{iteration}", state_df)
        self._saved_at = time.monotonic()

    def latest(self) -> DataFrame | None:
        iterations = self.folder.numbers(_CHECKPOINT_PREFIX)
        return (
            self.folder.read(f"{_CHECKPOINT_PREFIX}{iterations[-1]}")
            if iterations
            else None
        )
