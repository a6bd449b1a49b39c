"""Training rows cached on the executors as NumPy blocks, for iterative model fitting.

Each pass reduces every partition to a vector of partial sums, such as a gradient or a histogram,
and Spark aggregates the vectors. The driver only needs the total, whose size depends on the model
alone, or a result computed from it on an executor.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from fitloom.models.examples import TrainingRows
from fitloom.sources.shared import cached, checkpointed

# Arrays whose last axis indexes the same rows.
Block = tuple[np.ndarray, ...]

# A Python worker holds a few copies of one block, regardless of how many blocks its task has.
_BLOCK_ROWS = 1 << 17
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

# Approximate limits on the number of vectors, and of total elements, that each reducer receives.
_FAN_IN, _MAX_RECEIVED = 64, 1 << 24

_BLOCKS_SCHEMA = StructType().add("block", BinaryType())
_SUMS_SCHEMA = StructType().add("part", IntegerType()).add("sums", BinaryType())


@dataclass(frozen=True)
class RowBlocks:
    """A DataFrame with one serialized block per row, plus training and held-out row counts."""

    frame: DataFrame
    partitions: int
    n_train: int
    n_held_out: int

    @contextmanager
    def map(self, convert: Callable[[Block], Block]) -> Iterator["RowBlocks"]:
        """Apply ``convert`` to every block and yield the result, cached separately."""

        def convert_partition(batches):
            return (
                _serialize_block(convert(block))
                for block in _deserialize_blocks(batches)
            )

        with cached(
            self.frame.mapInArrow(convert_partition, _BLOCKS_SCHEMA)
        ) as converted_df:
            yield replace(self, frame=converted_df)

    def sum_blocks(
        self,
        summarize: Callable[[Block], np.ndarray],
        vector_length: int = 1,
        conclude: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the flattened sum of ``summarize`` over all blocks, applying ``conclude`` if set.

        Tree aggregation bounds the input to each reducer, and a fixed summation order makes reruns
        exactly reproducible. A larger estimated ``vector_length`` lowers the fan-in.
        ``conclude`` runs on an executor to avoid collecting a large sum to the driver.
        """

        def sum_partition(batches, conclude=None):
            return _serialize_sums(
                sum(map(summarize, _deserialize_blocks(batches))), conclude
            )

        if self.partitions == 1:
            sum_and_finalize = partial(sum_partition, conclude=conclude)
            return _collect_sums(
                self.frame.coalesce(1).mapInArrow(sum_and_finalize, _SUMS_SCHEMA)
            )
        sums_df = self.frame.mapInArrow(sum_partition, _SUMS_SCHEMA)
        n_partitions = self.partitions
        fan_in = max(2, min(_FAN_IN, _MAX_RECEIVED // vector_length))
        while n_partitions > fan_in:
            n_partitions = math.ceil(n_partitions / fan_in)
            shuffled_df = sums_df.repartition(
                n_partitions, "part"
            ).sortWithinPartitions("part")
            sums_df = shuffled_df.mapInArrow(_merge_partial_sums, _SUMS_SCHEMA)
        if not conclude:
            return _collect_sums(sums_df)
        shuffled_df = sums_df.repartition(1).sortWithinPartitions("part")
        result_df = shuffled_df.mapInArrow(
            partial(_merge_partial_sums, conclude=conclude), _SUMS_SCHEMA
        )
        result = _collect_sums(result_df)
        # Shuffle files from every pass would otherwise accumulate until garbage collection.
        result_df.rdd.cleanShuffleDependencies()
        return result


@contextmanager
def training_blocks(
    table: TrainingRows, convert: Callable[[Block], Block] = tuple
) -> Iterator[RowBlocks]:
    """Yield the table as checkpointed blocks of ``convert((features, labels, held_out))``.

    ``features`` has shape (n_features, n_rows). If the table has replicas, their IDs form a fourth
    array, and no replica is split across blocks.
    """
    with checkpointed(
        table.rows.mapInArrow(partial(_pack_blocks, convert), _BLOCKS_SCHEMA)
    ) as blocks_df:
        yield RowBlocks(blocks_df, table.partitions, table.n_train, table.n_held_out)


def iter_slices(block: Block, slice_size: int) -> Iterator[Block]:
    """Yield views of up to ``slice_size`` rows, to keep the working set in the CPU cache."""
    for start in range(0, block[0].shape[-1], slice_size):
        yield tuple(array[..., start : start + slice_size] for array in block)


def _pack_blocks(
    convert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(rows: pa.Table) -> pa.RecordBatch:
        arrays = [c.to_numpy() for c in rows.columns]
        n_features = rows.column_names.index("label")
        return _serialize_block(
            convert((np.stack(arrays[:n_features]), *arrays[n_features:]))
        )

    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += batch.num_rows
        if n_pending >= _BLOCK_ROWS and (
            n_ready := _count_ready_rows(rows := pa.Table.from_batches(pending))
        ):
            yield build_block(rows[:n_ready])
            pending = rows[n_ready:].to_batches()
            n_pending = n_pending - n_ready
    if n_pending:
        yield build_block(pa.Table.from_batches(pending))


def _count_ready_rows(rows: pa.Table) -> int:
    """Count the rows, excluding the last replica because it may continue in the next batch."""
    if "replica" not in rows.column_names:
        return len(rows)
    replicas = rows["replica"].to_numpy()
    return int(np.searchsorted(replicas, replicas[-1]))


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["block"]
    )


def _serialize_sums(
    sums: np.ndarray | int, conclude: Callable | None
) -> Iterator[pa.RecordBatch]:
    if isinstance(sums, np.ndarray):
        sums = conclude(sums.ravel()) if conclude else sums
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch(
            {"part": partition_id, "sums": [sums.astype(float, copy=False).tobytes()]}
        )


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], conclude: Callable | None = None
) -> Iterator[pa.RecordBatch]:
    payloads = (payload for batch in batches for payload in batch["sums"])
    return _serialize_sums(
        sum(np.frombuffer(payload.as_buffer()) for payload in payloads), conclude
    )


def _collect_sums(sums_df: DataFrame) -> np.ndarray:
    """Collect and add the sums, sending tasks one block at a time instead of a whole partition."""
    # Use a thread-local property because other fits may be sharing the session.
    sc = sums_df.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    try:
        return sum(np.frombuffer(row.sums) for row in sums_df.collect())
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)
