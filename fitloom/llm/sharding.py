"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each input partition to each output
partition follow a multivariate hypergeometric distribution (Gustedt, 2003). These counts are
sampled first. Each input partition then assigns its rows to targets at random, the rows are
shuffled once, and each output partition permutes its rows locally. Every permutation is equally
likely, and no global sort is needed.

Each shard is split into cells the size of an input partition, so no task holds a whole shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.chunks import iter_runs
from fitloom.llm.storage import materialize, temporary_results
from fitloom.operators.columns import flatten_struct
from fitloom.sources.small import BroadcastModel, collect_at_most

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_MAX_PARTITIONS = 2_000_000


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both consecutive from 0.

    Shard sizes differ by at most one row. The assignment ignores row values, so nulls, duplicates
    and texts of any length are treated alike, and the values never leave the JVM. The result is
    deterministic for the same seed and input partitions.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # Materialize the row IDs so they stay stable across downstream tasks and retries.
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_df = materialize(rows.select(F.struct("*").alias("row"), row_id))
    partition_counts_df = indexed_df.groupBy(F.shiftright("serial", _ROW_BITS)).count()
    counts = dict(
        collect_at_most(partition_counts_df, _MAX_PARTITIONS, "input partitions")
    )
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )

    total = int(source_sizes.sum())
    cells_per_shard = -(-len(source_sizes) // shards)
    target_sizes = np.concatenate(
        [
            _even_split_sizes(size, cells_per_shard)
            for size in _even_split_sizes(total, shards)
        ]
    )
    matrix = BroadcastModel(
        rows.sparkSession, CommunicationMatrix(source_sizes, target_sizes, seed)
    )

    @F.arrow_udf("int")
    def assign_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return matrix.value.route(batches)

    shard = F.floor(F.col("cell") / cells_per_shard)
    cell = F.col("cell") % cells_per_shard
    cell_offset = F.when(
        shard < total % shards,
        _even_split_offset(total // shards + 1, cells_per_shard, cell),
    ).otherwise(_even_split_offset(total // shards, cells_per_shard, cell))
    shuffle_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "serial"), "serial"
    )
    new_columns = {
        "shard": shard.cast("int"),
        "slot": cell_offset + F.row_number().over(shuffle_window) - 1,
    }
    # Hash partitioning would leave some partitions empty and put several cells in others.
    shuffled_df = indexed_df.withColumn("cell", assign_cell("serial")).repartitionById(
        len(target_sizes), "cell"
    )
    return flatten_struct(shuffled_df, "row", new_columns)


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 42) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    with temporary_results(rows.sparkSession):
        sharded_df = shuffle_into_shards(rows, shards, seed)
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each source partition to each target, given the marginal totals.

    The full matrix is never materialized. The sources are bisected recursively, and a seeded draw
    splits the target counts between the halves, so a task computes its own matrix row by following
    a single root-to-leaf path.
    """

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            mid = (low + high) // 2
            left_counts = sample_hypergeometric(
                counts, self.sent[low:mid].sum(), self._random(low, high)
            )
            if source < mid:
                high, counts = mid, left_counts
            else:
                low, counts = mid, counts - left_counts
        return counts

    def targets(self, source: int) -> np.ndarray:
        """Return the target partition for each row of a source partition."""
        sorted_targets = np.repeat(
            np.arange(len(self.received), dtype=np.int32), self.row(source)
        )
        return self._random(source, source + 1).permutation(sorted_targets)

    def route(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Map batches of row IDs to target partitions. Each source's rows should be contiguous."""
        source, targets = None, None
        for batch in batches:
            sources, row_indices = np.divmod(batch.to_numpy(), 1 << _ROW_BITS)
            batch_targets = np.empty(len(batch), np.int32)
            for start, stop in iter_runs(sources):
                if sources[start] != source:
                    source = sources[start]
                    targets = self.targets(int(sources[start]))
                batch_targets[start:stop] = targets[row_indices[start:stop]]
            yield pa.array(batch_targets)

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, low, high])


def sample_hypergeometric(
    counts: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``num_draws`` items without replacement and return the count for each category.

    NumPy's sampler is limited to a population of one billion. This one selects candidates by
    Bernoulli sampling at the required rate. If there are too many, sampling continues among the
    candidates; otherwise all are accepted and any shortfall is drawn from the remaining items.
    """
    sampled = np.zeros_like(counts)
    while num_draws:
        candidates = rng.binomial(counts, num_draws / counts.sum())
        if candidates.sum() > num_draws:
            counts = candidates
        else:
            sampled = sampled + candidates
            counts = counts - candidates
            num_draws = num_draws - candidates.sum()
    return sampled


def _even_split_sizes(total: int, num_splits: int) -> np.ndarray:
    """Return sizes that sum to ``total`` and differ by at most one, largest first."""
    return total // num_splits + (np.arange(num_splits) < total % num_splits)


def _even_split_offset(total: int, num_splits: int, split_index: Column) -> Column:
    """Return the sum of the ``_even_split_sizes`` entries before ``split_index``."""
    return split_index.cast("long") * (total // num_splits) + F.least(
        split_index, F.lit(total % num_splits)
    )
