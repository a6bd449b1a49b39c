"""Distributed training of a random forest with no limit on depth or size.

The working table has one row per tree and sampled row, tagged with its current node. A node with
few enough rows goes to one task, which grows the whole branch below it. Larger nodes are split by
Spark, using cumulative sums over their sorted values. Both paths evaluate every threshold and pick
the same split, so the forest does not depend on the per-task row limit.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.models.deep_forest import (
    MAX_BRANCHES,
    TASK_ROWS,
    DeepForest,
    to_feature_matrix,
)
from fitloom.models.deep_trees import (
    FIRST_FEATURE,
    LEAF,
    LEFT,
    NODES_SCHEMA,
    RIGHT,
    hash_nodes,
    grow_branch,
)
from fitloom.models.examples import DistinctRows, distinct_rows
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import scratch_folder
from fitloom.sources.small import BroadcastModel, collect_at_most

_log = logging.getLogger(__name__)

_DRAWS_PER_BLOCK, _MAX_BLOCKS = 1 << 19, 5_000_000
_SAMPLES_SCHEMA = (
    "tree int, node long, before int, x array<double>, class int, weight long"
)


@dataclass(frozen=True)
class DeepForestConfig:
    """Settings for an unpruned forest. ``task_rows`` limits per-task memory, not tree size."""

    trees: int = 100
    seed: int = DEFAULT_SEED
    task_rows: int = TASK_ROWS


def grow_deep_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    output: OutputFolder,
    settings: DeepForestConfig = DeepForestConfig(),
) -> DeepForest:
    """Grow trees using Gini impurity until every leaf is pure or has only constant features.

    Each tree uses a bootstrap sample the same size as the input. A split considers sqrt(n_features)
    candidates, or the next non-constant feature if all of those are constant. Ties go to the
    earlier candidate, the lower threshold and the lower class. Nodes are written to ``forest`` in
    ``output``, unless it already exists, and do not depend on row order or partitioning.
    """
    if not output.has("forest"):
        with (
            distinct_rows(df, features, label, classes) as table,
            scratch_folder(df.sparkSession) as path,
            closing(
                _ForestBuilder(len(features), classes, settings).levels(table)
            ) as levels,
        ):
            scratch = OutputFolder(df.sparkSession, path)
            level_dfs = [
                scratch.write(f"level{depth}", nodes)
                for depth, nodes in enumerate(levels)
            ]
            output.write("forest", reduce(DataFrame.unionByName, level_dfs))
    return DeepForest(
        output.read("forest"), tuple(features), classes, settings.task_rows
    )


def bootstrap_samples(table: DistinctRows, settings: DeepForestConfig) -> DataFrame:
    """Return each tree's bootstrap sample, assigned to its root node.

    Each sampled row appears once per ``tree``, with its draw count as ``weight``.
    """
    n_blocks = math.ceil(table.n_distinct * settings.trees / _DRAWS_PER_BLOCK)
    # Hash as floats: run-to-run rounding noise in scaled features must not change a row's block.
    row_hash = F.xxhash64(*(F.col(name).cast("float") for name in table.inputs))
    rows = table.rows.withColumn("block", F.pmod(row_hash, F.lit(n_blocks)).cast("int"))
    block_sizes = np.zeros(n_blocks + 1, np.int64)
    for block, size in collect_at_most(
        rows.groupBy("block").sum("copies"), _MAX_BLOCKS, "blocks"
    ):
        block_sizes[block + 1] = size
    inputs = table.inputs
    offsets = BroadcastModel(rows.sparkSession, block_sizes.cumsum())
    by_block = rows.repartitionById(n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(
        lambda group: _bootstrap_block(inputs, offsets, settings, group),
        _SAMPLES_SCHEMA,
    )


@dataclass(frozen=True)
class _ForestBuilder:
    width: int
    classes: int
    settings: DeepForestConfig

    def levels(self, table: DistinctRows) -> Iterator[DataFrame]:
        """Yield the trunk nodes and branches that start at each depth.

        Each DataFrame must be written out before the next is requested.
        """
        rows = bootstrap_samples(table, self.settings)
        spark = table.rows.sparkSession
        with ExitStack() as prev_level_stack:
            for depth in count():
                with ExitStack() as level_stack:
                    scratch = OutputFolder(
                        spark, level_stack.enter_context(scratch_folder(spark))
                    )
                    rows = scratch.write("rows", rows)
                    prev_level_stack.close()
                    prev_level_stack.push(level_stack.pop_all())
                large_nodes = scratch.write("large", self._large_nodes(rows))
                n_large, n_rows = large_nodes.agg(F.count("*"), F.sum("n")).first()
                _log.info(
                    "depth %d has %d nodes that are too large for a task",
                    depth,
                    n_large,
                )
                if n_large > MAX_BRANCHES:
                    raise ValueError(
                        f"{n_large:,} large nodes at one depth need more task_rows"
                    )
                branches = self._branches(
                    rows.join(F.broadcast(large_nodes), "node", "left_anti"), depth
                )
                if not n_large:
                    yield branches
                    return
                splits = scratch.write(
                    "cuts", self._best_cuts(rows, large_nodes, n_rows, scratch)
                )
                yield branches.unionByName(
                    _build_trunk_nodes(large_nodes, splits, depth)
                )
                goes_left = F.get("x", "feature") <= F.col("threshold")
                child_id = _hash_node_column(F.when(goes_left, LEFT).otherwise(RIGHT))
                child_rows = rows.join(F.broadcast(splits), "node")
                child_rows = child_rows.withColumns(
                    {"node": child_id, "before": F.col("label")}
                )
                rows = child_rows.select(rows.columns)

    def _branches(self, rows: DataFrame, depth: int) -> DataFrame:
        classes = self.classes
        max_features = math.isqrt(self.width)

        def build_branch(group: pa.Table) -> pa.Table:
            tree_id, node_id, parent_label = (
                group[name][0].as_py() for name in ("tree", "node", "before")
            )
            weights = np.zeros((len(group), classes), np.int64)
            weights[np.arange(len(group)), group["class"].to_numpy()] = group[
                "weight"
            ].to_numpy()
            levels = grow_branch(
                to_feature_matrix(group),
                weights,
                max_features,
                node_id,
                depth,
                parent_label,
            )
            nodes = pa.concat_tables(
                pa.table(level._asdict()) for level in levels
            ).combine_chunks()
            nodes = nodes.append_column(
                "tree", pa.repeat(np.int32(tree_id), len(nodes))
            )
            return nodes.append_column("branch", pa.repeat(node_id, len(nodes)))

        nodes = rows.groupBy("node").applyInArrow(
            build_branch, f"{NODES_SCHEMA}, tree int, branch long"
        )
        return nodes.withColumn("in_trunk", F.lit(False))

    def _large_nodes(self, rows: DataFrame) -> DataFrame:
        """Return the nodes with more than ``task_rows`` rows.

        Includes their class ``totals``, majority ``label`` and candidate features (``tried``).
        """
        x, feature_indices = F.col("x"), range(self.width)
        sort_keys = (
            F.struct(_hash_node_column(F.lit(FIRST_FEATURE + i)), F.lit(i).alias("n"))
            for i in feature_indices
        )
        shuffled = F.sort_array(F.array(*sort_keys)).n
        first_varying = F.slice(F.filter(shuffled, lambda i: F.get("varies", i)), 1, 1)
        candidate_features = F.concat(
            first_varying, F.slice(shuffled, 2, math.isqrt(self.width) - 1)
        )
        is_impure = F.size(F.array_remove("totals", 0)) > 1
        label = F.array_position("totals", F.array_max("totals")) - 1
        return (
            rows.groupBy("tree", "node", "before")
            .agg(
                F.count("*").alias("n"),
                F.array(*self._class_sums()).alias("totals"),
                F.array(*(F.max(x[i]) > F.min(x[i]) for i in feature_indices)).alias(
                    "varies"
                ),
            )
            .filter(F.col("n") > self.settings.task_rows)
            .withColumns(
                {
                    "label": label.cast("int"),
                    "tried": F.when(is_impure, candidate_features),
                }
            )
        )

    def _best_cuts(
        self,
        rows: DataFrame,
        large_nodes: DataFrame,
        n_rows: int,
        scratch: OutputFolder,
    ) -> DataFrame:
        """Find the best ``feature`` and ``threshold`` for each large node that can be split."""
        candidate_features = F.posexplode("tried").alias("nth", "feature")
        candidates = F.broadcast(
            large_nodes.select("node", "label", "totals", candidate_features)
        )
        candidate_keys = ["node", "nth"]
        class_cols = self._class_names()
        n_partitions = math.ceil(
            n_rows * math.isqrt(self.width) / self.settings.task_rows
        )
        value_counts = scratch.write(
            "values",
            rows.join(candidates, "node")
            .groupBy(*candidate_keys, F.get("x", "feature").alias("value"))
            .agg(*self._class_sums())
            .repartitionByRange(n_partitions, *candidate_keys, "value")
            .withColumn("part", F.spark_partition_id()),
        )
        # Compute cumulative sums within each partition, offset by the totals of earlier partitions.
        across_partitions = Window.partitionBy(*candidate_keys).orderBy("part")
        partition_totals = value_counts.groupBy(*candidate_keys, "part").agg(
            *(F.sum(name).alias(name) for name in class_cols)
        )
        offsets = F.array(
            *(F.sum(name).over(across_partitions) - F.col(name) for name in class_cols)
        ).alias("below")
        within_partition = Window.partitionBy(*candidate_keys, "part").orderBy("value")
        left = [
            F.sum(name).over(within_partition) + F.col("below")[i]
            for i, name in enumerate(class_cols)
        ]
        right = [F.col("totals")[i] - weight for i, weight in enumerate(left)]
        sort_key = F.struct(
            -(_purity(left) + _purity(right)), "nth", "feature", "label", "value"
        )
        best_splits = (
            value_counts.join(
                partition_totals.select(*candidate_keys, "part", offsets),
                [*candidate_keys, "part"],
            )
            .join(candidates, candidate_keys)
            .select("node", F.when(sum(right) > 0, sort_key).alias("cut"))
            .groupBy("node")
            .agg(F.min("cut").alias("cut"))
            .selectExpr(
                "node", "cut.nth", "cut.feature", "cut.label", "cut.value AS lower"
            )
        )
        lower, upper = F.col("lower"), F.min("value")
        midpoint = lower / 2 + upper / 2
        return (
            value_counts.join(F.broadcast(best_splits), candidate_keys)
            .filter(F.col("value") > lower)
            .groupBy("node", "feature", "label", "lower")
            .agg(F.when(midpoint < upper, midpoint).otherwise(lower).alias("threshold"))
        )

    def _class_names(self) -> list[str]:
        return [f"class{code}" for code in range(self.classes)]

    def _class_sums(self) -> list[Column]:
        indexed_names = enumerate(self._class_names())
        return [
            F.expr(f"sum(if(class = {code}, weight, 0)) AS {name}")
            for code, name in indexed_names
        ]


def _build_trunk_nodes(
    large_nodes: DataFrame, splits: DataFrame, depth: int
) -> DataFrame:
    nodes = large_nodes.select("tree", "node", "label", "before")
    nodes = nodes.join(splits.select("node", "feature", "threshold"), "node", "left")
    position_cols = {
        "depth": F.lit(depth),
        "branch": F.col("node"),
        "in_trunk": F.lit(True),
    }
    return nodes.fillna({"feature": LEAF, "threshold": 0.0}).withColumns(position_cols)


def _purity(weights: list[Column]) -> Column:
    doubles = [weight.cast("double") for weight in weights]
    return F.try_divide(sum(weight * weight for weight in doubles), sum(doubles))


def _hash_node_column(salt: Column) -> Column:
    return F.xxhash64(F.col("node").bitwiseXOR(salt.cast("long")))


def _bootstrap_block(
    inputs: list[str],
    offsets: BroadcastModel,
    settings: DeepForestConfig,
    rows: pa.Table,
) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in (*inputs, "label")])
    block = rows["block"][0].as_py()
    copies = rows["copies"].to_numpy()
    rng = np.random.default_rng([settings.seed, block, block + 1])
    weights = rng.multinomial(
        _count_block_draws(block, offsets.value, settings), copies / copies.sum()
    )
    tree_ids, row_idx = np.nonzero(weights)
    x = np.column_stack([rows[name].to_numpy() for name in inputs])[row_idx]
    return pa.table(
        {
            "tree": tree_ids.astype(np.int32),
            "node": hash_nodes(hash_nodes(np.array([settings.seed]), 0), tree_ids),
            "before": np.full(len(tree_ids), -1, np.int32),
            "x": pa.ListArray.from_arrays(
                np.arange(len(x) + 1) * len(inputs), x.ravel()
            ),
            "class": rows["label"].to_numpy().astype(np.int32)[row_idx],
            "weight": weights[tree_ids, row_idx],
        }
    )


def _count_block_draws(
    block: int, offsets: np.ndarray, settings: DeepForestConfig
) -> np.ndarray:
    """Return each tree's draw count for a block. All tasks bisect the block range identically."""
    low = 0
    high = len(offsets) - 1
    draws = np.full(settings.trees, offsets[-1])
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (offsets[middle] - offsets[low]) / (
            offsets[high] - offsets[low]
        )
        left_draws = np.random.default_rng([settings.seed, low, high]).binomial(
            draws, left_fraction
        )
        low, high, draws = (
            (low, middle, left_draws)
            if block < middle
            else (middle, high, draws - left_draws)
        )
    return draws
