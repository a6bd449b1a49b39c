"""A random forest stored as a DataFrame of nodes, as it may not fit in one machine's memory.

Only the trunk of each tree (the nodes that were too large for one task) is broadcast. The trunk
routes each row to a branch, and rows are then cogrouped with their branches. Each tree emits its
vote changes along the decision path, so one pass gives the forest's predictions at every depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.names import column
from fitloom.functions.numeric import all_finite
from fitloom.models.deep_trees import LEAF, Nodes
from fitloom.sources.shared import checkpointed
from fitloom.sources.small import BroadcastModel, collect_at_most, create_local_df

TASK_ROWS, MAX_BRANCHES = 1 << 19, 2_000_000

_VOTE_CHANGES_SCHEMA = "key long, depth int, label int, before int"
_ROUTED_ROWS_SCHEMA = "branch long, key long, x array<double>"
DEPTH_CURVE_SCHEMA = (
    "depth int, n_nodes bigint, n_train bigint, n_test bigint, "
    "train_accuracy double, test_accuracy double"
)


@dataclass(frozen=True)
class DeepForest:
    """A random forest classifier backed by a DataFrame of nodes.

    ``nodes`` has the ``deep_trees.NODES_SCHEMA`` columns plus ``tree``, ``branch`` and
    ``in_trunk``. Each tree votes for the majority sampled class of the node that a row reaches.
    The class with the most votes is predicted, with ties going to the lowest class.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    classes: int
    task_rows: int = TASK_ROWS

    def transform(
        self,
        df: DataFrame,
        key: str,
        max_depth: int | None = None,
        output_col: str = "prediction",
    ) -> DataFrame:
        """Add the predicted class, null unless all features are finite. ``key`` is a unique id."""
        stages = self.staged_predictions(df, key)
        if max_depth is not None:
            stages = stages.filter(F.col("depth") <= max_depth)
        predictions = (
            stages.groupBy("key")
            .agg(F.max_by("prediction", "depth"))
            .toDF(key, output_col)
        )
        return df.drop(output_col).join(predictions, key, "left")

    def staged_predictions(self, df: DataFrame, key: str) -> DataFrame:
        """Return predictions by integer ``key`` and ``depth``.

        Each ``prediction`` applies until the next depth listed for that key.
        """
        x = F.array(*(column(name).cast("double") for name in self.features)).alias("x")
        valid_df = df.filter(all_finite(self.features))
        points = valid_df.select(column(key).cast("long").alias("key"), x)
        vote_deltas = (
            F.sum(F.expr(f"int(label = {code}) - int(before = {code})")).alias(
                f"gain{code}"
            )
            for code in range(self.classes)
        )
        depth_window = Window.partitionBy("key").orderBy("depth")
        votes = F.array(
            *(F.sum(f"gain{code}").over(depth_window) for code in range(self.classes))
        )
        prediction = (F.array_position("votes", F.array_max("votes")) - 1).alias(
            "prediction"
        )
        by_depth = self._vote_changes(points).groupBy("key", "depth").agg(*vote_deltas)
        return by_depth.withColumn("votes", votes).select("key", "depth", prediction)

    def depth_curve(self, df: DataFrame, label: str, held_out: Column) -> DataFrame:
        """Return the node count and train/test accuracy of the forest truncated at each depth.

        Duplicate rows are scored once. Accuracy is null for a split with no valid rows.
        """
        input_cols = [f"x{i}" for i in range(len(self.features))]
        aliased_cols = (
            column(old).alias(new)
            for old, new in zip((*self.features, label), (*input_cols, "y"))
        )
        distinct_df = (
            df.filter(all_finite([*self.features, label]))
            .groupBy(*aliased_cols)
            .agg(
                F.count_if(~held_out).alias("train"), F.count_if(held_out).alias("test")
            )
            .withColumn("key", F.monotonically_increasing_id())
        )
        forest = DeepForest(self.nodes, tuple(input_cols), self.classes, self.task_rows)
        is_correct = (F.col("prediction") == F.col("y")).cast("int")
        change = is_correct - F.lag(is_correct, default=0).over(
            Window.partitionBy("key").orderBy("depth")
        )
        with checkpointed(distinct_df) as rows:
            split_sizes = [
                n or 0 for n in rows.agg(F.sum("train"), F.sum("test")).first()
            ]
            deltas = forest.staged_predictions(rows, "key").join(rows, "key")
            deltas = deltas.select(
                "depth", F.lit(0), change * F.col("train"), change * F.col("test")
            )
            deltas = deltas.union(
                self.nodes.select("depth", F.lit(1), F.lit(0), F.lit(0))
            )
            deltas = deltas.toDF("depth", "nodes", "train", "test")
            deltas = deltas.groupBy("depth").sum("nodes", "train", "test")
            deltas = sorted(collect_at_most(deltas, MAX_BRANCHES, "depths"))
        curve = (
            (
                depth,
                n_nodes,
                *split_sizes,
                *(
                    n / size if size else None
                    for n, size in zip(n_correct, split_sizes)
                ),
            )
            for depth, (_, n_nodes, *n_correct) in enumerate(
                np.cumsum(deltas, axis=0).tolist()
            )
        )
        return create_local_df(df.sparkSession, curve, DEPTH_CURVE_SCHEMA)

    def _vote_changes(self, points: DataFrame) -> DataFrame:
        trunks = BroadcastModel(points.sparkSession, self._trunks())
        routed_df = points.mapInArrow(
            partial(_route_to_branches, trunks), _ROUTED_ROWS_SCHEMA
        )
        # Salt to handle skew: a branch that receives many rows is replicated across tasks.
        salts = points.mapInArrow(
            partial(_count_rows_per_branch, trunks), "branch long, n long"
        )
        salts = salts.groupBy("branch").agg(
            F.ceil(F.sum("n") / self.task_rows).alias("salts")
        )
        salts = F.broadcast(points.sparkSession.createDataFrame(salts.toArrow()))
        rows = routed_df.join(salts, "branch").withColumn(
            "salt", F.pmod(F.xxhash64("key"), "salts")
        )
        salt_values = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        branches = self.nodes.join(salts, "branch").withColumn("salt", salt_values)
        rows, branches = (
            side.drop("salts").groupBy("branch", "salt") for side in (rows, branches)
        )
        trunk_changes = points.mapInArrow(
            partial(_trunk_vote_changes, trunks), _VOTE_CHANGES_SCHEMA
        )
        return (
            rows.cogroup(branches)
            .applyInArrow(_branch_vote_changes, _VOTE_CHANGES_SCHEMA)
            .union(trunk_changes)
        )

    def _trunks(self) -> tuple[Nodes, np.ndarray]:
        """Collect the trunk nodes, with branch roots as leaves, and the tree root ids."""
        feature = F.when(F.col("in_trunk"), F.col("feature")).otherwise(LEAF)
        trunks_df = self.nodes.filter("node = branch").withColumn("feature", feature)
        trunks = Nodes.of(trunks_df.limit(MAX_BRANCHES + 1).toArrow())
        if len(trunks.node) > MAX_BRANCHES:
            raise ValueError(f"expected at most {MAX_BRANCHES:,} branches, found more")
        return trunks, trunks.node[trunks.depth == 0]


def to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the list column ``x`` to a matrix with one row per record."""
    return pc.list_flatten(rows["x"]).to_numpy().reshape(len(rows), -1)


def _route_to_branches(
    trunks: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes, root_ids = trunks.value
    for batch in batches:
        for root_id in root_ids:
            branch_ids = np.empty(len(batch), np.int64)
            for row_idx, node_idx in nodes.walk(to_feature_matrix(batch), root_id):
                branch_ids[row_idx] = nodes.node[node_idx]
            yield batch.add_column(0, "branch", pa.array(branch_ids))


def _count_rows_per_branch(
    trunks: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for routed_batch in _route_to_branches(trunks, batches):
        yield pa.record_batch(
            routed_batch["branch"].value_counts().flatten(), ["branch", "n"]
        )


def _trunk_vote_changes(
    trunks: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes, root_ids = trunks.value
    vote_changed = (nodes.label != nodes.before) & (nodes.feature != LEAF)
    for batch in batches:
        for root_id in root_ids:
            yield from _find_vote_changes(
                nodes, root_id, batch, vote_changed
            ).to_batches()


def _branch_vote_changes(rows: pa.Table, branch: pa.Table) -> pa.Table:
    if not len(rows):
        return pa.table({})
    nodes = Nodes.of(branch)
    return _find_vote_changes(
        nodes, branch["branch"][0].as_py(), rows, nodes.label != nodes.before
    )


def _find_vote_changes(
    nodes: Nodes,
    root_id: int,
    points: pa.Table | pa.RecordBatch,
    vote_changed: np.ndarray,
) -> pa.Table:
    """Return a row for each node on each point's decision path where ``vote_changed`` is true."""
    steps = (
        (row_idx[vote_changed[node_idx]], node_idx[vote_changed[node_idx]])
        for row_idx, node_idx in nodes.walk(to_feature_matrix(points), root_id)
    )
    row_idx, node_idx = map(np.concatenate, zip(*steps))
    changes = {
        "depth": nodes.depth[node_idx],
        "label": nodes.label[node_idx],
        "before": nodes.before[node_idx],
    }
    return pa.table({"key": points["key"].take(row_idx)} | changes)
