"""Decision tree ensembles: serialization to a node table and batch inference on DataFrames."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.models.scoring import predict_column
from fitloom.sources.small import BroadcastModel, collect_at_most, create_local_df
from fitloom.sources.tables import SCHEMAS

_log = logging.getLogger(__name__)

# Ensembles are broadcast to every executor, at about 30 bytes per node.
_MAX_NODES = 2_000_000


class Branch(NamedTuple):
    """A split node. Rows go left if the value at index ``feature`` is at most ``threshold``."""

    feature: int
    threshold: float
    left: "Tree"
    right: "Tree"


# A regression leaf holds a single value; a classification leaf holds a vote share per class.
Leaf = float | tuple[float, ...]
# None marks a missing node in a stored tree. Rows that reach it get no prediction.
Tree = Branch | Leaf | None


class Node(NamedTuple):
    """A serialized branch or leaf. Node 0 is the root; children have higher IDs than their parent.

    A classifier's ``leaf_value`` is a class code. Without ``class_shares``, it gets the whole vote.
    """

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None
    class_shares: Sequence[float] | None = None

    def subtree(
        self, features: Sequence[str], subtrees: dict[int, Tree], classes: int | None
    ) -> Tree:
        """Build the subtree rooted at this node, looking up its children in ``subtrees``."""
        if self.leaf_value is None:
            if self.feature not in features or self.threshold is None:
                return None
            children = subtrees.get(self.left_node), subtrees.get(self.right_node)
            return Branch(features.index(self.feature), self.threshold, *children)
        if classes is None:
            return self.leaf_value
        shares = self.class_shares or [
            float(code == self.leaf_value) for code in range(classes)
        ]
        return tuple(shares) if any(shares) else None


class _NodeArrays(NamedTuple):
    """A tree flattened into per-node arrays, so traversal cost scales with depth, not node count.

    Leaves and missing nodes point to themselves. The last column of ``values`` is 1 for a missing
    node.
    """

    features: np.ndarray
    thresholds: np.ndarray
    left_nodes: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, root: Tree, n_outputs: int) -> "_NodeArrays":
        queue, splits, values = [(root, 0)], [], []
        for node_id, (node, depth) in enumerate(queue):
            if isinstance(node, Branch):
                splits.append((node.feature, node.threshold, len(queue)))
                queue += (node.left, depth + 1), (node.right, depth + 1)
            else:
                splits.append((0, np.inf, node_id))
            if isinstance(node, Branch | None):
                values.append([0.0] * n_outputs + [node is None])
            else:
                values.append([*node, 0.0] if isinstance(node, tuple) else [node, 0.0])
        return cls(*map(np.array, zip(*splits)), np.array(values), depth)

    def walk(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf values for each row, given ``inputs`` of shape (n_features, n_rows)."""
        rows = np.arange(inputs.shape[1])
        nodes = np.zeros(inputs.shape[1], np.intp)
        offsets = self.features * inputs.shape[1]
        for _ in range(self.depth):
            goes_right = inputs.take(offsets.take(nodes) + rows) > self.thresholds.take(
                nodes
            )
            nodes = self.left_nodes.take(nodes) + goes_right
        return self.values.take(nodes, axis=0)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble. Leaves sum to a regression value, or to votes if ``classes`` is set."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    classes: int | None = None

    def transform(
        self, df: DataFrame, out: str = "prediction", broken: str | None = None
    ) -> DataFrame:
        """Add the prediction column, plus ``votes`` for a classifier. Ties go to the lowest code.

        Both are null if an input is missing or the row reaches a missing node in any tree; partial
        sums are never returned. If ``broken`` is set, a column of that name counts the trees in
        which the row reached a missing node.
        """
        n_outputs = self.classes or 1
        arrays = [_NodeArrays.of(tree, n_outputs) for tree in self.trees]
        predict = partial(
            _sum_tree_predictions, BroadcastModel(df.sparkSession, arrays)
        )
        n_broken = F.get("_sums", n_outputs)
        sums = F.when(n_broken == 0, F.slice("_sums", 1, n_outputs))
        outputs = (
            {"votes": sums, out: argmax(sums)}
            if self.classes
            else {out: F.get(sums, 0)}
        )
        if broken:
            outputs[broken] = n_broken.cast("bigint")
        scored_df = df.withColumn("_sums", predict_column(predict, self.features))
        return scored_df.withColumns(outputs).drop("_sums")

    @property
    def nodes(self) -> Iterator[Node]:
        """Yield the nodes of each tree, numbered in breadth-first order."""
        for tree_id, root in enumerate(self.trees):
            queue = [root]
            for i, node in enumerate(queue):
                if isinstance(node, Branch):
                    children = len(queue), len(queue) + 1
                    queue += node.left, node.right
                    yield Node(
                        tree_id,
                        i,
                        self.features[node.feature],
                        node.threshold,
                        *children,
                    )
                elif self.classes is None or node is None:
                    yield Node(tree_id, i, leaf_value=node)
                else:
                    yield Node(
                        tree_id, i, leaf_value=float(np.argmax(node)), class_shares=node
                    )

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return one row per node, using the ``saved_trees`` schema plus ``class_shares``."""
        rows = (
            (row_id, name, *node) for row_id, node in enumerate(self.nodes, start=1)
        )
        return create_local_df(
            spark, rows, f"{SCHEMAS['saved_trees']}, class_shares array<double>"
        )

    @classmethod
    def from_nodes(
        cls,
        features: Sequence[str],
        nodes: Iterable[Node],
        classes: int | None = None,
        strict: bool = False,
    ) -> "TreeEnsemble":
        """Rebuild the trees bottom-up from serialized nodes.

        A node counts as missing if it is absent, or is a non-leaf that lacks a known feature or a
        threshold. Missing nodes log a warning, or raise ``ValueError`` if ``strict`` is set.
        """
        subtrees = defaultdict(dict)
        for node in sorted(nodes, key=lambda node: (node.tree, -node.node)):
            subtrees[node.tree][node.node] = node.subtree(
                features, subtrees[node.tree], classes
            )
        trees = tuple(by_node_id.get(0) for by_node_id in subtrees.values())
        if n_missing := sum(map(_count_missing_nodes, trees)):
            if strict:
                raise ValueError(f"the stored trees have {n_missing} gaps")
            _log.warning(
                "the stored trees have %d gaps; rows that meet one get null", n_missing
            )
        return cls(tuple(features), trees, classes)

    @classmethod
    def from_table(
        cls,
        nodes_df: DataFrame,
        name: str,
        features: Sequence[str],
        classes: int | None = None,
        strict: bool = False,
    ) -> "TreeEnsemble":
        """Load the model ``name`` from a table with the ``saved_trees`` or ``to_table`` schema."""
        fields = (
            Node._fields if "class_shares" in nodes_df.columns else Node._fields[:-1]
        )
        model_df = nodes_df.filter(F.col("model_name") == name).select(*fields)
        rows = collect_at_most(model_df, _MAX_NODES, "tree nodes")
        if not rows:
            raise ValueError(f"no trees are stored for {name}")
        return cls.from_nodes(features, (Node(*row) for row in rows), classes, strict)


def _sum_tree_predictions(trees: BroadcastModel, inputs: np.ndarray) -> np.ndarray:
    inputs = np.ascontiguousarray(inputs)
    return sum(tree.walk(inputs) for tree in trees.value).T


def _count_missing_nodes(tree: Tree) -> int:
    if isinstance(tree, Branch):
        return _count_missing_nodes(tree.left) + _count_missing_nodes(tree.right)
    return int(tree is None)
