"""Level-by-level growth and traversal of unpruned classification tree branches within one task.

A node's id is a hash of its path and also seeds its candidate feature selection. A tree is
therefore the same regardless of where, or in what order, its nodes are split.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ``label`` is a node's majority sampled class; ``before`` is its parent's label, or -1 for a root.
NODES_SCHEMA = (
    "node long, depth int, label int, before int, feature int, threshold double"
)
LEAF = -1
# Salts for ``hash_nodes``, used to derive child ids and the sort keys that shuffle the features.
LEFT, RIGHT, FIRST_FEATURE = 1, 2, 3

# The five primes of XXH64.
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class Nodes(NamedTuple):
    """The columns of ``NODES_SCHEMA`` as NumPy arrays."""

    node: np.ndarray
    depth: np.ndarray
    label: np.ndarray
    before: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Nodes":
        sorted_table = table.sort_by("node")
        return cls(*(sorted_table[name].to_numpy() for name in cls._fields))

    def walk(
        self, x: np.ndarray, root_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse from a root, yielding the indices of active rows and their nodes per level."""
        row_idx = np.arange(len(x))
        node_ids = np.full(len(x), root_id)
        while len(row_idx):
            node_idx = np.searchsorted(self.node, node_ids)
            yield row_idx, node_idx
            row_idx = row_idx[self.feature[node_idx] != LEAF]
            node_idx = node_idx[self.feature[node_idx] != LEAF]
            goes_left = x[row_idx, self.feature[node_idx]] <= self.threshold[node_idx]
            node_ids = hash_nodes(self.node[node_idx], np.where(goes_left, LEFT, RIGHT))


def hash_nodes(node_ids: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Compute ``xxhash64(node ^ salt)`` in NumPy, matching Spark and its seed of 42."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXHASH_PRIMES)
    value = (node_ids ^ salt).astype(np.uint64) * prime2
    value = (prime5 + np.uint64(42 + 8)) ^ (value << 31 | value >> 33) * prime1
    value = (value << 27 | value >> 37) * prime1 + prime4
    value = (value ^ value >> 33) * prime2
    value = (value ^ value >> 29) * prime3
    return (value ^ value >> 32).astype(np.int64)


def grow_branch(
    x: np.ndarray,
    weights: np.ndarray,
    max_features: int,
    root_id: int,
    depth: int,
    parent_label: int,
) -> Iterator[Nodes]:
    """Yield the levels of a branch until every leaf is pure or has only constant features.

    ``weights`` holds the per-class sample counts for each row of ``x``.
    """
    node_ids = np.array([root_id])
    parent_labels = np.array([parent_label], np.int32)
    node_idx = np.zeros(len(x), np.int64)
    while len(node_ids):
        offsets = np.searchsorted(node_idx, np.arange(len(node_ids)))
        totals = np.add.reduceat(weights, offsets)
        varies = np.maximum.reduceat(x, offsets) > np.minimum.reduceat(x, offsets)
        shuffled = np.argsort(
            hash_nodes(node_ids[:, None], FIRST_FEATURE + np.arange(x.shape[1])), axis=1
        )
        first_varying = np.take_along_axis(varies, shuffled, 1).argmax(axis=1)
        shuffled[:, 0] = shuffled[np.arange(len(node_ids)), first_varying]

        best_purities = np.where(np.count_nonzero(totals, axis=1) > 1, 0.0, np.inf)
        features = np.full(len(node_ids), LEAF, np.int32)
        thresholds = np.zeros(len(node_ids))
        for candidate_features in shuffled.T[:max_features]:
            values = x[np.arange(len(x)), candidate_features[node_idx]]
            purities, candidate_thresholds = _best_cuts(
                values, weights, node_idx, offsets, totals
            )
            improved = purities > best_purities
            best_purities[improved], features[improved], thresholds[improved] = (
                purities[improved],
                candidate_features[improved],
                candidate_thresholds[improved],
            )
        labels = totals.argmax(axis=1).astype(np.int32)
        yield Nodes(
            node_ids,
            np.full_like(labels, depth),
            labels,
            parent_labels,
            features,
            thresholds,
        )

        is_split = features != LEAF
        row_idx = np.flatnonzero(is_split[node_idx])
        goes_right = (
            x[row_idx, features[node_idx[row_idx]]] > thresholds[node_idx[row_idx]]
        )
        child_idx = 2 * (np.cumsum(is_split) - 1)[node_idx[row_idx]] + goes_right
        order = np.argsort(child_idx)
        x = x[row_idx[order]]
        weights = weights[row_idx[order]]
        node_idx = child_idx[order]
        node_ids = hash_nodes(node_ids[is_split, None], np.array([LEFT, RIGHT])).ravel()
        parent_labels = labels[is_split].repeat(2)
        depth = depth + 1


def _best_cuts(
    values: np.ndarray,
    weights: np.ndarray,
    node_idx: np.ndarray,
    offsets: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the purity and threshold of each node's best split.

    Ties go to the lowest threshold, and a node with no valid split has purity 0. The purity of a
    side is the sum of its squared class weights divided by its total weight. Maximising the sum
    over both sides minimises Gini impurity.
    """
    order = np.lexsort([values, node_idx])
    lower, upper = values[order], values[np.roll(order, -1)]
    left = (
        np.cumsum(weights[order], axis=0)
        - (np.cumsum(totals, axis=0) - totals)[node_idx]
    )
    sides = left.T.astype(float), (totals[node_idx] - left).T.astype(float)
    purities = sum(sum(side * side) / np.maximum(sum(side), 1) for side in sides)
    purities *= (lower < upper) & sides[1].any(axis=0)
    best_purities = np.maximum.reduceat(purities, offsets)
    best_idx = np.flatnonzero(purities == best_purities[node_idx])
    lower, upper = (
        bound[best_idx[np.searchsorted(best_idx, offsets)]] for bound in (lower, upper)
    )
    midpoint = lower / 2 + upper / 2
    return best_purities, np.where(midpoint < upper, midpoint, lower)
