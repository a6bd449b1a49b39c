"""Gradient-boosted regression trees with squared error loss, using histograms aggregated by Spark.

The model follows Chen and Guestrin (2016): it starts from the mean, shrinks every tree by the
learning rate and applies an L2 penalty to the leaves. ``GBTRegressor`` does none of the three, and
takes a pass over the table for every level of every tree.

Training is pipelined: each pass starts a new tree while earlier trees keep growing, so 100 trees of
depth 5 take 104 passes instead of 500. A tree's upper splits use residuals from partially grown
earlier trees. Those are complete by the time its leaves are fitted, so the leaf values are exact.

During training, feature values and thresholds are represented as bin indices. The histograms stay
on the executors: a pass returns only the split selected for each leaf.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.models.blocks import Block, RowBlocks, iter_slices, training_blocks
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.examples import prepare_training_rows
from fitloom.models.trees import Branch, Tree, TreeEnsemble
from fitloom.operators.columns import unpivot_features
from fitloom.operators.profile import approx_percentiles
from fitloom.sources.small import create_local_df

_BINS = 256
_MAX_DEPTH = 10

# Refresh cached residuals at this interval, so a pass applies only the trees finished since then.
_PASSES_PER_CACHE = 12
_SLICE_ROWS = 65_536

_FIT_SCHEMA = "edges array<array<double>>, mean double, trees string, passes int"


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for one model. If ``overlap`` is False, trees are grown sequentially.

    There is no seed, because every tree uses all rows and all features.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    leaf_penalty: float = 1.0
    overlap: bool = True

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"need at least one tree, of a depth from 1 to {_MAX_DEPTH}"
            )


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingConfig = BoostingConfig(),
    checkpoints: CheckpointStore | None = None,
) -> TreeEnsemble:
    """Fit one model, whose prediction is the unweighted sum of each tree's leaf value."""
    return fit_boosted_grid(df, features, label, [settings], checkpoints)[0]


def fit_boosted_grid(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[BoostingConfig],
    checkpoints: CheckpointStore | None = None,
) -> list[TreeEnsemble]:
    """Fit one model per config in ``grid``, sharing each pass over the table.

    Thresholds come from a quantile sketch, so they may vary slightly with partitioning.
    With ``checkpoints``, a rerun resumes from the last saved pass and produces the same trees.
    """
    checkpoint_df = checkpoints and checkpoints.latest()
    state = _Fit.from_table(checkpoint_df, grid) if checkpoint_df else None
    training_rows = prepare_training_rows(df, features, label)
    edges = state.edges if state else _bin_edges(df, features)
    with training_blocks(training_rows, partial(_bin_features, edges)) as binned:
        if state is None:
            mean = binned.sum_blocks(_label_sum).item() / binned.n_train
            state = _Fit(edges, mean, [_Booster(settings) for settings in grid])
        while any(booster.growing for booster in state.boosters):
            _grow_trees(binned, state)
            if checkpoints and checkpoints.is_due():
                checkpoints.save(state.passes, state.to_table(df.sparkSession))
    return [
        TreeEnsemble(tuple(features), b.real_trees(edges, state.mean))
        for b in state.boosters
    ]


class _GrowingTree(NamedTuple):
    """A partially grown tree, with its leaf count and number of completed passes."""

    tree: Tree = 0.0
    leaves: int = 1
    levels: int = 0


@dataclass
class _Booster:
    """Training state for one model. ``growing`` lists the oldest tree first."""

    settings: BoostingConfig
    finished: list[Tree] = field(default_factory=list)
    growing: list[_GrowingTree] = field(default_factory=lambda: [_GrowingTree()])

    def advance(self, splits: Iterator[Tree]) -> None:
        """Add a level to each growing tree, and start the next tree."""
        self.growing = [
            _apply_splits(tree, list(islice(splits, tree.leaves)))
            for tree in self.growing
        ]
        if self.growing and self.growing[0].levels == self.settings.max_depth:
            self.finished.append(self.growing.pop(0).tree)
        n_started = len(self.finished) + len(self.growing)
        if n_started < self.settings.trees and (
            self.settings.overlap or not self.growing
        ):
            self.growing.append(_GrowingTree())

    def real_trees(self, edges: list[np.ndarray], mean: float) -> tuple[Tree, ...]:
        """Return the trees with thresholds in feature units and the mean added to the first."""

        def unbin_tree(tree: Tree, offset: float) -> Tree:
            if not isinstance(tree, Branch):
                return tree + offset
            threshold = edges[tree.feature][tree.threshold].item()
            children = unbin_tree(tree.left, offset), unbin_tree(tree.right, offset)
            return Branch(tree.feature, threshold, *children)

        return tuple(
            unbin_tree(tree, 0.0 if i else mean) for i, tree in enumerate(self.finished)
        )


@dataclass
class _Fit:
    """The state needed to resume training a grid of models."""

    edges: list[np.ndarray]
    mean: float
    boosters: list[_Booster]
    passes: int = 0

    def to_table(self, spark: SparkSession) -> DataFrame:
        trees_json = json.dumps(
            [(booster.finished, booster.growing) for booster in self.boosters]
        )
        row = (
            [feature_edges.tolist() for feature_edges in self.edges],
            self.mean,
            trees_json,
            self.passes,
        )
        return create_local_df(spark, [row], _FIT_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame, grid: Sequence[BoostingConfig]) -> "_Fit":
        def parse_tree(node: list | float) -> Tree:
            is_branch = isinstance(node, list)
            return Branch(*node[:2], *map(parse_tree, node[2:])) if is_branch else node

        edges, mean, trees_json, passes = table.first()
        boosters = []
        for settings, (finished, growing) in zip(
            grid, json.loads(trees_json), strict=True
        ):
            growing_trees = [
                _GrowingTree(parse_tree(root), *counts) for root, *counts in growing
            ]
            boosters.append(
                _Booster(settings, list(map(parse_tree, finished)), growing_trees)
            )
        return cls(list(map(np.array, edges)), mean, boosters, passes)


def _grow_trees(binned: RowBlocks, state: _Fit) -> None:
    """Cache the residuals of the finished trees, then run up to ``_PASSES_PER_CACHE`` passes."""
    boosters = state.boosters
    n_features = len(state.edges)
    applied_trees = [tuple(booster.finished) for booster in boosters]
    # Each cache derives from the binned rows, so lineage does not grow with the passes.
    with binned.map(partial(_with_residuals, state.mean, applied_trees)) as residuals:
        for _ in range(_PASSES_PER_CACHE):
            leaf_counts = [
                tree.leaves for booster in boosters for tree in booster.growing
            ]
            if not leaf_counts:
                return
            work = [
                (b.finished[len(applied) :], b.growing)
                for b, applied in zip(boosters, applied_trees)
            ]
            shape = (2, n_features, sum(leaf_counts), _BINS)
            settings = [
                booster.settings for booster in boosters for _ in booster.growing
            ]
            select_splits = partial(_select_splits, shape, leaf_counts, settings)
            best_splits = residuals.sum_blocks(
                partial(_build_histograms, work), math.prod(shape), select_splits
            )
            splits = (
                (
                    left
                    if feature < 0
                    else Branch(int(feature), int(split_bin), left, right)
                )
                for feature, split_bin, left, right in best_splits.reshape(
                    sum(leaf_counts), -1
                ).tolist()
            )
            for booster in boosters:
                booster.advance(splits)
            state.passes += 1


def _select_splits(
    shape: tuple[int, ...],
    sizes: list[int],
    settings: list[BoostingConfig],
    sums: np.ndarray,
) -> np.ndarray:
    """Run ``_find_best_splits`` on every growing tree and return rows of ``Branch`` fields.

    An unsplit leaf is encoded with feature -1 and its value as both children.
    """
    histograms = np.split(sums.reshape(shape), np.cumsum(sizes), axis=2)
    splits = (
        split
        for tree_splits in map(_find_best_splits, histograms, settings)
        for split in tree_splits
    )
    return np.array(
        [
            split if isinstance(split, Branch) else (-1, 0, split, split)
            for split in splits
        ]
    )


def _apply_splits(growing_tree: _GrowingTree, splits: list[Tree]) -> _GrowingTree:
    """Replace each leaf, from left to right, with its result from ``_find_best_splits``."""
    split_iter = iter(splits)

    def replace_leaves(tree: Tree) -> Tree:
        if isinstance(tree, Branch):
            return tree._replace(
                left=replace_leaves(tree.left), right=replace_leaves(tree.right)
            )
        return next(split_iter)

    n_splits = sum(isinstance(split, Branch) for split in splits)
    return _GrowingTree(
        replace_leaves(growing_tree.tree),
        growing_tree.leaves + n_splits,
        growing_tree.levels + 1,
    )


def _find_best_splits(
    histogram: np.ndarray, settings: BoostingConfig
) -> Iterator[Tree]:
    """Yield each leaf's highest-gain split, or its refitted value if no gain is positive.

    Gain is the reduction in penalised squared error. ``histogram`` holds row counts and residual
    sums by feature, leaf and bin.
    """

    def leaf_weight(stats: np.ndarray) -> np.ndarray:
        row_count, residual_sum = stats
        return residual_sum / (np.maximum(row_count, 1) + settings.leaf_penalty)

    def leaf_value(stats: np.ndarray) -> float:
        return settings.learning_rate * leaf_weight(stats).item()

    left = histogram.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    gains = (
        leaf_weight(left) * left[1]
        + leaf_weight(right) * right[1]
        - leaf_weight(parent) * parent[1]
    )
    gains[(left[0] == 0) | (right[0] == 0)] = 0.0
    for leaf, leaf_gains in enumerate(gains.swapaxes(0, 1)):
        feature, split_bin = divmod(int(leaf_gains.argmax()), _BINS)
        if leaf_gains[feature, split_bin] > 0:
            children = (
                leaf_value(stats[:, feature, leaf, split_bin])
                for stats in (left, right)
            )
            yield Branch(feature, split_bin, *children)
        else:
            yield leaf_value(parent[:, feature, leaf, 0])


def _bin_edges(df: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Return the inclusive upper edges of approximate quantile bins for each feature."""
    percentiles = [100 * i / _BINS for i in range(1, _BINS)]
    quantiles = approx_percentiles(
        unpivot_features(df, features), ["feature"], "value", percentiles
    ).collect()
    return [
        np.unique([row.value for row in quantiles if row.feature == name])
        for name in features
    ]


def _bin_features(edges: list[np.ndarray], block: Block) -> Block:
    inputs, labels, _ = block
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, inputs)
    ]
    return np.array(bins, dtype=np.uint8), labels


def _label_sum(block: Block) -> np.ndarray:
    _, labels = block
    return labels.sum(keepdims=True)


def _with_residuals(mean: float, models: list[Sequence[Tree]], block: Block) -> Block:
    """Return the block's binned features and one row of residuals per model."""
    residual_slices = [
        [labels - mean - _sum_leaf_values(trees, bins) for trees in models]
        for bins, labels in iter_slices(block, _SLICE_ROWS)
    ]
    return block[0], np.concatenate(residual_slices, axis=1)


def _build_histograms(
    work: list[tuple[list[Tree], list[_GrowingTree]]], block: Block
) -> np.ndarray:
    """Compute row counts and residual sums by feature, leaf and bin for each growing tree in order.

    For each model, ``work`` holds the finished trees not yet applied to its cached residuals,
    and its growing trees.
    """
    n_leaves = sum(tree.leaves for _, growing_trees in work for tree in growing_trees)
    counts, sums = histograms = np.zeros((2, len(block[0]), n_leaves * _BINS))
    for bins, residuals in iter_slices(block, _SLICE_ROWS):
        start = 0
        for residual, (unapplied_trees, growing_trees) in zip(residuals, work):
            residual = residual - _sum_leaf_values(unapplied_trees, bins)
            for growing_tree in growing_trees:
                leaf_values, leaf_indices = _assign_leaves(growing_tree.tree, bins)
                size = growing_tree.leaves * _BINS
                leaf_offsets = leaf_indices * _BINS
                for feature, feature_bins in enumerate(bins):
                    flat_indices = leaf_offsets + feature_bins
                    counts[feature, start : start + size] += np.bincount(
                        flat_indices, None, size
                    )
                    sums[feature, start : start + size] += np.bincount(
                        flat_indices, residual, size
                    )
                residual -= leaf_values.take(leaf_indices)
                start += size
    return histograms


def _assign_leaves(tree: Tree, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's leaf values from left to right, and the leaf index of each row.

    ``inputs`` has shape (n_features, n_rows). Every split is evaluated on every row: for shallow
    trees, these vectorized operations are several times faster than per-row traversal.
    """
    leaf_values = []

    def find_leaf_indices(node: Tree) -> np.ndarray | np.integer:
        if not isinstance(node, Branch):
            leaf_values.append(node)
            return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
        left = find_leaf_indices(node.left)
        right = find_leaf_indices(node.right)
        goes_right = (inputs[node.feature] > node.threshold).view(np.uint8)
        return left + goes_right * (right - left)

    leaf_indices = np.broadcast_to(find_leaf_indices(tree), inputs.shape[1]).astype(
        np.intp
    )
    return np.array(leaf_values), leaf_indices


def _sum_leaf_values(trees: Iterable[Tree], inputs: np.ndarray) -> np.ndarray | int:
    """Sum each row's leaf values across the trees, or return scalar 0 if there are no trees."""
    assignments = (_assign_leaves(tree, inputs) for tree in trees)
    return sum(
        leaf_values.take(leaf_indices, axis=0)
        for leaf_values, leaf_indices in assignments
    )
