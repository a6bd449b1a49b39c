"""Label error detection using out-of-fold predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.concurrency import run_concurrently
from fitloom.functions.names import column
from fitloom.models.forest import RandomForestConfig, fit_random_forest
from fitloom.models.trees import Branch, Tree, TreeEnsemble

_FOLD = "_fold"


def find_suspect_labels(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    min_confidence: float = 0.8,
    n_folds: int = 3,
    settings: RandomForestConfig = RandomForestConfig(trees=30, max_depth=6),
) -> DataFrame:
    """Return rows whose label disagrees with a high-confidence out-of-fold prediction.

    Adds the predicted class as ``suggested`` and its probability as ``confidence``. Each fold is
    scored by a forest trained on the other folds. Rows with identical features share a fold, which
    prevents leakage through duplicates.
    """
    with_folds = df.withColumn(
        _FOLD, F.pmod(F.xxhash64(*map(column, features)), F.lit(n_folds))
    )

    def fit_fold(fold: int) -> tuple[Tree, ...]:
        train_df = with_folds.filter(F.col(_FOLD) != fold)
        return fit_random_forest(
            train_df, features, label, classes, settings
        ).ensemble.trees

    forests = run_concurrently(
        df.sparkSession, *(partial(fit_fold, fold) for fold in range(n_folds))
    )
    trees = tuple(
        _build_dispatch_tree(len(features), fold_trees) for fold_trees in zip(*forests)
    )
    scored_df = TreeEnsemble((*features, _FOLD), trees, classes).transform(
        with_folds, "suggested"
    )
    return (
        scored_df.withColumn("confidence", F.array_max("votes") / settings.trees)
        .filter(
            (F.col("suggested") != column(label))
            & (F.col("confidence") >= min_confidence)
        )
        .drop(_FOLD, "votes")
    )


def _build_dispatch_tree(
    feature_idx: int, trees: Sequence[Tree], start: int = 0
) -> Tree:
    """Build a tree that routes a row to ``trees[i]``, where ``i`` is the given feature's value."""
    if start == len(trees) - 1:
        return trees[start]
    return Branch(
        feature_idx,
        start,
        trees[start],
        _build_dispatch_tree(feature_idx, trees, start + 1),
    )
