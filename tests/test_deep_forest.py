"""Tests for unpruned random forests, checked against a recursive reference implementation."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.models import deep_forest_training
from fitloom.models.deep_forest_training import (
    DeepForestConfig,
    bootstrap_samples,
    grow_deep_forest,
)
from fitloom.models.deep_trees import (
    FIRST_FEATURE,
    LEFT,
    RIGHT,
    hash_nodes,
    grow_branch,
)
from fitloom.models.examples import distinct_rows
from fitloom.plans.flowers.classifiers import forest_depth_curve
from fitloom.sources.folders import OutputFolder
from fitloom.sources.small import create_local_df
from tests import by_hand
from tests.support import assert_rows_equal

FEATURES = ("a.1", "b", "constant", "rare")
ROW_SCHEMA = "id long, `a.1` double, b double, constant double, rare double, label long"
SETTINGS = DeepForestConfig(trees=4, task_rows=45)


def plain_tree(rows: list[tuple], name: int) -> tuple:
    """Build a reference tree from (x, class, weight) rows.

    A leaf is (label,) and a split node is (label, feature, threshold, left, right).
    """

    def sum_class_weights(subset) -> list[int]:
        return [
            sum(weight for _, row_class, weight in subset if row_class == class_id)
            for class_id in range(3)
        ]

    def split_rows(feature: int, threshold: float) -> list[list]:
        return [
            [r for r in rows if (r[0][feature] > threshold) == above]
            for above in (0, 1)
        ]

    def score_purity(split: tuple) -> float:
        return sum(
            sum(n * n for n in counts) / sum(counts)
            for counts in map(sum_class_weights, split_rows(*split))
        )

    def hash_node(salt: int) -> int:
        return hash_nodes(np.array([name]), salt)[0]

    values = [sorted({x[feature] for x, _, _ in rows}) for feature in range(4)]
    shuffled = sorted(range(4), key=lambda feature: hash_node(FIRST_FEATURE + feature))
    non_constant = [feature for feature in shuffled if len(values[feature]) > 1]
    candidates = [
        feature for feature in shuffled[:2] if feature in non_constant
    ] or non_constant[:1]
    splits = [
        (feature, a / 2 + b / 2)
        for feature in candidates
        for a, b in pairwise(values[feature])
    ]
    label = int(np.argmax(sum_class_weights(rows)))
    if not splits or np.count_nonzero(sum_class_weights(rows)) == 1:
        return (label,)
    best_split = max(splits, key=score_purity)
    return (
        label,
        *best_split,
        *map(plain_tree, split_rows(*best_split), map(hash_node, (LEFT, RIGHT))),
    )


def predict_tree(tree: tuple, x, max_depth: int) -> int:
    if len(tree) == 1 or max_depth == 0:
        return tree[0]
    return predict_tree(tree[3 + (x[tree[1]] > tree[2])], x, max_depth - 1)


def predicted(trees: list[tuple], x, max_depth: int) -> int:
    return int(
        np.bincount([predict_tree(tree, x, max_depth) for tree in trees]).argmax()
    )


def node_depths(tree: tuple) -> list[int]:
    return [0, *(depth + 1 for child in tree[3:] for depth in node_depths(child))]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 240)
    a, b = (labels + rng.normal(0, 0.5, (2, 240))).round(1).tolist()
    rare = (rng.random(240) < 0.5).astype(float).tolist()
    base_rows = list(zip(range(240), a, b, [7.0] * 240, rare, labels.tolist()))
    return base_rows + [(300 + n, *base_rows[1][1:5], n % 3) for n in range(30)]


def test_forest_matches_reference_with_task_local_and_distributed_splits(
    spark, rows, output_dir
):
    df = create_local_df(spark, rows, ROW_SCHEMA)
    held_out = F.col("id") % 4 == 0
    with distinct_rows(df.where(~held_out), FEATURES, "label", 3) as distinct:
        samples = bootstrap_samples(distinct, SETTINGS).collect()
    trees = [
        plain_tree(
            [(s.x, s["class"], s.weight) for s in samples if s.node == root], root
        )
        for root in {sample.node for sample in samples}
    ]
    train_df = df.where(~held_out).repartition(3)
    output = OutputFolder(spark, output_dir)
    forest = grow_deep_forest(train_df, FEATURES, "label", 3, output, SETTINGS)
    assert forest.nodes.where("in_trunk AND depth > 0").count() > 0

    depths = [depth for tree in trees for depth in node_depths(tree)]
    train_test_rows = [
        [row for row in rows if (row[0] % 4 == 0) == is_test]
        for is_test in (False, True)
    ]
    expected = [
        (
            depth,
            sum(node_depth <= depth for node_depth in depths),
            *map(len, train_test_rows),
            *(
                np.mean([predicted(trees, r[1:5], depth) == r[5] for r in subset])
                for subset in train_test_rows
            ),
        )
        for depth in range(max(depths) + 1)
    ]
    assert_rows_equal(forest.depth_curve(df, "label", held_out), expected)

    df_with_null = create_local_df(
        spark, [*rows, (-1, None, 1.0, 1.0, 1.0, 0)], ROW_SCHEMA
    )
    predictions_df = forest.transform(df_with_null, "id", max_depth=3).select(
        "id", "prediction"
    )
    assert_rows_equal(
        predictions_df,
        [(-1, None), *((row[0], predicted(trees, row[1:5], 3)) for row in rows)],
    )


def test_bootstrap_sample_size_equals_row_count_for_every_tree(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(deep_forest_training, "_DRAWS_PER_BLOCK", 7_000)
    with distinct_rows(
        create_local_df(spark, rows, ROW_SCHEMA), FEATURES, "label", 3
    ) as distinct:
        samples = bootstrap_samples(distinct, replace(SETTINGS, trees=200)).toPandas()
    assert samples.groupby("tree").weight.sum().tolist() == [len(rows)] * 200
    row_counts = Counter((row[1:5], row[5]) for row in rows)
    mean_weights = samples.groupby([samples.x.map(tuple), "class"]).weight.sum() / 200
    assert mean_weights.to_dict() == pytest.approx(row_counts, rel=0.3)


def test_grow_branch_has_no_depth_limit_and_splits_adjacent_floats():
    x = 1 + np.arange(1_200.0)[:, None] * np.finfo(float).eps
    levels = list(
        grow_branch(x, np.eye(2, dtype=int)[np.arange(1_200) % 2], 1, 0, 0, -1)
    )
    assert (
        len(levels) > 1_000
        and sum(len(level.node) for level in levels) == 2 * 1_200 - 1
    )


def test_forest_depth_curve_on_flowers_dataset(
    spark, medium_dir, empty_dir, output_dir
):
    curve = (
        forest_depth_curve(spark, medium_dir, output_dir)
        .toPandas()
        .sort_values("depth")
    )
    flowers = by_hand.load_valid_flowers(medium_dir)
    deepest = curve.iloc[-1]
    train = flowers[~flowers.test]
    labels_by_features = train.groupby(list(by_hand.MEASUREMENTS)).target
    max_accuracy = labels_by_features.agg(
        lambda labels: np.bincount(labels).max()
    ).sum() / len(train)
    assert (
        curve.depth.tolist() == list(range(len(curve))) and curve.n_nodes.iloc[0] == 100
    )
    assert deepest.n_nodes == spark.read.parquet(f"{output_dir}/forest").count()
    assert (deepest.n_train, deepest.n_test) == (len(train), flowers.test.sum())
    assert (
        deepest.train_accuracy >= max_accuracy - 0.001
        and 0.94 < deepest.test_accuracy < max_accuracy
    )
    assert forest_depth_curve(spark, empty_dir).collect() == []
