"""Tests for boosted trees, random forests and tree ensemble serialisation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fitloom.models import boosting, examples
from fitloom.models.boosting import BoostingConfig, fit_boosted_grid, fit_boosted_trees
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.forest import RandomForestConfig, fit_random_forest
from fitloom.models.trees import Branch, Node, TreeEnsemble
from fitloom.sources.folders import OutputFolder
from tests import by_hand
from tests.support import NAN, assert_rows_equal

VARYING_FEATURES = ["a.1", "b"]
FEATURES = ["constant", *VARYING_FEATURES]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 12, (2, 400)).astype(float)
    y = np.sin(a) * b + rng.normal(0, 0.3, 400)
    labels = (a > 3).astype(int) + (a > 8)
    return pd.DataFrame(
        {"id": range(400), "a.1": a, "b": b, "constant": 0.1, "y": y, "kind": labels}
    )


def collect_predictions(model, df) -> np.ndarray:
    return model.transform(df).orderBy("id").toPandas().prediction.to_numpy()


def test_threshold_value_goes_left_and_ties_resolve_to_lowest_class(spark):
    nodes = (
        Node(0, 0, "x", 1.0, 7, 3),
        Node(0, 7, leaf_value=2.0),
        Node(0, 3, leaf_value=1.0),
        Node(5, 0, leaf_value=1.0),
    )
    df = spark.createDataFrame([(1.0,), (1.1,), (NAN,)], "x double")
    regressor = TreeEnsemble.from_nodes(["x"], nodes)
    classifier = TreeEnsemble.from_table(
        regressor.to_table(spark, "trees"), "trees", ["x"], classes=3
    )
    assert [row.prediction for row in regressor.transform(df).collect()] == [
        3.0,
        2.0,
        None,
    ]
    result = [row[1:] for row in classifier.transform(df).collect()]
    assert result == [([0, 1, 1], 1), ([0, 2, 0], 1), (None, None)]


def test_prediction_is_null_when_row_reaches_missing_or_invalid_node(spark, caplog):
    nodes = (
        # One defect per tree: a null child, a null threshold and a dangling child reference.
        Node(0, 0, "id", 0.0, 1, None),
        Node(0, 1, leaf_value=1.0),
        Node(1, 0, "id", 1.0, 1, 2),
        Node(1, 1, leaf_value=2.0),
        Node(1, 2, "id", None, 3, 3),
        Node(1, 3, leaf_value=0.0),
        Node(2, 0, "id", 2.0, 1, 9),
        Node(2, 1, "id", leaf_value=2.0),
    )
    regressor, classifier = (
        TreeEnsemble.from_nodes(["id"], nodes, num_classes) for num_classes in (None, 3)
    )
    unscored_rows = [(n, None, n) for n in (1, 2, 3)]
    assert_rows_equal(
        regressor.transform(spark.range(4), broken="n"), [(0, 5.0, 0), *unscored_rows]
    )
    assert_rows_equal(
        classifier.transform(spark.range(2)), [(0, [0.0, 1.0, 2.0], 2), (1, None, None)]
    )
    assert "3 gaps" in caplog.text
    with pytest.raises(ValueError, match="3 gaps"):
        TreeEnsemble.from_table(
            regressor.to_table(spark, "trees"), "trees", ["id"], strict=True
        )


def test_tree_supports_more_than_256_leaves(spark):
    def build_search_tree(low: int, high: int):
        middle = (low + high) // 2
        if low == high:
            return float(low)
        return Branch(
            0,
            float(middle),
            build_search_tree(low, middle),
            build_search_tree(middle + 1, high),
        )

    model = TreeEnsemble(("id",), (build_search_tree(0, 699),))
    assert collect_predictions(model, spark.range(700)).tolist() == list(range(700))


def test_sequential_boosting_matches_exhaustive_split_search(spark, rows):
    grid = [BoostingConfig(6, 3, 0.3, overlap=False), BoostingConfig(15, 1, 0.1)]
    df = spark.createDataFrame(rows)
    for config, model in zip(grid, fit_boosted_grid(df, FEATURES, "y", grid)):
        x = rows[FEATURES].to_numpy()
        y = rows.y.to_numpy()
        expected = by_hand.fit_predict_boosted(
            x, y, config.trees, config.max_depth, config.learning_rate
        )
        np.testing.assert_allclose(collect_predictions(model, df), expected, atol=1e-10)


def test_pipelined_boosting_has_exact_leaf_values_and_comparable_r2(spark, rows):
    model = fit_boosted_trees(
        spark.createDataFrame(rows), FEATURES, "y", BoostingConfig(25, 4, 0.1)
    )
    nodes = {(node.tree, node.node): node for node in model.nodes}

    def find_leaf(tree_id, row):
        node, depth = nodes[tree_id, 0], 0
        while node.feature:
            child_id = (
                node.left_node
                if row[node.feature] <= node.threshold
                else node.right_node
            )
            node, depth = nodes[tree_id, child_id], depth + 1
        assert depth <= 4
        return node

    predictions = pd.Series(rows.y.mean(), rows.index)
    records = rows.to_dict("records")
    for tree_id in range(25):
        leaves = pd.DataFrame([find_leaf(tree_id, row) for row in records])
        step = (
            (rows.y - predictions)
            .groupby(leaves.node)
            .transform(lambda residuals: 0.1 * residuals.sum() / (len(residuals) + 1))
        )
        np.testing.assert_allclose(
            leaves.leaf_value, step + (tree_id == 0) * predictions, atol=1e-10
        )
        predictions += step
    sequential_predictions = by_hand.fit_predict_boosted(
        rows[FEATURES].to_numpy(), rows.y.to_numpy(), 25, 4, 0.1
    )
    assert (
        by_hand.compute_regression_metrics(rows.y, predictions)["r2"]
        > by_hand.compute_regression_metrics(rows.y, sequential_predictions)["r2"]
        - 0.03
    )


def test_boosting_resumed_from_checkpoint_matches_uninterrupted_run(
    spark, rows, output_dir, stopping_at, monkeypatch
):
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 3)
    fit_args = (
        spark.createDataFrame(rows),
        FEATURES,
        "y",
        BoostingConfig(trees=6, max_depth=3),
    )
    checkpoints = CheckpointStore(OutputFolder(spark, output_dir), seconds=0)
    uninterrupted_model = fit_boosted_trees(*fit_args)
    with stopping_at("after=6"):
        fit_boosted_trees(*fit_args, checkpoints)
    monkeypatch.delattr(boosting, "_bin_edges")
    assert fit_boosted_trees(*fit_args, checkpoints) == uninterrupted_model
    assert checkpoints.folder.numbers("after=") == [3, 6, 8]


def test_boosting_on_single_row_predicts_its_label(spark):
    df = spark.createDataFrame([(0, 1.0, 7.5)], "id int, x double, y double")
    assert collect_predictions(
        fit_boosted_trees(df, ["x"], "y", BoostingConfig(2, 2)), df
    ) == [7.5]


def test_forest_ignores_row_order_and_partitioning_and_round_trips(spark, rows):
    df = spark.createDataFrame(rows)
    forest, shuffled_forest = (
        fit_random_forest(train_df, FEATURES, "kind", 3, RandomForestConfig(trees=15))
        for train_df in (df, df.orderBy(F.desc("id")).repartition(3))
    )
    importances = dict(forest.importances(spark).collect())
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["a.1"] > 0.8 and importances["constant"] == 0
    assert shuffled_forest == forest
    restored = TreeEnsemble.from_table(
        forest.ensemble.to_table(spark, "f"), "f", FEATURES, 3
    )
    assert restored == forest.ensemble
    assert (collect_predictions(restored, df) == rows.kind).mean() > 0.98


def test_forest_importances_are_stable_under_floating_point_noise(spark, rows):
    importances, perturbed_importances = (
        fit_random_forest(df, FEATURES, "kind", 3, RandomForestConfig(trees=5)).shares
        for df in map(
            spark.createDataFrame, (rows, rows.assign(b=rows.b * (1 + 1e-15)))
        )
    )
    assert perturbed_importances == importances


@pytest.fixture
def mllib_fits(monkeypatch):
    """Record the training rows and fitted model for each MLlib random forest fit."""
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def record_fit(estimator, train_df):
        fit_calls.append((train_df.collect(), original_fit(estimator, train_df)))
        return fit_calls[-1][1]

    monkeypatch.setattr(RandomForestClassifier, "fit", record_fit)
    return fit_calls


def test_forest_predictions_match_mllib_model(spark, rows, mllib_fits):
    rows = rows.assign(kind=(rows.y > 0).astype(int), b=(rows.b - 5) * 1e-9)
    df = spark.createDataFrame(rows)
    forest = fit_random_forest(df, FEATURES, "kind", 2, RandomForestConfig(trees=3))
    ((_, mllib_model),) = mllib_fits
    vectors = [Vectors.dense(values) for values in rows[VARYING_FEATURES].to_numpy()]

    scored_df = forest.transform(df.withColumn("b", F.nullif("b", F.lit(0.0))))
    expected = [
        (
            (row_id, list(mllib_model.predictRaw(x)), int(mllib_model.predict(x)))
            if x[1]
            else (row_id, None, None)
        )
        for row_id, x in enumerate(vectors)
    ]
    assert_rows_equal(scored_df.select("id", "votes", "prediction"), expected)


def test_forest_trains_on_all_rows_unweighted_in_balanced_partitions(
    spark, monkeypatch
):
    recorded_counts = []
    original_fit = RandomForestClassifier.fit

    def count_rows_and_fit(estimator, train_df):
        assert not estimator.isSet("weightCol")
        partition_ids_df = train_df.select(
            vector_to_array("features")[0], F.spark_partition_id()
        )
        recorded_counts.append(
            partition_ids_df.toDF("x", "task").groupBy("x", "task").count().toPandas()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", count_rows_and_fit)
    df = spark.range(300_000).selectExpr("if(id < 100000, 0, 1 + id % 100) AS x")
    fit_random_forest(
        df.selectExpr("x", "int(x > 50) AS y"), ["x"], "y", 2, RandomForestConfig(2, 2)
    )
    (counts,) = recorded_counts
    assert counts.groupby("x")["count"].sum().tolist() == [100_000] + [2_000] * 100
    assert counts.groupby("task")["count"].sum().max() < 1.5 * 300_000 / 8


def test_forest_without_splits_has_zero_importances(spark):
    df = spark.range(20).withColumn("kind", F.lit(0))
    forest = fit_random_forest(df, ["id"], "kind", 3, RandomForestConfig(trees=2))
    assert_rows_equal(forest.importances(spark), [("id", 0.0)])


def test_boosting_collects_splits_not_histograms_for_any_partition_count(
    spark, monkeypatch
):
    df = spark.range(0, 200, 1, 4).withColumn("y", F.sqrt("id"))
    grid = [
        BoostingConfig(trees=2, max_depth=2),
        BoostingConfig(trees=1, max_depth=3, learning_rate=0.3),
    ]
    collected_sizes = []
    original_collect = type(df).collect

    def collect_and_record_sizes(self):
        rows = original_collect(self)
        collected_sizes.extend(len(row.sums) for row in rows if "sums" in row)
        return rows

    def fit_with_partitions(num_partitions: int) -> tuple[int, list]:
        collected_sizes.clear()
        monkeypatch.setattr(
            examples, "partitions_for", lambda rows, cores: num_partitions
        )
        models = fit_boosted_grid(df, ["id"], "y", grid)
        inputs = np.arange(200.0)[None]
        return sum(collected_sizes), [
            boosting._sum_leaf_values(model.trees, inputs) for model in models
        ]

    monkeypatch.setattr(type(df), "collect", collect_and_record_sizes)
    (serial_bytes, serial_predictions), (parallel_bytes, parallel_predictions) = (
        fit_with_partitions(1),
        fit_with_partitions(4),
    )
    # The driver collects four doubles for each of the 13 splits, plus one label sum per partition.
    assert (serial_bytes, parallel_bytes) == (8 * (4 * 13 + 1), 8 * (4 * 13 + 4))
    np.testing.assert_allclose(parallel_predictions, serial_predictions, rtol=1e-12)
