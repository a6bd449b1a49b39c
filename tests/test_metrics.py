"""Tests for evaluation metrics, using cases small enough to verify by hand."""

import math

from fitloom.operators import classification_metrics as metrics
from fitloom.operators.regression_metrics import compare_models, regression_errors
from tests.support import NAN, assert_rows_equal

OUTCOMES = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (None, 1), (2, None)]


def test_accuracy_confusion_matrix_and_classification_report(spark):
    scored_df = spark.createDataFrame(OUTCOMES, "`y.1` int, prediction int")
    counts_df = metrics.outcome_counts(scored_df, "y.1")
    expected_matrix = [[2, 1, 0], [0, 2, 0], [0, 1, 0]]
    expected_report = [
        ("0", "a", 1.0, 2 / 3, 0.8, 3),
        ("1", "b", 0.5, 1.0, 2 / 3, 2),
        ("2", None, 0.0, 0.0, 0.0, 1),
        ("macro avg", None, 0.5, 5 / 9, 22 / 45, 6),
        ("weighted avg", None, 2 / 3, 2 / 3, 28 / 45, 6),
        ("accuracy", None, None, None, 2 / 3, 6),
    ]
    assert_rows_equal(metrics.accuracy(scored_df, "y.1"), [(6, 4, 2 / 3)])
    confusion_df = metrics.confusion_matrix(counts_df)
    assert_rows_equal(
        confusion_df,
        [(a, p, expected_matrix[a][p]) for a in range(3) for p in range(3)],
    )
    assert_rows_equal(
        metrics.classification_report(counts_df, ["a", "b"]), expected_report
    )
    assert_rows_equal(
        metrics.classification_report(confusion_df, ["a", "b"]), expected_report
    )


def test_cross_entropy_clips_zero_probability_and_skips_nan(spark):
    rows = [
        (0, [0.5, 0.25, 0.25]),
        (1, [0.1, 0.8, 0.1]),
        (2, [1.0, 0.0, 0.0]),
        (0, [NAN, 0.0, 1.0]),
    ]
    scored_df = spark.createDataFrame(rows, "y int, probabilities array<double>")
    expected_loss = -math.log(0.5 * 0.8 * 1e-7) / 3
    assert_rows_equal(
        metrics.cross_entropy_and_accuracy(scored_df, "y"), [(3, expected_loss, 2 / 3)]
    )


def test_accuracy_gap_is_signed_and_null_when_a_split_is_missing(spark):
    rows = [
        ("m", "train", 0),
        ("m", "train", 1),
        ("m", "test", 0),
        ("m", None, 0),
        ("n", "test", 1),
    ]
    scored_df = spark.createDataFrame(
        rows, "model string, side string, y int"
    ).selectExpr("*", "0 p")
    expected = [("m", 2, 1, 0.5, 1.0, -0.5), ("n", 0, 1, None, 0.0, None)]
    assert_rows_equal(metrics.accuracy_gap(scored_df, "y", "p", by=["model"]), expected)


def test_regression_errors_with_varying_and_constant_labels(spark):
    rows = [
        *(
            ("varies", *pair)
            for pair in [(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 4.0), (5.0, NAN)]
        ),
        *[("perfect", 0.1, 0.1)] * 7,
        *[("off", 0.1, 1.1)] * 7,
    ]
    scored_df = spark.createDataFrame(rows, "kind string, y double, prediction double")
    expected = [
        ("varies", 4, 0.375, 0.3125, math.sqrt(0.3125), -0.125, 0.75),
        ("perfect", 7, 0.0, 0.0, 0.0, 0.0, 1.0),
        ("off", 7, 1.0, 1.0, 1.0, 1.0, 0.0),
    ]
    assert_rows_equal(regression_errors(scored_df, "y", by=["kind"]), expected)


def test_models_rank_by_error_with_ties_broken_by_input_order(spark):
    df = spark.createDataFrame(
        [(1, 3, 2, 0), (2, 4, 3, 1)], "y int, far int, high int, low int"
    )
    ranked_df = compare_models(df, "y", {"far": "far", "z": "high", "a": df.low})
    assert_rows_equal(
        ranked_df.select("model", "mae", "rank"),
        [("z", 1.0, 1), ("a", 1.0, 2), ("far", 2.0, 3)],
    )
