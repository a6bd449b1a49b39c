"""Test the linear support vector machine against an exact single-machine solver."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fitloom.models import svm_training
from fitloom.models.svm import Hyperplane, LinearSvm
from fitloom.models.svm_training import fit_linear_svm
from fitloom.plans.flowers.classifiers import svm_classifier, svm_hyperplanes
from tests import by_hand
from tests.by_hand import FLOWER_FEATURES
from tests.support import NAN, assert_rows_equal


def make_binary_problem(flowers: pd.DataFrame, class_a: int, class_b: int):
    train_pdf = flowers[~flowers.test & flowers.target.isin([class_a, class_b])]
    return train_pdf[FLOWER_FEATURES].to_numpy(), np.where(
        train_pdf.target == class_b, 1.0, -1.0
    )


def test_two_point_fit_matches_analytic_solution(spark):
    df = spark.createDataFrame([(-1.0, 0), (1.0, 1)], "`x.1` double, y int")
    (plane,) = fit_linear_svm(df, ["x.1"], "y", classes=2, c=0.1, tolerance=1e-8).planes
    assert (plane.weights[0], plane.intercept) == pytest.approx((0.2, 0), abs=1e-4)
    assert (plane.n_train, plane.objective) == pytest.approx((2, 0.18))


def test_fit_raises_if_not_converged_within_max_passes(spark, monkeypatch):
    monkeypatch.setattr(svm_training, "_MAX_PASSES", 2)
    df = spark.createDataFrame(
        [(-1.0, 0), (0.5, 0), (0.0, 1), (1.0, 1)], "x double, y int"
    )
    with pytest.raises(RuntimeError, match="after 2 passes"):
        fit_linear_svm(df, ["x"], "y", classes=2)


def test_constant_feature_yields_intercept_only_model(spark):
    df = spark.createDataFrame([(1.0, 0)] * 3 + [(1.0, 2)] * 7, "x double, y int")
    svm = fit_linear_svm(df, ["x"], "y", classes=3)
    assert [(p.class_a, p.class_b) for p in svm.planes] == [(0, 2)]
    assert svm.planes[0].objective == pytest.approx(6, rel=1e-3)
    assert {row.prediction for row in svm.transform(df).collect()} == {2}


@pytest.mark.parametrize("codes", [[1], [2], [1, 2], [0, 2]])
def test_classes_absent_from_training_data_are_never_predicted(spark, codes):
    df = spark.createDataFrame(
        [(4.0 * code, code) for code in codes], "x double, y int"
    )
    svm = fit_linear_svm(df, ["x"], "y", classes=3, tolerance=0.1)
    restored_svm = LinearSvm.from_table(svm.to_table(spark, "svm", 3), "svm", ["x"], 3)
    for model in (svm, restored_svm):
        assert_rows_equal(
            model.transform(df).select("y", "prediction"), zip(codes, codes)
        )


def test_tied_vote_and_zero_margin_predict_lowest_class(spark):
    planes = (
        Hyperplane(0, 1, [1.0], 0.0),
        Hyperplane(0, 2, [-1.0], 0.0),
        Hyperplane(1, 2, [1.0], 0.0),
    )
    df = spark.createDataFrame([(1.0,), (0.0,), (NAN,)], "x double")
    scored_rows = LinearSvm(("x",), (0, 1, 2), planes).transform(df).collect()
    assert [row[1:] for row in scored_rows] == [
        ([1, -1, 1], 0),
        ([0, 0, 0], 0),
        (None, None),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_hyperplanes_reach_the_optimal_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flowers = by_hand.load_valid_flowers(data_dir)
    planes = svm_hyperplanes(spark, data_dir).collect()
    assert [plane[:2] for plane in planes] == [(0, 1), (0, 2), (1, 2)]
    for class_a, class_b, n_train, weights, intercept, objective in planes:
        x, signs = make_binary_problem(flowers, class_a, class_b)
        optimum = by_hand.hinge_objective(x, signs, *by_hand.fit_svm_smo(x, signs))
        assert n_train == len(x)
        assert objective == pytest.approx(
            by_hand.hinge_objective(x, signs, weights, intercept)
        )
        assert objective == pytest.approx(optimum, rel=1e-4)


def test_predictions_agree_with_the_optimal_hyperplanes(spark, medium_dir):
    flowers = by_hand.load_valid_flowers(medium_dir)
    test_pdf = flowers[flowers.test].sort_values("flower_id")
    votes = np.zeros((len(test_pdf), 3))
    for class_a, class_b in combinations(range(3), 2):
        weights, intercept = by_hand.fit_svm_smo(
            *make_binary_problem(flowers, class_a, class_b)
        )
        votes += np.eye(3)[
            np.where(
                test_pdf[FLOWER_FEATURES] @ weights + intercept > 0, class_b, class_a
            )
        ]
    actual = svm_classifier(spark, medium_dir).orderBy("flower_id").toPandas()
    assert actual.flower_id.tolist() == test_pdf.flower_id.tolist()
    assert (actual.prediction == votes.argmax(axis=1)).mean() >= 0.998
