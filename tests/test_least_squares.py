"""Tests for least squares and the queries built on it, using NumPy's solver as the reference."""

import numpy as np
import pandas as pd
import pytest

from fitloom.models.examples import NoTrainingRows
from fitloom.models.least_squares import (
    LinearModel,
    fit_linear_regression,
    fit_per_group,
)
from fitloom.plans.houses import linear_prices
from fitloom.plans.houses.regressors import least_squares_regressor
from fitloom.streaming.learning import stream_least_squares
from tests import by_hand
from tests.by_hand import HOUSE_FEATURES
from tests.support import NAN, assert_rows_equal, append_input_file, load_arrow_table

FEATURES = ["a.1", "b", "c"]


def make_ill_conditioned_designs() -> dict[str, pd.DataFrame]:
    rng = np.random.default_rng(0)
    x = rng.normal([6e4, 6, 0], [1e4, 1, 1e-3], (60, 3))
    base = pd.DataFrame(x, columns=FEATURES).assign(
        y=x @ [2, -3e3, 1e6] + rng.normal(size=60)
    )
    # Limit binary precision so that a sum of columns is exactly collinear with those columns.
    quantized = (base * 2**20).round() / 2**20
    return {
        "plain": base,
        "copied": base.assign(c=base.b),
        "rescaled": base.assign(b=base["a.1"] / 8_192),
        "summed": quantized.assign(c=quantized["a.1"] / 1_024 + quantized.b),
        "constant feature": base.assign(b=0.1),
        "constant label": base.assign(y=0.1),
        "two rows": base[:2],
        "one row repeated": base.iloc[[0] * 9],
    }


def assert_is_least_squares(slopes, intercept, design):
    expected_slopes, expected_intercept = by_hand.exact_least_squares(
        design[FEATURES], design.y
    )
    assert slopes == pytest.approx(expected_slopes, rel=1e-7, abs=1e-9)
    assert intercept == pytest.approx(expected_intercept, rel=1e-7, abs=1e-7)


@pytest.mark.parametrize("name", make_ill_conditioned_designs())
def test_fit_returns_minimum_norm_slopes(spark, name):
    design = make_ill_conditioned_designs()[name]
    model = fit_linear_regression(spark.createDataFrame(design), FEATURES, "y")
    assert_is_least_squares(model.slopes, model.intercept, design)
    assert LinearModel.from_table(model.to_table(spark), FEATURES) == model


def test_fit_per_group_handles_groups_of_different_rank(spark):
    designs = make_ill_conditioned_designs()
    df = spark.createDataFrame(
        pd.concat(design.assign(kind=name) for name, design in designs.items())
    )
    fits = {
        row.kind: row for row in fit_per_group(df, FEATURES, "y", ["kind"], 3).collect()
    }
    assert set(fits) == set(designs) - {"two rows"}
    assert fits["constant label"].r2 == 1.0
    for name, fit in fits.items():
        assert_is_least_squares(fit.slopes, fit.intercept, designs[name])


def test_overflow_does_not_affect_other_groups(spark):
    rows = [
        ("sound", 1.0, 3.0),
        ("sound", 2.0, 5.0),
        ("huge", 1.0, 1.0),
        ("huge", 1e200, 2.0),
    ]
    df = spark.createDataFrame(rows, "kind string, x double, y double")
    expected = [("sound", 2, 1.0, [2.0], 1.0), ("huge", 2, NAN, [NAN], NAN)]
    assert_rows_equal(fit_per_group(df, ["x"], "y", ["kind"]), expected)
    with pytest.raises(OverflowError):
        fit_linear_regression(df, ["x"], "y")


def test_fit_raises_without_complete_rows(spark):
    with pytest.raises(NoTrainingRows):
        fit_linear_regression(
            spark.createDataFrame([(1.0, None)], "x double, y double"), ["x"], "y"
        )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def houses(data_dir):
    return by_hand.load_valid_houses(data_dir)


def test_holdout_predictions_and_error_report(spark, data_dir, houses, output_dir):
    train = houses[~houses.test]
    test = houses[houses.test]
    expected = zip(
        test.house_id, test.price, by_hand.predict_linear_prices(train, test)
    )
    assert_rows_equal(least_squares_regressor(spark, data_dir, output_dir), expected)
    report_df = spark.read.parquet(f"{output_dir}/errors").select(
        "mae", "mse", "rmse", "r2"
    )
    assert_rows_equal(report_df, [by_hand.evaluate_linear_model(train, test).values()])


def test_coefficients_rank_by_signed_value(spark, data_dir, houses):
    train = houses[~houses.test]
    slopes, _ = by_hand.least_squares(train[HOUSE_FEATURES], train.price)
    expected = zip(HOUSE_FEATURES, slopes, (-slopes).argsort().argsort() + 1)
    assert_rows_equal(linear_prices.ranked_coefficients(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, houses):
    folds = houses.house_id.map(lambda key: int(by_hand.digest(key)[:8], 16) % 5)
    expected = []
    for fold, test in houses.groupby(folds):
        metrics = by_hand.evaluate_linear_model(houses[folds != fold], test)
        expected.append(
            (
                fold,
                len(houses) - len(test),
                len(test),
                metrics["mae"],
                metrics["rmse"],
                metrics["r2"],
            )
        )
    assert_rows_equal(
        linear_prices.least_squares_cross_validation(spark, data_dir), expected
    )


def test_feature_ablation(spark, data_dir, houses):
    train = houses[~houses.test]
    test = houses[houses.test]
    expected = []
    for dropped_feature in ["none", *HOUSE_FEATURES]:
        features = [name for name in HOUSE_FEATURES if name != dropped_feature]
        expected.append(
            (
                dropped_feature,
                len(test),
                *by_hand.evaluate_linear_model(train, test, features).values(),
            )
        )
    assert_rows_equal(linear_prices.price_feature_ablation(spark, data_dir), expected)


def test_backtest_by_utc_month(spark, configured, data_dir, houses):
    dated_sales = houses.dropna(subset="sold_at")
    months = dated_sales.sold_at.map(lambda timestamp: timestamp.date().replace(day=1))
    expected = []
    for month, test in dated_sales.groupby(months):
        if len(train := dated_sales[months < month]) >= 100:
            metrics = by_hand.evaluate_linear_model(train, test)
            expected.append(
                (month, len(train), len(test), metrics["mae"], metrics["r2"])
            )
    with configured({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows_equal(
            linear_prices.monthly_price_backtest(spark, data_dir), expected
        )


def test_town_models(spark, data_dir, houses):
    expected = []
    for town_id, town_houses in houses.groupby("town_id"):
        if len(town_houses) >= 30:
            slopes, intercept = by_hand.least_squares(
                town_houses[HOUSE_FEATURES], town_houses.price
            )
            r2 = by_hand.evaluate_linear_model(town_houses, town_houses)["r2"]
            expected.append((int(town_id), len(town_houses), intercept, *slopes, r2))
    assert_rows_equal(linear_prices.town_price_models(spark, data_dir), expected)


def test_predicts_prices_for_unpriced_houses(spark, data_dir, houses):
    all_houses = load_arrow_table(data_dir, "houses").to_pandas()
    unpriced = all_houses[~np.isfinite(all_houses.price)]
    predictions = by_hand.predict_linear_prices(
        houses, by_hand.drop_incomplete_rows(unpriced, HOUSE_FEATURES)
    )
    expected = zip(unpriced.house_id, map(predictions.get, unpriced.index))
    assert_rows_equal(linear_prices.value_unpriced_houses(spark, data_dir), expected)


def test_predicted_price_is_null_without_sales(spark, own_dir):
    append_input_file(
        own_dir, "houses", [{"house_id": 1, **dict.fromkeys(HOUSE_FEATURES, 1.0)}]
    )
    assert_rows_equal(linear_prices.value_unpriced_houses(spark, own_dir), [(1, None)])


def test_streaming_fit_matches_batch_fit(spark, data_dir, houses):
    slopes, intercept = by_hand.least_squares(houses[HOUSE_FEATURES], houses.price)
    terms = [("intercept", intercept), *zip(HOUSE_FEATURES, slopes)]
    assert_rows_equal(
        stream_least_squares(spark, data_dir), [(*term, len(houses)) for term in terms]
    )
