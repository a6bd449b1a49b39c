"""Tests for trained models: holdout metrics, training histories and saved reports."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fitloom.plans import model_export
from fitloom.plans.flowers import classification_job, classifiers, model_audit
from fitloom.plans.flowers.saved_models import resumed_network_training
from fitloom.plans.houses import linear_prices, price_job, regressors
from fitloom.plans.houses import saved_models as price_models
from fitloom.streaming import learning
from tests import by_hand
from tests.by_hand import FLOWER_FEATURES, MEASUREMENTS
from tests.support import (
    assert_rows_equal,
    copy_tables,
    append_input_file,
    load_arrow_table,
    run_sql,
)


@pytest.fixture(scope="module")
def flowers(medium_dir):
    return by_hand.load_valid_flowers(medium_dir)


@pytest.fixture(scope="module")
def houses(medium_dir):
    return by_hand.load_valid_houses(medium_dir)


@pytest.fixture(scope="module")
def linear_r2(houses):
    return by_hand.evaluate_linear_model(houses[~houses.test], houses[houses.test])[
        "r2"
    ]


def assert_stopping_criterion_met(
    history: pd.DataFrame, dataset: pd.DataFrame, max_epochs: int
):
    best_epoch = history.epoch[history.val_loss.idxmin()]
    assert history.epoch.tolist() == list(
        range(1, min(best_epoch + 10, max_epochs) + 1)
    )
    assert set(zip(history.n_train, history.n_test)) == {
        ((~dataset.test).sum(), dataset.test.sum())
    }


def test_neural_classifier(spark, medium_dir, flowers, output_dir):
    scored_df = classifiers.neural_classifier(spark, medium_dir, output_dir)
    splits = flowers.test.map({True: "test", False: "train"})
    assert_rows_equal(
        scored_df.select("flower_id", "side", "target"),
        zip(flowers.flower_id, splits, flowers.target),
    )
    result = scored_df.toPandas()
    probabilities = np.stack(result.probabilities)
    assert np.allclose(probabilities.sum(axis=1), 1) and probabilities.min() >= 0
    assert (probabilities.argmax(axis=1) == result.prediction).all()
    accuracy = (result.prediction == result.target).groupby(result.side).mean()
    assert accuracy["test"] > by_hand.nearest_centroid_accuracy(flowers)
    gap = spark.read.parquet(f"{output_dir}/accuracy_gap").first().gap
    assert gap == pytest.approx(accuracy["train"] - accuracy["test"])
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/loss").select("side", "accuracy"),
        accuracy.items(),
    )


def test_classifier_history(spark, medium_dir, flowers):
    history = classifiers.classifier_training_history(spark, medium_dir).toPandas()
    assert_stopping_criterion_met(history, flowers, 200)
    assert history.index[history.kept].tolist() == [history.val_loss.idxmin()]
    assert history.val_accuracy[
        history.kept
    ].item() > by_hand.nearest_centroid_accuracy(flowers)


def test_forest_classifier(spark, medium_dir, flowers, output_dir):
    result = classifiers.forest_classifier(spark, medium_dir, output_dir).toPandas()
    species_names = (
        load_arrow_table(medium_dir, "species").to_pandas().set_index("target").name
    )
    accuracy = (result.prediction == result.target).mean()
    assert sorted(result.flower_id) == sorted(flowers.flower_id[flowers.test])
    assert (result.prediction.map(species_names) == result.predicted_name).all()
    assert accuracy > by_hand.nearest_centroid_accuracy(flowers)
    report_df = spark.read.parquet(f"{output_dir}/class_report").where(
        "label = 'accuracy'"
    )
    assert_rows_equal(report_df.select("f1", "support"), [(accuracy, len(result))])


def test_petal_features_dominate_forest_importances(spark, medium_dir):
    importances = dict(
        classifiers.forest_feature_importance(spark, medium_dir).collect()
    )
    assert list(importances) == FLOWER_FEATURES and sum(
        importances.values()
    ) == pytest.approx(1)
    assert (
        importances["sepal_length"] + importances["sepal_width"] < 0.4
        and importances["sepal_width"] < 0.15
    )


def test_ablation_variants_beat_nearest_centroid_baseline(spark, medium_dir, flowers):
    raw_flowers = by_hand.load_valid_flowers(medium_dir, standardised=False)
    baselines = {
        "raw": by_hand.nearest_centroid_accuracy(raw_flowers, MEASUREMENTS),
        "scaled": by_hand.nearest_centroid_accuracy(flowers, MEASUREMENTS),
        "derived": by_hand.nearest_centroid_accuracy(flowers),
    }
    result = classifiers.derived_feature_ablation(spark, medium_dir).collect()
    assert [row.variant for row in result] == list(baselines)
    assert all(row.test_accuracy > baselines[row.variant] for row in result)
    assert len({row.test_loss for row in result}) == 3


def test_labelling_new_readings(spark, medium_dir, flowers):
    result = (
        classifiers.label_new_flowers(spark, medium_dir)
        .toPandas()
        .set_index("reading_id")
    )
    feed = (
        load_arrow_table(medium_dir, "flower_feed")
        .to_pandas()
        .drop_duplicates("reading_id")
    )
    well_formed = feed[feed.measurements.str.len() == 4].set_index("reading_id")
    measurements = pd.DataFrame(
        np.stack(well_formed.measurements), well_formed.index, MEASUREMENTS
    )
    valid_readings = by_hand.drop_incomplete_rows(
        by_hand.with_petal_features(measurements), FLOWER_FEATURES
    )
    assert sorted(result.index) == sorted(feed.reading_id)
    assert sorted(result.dropna().index) == sorted(valid_readings.index)
    labels = well_formed.target[valid_readings.index].loc[
        lambda target: target.isin([0, 1, 2])
    ]
    assert (
        result.prediction[labels.index] == labels
    ).mean() > by_hand.nearest_centroid_accuracy(flowers)


def test_flags_injected_label_errors_with_few_false_positives(
    spark, medium_dir, flowers, own_dir
):
    table = load_arrow_table(medium_dir, "flowers")
    mislabelled_ids = set(flowers.flower_id[::12])
    rows = table.to_pandas()
    wrong_labels = (rows.target + 1 + rows.flower_id % 2) % 3
    targets = pa.array(
        rows.target.mask(rows.flower_id.isin(mislabelled_ids), wrong_labels), pa.int64()
    )
    append_input_file(
        own_dir,
        "flowers",
        table.drop_columns("target").append_column("target", targets),
    )

    flagged_before, flagged_after = (
        {row.flower_id for row in model_audit.suspect_labels(spark, data_dir).collect()}
        for data_dir in (medium_dir, own_dir)
    )
    assert 0.002 < len(flagged_before) / len(flowers) < 0.02
    assert len(flagged_after & mislabelled_ids) > 0.85 * len(mislabelled_ids)
    assert len(flagged_after & mislabelled_ids) > 0.97 * len(
        flagged_after - flagged_before
    )


@pytest.mark.parametrize(
    "query", [regressors.neural_regressor, regressors.boosted_regressor]
)
def test_regressor_r2_is_comparable_to_least_squares(
    spark, medium_dir, houses, linear_r2, output_dir, query
):
    scored_df = query(spark, medium_dir, output_dir)
    test_set = houses[houses.test]
    assert_rows_equal(
        scored_df.select("house_id", "price"),
        zip(test_set.house_id, test_set.price),
        rel=0,
        tiny=0,
    )
    result = scored_df.toPandas()
    metrics = by_hand.compute_regression_metrics(result.price, result.prediction)
    assert metrics["r2"] > linear_r2 - 0.02
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/errors").select(*metrics), [metrics.values()]
    )


def test_saved_regressors_against_least_squares(spark, awkward_dir):
    houses = by_hand.load_valid_houses(awkward_dir)
    test_set = houses[houses.test].reset_index(drop=True)
    predictions = {
        "least_squares": by_hand.predict_linear_prices(houses[~houses.test], test_set)
    }
    for name, sql in (
        ("price_net", price_models.NETWORK_VALUATIONS_SQL),
        ("price_boost", price_models.BOOSTED_VALUATIONS_SQL),
    ):
        predictions[name] = test_set.merge(
            run_sql(sql, awkward_dir).to_pandas()
        ).prediction

    scores = [
        (
            name,
            len(test_set),
            *by_hand.compute_regression_metrics(test_set.price, y_pred).values(),
            (y_pred - test_set.price).mean(),
        )
        for name, y_pred in predictions.items()
    ]
    ranked = enumerate(sorted(scores, key=lambda row: row[2]), start=1)
    result_df = price_models.saved_regressor_comparison(spark, awkward_dir)
    result_df = result_df.select(
        "model", "n", "mae", "mse", "rmse", "r2", "bias", "rank"
    )
    assert_rows_equal(result_df, [(*row, rank) for rank, row in ranked])


def test_regressor_history(spark, medium_dir, houses, linear_r2):
    history = regressors.regressor_training_history(spark, medium_dir).toPandas()
    assert_stopping_criterion_met(history, houses, 50)
    scaled_prices = houses.price[houses.test] / np.ptp(houses.price[~houses.test])
    assert 1 - history.val_loss.iloc[-1] / scaled_prices.var(ddof=0) > linear_r2 - 0.02


def test_boosted_parameter_search(spark, medium_dir, houses, linear_r2):
    result = regressors.boosted_parameter_search(spark, medium_dir).toPandas()
    assert sorted(zip(result.max_depth, result.learning_rate)) == [
        (3, 0.1),
        (3, 0.3),
        (5, 0.1),
        (5, 0.3),
    ]
    assert set(zip(result.n_train, result.n_test)) == {
        ((~houses.test).sum(), houses.test.sum())
    }
    assert result.index[result.best].tolist() == [result.mae.idxmin()]
    assert (result.r2 > linear_r2 - 0.05).all()


@pytest.mark.parametrize(
    "query",
    [
        classifiers.neural_classifier,
        classifiers.forest_classifier,
        classifiers.svm_classifier,
        classifiers.classifier_training_history,
        classifiers.forest_feature_importance,
        classifiers.svm_hyperplanes,
        classifiers.derived_feature_ablation,
        regressors.least_squares_regressor,
        regressors.neural_regressor,
        regressors.boosted_regressor,
        regressors.regressor_training_history,
        regressors.boosted_parameter_search,
        linear_prices.ranked_coefficients,
        linear_prices.least_squares_cross_validation,
        linear_prices.price_feature_ablation,
        linear_prices.monthly_price_backtest,
        linear_prices.town_price_models,
        price_models.network_fine_tuning,
        price_models.saved_regressor_comparison,
        resumed_network_training,
        model_audit.suspect_labels,
        classification_job.flower_classification_job,
        price_job.house_price_job,
        model_export.export_trained_models,
        learning.stream_least_squares,
        learning.stream_network_updates,
    ],
)
def test_empty_training_set_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query, source, scored",
    [
        (classifiers.label_new_flowers, "flowers", "flower_feed"),
        (classification_job.apply_flower_study, "flowers", "flower_feed"),
        (price_job.apply_price_study, "house_records", "houses"),
    ],
)
def test_empty_training_set_yields_null_predictions(
    spark, small_dir, own_dir, query, source, scored
):
    append_input_file(own_dir, source, [])
    copy_tables(own_dir, small_dir, scored)
    result = query(spark, own_dir).toPandas()
    assert sorted(result.iloc[:, 0]) == sorted(
        set(load_arrow_table(small_dir, scored)[0].to_pylist())
    )
    assert result.iloc[:, 1:].isna().all(axis=None)
