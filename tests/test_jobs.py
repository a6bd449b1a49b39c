"""End-to-end tests for the study jobs: results, output tables, and resuming after interruption."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from fitloom.plans.flowers import saved_models as flower_models
from fitloom.plans.flowers.classification_job import (
    apply_flower_study,
    flower_classification_job,
)
from fitloom.plans.flowers.profile_job import READING_PROFILE_SQL, flower_profile_job
from fitloom.plans.houses import saved_models as price_models
from fitloom.plans.houses.price_job import apply_price_study, house_price_job
from fitloom.plans.model_export import export_trained_models
from fitloom.studies.classification import ClassificationStudy
from fitloom.studies.regression import RegressionStudy
from tests import by_hand
from tests.by_hand import HOUSE_FEATURES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    copy_tables,
    load_arrow_table,
)

RUN_EPOCH_TARGET = "fitloom.models.network_training.run_epoch"


def read_output(output_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(output_dir, name))


def entries(output_dir: str) -> set[str]:
    return {entry.name for entry in Path(output_dir).iterdir()}


def test_profile_job(spark, awkward_dir, output_dir, stopping_at):
    with stopping_at("histograms"):
        flower_profile_job(spark, awkward_dir, output_dir)
    summary_df = flower_profile_job(spark, awkward_dir, output_dir)
    assert_matches_sql(summary_df, READING_PROFILE_SQL, awkward_dir)

    feed = (
        load_arrow_table(awkward_dir, "flower_feed")
        .to_pandas()
        .drop_duplicates("reading_id")
    )
    n_valid = (feed.measurements.str.len() == 4).sum()
    assert len(read_output(output_dir, "readings")) == n_valid
    assert (
        read_output(output_dir, "wrong_lengths").n_readings.sum() == len(feed) - n_valid
    )
    assert len(read_output(output_dir, "densities")) == 4 * 3 * 200
    assert (
        read_output(output_dir, "pair_counts")
        .groupby(["feature_x", "feature_y"])
        .ngroups
        == 6
    )


def test_classification_job(spark, medium_dir, output_dir, stopping_at, monkeypatch):
    with stopping_at("predictions"):
        flower_classification_job(spark, medium_dir, output_dir)
    monkeypatch.delattr(RUN_EPOCH_TARGET)
    monkeypatch.delattr(ClassificationStudy, "train_forest")
    monkeypatch.delattr(ClassificationStudy, "train_svm")
    summary_df = flower_classification_job(spark, medium_dir, output_dir)

    flowers = by_hand.load_valid_flowers(medium_dir)
    predictions = read_output(output_dir, "predictions")
    scopes = {"all": predictions, **dict(list(predictions.groupby("side")))}
    assert sorted(scopes["test"].flower_id) == sorted(flowers.flower_id[flowers.test])
    expected = []
    for model in ("network", "forest", "svm"):
        for scope, rows in scopes.items():
            is_correct = rows[model] == rows.target
            f1_denominator = rows[model].value_counts() + rows.target.value_counts()
            f1 = 2 * rows.target[is_correct].value_counts() / f1_denominator
            expected.append(
                (
                    model,
                    scope,
                    len(rows),
                    is_correct.sum(),
                    is_correct.mean(),
                    f1.mean(),
                )
            )
            assert is_correct.mean() > by_hand.nearest_centroid_accuracy(flowers)
    assert_rows_equal(summary_df, expected)

    n_invalid = len(load_arrow_table(medium_dir, "flowers")) - len(flowers)
    species_names = set(load_arrow_table(medium_dir, "species")["name"].to_pylist())
    assert read_output(output_dir, "row_counts").n_unusable.item() == n_invalid
    assert set(read_output(output_dir, "confusion").predicted_name) == species_names
    assert len(read_output(output_dir, "class_report")) == 3 * 3 * 6
    assert len(read_output(output_dir, "forest/importances")) == 6
    assert entries(f"{output_dir}/network") == {
        "progress",
        "units",
        "history",
        "loss",
        "accuracy_gap",
    }


def sales_from_records(data_dir: str) -> pd.DataFrame:
    rows = []
    for record in load_arrow_table(data_dir, "house_records").to_pylist():
        try:
            *numeric_fields, _ = fields = next(
                csv.reader([record["csv_text"]], strict=True)
            )
            if len(fields) == 7:
                rows.append([record["record_id"], *map(float, numeric_fields)])
        except (csv.Error, ValueError):
            continue
    sales = pd.DataFrame(rows, columns=["record_id", *HOUSE_FEATURES, "price"])
    return by_hand.with_test_flag(
        by_hand.drop_incomplete_rows(sales, list(sales)), "record_id"
    )


def test_price_job(spark, medium_dir, output_dir, stopping_at, monkeypatch):
    with stopping_at("predictions"):
        house_price_job(spark, medium_dir, output_dir)
    monkeypatch.delattr(RUN_EPOCH_TARGET)
    monkeypatch.delattr(RegressionStudy, "train_booster")
    comparison_df = house_price_job(spark, medium_dir, output_dir)

    sales = sales_from_records(medium_dir)
    train = sales[~sales.test]
    test = sales[sales.test]
    linear_metrics = by_hand.evaluate_linear_model(train, test)
    assert_rows_equal(
        comparison_df.where("model = 'linear'"),
        [("linear", len(train), len(test), *linear_metrics.values())],
    )
    r2_by_model = dict(comparison_df.select("model", "r2").collect())
    assert (
        min(r2_by_model["network"], r2_by_model["boosted"])
        > linear_metrics["r2"] - 0.05
    )

    accepted = read_output(output_dir, "records/status=ok")
    quarantined = read_output(output_dir, "quarantine")
    assert len(accepted) + len(quarantined) == len(
        load_arrow_table(medium_dir, "house_records")
    )
    assert (accepted.whole_rooms.dropna() == accepted.rooms.dropna().astype(int)).all()
    assert read_output(
        output_dir, "linear/coefficients"
    ).coefficient.is_monotonic_decreasing
    min_values = train[[*HOUSE_FEATURES, "price"]].min()
    assert read_output(output_dir, "scaler")["shift"].tolist() == min_values.tolist()


def test_flower_study_classifies_new_readings(spark, medium_dir):
    predictions = (
        apply_flower_study(spark, medium_dir).toPandas().set_index("reading_id")
    )
    feed = (
        load_arrow_table(medium_dir, "flower_feed")
        .to_pandas()
        .drop_duplicates("reading_id")
    )
    labels = (
        feed.merge(load_arrow_table(medium_dir, "species").to_pandas())
        .set_index("reading_id")
        .name
    )
    assert sorted(predictions.index) == sorted(feed.reading_id)
    assert (
        predictions.loc[feed.reading_id[feed.measurements.str.len() != 4]]
        .isna()
        .all(axis=None)
    )
    scored = predictions.reindex(labels.index).dropna()
    baseline_accuracy = by_hand.nearest_centroid_accuracy(
        by_hand.load_valid_flowers(medium_dir)
    )
    assert len(scored) > 0.9 * len(labels)
    assert (scored.eq(labels[scored.index], axis=0).mean() > baseline_accuracy).all()


def test_price_study_predicts_prices_for_new_houses(spark, medium_dir):
    predictions = apply_price_study(spark, medium_dir).toPandas()
    houses = load_arrow_table(medium_dir, "houses").to_pandas()
    sales = sales_from_records(medium_dir)
    complete_houses = by_hand.drop_incomplete_rows(houses, HOUSE_FEATURES).merge(
        predictions
    )
    assert len(predictions) == len(houses) and len(predictions.dropna()) == len(
        complete_houses
    )
    expected = by_hand.predict_linear_prices(sales[~sales.test], complete_houses)
    assert complete_houses.linear_prediction.tolist() == pytest.approx(
        expected.tolist()
    )
    priced = by_hand.drop_incomplete_rows(complete_houses, ["price"])
    linear_r2, *other_r2_scores = (
        by_hand.compute_regression_metrics(priced.price, priced[column])["r2"]
        for column in predictions.columns[1:]
    )
    assert min(other_r2_scores) > linear_r2 - 0.05


def test_exported_models_can_replace_saved_models(spark, medium_dir, output_dir):
    exported = export_trained_models(spark, medium_dir, output_dir).toPandas()
    row_counts = exported.table_name.value_counts()
    assert (row_counts["saved_scalers"], row_counts["saved_units"]) == (12, 47)
    assert exported.unit_id.dropna().is_unique and exported.node_id.dropna().is_unique
    nodes = exported.dropna(subset="tree")
    assert nodes.groupby("model_name").tree.nunique().tolist() == [100, 100]

    copy_tables(output_dir, medium_dir, "flowers", "houses")
    flowers = by_hand.load_valid_flowers(medium_dir)
    houses = by_hand.load_valid_houses(medium_dir)
    for score_fn in (
        flower_models.score_saved_flower_network,
        flower_models.score_saved_forest,
        flower_models.score_saved_svm,
    ):
        scored = flowers[flowers.test].merge(score_fn(spark, output_dir).toPandas())
        assert (
            scored.prediction == scored.target
        ).mean() > by_hand.nearest_centroid_accuracy(flowers)
    linear_metrics = by_hand.evaluate_linear_model(
        houses[~houses.test], houses[houses.test]
    )
    for score_fn in (
        price_models.score_saved_price_network,
        price_models.score_saved_boosted_trees,
    ):
        scored = houses[houses.test].merge(score_fn(spark, output_dir).toPandas())
        r2 = by_hand.compute_regression_metrics(scored.price, scored.prediction)["r2"]
        assert r2 == pytest.approx(linear_metrics["r2"], abs=0.02)
