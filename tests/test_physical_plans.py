"""Tests for physical plan properties that go unnoticed on small tables but matter at scale."""

import re

import pytest

from fitloom.catalog import JOBS
from fitloom.plans.flowers import classifiers
from fitloom.plans.houses import regressors
from fitloom.studies.stages import with_settings

ROW_WISE_QUERIES = (
    "decode_species",
    "petal_features",
    "standard_scaling",
    "house_feature_matrix",
    "truncate_house_averages",
    "growing_table_split",
    "minmax_scaling_and_inverse",
    "score_saved_flower_network",
    "score_saved_forest",
    "score_saved_svm",
    "score_saved_price_network",
    "score_saved_boosted_trees",
    "suspect_labels",
)

AGGREGATE_QUERIES = (
    "species_means",
    "flower_correlations",
    "flower_histograms",
    "species_densities",
    "species_pair_bins",
    "species_separation",
    "scatter_sample",
    "measurement_shift_stability",
    "saved_classifier_report",
    "house_column_profile",
    "approx_feature_quantiles",
    "csv_type_inference",
    "town_price_models",
    "monthly_price_backtest",
    "wide_matrix_correlations",
    "confusion_counts",
    "per_class_report",
    "anomalous_flowers",
    "model_comparison",
    "price_errors_by_town",
)


@pytest.fixture
def plan(spark, configured, small_dir, plan_of):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return plan_of(JOBS[name](spark, small_dir))

    return explain


def columns_read(plan_text: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: (.*)", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_scan_once_without_shuffle(plan, name):
    plan_text = plan(name)
    assert len(columns_read(plan_text)) == 1
    assert not re.search("Exchange|BatchEvalPython", plan_text)


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_aggregations_scan_each_table_once_without_cross_joins(plan, name):
    plan_text = plan(name)
    scan_locations = re.findall(r"Location: .*", plan_text)
    assert len(scan_locations) == len(set(scan_locations))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
    )
    assert not any("address" in columns for columns in columns_read(plan_text))


@pytest.mark.parametrize(
    "name, models", [("score_saved_forest", 1), ("suspect_labels", 1)]
)
def test_model_is_applied_once_when_output_is_reused(plan, name, models):
    assert len(re.findall(r"score\(", plan(name))) == models


def test_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("model_accuracy")
    assert sorted(columns_read(plan_text), key=len) == [
        {"flower_id", "target"},
        {"guess_id", "flower_id", "model_name", "guessed"},
    ]
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan_text))
    assert (
        "IsNotNull(guessed)" in pushed_filters
        and "LessThanOrEqual(target,2)" in pushed_filters
    )


def test_per_flower_aggregation_reuses_join_partitioning(plan):
    assert len(re.findall(r"\) Exchange", plan("anomalous_flowers"))) == 2


def test_preview_uses_top_k(plan):
    assert "TakeOrderedAndProject" in plan("preview_houses")


@pytest.mark.parametrize("name", ["approx_feature_quantiles", "approx_error_quantiles"])
def test_quantile_sketches_do_not_coalesce_partitions(plan, name):
    assert "Coalesce" not in plan(name)


@pytest.mark.parametrize(
    "name, module, reader",
    [
        ("neural_classifier", classifiers, "read_flowers"),
        ("forest_classifier", classifiers, "read_flowers"),
        ("boosted_regressor", regressors, "read_houses"),
    ],
)
def test_training_scans_source_at_most_three_times(
    spark, small_dir, monkeypatch, name, module, reader
):
    source_df = getattr(module, reader)(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ensemble_key = "forest" if module is classifiers else "boosting"
    fast_study = with_settings(
        module.STUDY, {"schedule": {"epochs": 2}, ensemble_key: {"trees": 2}}
    )
    monkeypatch.setattr(module, "STUDY", fast_study)
    monkeypatch.setattr(
        module, reader, lambda *_: source_df.mapInArrow(count_rows, source_df.schema)
    )
    JOBS[name](spark, small_dir).collect()
    assert rows_read.value <= 3 * source_df.count()
