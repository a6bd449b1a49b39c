"""Test every query with a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from fitloom.plans import wide_matrix
from fitloom.plans.flowers import features as flower_features
from fitloom.plans.flowers import guesses, model_audit, profile_job
from fitloom.plans.flowers import profile as flower_profile
from fitloom.plans.flowers import saved_models as flower_models
from fitloom.plans.houses import changes, estimates, ingest
from fitloom.plans.houses import features as house_features
from fitloom.plans.houses import profile as house_profile
from fitloom.plans.houses import saved_models as price_models
from fitloom.streaming import guesses as guess_streams
from fitloom.streaming import readings, sales
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    changes.house_upsert: changes.CURRENT_HOUSES_SQL,
    changes.scaler_refresh_after_changes: changes.REFRESHED_STATISTICS_SQL,
    estimates.model_comparison: estimates.MODEL_COMPARISON_SQL,
    estimates.price_errors_by_town: estimates.PRICE_ERRORS_BY_TOWN_SQL,
    estimates.regression_metrics: estimates.REGRESSION_METRICS_SQL,
    flower_features.decode_species: flower_features.DECODE_SPECIES_SQL,
    flower_features.matrix_to_table: flower_features.MATRIX_TO_TABLE_SQL,
    flower_features.petal_features: flower_features.PETAL_FEATURES_SQL,
    flower_features.standard_scaling: flower_features.STANDARD_SCALING_SQL,
    flower_models.score_saved_flower_network: flower_models.NETWORK_SCORES_SQL,
    flower_models.score_saved_forest: flower_models.FOREST_SCORES_SQL,
    flower_models.score_saved_svm: flower_models.SVM_SCORES_SQL,
    flower_profile.flower_correlations: flower_profile.FLOWER_CORRELATIONS_SQL,
    flower_profile.flower_histograms: flower_profile.FLOWER_HISTOGRAMS_SQL,
    flower_profile.preview_flowers: flower_profile.PREVIEW_FLOWERS_SQL,
    flower_profile.scatter_sample: flower_profile.SCATTER_SAMPLE_SQL,
    flower_profile.sepal_scatter_points: flower_profile.SEPAL_SCATTER_POINTS_SQL,
    flower_profile.species_densities: flower_profile.SPECIES_DENSITIES_SQL,
    flower_profile.species_means: flower_profile.SPECIES_MEANS_SQL,
    flower_profile.species_pair_bins: flower_profile.SPECIES_PAIR_BINS_SQL,
    flower_profile.species_separation: flower_profile.SPECIES_SEPARATION_SQL,
    guess_streams.stream_daily_accuracy: guess_streams.DAILY_ACCURACY_SQL,
    guesses.anomalous_flowers: guesses.ANOMALOUS_FLOWERS_SQL,
    guesses.confusion_counts: guesses.CONFUSION_COUNTS_SQL,
    guesses.generalization_gap: guesses.GENERALIZATION_GAP_SQL,
    guesses.loss_and_accuracy: guesses.LOSS_AND_ACCURACY_SQL,
    guesses.model_accuracy: guesses.MODEL_ACCURACY_SQL,
    guesses.most_probable_class: guesses.MOST_PROBABLE_CLASS_SQL,
    guesses.per_class_report: guesses.PER_CLASS_REPORT_SQL,
    house_features.growing_table_split: house_features.GROWING_TABLE_SPLIT_SQL,
    house_features.holdout_split: house_features.HOLDOUT_SPLIT_SQL,
    house_features.house_feature_matrix: house_features.HOUSE_FEATURE_MATRIX_SQL,
    house_features.minmax_scaling_and_inverse: house_features.MINMAX_SCALING_SQL,
    house_features.truncate_house_averages: house_features.TRUNCATED_AVERAGES_SQL,
    house_profile.house_column_profile: house_profile.HOUSE_COLUMN_PROFILE_SQL,
    house_profile.house_correlations: house_profile.HOUSE_CORRELATIONS_SQL,
    house_profile.preview_houses: house_profile.PREVIEW_HOUSES_SQL,
    house_profile.price_by_house_size: house_profile.PRICE_BY_HOUSE_SIZE_SQL,
    ingest.csv_file_round_trip: ingest.EXPORTED_HOUSES_SQL,
    ingest.csv_type_inference: ingest.FIELD_TYPES_SQL,
    ingest.house_csv_ingest: ingest.PARSED_RECORDS_SQL,
    model_audit.saved_classifier_report: model_audit.SAVED_CLASSIFIER_REPORT_SQL,
    price_models.score_saved_boosted_trees: price_models.BOOSTED_VALUATIONS_SQL,
    price_models.score_saved_price_network: price_models.NETWORK_VALUATIONS_SQL,
    profile_job.flower_profile_job: profile_job.READING_PROFILE_SQL,
    readings.stream_flower_ingest: readings.VALIDATED_READINGS_SQL,
    readings.stream_flower_scoring: readings.SCORED_READINGS_SQL,
    readings.stream_species_means: readings.READING_MEANS_SQL,
    sales.stream_csv_ingest: sales.FILE_RECORD_COUNTS_SQL,
    sales.stream_estimate_errors: sales.ESTIMATE_ERRORS_WITHIN_WINDOW_SQL,
    wide_matrix.wide_matrix_correlations: wide_matrix.WIDE_MATRIX_CORRELATIONS_SQL,
}

# Settings that expose hidden assumptions: no automatic broadcast joins, many tasks, tiny Arrow
# batches, and a time zone whose date boundaries differ from UTC's.
ADVERSARIAL_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_duckdb_on_typical_tables(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


@parametrize_queries
def test_matches_duckdb_on_edge_case_tables(spark, configured, awkward_dir, query):
    with configured(ADVERSARIAL_SESSION_CONF):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_duckdb_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
