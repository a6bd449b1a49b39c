"""Registry of the queries and jobs available from the CLI, keyed by name."""

from fitloom.plans import model_export, wide_matrix
from fitloom.plans.flowers import (
    classification_job,
    classifiers,
    guesses,
    model_audit,
    profile_job,
)
from fitloom.plans.flowers import features as flower_features
from fitloom.plans.flowers import profile as flower_profile
from fitloom.plans.flowers import saved_models as flower_models
from fitloom.plans.houses import (
    changes,
    estimates,
    ingest,
    linear_prices,
    price_job,
    regressors,
)
from fitloom.plans.houses import features as house_features
from fitloom.plans.houses import profile as house_profile
from fitloom.plans.houses import saved_models as price_models
from fitloom.streaming import guesses as guess_streams
from fitloom.streaming import learning, readings, sales

_REGISTERED_JOBS = (
    classification_job.flower_classification_job,
    price_job.house_price_job,
    profile_job.flower_profile_job,
    classification_job.apply_flower_study,
    price_job.apply_price_study,
    model_export.export_trained_models,
    flower_features.matrix_to_table,
    flower_features.decode_species,
    flower_features.petal_features,
    flower_features.standard_scaling,
    flower_profile.preview_flowers,
    flower_profile.species_means,
    flower_profile.flower_correlations,
    flower_profile.flower_histograms,
    flower_profile.species_densities,
    flower_profile.species_pair_bins,
    flower_profile.sepal_scatter_points,
    flower_profile.species_separation,
    flower_profile.approx_species_densities,
    flower_profile.scatter_sample,
    classifiers.neural_classifier,
    classifiers.forest_classifier,
    classifiers.svm_classifier,
    classifiers.forest_feature_importance,
    classifiers.forest_depth_curve,
    classifiers.svm_hyperplanes,
    classifiers.classifier_training_history,
    classifiers.label_new_flowers,
    classifiers.derived_feature_ablation,
    guesses.most_probable_class,
    guesses.model_accuracy,
    guesses.loss_and_accuracy,
    guesses.generalization_gap,
    guesses.confusion_counts,
    guesses.per_class_report,
    guesses.anomalous_flowers,
    flower_models.score_saved_flower_network,
    flower_models.score_saved_forest,
    flower_models.score_saved_svm,
    flower_models.measurement_shift_stability,
    flower_models.resumed_network_training,
    model_audit.saved_classifier_report,
    model_audit.suspect_labels,
    ingest.house_csv_ingest,
    ingest.csv_file_round_trip,
    ingest.csv_type_inference,
    house_features.house_feature_matrix,
    house_features.truncate_house_averages,
    house_features.holdout_split,
    house_features.minmax_scaling_and_inverse,
    house_features.growing_table_split,
    house_profile.preview_houses,
    house_profile.house_column_profile,
    house_profile.house_correlations,
    house_profile.price_by_house_size,
    house_profile.approx_feature_quantiles,
    changes.house_upsert,
    changes.scaler_refresh_after_changes,
    regressors.neural_regressor,
    regressors.least_squares_regressor,
    regressors.boosted_regressor,
    regressors.regressor_training_history,
    regressors.boosted_parameter_search,
    linear_prices.ranked_coefficients,
    linear_prices.value_unpriced_houses,
    linear_prices.least_squares_cross_validation,
    linear_prices.town_price_models,
    linear_prices.price_feature_ablation,
    linear_prices.monthly_price_backtest,
    estimates.regression_metrics,
    estimates.model_comparison,
    estimates.price_errors_by_town,
    estimates.approx_error_quantiles,
    price_models.score_saved_price_network,
    price_models.score_saved_boosted_trees,
    price_models.saved_regressor_comparison,
    price_models.network_fine_tuning,
    wide_matrix.wide_matrix_correlations,
    readings.stream_flower_ingest,
    readings.stream_species_means,
    readings.stream_flower_scoring,
    guess_streams.stream_daily_accuracy,
    sales.stream_csv_ingest,
    sales.stream_estimate_errors,
    learning.stream_least_squares,
    learning.stream_network_updates,
)

JOBS = {job.__name__: job for job in _REGISTERED_JOBS}
