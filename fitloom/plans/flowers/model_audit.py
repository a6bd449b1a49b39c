"""Evaluate the saved classifiers and audit the flower dataset for label errors."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.labels import class_name
from fitloom.models.label_audit import find_suspect_labels
from fitloom.operators.classification_metrics import (
    classification_report,
    outcome_counts,
)
from fitloom.plans.flowers import saved_models
from fitloom.plans.flowers.data import (
    NUM_CLASSES,
    FEATURES,
    STUDY,
    read_flowers,
    read_species_names,
)
from fitloom.plans.flowers.saved_models import FOREST, NETWORK, SVM
from fitloom.plans.runs import empty_without_training_rows
from fitloom.plans.sql_parts import class_report_sql

_LOADERS = {
    NETWORK: saved_models.saved_network,
    FOREST: saved_models.saved_forest,
    SVM: saved_models.saved_svm,
}


def saved_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved classifier's precision, recall and F1 on the dataset, with summary rows."""
    classified = _classify_with_saved_models(spark, data_dir)
    unpivoted = classified.unpivot("target", [*_LOADERS], "model_name", "prediction")
    counts = outcome_counts(unpivoted, "target", by=["model_name"])
    return classification_report(
        counts, read_species_names(spark, data_dir), by=["model_name"]
    )


@empty_without_training_rows(
    "flower_id bigint, name string, suggested_name string, confidence double"
)
def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flowers for label review when another species is predicted with high confidence.

    ``confidence`` is that species' probability under a forest trained without the flower.
    """
    species_names = read_species_names(spark, data_dir)
    usable = read_flowers(spark, data_dir).filter(STUDY.is_usable())
    return find_suspect_labels(usable, FEATURES, "target", NUM_CLASSES).select(
        "flower_id",
        class_name("target", species_names).alias("name"),
        class_name("suggested", species_names).alias("suggested_name"),
        "confidence",
    )


def _classify_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable flowers, adding a prediction column named after each model."""
    usable = read_flowers(spark, data_dir).filter(STUDY.is_usable())
    flowers = saved_models.load_saved_scaler(spark, data_dir).transform(usable)
    for model_name, load_model in _LOADERS.items():
        flowers = load_model(spark, data_dir).transform(flowers, model_name)
    return flowers


_CLASSIFIED_SQL = f"""(
    SELECT flower_id, target, probabilities, n.prediction AS {NETWORK},
           f.prediction AS {FOREST}, s.prediction AS {SVM}
    FROM flowers JOIN ({saved_models.NETWORK_SCORES_SQL}) n USING (flower_id)
    JOIN ({saved_models.FOREST_SCORES_SQL}) f USING (flower_id)
    JOIN ({saved_models.SVM_SCORES_SQL}) s USING (flower_id)
    WHERE target IN (0, 1, 2))"""

SAVED_CLASSIFIER_REPORT_SQL = class_report_sql(
    f"SELECT * FROM {_CLASSIFIED_SQL} UNPIVOT (guessed FOR model_name IN ({', '.join(_LOADERS)}))"
)
