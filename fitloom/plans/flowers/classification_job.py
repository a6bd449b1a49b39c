"""The end-to-end flower study as a restartable job, plus batch inference on new readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.flowers.data import (
    STUDY,
    read_distinct_readings,
    read_flowers,
    read_species_names,
)
from fitloom.plans.runs import (
    empty_without_training_rows,
    null_without_training_rows,
    open_run,
)
from fitloom.studies.finished import load_study
from fitloom.studies.stages import with_settings


@empty_without_training_rows(
    "model string, scope string, n_rows bigint, n_correct bigint, accuracy double, macro_f1 double"
)
def flower_classification_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Train all three classifiers on one split and return metrics for train, test and all rows.

    Validates the input columns, derives the petal features and writes the stages listed in
    ``ClassificationStudy.run``. ``settings`` overrides the study's defaults, for example
    ``{"scale_on": "train", "forest": {"trees": 50}}``.
    """
    flowers = read_flowers(spark, data_dir)
    class_names = read_species_names(spark, data_dir)
    job = "flower_classification_job"
    output = open_run(spark, data_dir, output_dir, job, ["flowers", "species"])
    return with_settings(STUDY, settings).run(flowers, class_names, output)


def apply_flower_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Run the flower study and predict each reading's species with all three classifiers.

    Writes ``study`` and ``predictions``. Scoring loads only the saved study.
    """
    inputs = ["flowers", "flower_feed", "species"]
    output = open_run(spark, data_dir, output_dir, "apply_flower_study", inputs)
    flowers = read_flowers(spark, data_dir)
    class_names = read_species_names(spark, data_dir)

    def predict(readings: DataFrame) -> DataFrame:
        with_settings(STUDY, settings).run(flowers, class_names, output.child("study"))
        return load_study(spark, output.location("study")).transform(readings)

    schema = (
        "reading_id bigint, network_name string, forest_name string, svm_name string"
    )
    predictions = null_without_training_rows(
        predict, read_distinct_readings(spark, data_dir), schema
    )
    return output.write("predictions", predictions)
