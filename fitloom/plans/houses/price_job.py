"""Restartable jobs that run the housing study end to end and score other houses with it."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import with_truncated
from fitloom.plans.houses import ingest
from fitloom.plans.houses.data import FEATURES, STUDY, TRUNCATED_COLUMNS, read_houses
from fitloom.plans.runs import (
    empty_without_training_rows,
    null_without_training_rows,
    open_run,
)
from fitloom.sources.folders import OutputFolder
from fitloom.sources.tables import read_table
from fitloom.studies.finished import load_study
from fitloom.studies.stages import with_settings


@empty_without_training_rows(
    "model string, n_train bigint, n_test bigint, mae double, mse double, rmse double, r2 double"
)
def house_price_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Load raw CSV records, train all three regressors on one split and compare them in dollars.

    Writes ``records`` (typed, with truncated age, rooms and bedrooms), ``quarantine``, and the
    stages listed in ``RegressionStudy.run``. ``settings`` overrides the study's defaults, e.g.
    ``{"hidden": [20, 10], "boosting": {"trees": 300}}``.
    """
    output = open_run(spark, data_dir, output_dir, "house_price_job", ["house_records"])
    return _run_experiment(
        read_table(spark, data_dir, "house_records"), output, settings
    )


def apply_price_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Run the housing study on the raw records and score every house with its three regressors.

    Writes ``study``, the only artifact loaded for scoring, and ``valuations`` in dollars.
    """
    output = open_run(
        spark, data_dir, output_dir, "apply_price_study", ["house_records", "houses"]
    )

    def predict(houses: DataFrame) -> DataFrame:
        _run_experiment(
            read_table(spark, data_dir, "house_records"),
            output.child("study"),
            settings,
        )
        return load_study(spark, output.location("study")).transform(houses)

    schema = (
        "house_id bigint, linear_prediction double, network_prediction double, "
        "boosted_prediction double"
    )
    houses = read_houses(spark, data_dir).select("house_id", *FEATURES)
    return output.write(
        "valuations", null_without_training_rows(predict, houses, schema)
    )


def _run_experiment(
    raw_df: DataFrame, output: OutputFolder, settings: Mapping | None
) -> DataFrame:
    study = with_settings(replace(STUDY, key="record_id"), settings)
    records = ingest.load_records(
        output, with_truncated(ingest.parse_sales(raw_df), TRUNCATED_COLUMNS)
    )
    return study.run(ingest.accepted(records), output)
