"""Scoring, evaluation and network fine-tuning with the saved price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import all_finite
from fitloom.models.network import Network
from fitloom.models.network_progress import Progress
from fitloom.models.network_training import train_full_batch
from fitloom.models.trees import TreeEnsemble
from fitloom.operators.regression_metrics import compare_models
from fitloom.operators.scaling import Scaler
from fitloom.plans.houses.data import FEATURES, NUMERIC_COLUMNS, STUDY, read_houses
from fitloom.plans.runs import empty_without_training_rows, open_run
from fitloom.plans.sql_parts import (
    leaf_values_sql,
    standardized_inputs_sql,
    forward_pass_sql,
)
from fitloom.sources.tables import read_table

NETWORK, BOOSTER = "price_net", "price_boost"

_TUNING_STEPS = 20


def score_saved_price_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every house's price with the saved network, in scaled units and dollars."""
    houses = read_houses(spark, data_dir)
    scaler = _load_saved_scaler(spark, data_dir)
    scored = STUDY.predict(
        houses, scaler, prediction=_load_saved_network(spark, data_dir)
    )
    return scored.select("house_id", "prediction_scaled", "prediction")


def score_saved_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every house's price with the saved boosted trees, in scaled units and dollars.

    ``n_broken`` counts trees whose traversal reaches no leaf. If nonzero, the prediction is null.
    """
    scaler = _load_saved_scaler(spark, data_dir)
    houses = scaler.only(FEATURES).transform(read_houses(spark, data_dir))
    scored = _load_saved_booster(spark, data_dir).transform(
        houses, "prediction_scaled", "n_broken"
    )
    prediction = scaler.restored("prediction_scaled", "price").alias("prediction")
    return scored.select("house_id", "prediction_scaled", prediction, "n_broken")


@empty_without_training_rows(
    "model string, n bigint, mae double, mse double, rmse double, bias double, r2 double, rank int"
)
def saved_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both saved models with a new least-squares fit on the test set, in dollars."""
    split = STUDY.split(read_houses(spark, data_dir))
    models = {
        NETWORK: _load_saved_network(spark, data_dir),
        BOOSTER: _load_saved_booster(spark, data_dir),
    }
    predictions = STUDY.train_linear(split.train).transform(split.test, "least_squares")
    predictions = STUDY.predict(
        predictions, _load_saved_scaler(spark, data_dir), **models
    )
    return compare_models(
        predictions, "price", {name: name for name in ("least_squares", *models)}
    )


@empty_without_training_rows("step int, n bigint, loss double, mae double")
def network_fine_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved network for 20 full-batch steps. Writes the new weights to ``units``."""
    input_tables = ["houses", "saved_units", "saved_scalers"]
    output = open_run(spark, data_dir, output_dir, "network_fine_tuning", input_tables)
    sales = read_houses(spark, data_dir).filter(all_finite(NUMERIC_COLUMNS))
    scaled = _load_saved_scaler(spark, data_dir).transform(sales)
    initial_state = Progress.start(_load_saved_network(spark, data_dir))
    final_state = train_full_batch(scaled, initial_state, "price", _TUNING_STEPS)
    output.write("units", final_state.learner.network.to_table(spark, NETWORK))
    history = final_state.history_table(spark, "step")
    return history.select("step", F.col("n_train").alias("n"), "loss", "mae")


def _load_saved_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return Scaler.from_table(
        read_table(spark, data_dir, "saved_scalers"), NUMERIC_COLUMNS
    )


def _load_saved_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_table(
        read_table(spark, data_dir, "saved_units"), NETWORK, FEATURES
    )


def _load_saved_booster(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(
        read_table(spark, data_dir, "saved_trees"), BOOSTER, FEATURES
    )


def _valuations_sql(scaled_predictions_sql: str, extra_columns: str = "") -> str:
    return f"""
        SELECT house_id, prediction_scaled, prediction_scaled * spread + shift AS prediction,
               {extra_columns}
        FROM houses JOIN saved_scalers ON feature = 'price'
        LEFT JOIN ({scaled_predictions_sql}) ON id = house_id"""


_INPUTS_SQL = standardized_inputs_sql("houses", "house_id", FEATURES)

NETWORK_VALUATIONS_SQL = _valuations_sql(f"""
    SELECT id, outputs[1] AS prediction_scaled
    FROM ({forward_pass_sql(_INPUTS_SQL, NETWORK, layers=3)})""")

_LEAF_SUMS_SQL = f"""
    SELECT id, count(*) - count(leaf_value) AS n_broken,
           CASE WHEN n_broken = 0 THEN sum(leaf_value) END AS prediction_scaled
    FROM ({leaf_values_sql(_INPUTS_SQL, BOOSTER)}) GROUP BY id"""

BOOSTED_VALUATIONS_SQL = _valuations_sql(_LEAF_SUMS_SQL, "n_broken")
