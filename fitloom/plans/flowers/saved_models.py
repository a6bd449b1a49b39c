"""Batch scoring, robustness testing and resumed training for the saved flower models."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.network import Network
from fitloom.models.network_progress import Progress
from fitloom.models.network_training import train_full_batch
from fitloom.models.svm import LinearSvm
from fitloom.models.trees import TreeEnsemble
from fitloom.operators.scaling import Scaler
from fitloom.plans.flowers.data import (
    NUM_CLASSES,
    FEATURES,
    FLOWER_FEATURES_SQL,
    MEASUREMENTS,
    STUDY,
    read_flowers,
    with_petal_features,
)
from fitloom.plans.runs import empty_without_training_rows, open_run
from fitloom.plans.sql_parts import (
    argmax_sql,
    leaf_values_sql,
    standardized_inputs_sql,
    forward_pass_sql,
)
from fitloom.sources.small import create_local_df
from fitloom.sources.tables import read_table

NETWORK = "flower_net"
FOREST = "flower_forest"
SVM = "flower_svm"

_SHIFTS_MM = (-2, 2)
_SESSION_ENDS = (10, 20)


def load_saved_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return Scaler.from_table(read_table(spark, data_dir, "saved_scalers"), FEATURES)


def saved_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_table(
        read_table(spark, data_dir, "saved_units"), NETWORK, FEATURES
    )


def saved_forest(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    nodes = read_table(spark, data_dir, "saved_trees")
    return TreeEnsemble.from_table(nodes, FOREST, FEATURES, NUM_CLASSES)


def saved_svm(spark: SparkSession, data_dir: str) -> LinearSvm:
    return LinearSvm.from_table(
        read_table(spark, data_dir, "saved_units"), SVM, FEATURES, NUM_CLASSES
    )


def score_saved_flower_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's class probabilities and predicted class from the saved network."""
    scored = saved_network(spark, data_dir).transform(
        _read_scaled_flowers(spark, data_dir)
    )
    return scored.select("flower_id", "probabilities", "prediction")


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's vote counts and predicted class from the saved forest.

    ``n_broken`` counts trees where traversal reaches no valid leaf. If nonzero, ``votes`` is null.
    """
    flowers = _read_scaled_flowers(spark, data_dir)
    scored = saved_forest(spark, data_dir).transform(flowers, broken="n_broken")
    votes = F.col("votes").cast("array<bigint>")
    return scored.select("flower_id", votes, "prediction", "n_broken")


def score_saved_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's margins and predicted class from the saved SVM."""
    scored = saved_svm(spark, data_dir).transform(_read_scaled_flowers(spark, data_dir))
    return scored.select("flower_id", "margins", "prediction")


def measurement_shift_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often perturbing one measurement by 2 mm changes the network's prediction."""
    scaler = load_saved_scaler(spark, data_dir)
    network = saved_network(spark, data_dir)
    trials = list(product(MEASUREMENTS, _SHIFTS_MM))

    def classify(df: DataFrame, output_col: str) -> DataFrame:
        return network.transform(scaler.transform(with_petal_features(df)), output_col)

    def perturb_measurement(name: str) -> Column:
        shifts_cm = [
            mm / 10 if measurement == name else 0.0 for measurement, mm in trials
        ]
        return F.col(f"measured.{name}") + F.get(F.lit(shifts_cm), "trial")

    # Score each distinct set of measurements once and weight it by its row count.
    measurement_counts = (
        read_table(spark, data_dir, "flowers").groupBy(*MEASUREMENTS).count()
    )
    trial_index = F.explode(F.lit(list(range(len(trials))))).alias("trial")
    perturbed = (
        classify(
            measurement_counts.withColumn("measured", F.struct(*MEASUREMENTS)), "before"
        )
        .select("count", "before", "measured", trial_index)
        .withColumns({name: perturb_measurement(name) for name in MEASUREMENTS})
    )
    prediction_changed = F.col("before") != F.col("after")
    trial_counts = (
        classify(perturbed, "after")
        .groupBy("trial")
        .agg(
            F.sum(F.when(prediction_changed.isNotNull(), F.col("count"))).alias("n"),
            F.sum(F.when(prediction_changed, F.col("count"))).alias("n_changed"),
        )
    )
    trial_rows = ((index, *trial) for index, trial in enumerate(trials))
    return (
        create_local_df(
            spark, trial_rows, "trial int, measurement string, shift_mm int"
        )
        .join(trial_counts, "trial", "left")
        .fillna(0)
        .withColumn("changed_share", F.try_divide("n_changed", "n"))
        .drop("trial")
    )


@empty_without_training_rows("step int, n bigint, loss double, accuracy double")
def resumed_network_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the saved network for 20 full-batch steps, checkpointing and resuming after step 10.

    Writes ``progress`` (checkpoints of weights, optimiser state and history) and the final
    ``units``.
    """
    input_tables = ["flowers", "saved_units", "saved_scalers"]
    output = open_run(
        spark, data_dir, output_dir, "resumed_network_training", input_tables
    )
    checkpoints = CheckpointStore(output.child("progress"))
    for last_step in _SESSION_ENDS:
        progress = resume_training(spark, data_dir, checkpoints, last_step)
    output.write("units", progress.learner.network.to_table(spark, NETWORK))
    history = progress.history_table(spark, "step")
    return history.select("step", F.col("n_train").alias("n"), "loss", "accuracy")


def resume_training(
    spark: SparkSession, data_dir: str, checkpoints: CheckpointStore, last_step: int
) -> Progress:
    """Train from the latest checkpoint (or the saved network) to ``last_step``, then checkpoint."""
    progress = Progress.latest(checkpoints) or Progress.start(
        saved_network(spark, data_dir)
    )
    if progress.learner.steps < last_step:
        usable = read_flowers(spark, data_dir).filter(STUDY.is_usable())
        flowers = load_saved_scaler(spark, data_dir).transform(usable)
        progress = train_full_batch(flowers, progress, "target", last_step)
        progress.save(checkpoints)
    return progress


def _read_scaled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_saved_scaler(spark, data_dir).transform(read_flowers(spark, data_dir))


def network_probabilities_sql(source: str, key: str) -> str:
    """Build SQL scoring complete rows with the saved network, returning ``id, probabilities``."""
    logits = forward_pass_sql(
        standardized_inputs_sql(source, key, FEATURES), NETWORK, layers=3
    )
    return f"""
        SELECT id, list_transform(odds, lambda o: o / list_sum(odds)) AS probabilities
        FROM (SELECT id, list_transform(outputs, lambda z: exp(z - list_max(outputs))) AS odds
              FROM ({logits}))"""


_INPUTS_SQL = standardized_inputs_sql(FLOWER_FEATURES_SQL, "flower_id", FEATURES)

NETWORK_SCORES_SQL = f"""
    SELECT flower_id, probabilities, {argmax_sql("probabilities")} AS prediction
    FROM flowers
    LEFT JOIN ({network_probabilities_sql(FLOWER_FEATURES_SQL, "flower_id")}) ON id = flower_id"""

FOREST_SCORES_SQL = f"""
    SELECT flower_id, votes, {argmax_sql("votes")} AS prediction, n_broken
    FROM flowers LEFT JOIN (
        SELECT id, count(*) - count(leaf_value) AS n_broken,
               CASE WHEN n_broken = 0
                    THEN [count(*) FILTER (leaf_value = 0), count(*) FILTER (leaf_value = 1),
                          count(*) FILTER (leaf_value = 2)] END AS votes
        FROM ({leaf_values_sql(_INPUTS_SQL, FOREST)}) GROUP BY id) ON id = flower_id"""

SVM_SCORES_SQL = f"""
    SELECT flower_id, outputs AS margins,
           CASE WHEN outputs[2] > 0 AND outputs[3] > 0 THEN 2
                WHEN outputs[1] > 0 AND outputs[3] <= 0 THEN 1
                WHEN outputs IS NOT NULL THEN 0 END::BIGINT AS prediction
    FROM flowers LEFT JOIN ({forward_pass_sql(_INPUTS_SQL, SVM, layers=1)}) ON id = flower_id"""
