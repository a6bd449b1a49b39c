"""Tests for dense networks: numerics, training schedules, checkpointing and saved-model queries."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.models import examples, network_passes, network_training
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.network import Network
from fitloom.models.network_passes import Learner
from fitloom.models.network_progress import Progress, EpochMetrics
from fitloom.models.network_training import (
    TrainingSchedule,
    fit_neural_classifier,
    fit_neural_regressor,
)
from fitloom.operators.classification_metrics import cross_entropy_and_accuracy
from fitloom.operators.regression_metrics import regression_errors
from fitloom.plans.flowers.saved_models import (
    measurement_shift_stability,
    resumed_network_training,
)
from fitloom.plans.houses.saved_models import network_fine_tuning
from fitloom.sources.folders import OutputFolder
from tests import by_hand
from tests.by_hand import FLOWER_FEATURES, HOUSE_FEATURES, MEASUREMENTS
from tests.support import NAN, assert_rows_equal, load_arrow_table

FEATURES = ["a.1", "b"]


def to_reference_layers(network: Network) -> list[np.ndarray]:
    return [
        array
        for weights, biases in network.layers()
        for array in (weights.T, biases[:, 0])
    ]


def assert_has_layers(network: Network, expected_layers: list[np.ndarray]):
    for actual, expected in zip(
        to_reference_layers(network), expected_layers, strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)


def random_block(n_rows: int):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(2, n_rows)),
        rng.integers(0, 3, n_rows).astype(float),
        np.zeros(n_rows, bool),
    )


@pytest.fixture
def noise(spark):
    """Return a DataFrame with labels independent of the features, so training overfits quickly."""
    inputs, labels, _ = random_block(150)
    return spark.createDataFrame(
        pd.DataFrame(inputs.T, columns=FEATURES).assign(y=labels, id=range(150))
    )


@pytest.mark.parametrize("outputs", [1, 3])
def test_gradient_matches_finite_differences(outputs):
    network, block = Network.initial(FEATURES, (5, 4, outputs), seed=1), random_block(
        30
    )
    network = replace(network, parameters=network.parameters + 0.01)

    def compute_loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return network_passes._scores_and_gradient(perturbed, block)[0]

    numerical_gradient = [
        (compute_loss(h) - compute_loss(-h)) / 2e-6
        for h in 1e-6 * np.eye(len(network.parameters))
    ]
    gradient = network_passes._scores_and_gradient(network, block)[2:]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("outputs", [1, 3])
@pytest.mark.parametrize("cuts", [[], [5, 53]])
def test_each_replica_matches_reference_adam_on_its_shard(outputs, cuts):
    network, (x, y, _) = Network.initial(
        FEATURES, (5, 4, outputs), seed=1
    ), random_block(110)
    shards = np.split(np.random.default_rng(1).permutation(110), cuts)
    step_counts, states = network_passes._train_replicas(
        Learner.start(network), x, y, shards, 16, 0.01
    )

    for shard, n_steps, parameters in zip(shards, step_counts, states[0], strict=True):
        batches = [
            (x.T[shard[i : i + 16]], y[shard[i : i + 16]])
            for i in range(0, len(shard), 16)
        ]
        expected, _ = by_hand.run_adam(to_reference_layers(network), batches, 0.01)
        assert n_steps == len(batches)
        assert_has_layers(replace(network, parameters=parameters), expected)


@pytest.mark.parametrize("n_rows", [10, 100_000])
def test_epoch_uses_configured_learning_rate_for_any_row_count(spark, n_rows):
    # Adam's first step changes each weight by the learning rate, and each replica has one batch here.
    learner = Learner.start(Network.initial(["x"], (1,), seed=1))
    df = spark.range(n_rows).selectExpr("id", "1 AS x", "50 AS y")
    with network_training.network_blocks(df, learner.network, "y", key="id") as blocks:
        *_, trained = network_passes.run_epoch(
            blocks, learner, 10_000, rate=0.003, seed=0
        )
    assert trained.steps == 1
    assert trained.network.parameters - learner.network.parameters == pytest.approx(
        [0.003] * 2
    )


def test_weights_are_independent_of_partition_count(noise, monkeypatch):
    def fit_weights(n_partitions: int) -> np.ndarray:
        monkeypatch.setattr(
            examples, "partitions_for", lambda rows, cores: n_partitions
        )
        schedule = TrainingSchedule(epochs=2, restore_best=False)
        model = fit_neural_regressor(
            noise, FEATURES, "y", "id", F.col("id") > 4, (3,), schedule
        )
        return model.network.parameters

    np.testing.assert_allclose(fit_weights(1), fit_weights(4), rtol=1e-12)


def test_only_strictly_lower_loss_counts_as_improvement():
    schedule = TrainingSchedule(epochs=9, restore_best=True, patience=2)
    networks = [Network.initial(FEATURES, (1,), seed) for seed in range(5)]
    progress = Progress.start(networks[0])
    stop_flags = []
    for epoch, loss in enumerate([5, 4, 4, 4.5], start=1):
        progress = progress.after(
            Learner.start(networks[epoch]), EpochMetrics(epoch, 1, 1, 0, 0, loss, 0)
        )
        stop_flags.append(schedule.is_over(progress))
    assert stop_flags == [False, False, False, True]
    assert progress.best is networks[2]


def test_classifier_stops_early_and_restores_best_epoch(spark, noise):
    schedule = TrainingSchedule(
        epochs=60, restore_best=True, patience=3, learning_rate=0.01
    )
    is_validation = F.col("id") < 50
    model = fit_neural_classifier(
        noise, FEATURES, "y", 3, "id", is_validation, schedule=schedule
    )
    history = model.history(spark).toPandas()
    best = history[history.kept].squeeze()
    assert history.epoch.tolist() == list(range(1, best.epoch + 4))
    assert best.val_loss == history.val_loss.min()
    scored_df = model.transform(noise).withColumn("held_out", is_validation)
    assert_rows_equal(
        cross_entropy_and_accuracy(scored_df, "y", by=["held_out"]),
        [
            (False, 100, best.loss, best.accuracy),
            (True, 50, best.val_loss, best.val_accuracy),
        ],
    )


def test_regressor_returns_last_epoch_without_validation_set(noise):
    schedule = TrainingSchedule(epochs=3, restore_best=False, patience=1)
    model = fit_neural_regressor(noise, FEATURES, "y", "id", schedule=schedule)
    assert (model.kept.number, model.kept.val_loss) == (3, None)
    errors_df = regression_errors(model.transform(noise), "y").select("mse", "mae")
    assert_rows_equal(errors_df, [(model.kept.loss, model.kept.metric)])


def test_weights_are_unaffected_by_resuming_partitioning_or_row_order(
    spark, noise, output_dir
):
    def fit(df, epochs, checkpoints=None):
        options = {
            "schedule": TrainingSchedule(epochs, restore_best=True),
            "checkpoints": checkpoints,
        }
        return fit_neural_classifier(
            df, FEATURES, "y", 3, "id", F.col("id") < 50, **options
        )

    uninterrupted = fit(noise, 4)
    checkpoints = CheckpointStore(OutputFolder(spark, output_dir), seconds=0)
    fit(noise.repartition(5), 2, checkpoints)
    resumed = fit(noise.orderBy(F.desc("id")), 4, checkpoints)
    assert resumed.progress.history == uninterrupted.progress.history
    assert np.array_equal(resumed.network.parameters, uninterrupted.network.parameters)


def test_predictions_are_deterministic_and_null_for_missing_features(spark):
    rows = [(0.3, -1.7)] * 1_001 + [(NAN, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "`a.1` double, b double")
    scored_df = Network.initial(FEATURES, (10, 10, 3), seed=1).transform(df)
    prediction_counts = (
        scored_df.groupBy("probabilities", "prediction")
        .count()
        .orderBy("count")
        .collect()
    )
    assert [tuple(prediction_counts[0]), prediction_counts[1]["count"]] == [
        (None, None, 2),
        1_001,
    ]
    assert sum(prediction_counts[1].probabilities) == pytest.approx(1)


def test_network_table_round_trip_and_validation_errors(spark):
    network = Network.initial(FEATURES, (4, 3, 2), seed=1)
    units_df = network.to_table(spark, "net").orderBy(F.desc("unit_id"))
    assert_has_layers(
        Network.from_table(units_df, "net", FEATURES), to_reference_layers(network)
    )
    with pytest.raises(ValueError, match="no units are stored"):
        Network.from_table(units_df, "other", FEATURES)
    with pytest.raises(ValueError, match="layer 2 of net does not take 3 inputs"):
        Network.from_table(units_df.where("unit_id > 1"), "net", FEATURES)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches_twenty_adam_steps(
    spark, history_df, output_dir, data_dir, model_name, features, x, y
):
    initial_layers = by_hand.load_saved_layers(data_dir, model_name)
    _, step_metrics = by_hand.run_adam(initial_layers, [(x, y)] * 21)
    assert_rows_equal(
        history_df,
        [(step, len(y), *metrics) for step, metrics in enumerate(step_metrics)],
    )
    saved_network = Network.from_table(
        spark.read.parquet(f"{output_dir}/units"), model_name, features
    )
    assert_has_layers(saved_network, by_hand.run_adam(initial_layers, [(x, y)] * 20)[0])


def test_price_network_fine_tuning(spark, data_dir, output_dir):
    scaled = by_hand.apply_saved_scalers(
        data_dir, by_hand.load_valid_houses(data_dir), [*HOUSE_FEATURES, "price"]
    )
    history_df = network_fine_tuning(spark, data_dir, output_dir)
    assert_matches_twenty_adam_steps(
        spark,
        history_df,
        output_dir,
        data_dir,
        "price_net",
        HOUSE_FEATURES,
        scaled[:, :5],
        scaled[:, 5],
    )


def test_resumed_training_matches_uninterrupted_run(
    spark, data_dir, output_dir, monkeypatch
):
    flowers = by_hand.load_valid_flowers(data_dir, standardised=False)
    x = by_hand.apply_saved_scalers(data_dir, flowers, FLOWER_FEATURES)
    y = flowers.target.to_numpy()
    history_df = resumed_network_training(spark, data_dir, output_dir)
    assert_matches_twenty_adam_steps(
        spark, history_df, output_dir, data_dir, "flower_net", FLOWER_FEATURES, x, y
    )

    monkeypatch.delattr(network_training, "whole_table_step")
    assert_rows_equal(resumed_network_training(spark, data_dir, output_dir), history_df)


def test_measurement_shift_stability(spark, data_dir):
    flowers = load_arrow_table(data_dir, "flowers").to_pandas()
    layers = by_hand.load_saved_layers(data_dir, "flower_net")

    def predict_classes(measurements):
        valid_rows = by_hand.drop_incomplete_rows(
            by_hand.with_petal_features(measurements), FLOWER_FEATURES
        )
        *_, outputs = by_hand.forward(
            layers, by_hand.apply_saved_scalers(data_dir, valid_rows, FLOWER_FEATURES)
        )
        return pd.Series(outputs.argmax(axis=1), valid_rows.index)

    expected = []
    for column in MEASUREMENTS:
        for shift_mm, shift_cm in ((-2, -0.2), (2, 0.2)):
            class_diffs = (
                predict_classes(flowers.assign(**{column: flowers[column] + shift_cm}))
                - predict_classes(flowers)
            ).dropna()
            expected.append(
                (
                    column,
                    shift_mm,
                    len(class_diffs),
                    (class_diffs != 0).sum(),
                    (class_diffs != 0).mean(),
                )
            )
    assert_rows_equal(measurement_shift_stability(spark, data_dir), expected)
