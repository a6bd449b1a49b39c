"""Tests for train/test splitting and feature scaling."""

import math
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fitloom.operators.scaling import Scaler, fit_minmax_scaler, fit_standard_scaler
from fitloom.operators.split import Split, assign_stable_split, train_test_split
from fitloom.plans.flowers.data import STUDY, read_flowers
from tests import by_hand
from tests.support import NAN, assert_rows_equal


@pytest.mark.parametrize(
    "n, size",
    [
        (0, "0.3"),
        (1, "0.3"),
        (7, "0.3"),
        (10, "0.3"),
        (150, "0.3"),
        (100, "0.07"),
        (20_000, "0.999"),
    ],
)
def test_split_assigns_smallest_key_hashes_to_test_set(spark, n, size):
    n_test = math.ceil(Fraction(size) * n)
    split = train_test_split(spark.range(n).repartition(5), "id", float(size))
    assert (split.n_train, split.n_test) == (n - n_test, n_test)
    assert Split.of(split.rows) == split
    assert_rows_equal(
        split.test.select("id"), zip(sorted(range(n), key=by_hand.digest)[:n_test])
    )


@pytest.mark.parametrize("first_digit", ["0", "f"])
def test_split_is_exact_with_skewed_key_hashes(spark, first_digit):
    sorted_keys = sorted(range(40_000), key=by_hand.digest)
    n_low_hashes = 310 if first_digit == "0" else 290
    keys = sorted_keys[:n_low_hashes] + sorted_keys[n_low_hashes - 1_000 :]
    split = train_test_split(spark.createDataFrame(zip(keys), "`k.1` bigint"), "k.1")
    assert_rows_equal(split.test.drop("side"), zip(keys[:300]))


def test_split_rejects_null_keys_and_invalid_test_size(spark):
    with pytest.raises(ValueError, match="null in 1 rows"):
        train_test_split(spark.createDataFrame([(1,), (None,)], "id int"), "id")
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(3), "id", 1.0)


def test_stable_split_preserves_ratio_and_assignments_when_rows_are_added(spark):
    def get_test_ids(n_rows):
        return {
            row.id
            for row in spark.range(n_rows)
            .filter(assign_stable_split("id") == "test")
            .collect()
        }

    ids_before = get_test_ids(1_000)
    ids_after = get_test_ids(10_000)
    assert ids_before == {key for key in ids_after if key < 1_000}
    assert abs(len(ids_after) - 3_000) <= 2 * math.sqrt(10_000)


def test_standard_scaling_uses_population_stddev(spark):
    rows = [
        (1, 1.0, 0.1, None),
        (2, 2.0, 0.1, None),
        (3, 3.0, 0.1, NAN),
        (4, NAN, None, None),
    ]
    df = spark.createDataFrame(
        rows, "id int, `a.1` double, constant double, gaps double"
    )
    scaled_df = fit_standard_scaler(df, df.columns[1:]).transform(df)
    z = math.sqrt(1.5)
    expected = [
        (1, -z, 0.0, None),
        (2, 0.0, 0.0, None),
        (3, z, 0.0, None),
        (4, None, None, None),
    ]
    assert_rows_equal(scaled_df, expected, tiny=0)


def test_minmax_scaling_is_unclipped_and_invertible(spark):
    train_df = spark.createDataFrame(
        [(10, 7), (20, 7), (30, 7)], "`a.1` int, constant int"
    )
    test_df = spark.createDataFrame([(5, 7), (20, 9), (40, 7)], train_df.schema)
    scaler = fit_minmax_scaler(train_df, train_df.columns)
    assert_rows_equal(scaler.transform(test_df), [(-0.25, 0.0), (0.5, 2.0), (1.5, 0.0)])
    restored_df = scaler.inverse_transform(scaler.transform(test_df))
    assert_rows_equal(restored_df, [(5.0, 7.0), (20.0, 9.0), (40.0, 7.0)])


def test_scaler_table_round_trip(spark):
    scaler = fit_standard_scaler(
        spark.range(9).withColumn("x", F.sqrt("id")), ["x", "id"]
    )
    assert Scaler.from_table(scaler.to_table(spark), ["x", "id"]) == scaler
    with pytest.raises(ValueError, match="no scale is stored for y"):
        Scaler.from_table(scaler.to_table(spark), ["x", "y"])


@pytest.mark.parametrize("scale_on", ["all", "train"])
def test_flower_scaler_is_fitted_on_configured_rows(spark, awkward_dir, scale_on):
    flowers = by_hand.load_valid_flowers(awkward_dir, standardised=False)
    fit_values = flowers.petal_ratio[~flowers.test | (scale_on == "all")]
    study = replace(STUDY, scale_on=scale_on)
    scaler, split = study.scale(study.split(read_flowers(spark, awkward_dir)))
    assert scaler.scales["petal_ratio"] == pytest.approx(
        (fit_values.mean(), fit_values.std(ddof=0))
    )
    assert_rows_equal(
        split.test.select("flower_id"), zip(flowers.flower_id[flowers.test])
    )
