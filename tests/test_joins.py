"""Tests for joining a skewed at-least-once log: correctness, partition balance and shuffle count."""

import re

import pytest
from pyspark.sql import functions as F

from fitloom.operators import joins
from fitloom.operators.joins import (
    deduplicate_and_join,
    measure_skew,
    prefilter_by_keys,
)
from tests.support import LARGE_SCALE_CONF, assert_rows_equal

N_ROWS = 30_000

# SQL expressions for the (row ID, join key) of a third of the log's rows; `id` is the row number.
SKEW_SCENARIOS = {
    "even": ("id", "id % 5000"),
    "hot key": ("id", "7"),
    "hot row": ("7", "7"),
}


def make_log_df(spark, scenario: str):
    row_id_expr, key_expr = SKEW_SCENARIOS[scenario]
    df = spark.range(N_ROWS).selectExpr(
        f"if(id % 3 = 1, {row_id_expr}, id) AS row_id",
        f"if(id % 3 = 1, {key_expr}, id % 5000) AS `k.1`",
    )
    return df.union(df.where("row_id % 50 = 0"))


@pytest.mark.parametrize(
    "kind, hot_keys, has_hot_row",
    [("even", (), False), ("hot key", (7,), False), ("hot row", (7,), True)],
)
def test_detects_skew_only_in_skewed_data(spark, kind, hot_keys, has_hot_row):
    skew = measure_skew(make_log_df(spark, kind), "k.1", "row_id")
    assert (skew.salting.hot_keys, skew.has_hot_row) == (hot_keys, has_hot_row)


@pytest.mark.parametrize(
    "kind, shuffles", [("even", 2), ("hot key", 2), ("hot row", 3)]
)
def test_join_returns_all_matches_in_balanced_partitions(
    spark, configured, plan_of, kind, shuffles
):
    log_df = make_log_df(spark, kind)
    lookup_df = spark.range(4_000).selectExpr("id AS `k.1`", "-id AS value")
    with configured(LARGE_SCALE_CONF):
        joined_df = deduplicate_and_join(log_df, lookup_df, "k.1", "row_id")
        assert len(re.findall(r"\) Exchange", plan_of(joined_df))) == shuffles
        actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()

    expected = log_df.toPandas().drop_duplicates().merge(lookup_df.toPandas())
    assert sorted(zip(actual.row_id, actual.value)) == sorted(
        zip(expected.row_id, expected.value)
    )
    assert actual.task.value_counts().max() < 2 * len(actual) / 8


def test_key_prefilter_is_pushed_down_to_scan(
    spark, configured, plan_of, tmp_path, monkeypatch
):
    spark.range(10_000).toDF("k.1").write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    keys_df = spark.createDataFrame([(5,), (5,), (7,), (None,), (9_000,)], "`k.1` long")
    monkeypatch.setattr(joins, "_MAX_KEY_RANGES", 2)
    with configured(LARGE_SCALE_CONF):
        filtered_df = prefilter_by_keys(df, keys_df, "k.1")
        plan_text = plan_of(filtered_df)
    assert_rows_equal(filtered_df, [(5,), (7,), (9_000,)])
    assert ") Exchange" not in plan_text
    assert re.search(r"PushedFilters: .*,5\).*,7\).*,9000\)", plan_text)
    assert prefilter_by_keys(df, keys_df.limit(0), "k.1").isEmpty()
    monkeypatch.setattr(joins, "_MAX_WANTED_KEYS", 2)
    assert prefilter_by_keys(df, keys_df, "k.1").count() == 8_996
