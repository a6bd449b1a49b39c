"""Tests for row-wise operators and their underlying column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fitloom.functions.dates import utc_date, utc_month
from fitloom.functions.hashing import digest, assign_fold
from fitloom.operators import columns
from fitloom.operators.sampling import head, stratified_sample
from tests import by_hand
from tests.support import INF, NAN, assert_rows_equal


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, configured):
    with configured({"spark.sql.ansi.enabled": request.param}):
        yield


def apply_operator(spark, rows, schema, operator, *args):
    result_df = operator(spark.createDataFrame(rows, schema), *args)
    return [row.out for row in result_df.collect()]


def test_column_names_with_special_characters_are_treated_literally(spark):
    names = ["Avg. Area Income", "length (cm)", "Цена `$`"]
    renamed_df = columns.rename_columns(spark.createDataFrame([(1, 2, 3)]), names)
    selected_df = columns.select_columns(renamed_df, names[::-1])
    assert selected_df.columns == names[::-1]
    assert_rows_equal(selected_df, [(3, 2, 1)])


@pytest.mark.parametrize("names", [["a"], ["a", "a"], ["a", "b", "c"]])
def test_rename_requires_one_unique_name_per_column(spark, names):
    with pytest.raises(ValueError, match="2 different names"):
        columns.rename_columns(spark.createDataFrame([(1, 2)]), names)


def test_unknown_label_codes_decode_to_null(spark):
    codes = zip([0, 1, 2, -1, None, 2**32])
    names = apply_operator(
        spark, codes, "c bigint", columns.decode_label, "c", ["a", "b"], "out"
    )
    assert names == ["a", "b", None, None, None, None]


def test_products_and_ratios_are_finite_or_null(spark):
    rows = [
        (6.0, -2.0),
        (1.0, 0.0),
        (1.0, INF),
        (NAN, 1.0),
        (None, 1.0),
        (1e300, 1e-300),
        (1e300, 1e300),
    ]
    products = apply_operator(
        spark, rows, "a double, b double", columns.with_product, "a", "b", "out"
    )
    ratios = apply_operator(
        spark, rows, "a double, b double", columns.with_ratio, "a", "b", "out"
    )
    assert products == [-12.0, 0.0, None, None, None, 1e300 * 1e-300, None]
    assert ratios == [-3.0, None, None, None, None, None, 1.0]


def test_truncation_rounds_toward_zero_and_is_null_outside_int64(spark):
    values = zip([2.7, -2.7, -0.5, NAN, INF, None, 2.0**63, -(2.0**63)])
    truncated = apply_operator(
        spark, values, "x double", columns.with_truncated, {"out": "x"}
    )
    assert truncated == [2, -2, 0, None, None, None, None, -(2**63)]


def test_argmax_picks_first_maximum_and_is_null_for_invalid_arrays(spark):
    rows = zip(
        [[0.4, 0.4, 0.2], [-3.0, -1.0], [], None, [1.0, None], [NAN, 1.0], [1.0, -INF]]
    )
    indices = apply_operator(
        spark, rows, "p array<float>", columns.with_argmax, "p", "out"
    )
    assert indices == [0, 1, None, None, None, None, None]


def test_expand_and_pack_yield_nulls_for_wrong_length_arrays(spark):
    df = spark.createDataFrame(
        enumerate([[1.0, NAN], [1.0], None]), "id int, m array<double>"
    )
    expanded_df = columns.expand_features(df, "m", ["a.1", "b"])
    packed_df = columns.pack_features(expanded_df, ["b", "a.1"], "m").select("id", "m")
    assert_rows_equal(
        packed_df, [(0, [None, 1.0]), (1, [None, None]), (2, [None, None])]
    )


def test_unpivot_keeps_only_finite_values(spark):
    wide_df = spark.createDataFrame(
        [("k", 1, NAN), ("l", None, 2.0)], "`b.y` string, a int, `c.d` double"
    )
    assert_rows_equal(
        columns.unpivot_features(wide_df, ["a", "c.d"], ["b.y"]),
        [("k", "a", 1.0), ("l", "c.d", 2.0)],
    )


def test_digests_and_folds_match_md5_reference(spark):
    actual_df = spark.range(-3, 20).select(
        "id", digest("id"), assign_fold("id", 5, seed=7)
    )
    expected = [
        (k, by_hand.digest(k), int(by_hand.digest(k, 7)[:8], 16) % 5)
        for k in range(-3, 20)
    ]
    assert_rows_equal(actual_df, expected)


def test_dates_are_utc_regardless_of_session_time_zone(spark, configured):
    timestamps_df = spark.range(-1, 1).select(F.timestamp_micros("id").alias("at"))
    with configured({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_rows_equal(
            timestamps_df.select(utc_date("at"), utc_month("at")),
            [
                (date(1969, 12, 31), date(1969, 12, 1)),
                (date(1970, 1, 1), date(1970, 1, 1)),
            ],
        )


def test_head_and_stratified_sample_ignore_row_order(spark):
    df = spark.range(50, 0, -1, 4).withColumn("kind", (F.col("id") > 2).cast("int"))
    assert [row.id for row in head(df, "id").collect()] == [1, 2, 3, 4, 5]
    expected = [
        (1, 0),
        (2, 0),
        *((k, 1) for k in sorted(range(3, 51), key=by_hand.digest)[:3]),
    ]
    assert_rows_equal(stratified_sample(df, "kind", "id", 3), expected)
