"""Test tie-breaking, boundary and precedence rules of catalog jobs against hand-computed results."""

import math
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest

from fitloom.catalog import JOBS
from fitloom.operators.classification_metrics import confusion_matrix
from fitloom.plans.flowers.data import read_species_names
from tests import by_hand
from tests.support import INF, NAN, assert_rows_equal, append_input_file

DAY = datetime(2024, 3, 31, 12, tzinfo=UTC)
NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def run(spark, own_dir):
    def run_job(job_name: str, **tables):
        for table_name, rows in tables.items():
            append_input_file(own_dir, table_name, rows)
        return JOBS[job_name](spark, own_dir)

    return run_job


def add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def test_csv_type_inference(run):
    records = [
        ("a.csv", '1,2,3,4,NA,5,"x, y"'),
        ("a.csv", '" -7 ",2.0,n/a,9223372036854775808,,$5,12'),
        ("a.csv", "too,few"),
        ("b.csv", '1,2,3,4,5,6,"left open'),
    ]
    assert_rows_equal(
        run("csv_type_inference", house_records=add_row_ids(records)),
        [
            ("a.csv", "income", 2, 0, "bigint"),
            ("a.csv", "house_age", 2, 0, "double"),
            ("a.csv", "rooms", 1, 1, "double"),
            ("a.csv", "bedrooms", 2, 0, "double"),
            ("a.csv", "population", 0, 2, "double"),
            ("a.csv", "price", 2, 0, "string"),
            ("a.csv", "address", 2, 0, "string"),
        ],
    )


def test_bad_shape_takes_precedence_over_bad_number_and_both_yield_nulls(run):
    nulls, address = (None,) * 7, ' a,\r\n"b"\\'
    cases = [
        (
            '1, 2e1 ,"-.5",NA,,null," a,\r\n""b""\\"',
            "ok",
            1.0,
            20.0,
            -0.5,
            *nulls[:3],
            address,
        ),
        ("1,2,3,4,5,6, n/a ", "ok", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None),
        ("1,2,3,4,5,$6,x", "bad_number", *nulls),
        ("1,2,3,4,5,1e999,x", "bad_number", *nulls),
        ("1,2,3,4,5,$6,x,extra", "bad_shape", *nulls),
        ('1,2,3,4,5,6,"left open', "bad_shape", *nulls),
        ("", "bad_shape", *nulls),
    ]
    actual = run(
        "house_csv_ingest", house_records=add_row_ids([("a.csv", c[0]) for c in cases])
    )
    assert_rows_equal(actual, add_row_ids([case[1:] for case in cases]))


def test_csv_export_preserves_text_and_nulls_non_finite_numbers(run):
    address = ' "Ł",\\\r\n🏠\n '
    houses = [
        {
            "house_id": 1,
            "income": 0.1 + 0.2,
            "rooms": NAN,
            "price": -1e300,
            "address": address,
        },
        {"house_id": 2, "income": INF, "address": ""},
        {"house_id": 3, "address": "NA"},
    ]
    nulls = (None,) * 6
    assert_rows_equal(
        run("csv_file_round_trip", houses=houses),
        [
            (1, 0.1 + 0.2, *nulls[:4], -1e300, address),
            (2, *nulls, None),
            (3, *nulls, "NA"),
        ],
        rel=0,
        tiny=0,
    )


def test_only_four_element_arrays_are_expanded_to_columns(run):
    measurements = [[1.0, NAN, None, -4.0], [INF, 2.0, 3.0, 4.0], [1.0] * 5, [], None]
    feed = add_row_ids([(None, DAY, DAY, values, 99) for values in measurements])
    expected = [(True, 1.0, None, None, -4.0, 99), (True, None, 2.0, 3.0, 4.0, 99)]
    expected += [(False, None, None, None, None, 99)] * 3
    assert_rows_equal(
        run("matrix_to_table", flower_feed=[*feed, feed[0]]), add_row_ids(expected)
    )


def test_most_probable_class_breaks_ties_by_lowest_index(run):
    prob_vectors = [
        [0.25, 0.5, 0.5],
        [0.0, 0.0, 0.0, 2.0],
        [],
        [1.0, NAN],
        [1.0, None],
        [INF],
        None,
    ]
    predictions = add_row_ids([(1, "a", None, None, probs) for probs in prob_vectors])
    actual = run("most_probable_class", flower_guesses=[*predictions, predictions[0]])
    assert_rows_equal(actual, add_row_ids([(1, 0.5), (3, 2.0), *[(None, None)] * 4]))


def test_log_loss_clips_probabilities_without_renormalizing(run):
    flowers = [{"flower_id": 1, "target": 1}, {"flower_id": 2, "target": 99}]
    prob_vectors = [
        [0.5, 0.5, 0.5],
        [1.0, 0.0, 0.0],
        [0.0, 2.0, 0.0],
        [0.0, 1.0],
        [0.0, 1.0, NAN],
    ]
    predictions = add_row_ids(
        [
            (flower_id, "a", None, None, probs)
            for flower_id in (1, 2, 3)
            for probs in prob_vectors
        ]
    )
    actual = run(
        "loss_and_accuracy",
        flowers=flowers,
        flower_guesses=[*predictions, predictions[0]],
    )
    assert_rows_equal(actual, [("a", 3, -math.log(0.5 * 1e-7 * (1 - 1e-7)) / 3, 1 / 3)])


def test_generalization_gap_is_signed_and_predicted_label_overrides_probabilities(run):
    predictions = [
        (1, "a", "train", 0, [0.0, 1.0, 0.0]),
        (1, "a", "train", None, [0.0, 0.5, 0.5]),
        (1, "a", "test", 1, None),
        (1, "a", "test", None, [1.0]),
        (1, "a", "Test", 0, None),
        (1, "A", "test", -1, None),
        (1, "b", None, 1, None),
    ]
    flowers = [{"flower_id": 1, "target": 1}]
    actual = run(
        "generalization_gap", flowers=flowers, flower_guesses=add_row_ids(predictions)
    )
    assert_rows_equal(
        actual, [("a", 2, 1, 0.5, 1.0, -0.5), ("A", 0, 1, None, 0.0, None)]
    )


def test_scatter_points_are_unrounded_and_normalize_negative_zero(spark, run, own_dir):
    points = [(0.0, 1.0, 0), (-0.0, 1.0, 0), (1e-6, 1.0, 0), (0.0, 1.0, 1)]
    points += [(NAN, 1.0, 0), (0.0, None, 0), (0.0, 1.0, 3), (0.0, 1.0, None)]
    flowers = add_row_ids(
        [(None, None, x, y, None, None, label) for x, y, label in points]
    )
    first, second, _ = read_species_names(spark, own_dir)
    expected = [(first, 0.0, 1.0, 2), (first, 1e-6, 1.0, 1), (second, 0.0, 1.0, 1)]
    assert_rows_equal(run("sepal_scatter_points", flowers=flowers), expected)


def test_preview_returns_five_lowest_ids_regardless_of_values(spark, run, own_dir):
    flowers = [
        (n, None, None, 5.0, 3.0, 6.0, float(n), n - 1) for n in range(7, -1, -1)
    ]
    actual = run("preview_flowers", flowers=flowers)
    names = [None, *read_species_names(spark, own_dir), None]
    expected = zip(
        range(5), [0.0, 6.0, 12.0, 18.0, 24.0], [None, 6.0, 3.0, 2.0, 1.5], names
    )
    assert_rows_equal(
        actual.select("flower_id", "petal_area", "petal_ratio", "name"), expected
    )


def test_house_sizes_are_truncated_and_means_skip_non_finite_values_per_column(run):
    houses = [
        {"house_id": 1, "rooms": 2.9, "bedrooms": -0.9, "income": 1.0, "price": 10.0},
        {"house_id": 2, "rooms": 2.0, "bedrooms": 0.9, "income": 4.0, "price": INF},
        {
            "house_id": 3,
            "rooms": -1.5,
            "bedrooms": 1.0,
            "house_age": 7.0,
            "population": NAN,
        },
        {"house_id": 4, "rooms": 1e19, "bedrooms": 1.0},
        {"house_id": 5, "rooms": 2.0, "bedrooms": NAN},
    ]
    expected = [(2, 0, 2, 2.5, None, None, 10.0), (-1, 1, 1, None, 7.0, None, None)]
    assert_rows_equal(run("price_by_house_size", houses=houses), expected)


def test_house_correlations_use_pairwise_complete_rows(run):
    values = [(1.0, 3.0, 1.0), (2.0, 1.0, 3.0), (3.0, NAN, 2.0), (9.0, 9.0, None)]
    houses = [
        (None, None, income, age, 4.0, None, None, price)
        for income, age, price in values
    ]
    actual = run("house_correlations", houses=add_row_ids(houses)).where(
        "feature_x = 'price'"
    )
    expected = [
        ("income", 3, 0.5),
        ("house_age", 2, -1.0),
        ("rooms", 3, None),
        ("price", 3, 1.0),
    ]
    expected += [("bedrooms", 0, None), ("population", 0, None)]
    assert_rows_equal(actual.drop("feature_x"), expected)


def test_anomaly_requires_two_models_and_breaks_mode_ties_by_lowest_label(run):
    votes_by_flower = {
        1: [("a", 2), ("b", 1)],
        2: [("a", 2), ("a", 2), ("b", -1)],
        3: [("a", 1), ("a", 2)],
        4: [("a", 1), ("b", 0)],
        5: [("a", 1), ("b", None)],
    }
    predictions = [
        (flower_id, model, None, label)
        for flower_id in votes_by_flower
        for model, label in votes_by_flower[flower_id]
    ]
    flowers = [{"flower_id": flower_id, "target": 0} for flower_id in votes_by_flower]
    rows_with_duplicate = [*add_row_ids(predictions), add_row_ids(predictions)[0]]
    actual = run(
        "anomalous_flowers", flowers=flowers, flower_guesses=rows_with_duplicate
    )
    assert_rows_equal(actual, [(1, 0, 2, 2, 1), (2, 0, 2, 3, 2)])


def test_model_comparison_uses_latest_finite_estimates(run):
    estimates = [
        (1, "valuer_a", 103.0, NEXT_DAY),
        (1, "valuer_a", 150.0, DAY),
        (1, "valuer_b", 150.0, DAY),
        (1, "valuer_b", 97.0, DAY),
        (1, "valuer_c", 101.0, DAY),
        (1, "valuer_c", 150.0, None),
        (1, "valuer_c", NAN, NEXT_DAY),
        (2, "valuer_a", 999.0, DAY),
    ]
    houses = [{"house_id": 1, "price": 100.0}, {"house_id": 2, "price": 200.0}]
    assert_rows_equal(
        run("model_comparison", houses=houses, price_estimates=add_row_ids(estimates)),
        [
            ("valuer_c", 1, 1.0, 0.0, 1),
            ("valuer_a", 1, 3.0, 0.0, 2),
            ("valuer_b", 1, 3.0, 0.0, 3),
        ],
    )


def test_each_town_has_exactly_one_best_model(run):
    houses = [{"house_id": n, "town_id": n or None, "price": 100.0} for n in range(3)]
    estimates = [(0, "a", 1.0), (1, "a", 102.0), (1, "B", 98.0)]
    estimates += [(2, "a", 107.0), (2, "a", 99.0), (2, "b", 103.0)]
    assert_rows_equal(
        run(
            "price_errors_by_town",
            houses=houses,
            price_estimates=add_row_ids(estimates),
        ),
        [
            (1, "B", 1, 2.0, 2.0, -2.0, True),
            (1, "a", 1, 2.0, 2.0, 2.0, False),
            (2, "a", 2, 4.0, 5.0, 3.0, False),
            (2, "b", 1, 3.0, 3.0, 3.0, True),
        ],
    )


def test_scaler_refresh_flags_range_only_when_min_or_max_changes(run):
    houses = [
        {"house_id": 1, "income": 1.0, "rooms": 1.0},
        {"house_id": 2, "income": 5.0, "rooms": 2.0},
        {"house_id": 3, "income": 2.0, "rooms": 9.0, "price": 7.0},
    ]
    changes = [
        {"change_id": 1, "house_id": 3, "changed_at": DAY, "withdrawn": True},
        {
            "change_id": 2,
            "house_id": 4,
            "changed_at": DAY,
            "withdrawn": False,
            "bedrooms": 2.0,
        },
    ]
    assert_rows_equal(
        run("scaler_refresh_after_changes", houses=houses, house_changes=changes),
        [
            ("income", 2, 1.0, 5.0, 3.0, 2.0, False),
            ("house_age", 0, None, None, None, None, False),
            ("rooms", 2, 1.0, 2.0, 1.5, 0.5, True),
            ("bedrooms", 1, 2.0, 2.0, 2.0, 0.0, True),
            ("population", 0, None, None, None, None, False),
            ("price", 0, None, None, None, None, True),
        ],
    )


def test_720_hour_join_window_has_inclusive_bounds(run):
    window = timedelta(hours=720)
    epsilon = timedelta(microseconds=1)
    timestamps = [DAY - window - epsilon, DAY - window, DAY, DAY + epsilon, None]
    houses = [{"house_id": 1, "sold_at": DAY, "price": 100.0}]
    estimates = add_row_ids([(1, "a", 90.0, timestamp) for timestamp in timestamps])
    actual = run("stream_estimate_errors", houses=houses, price_estimates=estimates)
    assert_rows_equal(actual, [(1, 1, "a", -10.0), (2, 1, "a", -10.0)])


def test_holdout_split_writes_train_and_test_partitions_with_values(
    spark, small_dir, output_dir
):
    JOBS["holdout_split"](spark, small_dir, output_dir)
    houses = by_hand.load_valid_houses(small_dir)
    columns = ["house_id", *by_hand.HOUSE_FEATURES, "price"]
    for split, expected in (
        ("train", houses[~houses.test]),
        ("test", houses[houses.test]),
    ):
        actual = pd.read_parquet(f"{output_dir}/sides/side={split}")
        assert sorted(actual[columns].values.tolist()) == sorted(
            expected[columns].values.tolist()
        )


def test_confusion_matrix_rejects_too_many_classes(spark):
    counts_df = spark.range(1_001).selectExpr(
        "0L AS actual", "id AS predicted", "1L AS n"
    )
    with pytest.raises(Exception, match="up to 1,000 classes"):
        confusion_matrix(counts_df).collect()
