"""Test that streaming jobs match batch results regardless of batching, late data or replays."""

import threading
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest

from fitloom.models.network import Network
from fitloom.operators import joins
from fitloom.operators.classification_metrics import accuracy
from fitloom.plans.flowers.data import FEATURES, STUDY, read_flowers
from fitloom.plans.flowers.saved_models import saved_network, load_saved_scaler
from fitloom.streaming import guesses, learning, readings, sales
from fitloom.streaming.runtime import Pace
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    copy_tables,
    append_input_file,
    load_arrow_table,
)

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)


def split_into_thirds(data_dir: str, table_name: str) -> list:
    table = load_arrow_table(data_dir, table_name)
    return [table.take(list(range(start, len(table), 3))) for start in range(3)]


@pytest.mark.parametrize(
    "job, sql, source, last_table",
    [
        (
            readings.stream_flower_ingest,
            readings.VALIDATED_READINGS_SQL,
            "flower_feed",
            "quarantine",
        ),
        (
            readings.stream_species_means,
            readings.READING_MEANS_SQL,
            "flower_feed",
            "means",
        ),
        (
            sales.stream_csv_ingest,
            sales.FILE_RECORD_COUNTS_SQL,
            "house_records",
            "tallies",
        ),
        (
            guesses.stream_daily_accuracy,
            guesses.DAILY_ACCURACY_SQL,
            "flower_guesses",
            "daily_accuracy",
        ),
    ],
    ids=["flower_ingest", "species_means", "csv_ingest", "daily_accuracy"],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, own_dir, output_dir, stopping_at, job, sql, source, last_table
):
    copy_tables(own_dir, awkward_dir, "flowers")
    first, second, third = split_into_thirds(awkward_dir, source)
    append_input_file(own_dir, source, first)
    append_input_file(own_dir, source, second)
    with stopping_at(f"{last_table}/batch=1"):
        job(spark, own_dir, output_dir, ONE_FILE_PER_BATCH)
    append_input_file(own_dir, source, third)
    assert_matches_sql(
        job(spark, own_dir, output_dir, ONE_FILE_PER_BATCH), sql, own_dir
    )

    delete_last_commit(output_dir)
    assert_matches_sql(
        job(spark, own_dir, output_dir, ONE_FILE_PER_BATCH), sql, own_dir
    )


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in commits_dir.iterdir():
        if entry.name.lstrip(".").split(".")[0] == str(last_batch_id):
            entry.unlink()


def test_quarantined_readings_keep_their_raw_values(spark, own_dir, output_dir):
    append_input_file(
        own_dir,
        "flower_feed",
        [{"reading_id": 1, "measurements": [1.0, 2.0], "target": 9}],
    )
    readings.stream_flower_ingest(spark, own_dir, output_dir)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "measurements", "target", "reason"
    )
    assert_rows_equal(quarantined_df, [([1.0, 2.0], 9, "bad_length")])


def test_scoring_deduplicates_readings_across_runs(
    spark, awkward_dir, own_dir, output_dir
):
    for chunk in split_into_thirds(awkward_dir, "flower_feed"):
        append_input_file(own_dir, "flower_feed", chunk)
        scored_df = readings.stream_flower_scoring(spark, own_dir, output_dir)
        assert_matches_sql(scored_df, readings.SCORED_READINGS_SQL, own_dir)
        delete_last_commit(output_dir)


@pytest.mark.parametrize("keys_broadcast", [1, 1_000_000])
def test_estimates_and_sales_are_joined_across_runs(
    spark, awkward_dir, own_dir, output_dir, monkeypatch, keys_broadcast
):
    monkeypatch.setattr(joins, "_MAX_WANTED_KEYS", keys_broadcast)
    for sales_chunk, estimates_chunk in zip(
        split_into_thirds(awkward_dir, "houses"),
        split_into_thirds(awkward_dir, "price_estimates"),
    ):
        append_input_file(own_dir, "houses", sales_chunk)
        append_input_file(own_dir, "price_estimates", estimates_chunk)
        errors_df = sales.stream_estimate_errors(spark, own_dir, output_dir)
        assert_matches_sql(errors_df, sales.ESTIMATE_ERRORS_WITHIN_WINDOW_SQL, own_dir)
        delete_last_commit(output_dir)


def test_join_key_that_becomes_skewed_is_spread_across_tasks_and_matched_once(
    spark, configured, own_dir, output_dir, stopping_at
):
    def append_and_run(house_id: int, sold: bool, estimate_ids):
        day = datetime(2024, 1, 1, tzinfo=UTC)
        append_input_file(
            own_dir,
            "houses",
            [{"house_id": house_id, "sold_at": day, "price": 5.0}] * sold,
        )
        append_input_file(
            own_dir,
            "price_estimates",
            [(n, house_id, "a", 7.0, day) for n in estimate_ids],
        )
        with configured(LARGE_SCALE_CONF):
            return sales.stream_estimate_errors(spark, own_dir, output_dir)

    append_and_run(house_id=1, sold=True, estimate_ids=range(20))
    append_and_run(house_id=2, sold=False, estimate_ids=range(20, 10_000))
    with stopping_at("errors/batch=2"):
        append_and_run(house_id=2, sold=True, estimate_ids=range(9_000, 20_000))
    errors_pdf = append_and_run(
        house_id=2, sold=False, estimate_ids=[19_999, 20_000]
    ).toPandas()
    assert sorted(errors_pdf.estimate_id) == list(range(20_001)) and set(
        errors_pdf.error
    ) == {2.0}
    rows_by_file = spark.read.parquet(f"{output_dir}/errors/batch=2").groupBy(
        "_metadata.file_name"
    )
    assert max(n for _, n in rows_by_file.count().collect()) < 20_000 / 3


def test_fifty_batches_compact_state_and_match_each_estimate_once(
    spark, configured, own_dir, output_dir, stopping_at
):
    day = datetime(2024, 1, 1, tzinfo=UTC)
    for n in range(50):
        append_input_file(
            own_dir, "houses", [{"house_id": n, "sold_at": day, "price": 5.0}]
        )
        append_input_file(
            own_dir, "price_estimates", [(n, n + 3 - n % 2 * 4, "a", 7.0, day)]
        )
    with configured(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    ):
        with stopping_at("errors/batch=3"):
            sales.stream_estimate_errors(spark, own_dir, output_dir, ONE_FILE_PER_BATCH)
        errors_df = sales.stream_estimate_errors(
            spark, own_dir, output_dir, ONE_FILE_PER_BATCH
        )
    assert sorted(errors_df.toPandas().estimate_id) == [n for n in range(50) if n != 48]
    for table in ("sales", "waiting"):
        runs = {
            int(run.name.removeprefix("run="))
            for run in Path(output_dir, table).iterdir()
        }
        # Three state runs are active, one is retained for replay, and three predate the failure.
        assert runs == {32, 48, 50} | {49} | {2, 3, 4}
        assert len(list(Path(output_dir, table).glob("*/*.parquet"))) <= 2 * len(runs)
    pending_df = spark.read.parquet(
        *(f"{output_dir}/waiting/run={run}" for run in (32, 48, 50))
    )
    assert sorted(pending_df.toPandas().estimate_id) == [30, 46, 48]


def test_least_squares_resumes_without_rereading_processed_files(
    spark, awkward_dir, own_dir, output_dir
):
    for chunk in [[{"house_id": 500}], *split_into_thirds(awkward_dir, "houses")]:
        append_input_file(own_dir, "houses", chunk)
        model_df = learning.stream_least_squares(spark, own_dir, output_dir)
        for processed_file in Path(own_dir, "houses.parquet").iterdir():
            processed_file.write_text("made unreadable by the test")
    assert_rows_equal(model_df, learning.stream_least_squares(spark, awkward_dir))
    assert spark.read.parquet(f"{output_dir}/model").count() == 3 * 6


def test_network_updates_improve_the_model_and_resume_exactly(
    spark, medium_dir, own_dir, output_dir, stopping_at
):
    for chunk in split_into_thirds(medium_dir, "flower_feed"):
        append_input_file(own_dir, "flower_feed", chunk)
    uninterrupted_df = learning.stream_network_updates(
        spark, own_dir, pace=ONE_FILE_PER_BATCH
    )
    with stopping_at("versions/batch=1"):
        learning.stream_network_updates(spark, own_dir, output_dir, ONE_FILE_PER_BATCH)
    resumed_df = learning.stream_network_updates(
        spark, own_dir, output_dir, ONE_FILE_PER_BATCH
    )
    assert resumed_df.count() == 3
    assert_rows_equal(resumed_df, uninterrupted_df, rel=0, tiny=0)

    units_df = spark.read.parquet(f"{output_dir}/units/batch=2")
    holdout_df = load_saved_scaler(spark, own_dir).transform(
        read_flowers(spark, medium_dir).where(STUDY.is_usable())
    )
    accuracy_before, accuracy_after = (
        accuracy(network.transform(holdout_df), "target").first().accuracy
        for network in (
            saved_network(spark, own_dir),
            Network.from_table(units_df, "flower_net", FEATURES),
        )
    )
    assert accuracy_after > max(accuracy_before, 0.95)


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, small_dir, own_dir, output_dir
):
    Path(own_dir, "houses.parquet").mkdir()
    job_args = (spark, own_dir, output_dir, Pace(every="200 milliseconds"))
    job_thread = threading.Thread(target=learning.stream_least_squares, args=job_args)
    job_thread.start()
    try:
        for batch_id, chunk in enumerate(split_into_thirds(small_dir, "houses")[:2]):
            append_input_file(own_dir, "houses", chunk)
            deadline = time.monotonic() + 60
            while not Path(output_dir, "model", f"batch={batch_id}").exists():
                assert time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join(60)
    assert not job_thread.is_alive()
