"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fitloom.llm.cli import JOBS, main
from fitloom.llm.queries import TOKENIZER
from fitloom.llm.tokens import resolve_tokenizer_path
from tests.support import load_arrow_table


@pytest.fixture
def run(spark, small_dir, output_dir):
    def run_command(command: str, *options: str) -> list[dict]:
        main([command, "--data", small_dir, "--result", output_dir, *options])
        return pq.read_table(output_dir).to_pylist()

    return run_command


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*JOBS, "shard"} <= set(capsys.readouterr().out.split())


def test_output_is_complete_and_not_overwritten(run, small_dir):
    assert len(run("chat", "--segment-turns", "1")) == len(
        load_arrow_table(small_dir, "conversations")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("chat")


def test_repeats_respects_min_bytes(run):
    rows = run("repeats", "--min-bytes", "100")
    span_lengths = [
        span["stop"] - span["start"] for row in rows for span in row["removed_spans"]
    ]
    assert 100 <= min(span_lengths) < 400


def test_pack_writes_sequences_of_requested_length(run, small_dir):
    rows = run(
        "pack", "--tokenizer", resolve_tokenizer_path(TOKENIZER), "--tokens", "128"
    )
    assert {len(row["input_ids"]) for row in rows} == {128}
    packed_doc_ids = {doc_id for row in rows for doc_id in row["doc_ids"]}
    assert packed_doc_ids == set(
        load_arrow_table(small_dir, "documents")["doc_id"].to_pylist()
    )


def test_output_is_partitioned_by_shard(run, small_dir):
    rows = run("shard", "--shards", "3")
    assert len(rows) == len(load_arrow_table(small_dir, "documents"))
    assert {row["shard"] for row in rows} == {0, 1, 2}
