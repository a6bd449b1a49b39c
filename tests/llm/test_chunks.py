"""Tests for the array helpers and intermediate table storage used by the corpus operators."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.chunks import iter_chunks, iter_group_chunks
from fitloom.llm.hashing import rolling_hashes, span_hashes
from fitloom.llm.storage import join_summary, scratch_tables, materialize
from fitloom.llm.words import split_words
from fitloom.sources.shared import get_shared_root
from tests.llm.support import to_string_array


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 400))), st.integers(1, 5))
def test_chunking_preserves_rows_and_does_not_split_groups(rows, batch_size):
    rows = [{"group": group, "text": "x" * size} for group, size in sorted(rows)]
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    chunks = [chunk.to_pylist() for chunk in iter_chunks(batches, size=300)]
    assert sum(chunks, []) == rows
    assert all(sum(len(row["text"]) for row in chunk[1:]) <= 300 for chunk in chunks)

    group_chunks = [
        chunk.to_pylist() for chunk in iter_group_chunks(batches, "group", "text", 300)
    ]
    assert sum(group_chunks, []) == rows
    groups = [
        group for chunk in group_chunks for group in {row["group"] for row in chunk}
    ]
    assert len(groups) == len(set(groups))


def test_hashes_depend_on_content_not_position():
    values = np.random.default_rng(0).integers(0, 3, 200_000, dtype=np.uint8)
    starts = np.arange(len(values) - 7)
    windows = [values[start : start + 8].tobytes() for start in starts]
    for hashes in (rolling_hashes(values, 8), span_hashes(values, starts, starts + 8)):
        assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.text("aAbÉéЖ7 \n.😀\0", max_size=12), min_size=1))
def test_split_words_returns_lowercase_alphanumeric_tokens(texts):
    words = split_words(to_string_array(["skipped", *texts])[1:])
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    tokens = [
        "".join(map(chr, words.codes[start:stop]))
        for start, stop in zip(words.starts, words.stops)
    ]
    assert tokens == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_tables_use_shared_storage_and_scratch_tables_are_cleaned_up(spark):
    shared_root = Path(get_shared_root(spark))
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), scratch_tables(spark) as store:
        scratch_df = store(spark.range(5))
        scratch_files = scratch_df.inputFiles()
        materialized_df = materialize(scratch_df)
        raise RuntimeError("made up by the test")
    assert all(
        str(shared_root) in uri for uri in scratch_files + materialized_df.inputFiles()
    )
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in scratch_files)
    assert materialized_df.count() == 5
    assert spark.conf.getAll == original_conf


def test_join_summary_splits_skewed_key_across_partitions(spark, configured):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id)"
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(skew_join_conf), scratch_tables(spark) as store:
        joined_df = join_summary(skewed_df, skewed_df.groupBy("k").count(), "k", store)
        partition_ids = (
            joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
    assert len(partition_ids) == 90_000 and partition_ids.value_counts().max() < 15_000
