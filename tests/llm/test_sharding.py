"""Tests for exact shard sizes and shuffle uniformity."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fitloom.llm.queries import shuffled_shards
from fitloom.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal, load_arrow_table


def assert_balanced_and_contiguous(assignments: pd.DataFrame, n_shards: int):
    sizes = np.bincount(assignments.shard, minlength=n_shards)
    assert len(sizes) == n_shards and np.ptp(sizes) <= 1
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([3, 0, 2, 4])
    counts = Counter(
        tuple(sample_hypergeometric(group_sizes, 4, rng)) for _ in range(10_000)
    )
    assert len(counts) == 11
    for outcome, n in counts.items():
        probability = math.prod(map(math.comb, group_sizes, outcome)) / math.comb(9, 4)
        assert n / 10_000 == pytest.approx(
            probability, abs=4 * math.sqrt(probability / 10_000)
        )


def test_matrix_marginals_are_exact_for_trillions_of_rows():
    sent = np.array([5, 0, 2, 1, 4]) * 10**12
    received = np.array([3, 3, 3, 3]) * 10**12
    matrix = np.array(
        [CommunicationMatrix(sent, received, seed=-1).row(n) for n in range(5)]
    )
    assert (matrix.sum(axis=1) == sent).all() and (matrix.sum(axis=0) == received).all()
    np.testing.assert_allclose(matrix, np.outer(sent, [0.25] * 4), rtol=1e-4)


def test_shard_assignments_are_uniformly_distributed():
    def assign_shards(seed: int) -> tuple:
        matrix = CommunicationMatrix(np.array([2, 1, 2]), np.array([2, 2, 1]), seed)
        return tuple(np.concatenate([matrix.targets(source) for source in range(3)]))

    counts = np.array(list(Counter(map(assign_shards, range(3_000))).values()))
    # A chi-squared statistic with 29 degrees of freedom exceeds 59 with probability about 0.001.
    assert len(counts) == 30 and ((counts - 100) ** 2 / 100).sum() < 59


def test_shuffle_mixes_skewed_partitions_and_is_deterministic_per_seed(spark):
    df = spark.range(0, 2_000, 1, 1).union(spark.range(2_000, 6_001, 1, 15))
    first, same_seed, other_seed = (
        shuffle_into_shards(df, 3, seed).toPandas().sort_values("id", ignore_index=True)
        for seed in (1, 1, 2)
    )
    assert_balanced_and_contiguous(first, 3)
    assert first.id.tolist() == list(range(6_001))
    assert first.equals(same_seed) and (first.shard != other_seed.shard).mean() > 0.6
    assert (
        abs(first.id.corr(first.slot)) < 0.05 and abs(first.id.corr(first.shard)) < 0.05
    )
    assert abs(first.sort_values(["shard", "slot"]).id.autocorr()) < 0.05


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 200_000)),
    ]
    docs_df = create_documents_df(spark, rows).withColumnRenamed("node", "shard")
    sharded_df = shuffle_into_shards(docs_df, 8)
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "cell"), [(*row, "other") for row in rows]
    )
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").toPandas(), 8)
    assert shuffle_into_shards(create_documents_df(spark, []), 8).collect() == []


def test_written_shards_are_sorted_by_slot(spark, output_dir):
    write_shards(spark.range(0, 100, 1, 5), output_dir, 2)
    assert_balanced_and_contiguous(spark.read.parquet(output_dir).toPandas(), 2)
    files = list(Path(output_dir).glob("shard=*/*.parquet"))
    assert files and all(
        pd.read_parquet(path).slot.is_monotonic_increasing for path in files
    )


def test_shuffled_shards_on_full_corpus(spark, small_dir):
    sharded_df = shuffled_shards(spark, small_dir)
    assert_balanced_and_contiguous(sharded_df.toPandas(), 24)
    docs = load_arrow_table(small_dir, "documents").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
