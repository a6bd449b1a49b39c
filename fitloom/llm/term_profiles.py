"""Compute term frequencies by language and source across all documents.

A term is a run of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.chunks import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    find_true_runs,
)
from fitloom.llm.corpus import sanitize_utf8
from fitloom.llm.storage import scratch_tables, materialize

SHARD_TERMS = 1 << 16

_CHUNK_BYTES = 1 << 24
_TERM_COUNTS_SCHEMA = (
    "lang string, term string, documents long, lang_count long, "
    "by_source array<struct<source: string, count: long>>"
)


@dataclass(frozen=True)
class TermProfiles:
    """Materialized statistics for the terms that meet the minimum document frequency.

    - ``counts``: ``lang``, ``source``, ``term`` and a positive ``count``, with the term's
      ``lang_count``, its vocabulary ``shard``, and its ``term_id`` within that shard.
    - ``groups``: one row per ``lang`` and ``source``, with its ``total`` count, its index
      (``number``) out of ``n_sources``, and the language's ``lang_total`` and ``n_terms``.
    - ``shards``: ``lang``, ``shard`` and ``shard_terms``.
    """

    counts: DataFrame
    groups: DataFrame
    shards: DataFrame


def profile_sources(
    docs: DataFrame, min_documents: int = 30, shard_terms: int = SHARD_TERMS
) -> TermProfiles:
    """Count the terms that occur in at least ``min_documents`` documents of their language.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Rows are not
    deduplicated, groups without terms are included, and other columns are ignored. A task holds
    16 MB of text at a time, or one whole text if that is larger, plus about twelve times that in
    working memory.

    Counts are pre-aggregated before the shuffle and then grouped by term, so a dominant source or
    term does not cause skew. The vocabulary is never collected; it is hash-partitioned into shards
    of about ``shard_terms`` terms.
    """
    sanitized_df = docs.select(
        sanitize_utf8("lang"), sanitize_utf8("source"), sanitize_utf8()
    )
    with scratch_tables(docs.sparkSession) as store:
        padded_df = sanitized_df.withColumn("text", F.concat("text", F.lit(" ")))
        partial_counts_df = store(
            padded_df.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        )
        frequent_terms_df = store(
            partial_counts_df.groupBy("lang", "term")
            .agg(
                F.sum("documents").alias("documents"),
                F.sum("lang_count").alias("lang_count"),
            )
            .filter(F.col("documents") >= min_documents)
        )
        agg_exprs = F.count("*").alias("n_terms"), F.sum("lang_count").alias(
            "lang_total"
        )
        lang_totals_df = store(frequent_terms_df.groupBy("lang").agg(*agg_exprs))
        shard = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / shard_terms))
        term_id = F.row_number().over(
            Window.partitionBy("lang", "shard").orderBy("term")
        )
        vocabulary_df = store(
            frequent_terms_df.join(lang_totals_df, "lang")
            .withColumn("shard", shard)
            .select("lang", "term", "lang_count", "shard", term_id.alias("term_id"))
        )
        counts_df = materialize(
            partial_counts_df.select("lang", "term", "by_source")
            .join(vocabulary_df.hint("merge"), ["lang", "term"])
            .select(*vocabulary_df.columns, F.inline("by_source"))
            .groupBy(*vocabulary_df.columns, "source")
            .agg(F.sum("count").alias("count"))
        )
        shards_df = vocabulary_df.groupBy("lang", "shard").agg(
            F.count("*").alias("shard_terms")
        )
        return TermProfiles(
            counts_df,
            materialize(_compute_group_totals(sanitized_df, counts_df, lang_totals_df)),
            materialize(shards_df),
        )


def _compute_group_totals(
    docs: DataFrame, counts_df: DataFrame, lang_totals_df: DataFrame
) -> DataFrame:
    zero_counts_df = docs.select("lang", "source", F.lit(0).alias("count"))
    lang_window = Window.partitionBy("lang")
    return (
        zero_counts_df.unionByName(counts_df.select(zero_counts_df.columns))
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"))
        .join(lang_totals_df, "lang", "left")
        .fillna(0)
        .withColumn("number", F.row_number().over(lang_window.orderBy("source")))
        .withColumn("n_sources", F.max("number").over(lang_window))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and term for each chunk. Every text must end in a space."""
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        chunk = chunk.sort_by([("lang", "ascending"), ("source", "ascending")])
        vocabulary, term_ids, row_indices = _find_term_occurrences(chunk["text"])
        lang_ids, source_ids = (
            chunk[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        is_group_start = is_run_start(term_ids) | is_run_start(lang_ids[row_indices])
        group_starts = np.flatnonzero(is_group_start)
        source_starts = np.flatnonzero(
            is_group_start | is_run_start(source_ids[row_indices])
        )
        by_source = pa.StructArray.from_arrays(
            [
                chunk["source"].take(row_indices[source_starts]),
                np.diff(source_starts, append=len(row_indices)),
            ],
            ["source", "count"],
        )
        list_offsets = np.append(
            np.flatnonzero(is_group_start[source_starts]), len(source_starts)
        )
        yield pa.record_batch(
            {
                "lang": chunk["lang"].take(row_indices[group_starts]),
                "term": vocabulary.take(term_ids[group_starts]),
                "documents": np.add.reduceat(
                    is_group_start | is_run_start(row_indices),
                    group_starts,
                    dtype=np.int64,
                ),
                "lang_count": np.diff(group_starts, append=len(row_indices)),
                "by_source": pa.ListArray.from_arrays(list_offsets, by_source),
            }
        )


def _find_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and each occurrence's term ID and row index, sorted in that order."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, stops = find_true_runs(is_term_byte)
    terms = binary_array(
        data[is_term_byte], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    packed_keys = terms.indices.to_numpy().astype(np.int64) << 32
    packed_keys |= offsets_to_row_indices(np.searchsorted(starts, offsets))
    packed_keys.sort()
    vocabulary = terms.dictionary.cast(pa.string())
    return (
        vocabulary,
        (packed_keys >> 32).astype(np.int32),
        packed_keys.astype(np.int32),
    )
