"""Detect benchmark contamination in a corpus, including paraphrased items.

Documents are split into overlapping passages and embedded in a shared latent semantic space.
Passages close to part of an item are candidates, verified by a common subsequence and the item's
answer. The text is never shuffled: it is scanned to count terms, to extract them for the SVD and
the search, and to verify candidates. The items are broadcast instead. ``BLOCK_SECTIONS`` limits the
broadcast size, and search and verification are repeated per block only beyond that limit.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.benchmark_items import (
    Sections,
    build_item_sections,
    build_section_parts,
)
from fitloom.llm.chunks import CHUNK_BYTES, iter_chunks
from fitloom.llm.corpus import (
    KEY_TYPE,
    doc_id,
    to_keyed_rows,
    sanitize_utf8,
    row_key,
    exclude_keys,
)
from fitloom.llm.latent import extract_distinct_passages, fit_latent_space
from fitloom.llm.leak_search import LeakIndex, LeakSearchConfig
from fitloom.llm.storage import scratch_tables, materialize
from fitloom.sources.small import BroadcastModel, create_local_df

# A section takes at most 2.5 KB in an index of typical rank.
BLOCK_SECTIONS = 1 << 15

# Number of longs in the bitmap of candidate texts, which limits its broadcast size.
_BITMAP_LONGS = 1 << 20
_LEAKS_SCHEMA = (
    f"key {KEY_TYPE}, item_id long, cosine double, overlap double, answer_found boolean"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    block_sections: int = BLOCK_SECTIONS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and the matched ``item_ids``.

    ``overlap``, ``answer_found`` and ``cosine`` describe the best match, or are null without one.
    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the
    item's last four words. Matching ignores case and punctuation.

    Items and documents may be any length. For items over 64 words, matching any section of about
    that length is enough. Items under 8 words require all their words consecutively with the answer
    nearby, and have no cosine. Null and empty texts on either side never match. Duplicate items
    count once, and items without an id are detected but not listed. Duplicate documents each get
    their own row.
    """
    best_match = F.max(F.struct("overlap", "answer_found", "cosine")).alias("closest")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks = (
        _find_leaks(docs, benchmark, config, block_sections)
        .groupBy("key")
        .agg(item_ids, best_match)
    )
    return (
        docs.select(row_key(), doc_id())
        .join(leaks, "key", "left")
        .select(
            "doc_id",
            F.col("closest").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "closest.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag."""
    return exclude_keys(
        to_keyed_rows(docs), _find_leaks(docs, benchmark, config, BLOCK_SECTIONS)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig, block_sections: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(row_key(), sanitize_utf8())
    with scratch_tables(spark) as store:
        sections = store(build_item_sections(benchmark))
        leak_dfs = []
        if not (n_blocks := -(-sections.count() // block_sections)):
            return create_local_df(spark, [], _LEAKS_SCHEMA)
        passages = store(extract_distinct_passages(texts))
        svd_args = (config.rank, config.seed)
        space = fit_latent_space(
            texts.select("text"), passages, build_section_parts(sections), *svd_args
        )
        for block in _iter_section_blocks(sections, n_blocks):
            index = BroadcastModel(spark, LeakIndex.of(block, space, config))
            candidates = store(
                passages.mapInArrow(
                    partial(_find_candidate_hashes, index), "text_hash long"
                )
            )
            leak_dfs.append(
                store(
                    _filter_by_bitmap(texts, candidates).mapInArrow(
                        partial(_find, index), _LEAKS_SCHEMA
                    )
                )
            )
            index.destroy()
        return materialize(reduce(DataFrame.unionByName, leak_dfs))


def _iter_section_blocks(sections: DataFrame, count: int) -> Iterator[Sections]:
    hashed = sections.withColumn("hash", F.xxhash64(*sections.columns))
    for block_id in range(count):
        rows = hashed.filter(F.pmod("hash", F.lit(count)) == block_id).toArrow()
        if len(rows):
            yield Sections.of(pa.concat_batches(rows.sort_by("hash").to_batches()))


def _find_candidate_hashes(
    index: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "terms", CHUNK_BYTES // 4):
        yield chunk.select(["text_hash"]).take(index.value.suspects(chunk["terms"]))


def _filter_by_bitmap(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep texts whose hash is in ``candidates``, plus a few false positives from bit collisions."""

    def get_slot(text_hash: Column) -> Column:
        return F.pmod(F.shiftright(text_hash, 6), F.lit(_BITMAP_LONGS))

    bits = F.bit_or(F.expr("shiftleft(1L, int(text_hash & 63))")).alias("bits")
    bitmap = candidates.groupBy(get_slot(F.col("text_hash")).alias("slot")).agg(bits)
    doc_hash = F.xxhash64("text")
    is_candidate = (get_slot(doc_hash) == F.col("slot")) & (
        F.getbit("bits", doc_hash.bitwiseAND(63)) == 1
    )
    return texts.join(F.broadcast(bitmap), is_candidate, "left_semi")


def _find(
    index: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        if leaks := list(index.value.find(chunk["text"])):
            text_indices, section_indices, cosines, overlaps, answer_found = map(
                list, zip(*leaks)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(text_indices),
                    "item_id": index.value.sections.item_ids.take(section_indices),
                    "cosine": pa.array(cosines, pa.float64()),
                    "overlap": overlaps,
                    "answer_found": answer_found,
                }
            )
