"""Resolve links within a large group of near-duplicates without pairwise comparison.

The pivot P of such a group (a ``crowd``) is the set of n-grams found in most of its members. For
the threshold t, a member with m missing and e extra n-grams has the gap (m + t e) / ((1 - t) |P|).
Two members with disjoint differences from the pivot are linked if and only if their gaps sum to at
most 1. Each shared difference reduces that sum by (1 + t) / ((1 - t) |P|).

Each member therefore gets two bounds, in units of 1 / ``STEPS``: ``high`` is an upper bound on its
gap, and ``low`` is a lower bound on its gap minus half the largest possible reduction from shared
differences. Two members are guaranteed to be linked if their upper bounds sum to at most ``STEPS``,
and cannot be linked if their lower bounds sum to at least ``STEPS``. This holds for any pivot.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.chunks import iter_chunks, lengths_to_offsets
from fitloom.llm.minhash import SimilarityConfig, build_ngram_sets
from fitloom.llm.storage import Store, join_summary

STEPS = 8
# These bounds are too wide to decide any pair.
DEFAULT_BOUNDS = {"low": -STEPS - 1, "high": STEPS + 1}

# Approximate number of members sampled to compute the pivot.
_CONSENSUS_SAMPLE_SIZE = 32
# Margin between a gap and its bounds, so that rounding cannot decide a pair at the threshold.
_MARGIN = 1e-9


def compute_gap_bounds(
    members: DataFrame,
    similarity: SimilarityConfig,
    components_only: bool,
    store: Store,
) -> DataFrame:
    """Compute ``low`` and ``high`` per ``node`` from its ``text``, ``crowd`` and ``n_nodes``.

    With ``components_only``, all members guaranteed to link to the member nearest the pivot are
    treated as linked to each other. This adds links but does not change the connected components.
    """
    rows = members.select("crowd", "n_nodes", "node", "text")
    schema = "crowd long, n_nodes long, node long, grams array<long>"
    gaps = _compute_gaps(
        store(rows.mapInArrow(partial(_to_ngram_sets, similarity), schema)),
        similarity,
        store,
    )
    low = F.ceil(STEPS * F.col("least_gap") - _MARGIN) - 1
    high = F.floor(STEPS * F.col("gap") + _MARGIN) + 1
    if components_only:
        min_gaps = gaps.groupBy("crowd").agg(F.min("gap").alias("nearest"))
        gaps = join_summary(gaps, min_gaps, "crowd", store)
        high = F.when(F.col("gap") + F.col("nearest") < 1 - _MARGIN, 0)
    min_bound, max_bound = map(F.lit, DEFAULT_BOUNDS.values())
    low = F.least(F.greatest(low, min_bound), max_bound)
    high = F.least(high, max_bound)
    return gaps.select("crowd", "node", low.alias("low"), high.alias("high"))


def pool_rare_bounds(bounds: DataFrame, min_nodes: int, store: Store) -> DataFrame:
    """Merge bounds with fewer than ``min_nodes`` members into wider ones to keep blocks full."""
    group_keys = ["crowd", "low", "high"]
    is_rare = F.col("count") < min_nodes
    window = Window.partitionBy("crowd", is_rare, 2 * F.col("high") <= STEPS)
    widest = F.struct(
        F.min("low").over(window).alias("low"), F.max("high").over(window).alias("high")
    )
    pooled = F.when(is_rare, widest).otherwise(F.struct("low", "high"))
    bounds_lookup = bounds.groupBy(*group_keys).count().withColumn("pooled", pooled)
    return join_summary(bounds, bounds_lookup, group_keys, store).select(
        "node", "pooled.*"
    )


def is_decided_by_bounds(left: Column, right: Column) -> Column:
    """Check whether ``crowd``, ``low`` and ``high`` alone determine if two nodes are linked."""
    linked = left.high + right.high <= STEPS
    unlinked = left.low + right.low >= STEPS
    return (left.crowd == right.crowd) & (linked | unlinked)


def find_guaranteed_links(members: DataFrame, store: Store) -> DataFrame:
    """Count guaranteed ``links`` to copies per ``node`` and assign a ``parent`` in its component."""
    candidates = members.filter(F.col("high") <= STEPS)
    highs = range(STEPS + 1)
    summary = candidates.groupBy("crowd").agg(
        F.min("high").alias("nearest"),
        F.array(
            *(F.expr(f"sum(copies) FILTER (WHERE high <= {n})") for n in highs)
        ).alias("up_to"),
        F.array(
            *(F.expr(f"min(node) FILTER (WHERE high <= {n})") for n in highs)
        ).alias("first"),
    )
    max_high = (STEPS - F.col("high")).cast("int")
    own_copies = F.col("copies")
    links = F.get("up_to", max_high) - F.when(
        F.col("high") <= max_high, own_copies
    ).otherwise(0)
    parent = F.get("first", (STEPS - F.col("nearest")).cast("int"))
    joined = join_summary(candidates, summary, "crowd", store)
    return joined.select("node", parent.alias("parent"), links.alias("links")).filter(
        "links > 0"
    )


def _compute_gaps(
    ngram_sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    pivots = (
        ngram_sets.filter(
            F.pmod(F.xxhash64("node"), F.col("n_nodes")) < _CONSENSUS_SAMPLE_SIZE
        )
        .select("crowd", "n_nodes", F.explode("grams").alias("gram"))
        .groupBy("crowd", "n_nodes", "gram")
        .count()
        .filter(2 * F.col("count") > F.least("n_nodes", F.lit(_CONSENSUS_SAMPLE_SIZE)))
        .groupBy("crowd")
        .agg(F.collect_list("gram").alias("pivot"))
    )
    differences = store(
        join_summary(ngram_sets, pivots, "crowd", store).select(
            "crowd",
            "node",
            F.size("pivot").alias("pivot_size"),
            F.array_except("pivot", "grams").alias("missing"),
            F.array_except("grams", "pivot").alias("extra"),
        )
    )
    unshared = (
        differences.select(
            "crowd", "node", F.explode(F.concat("missing", "extra")).alias("gram")
        )
        .groupBy("crowd", "gram")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    t = similarity.threshold
    missing = F.size("missing")
    extra = F.size("extra")
    shared = missing + extra - F.zeroifnull("count")
    scale = (1 - t) * F.col("pivot_size")
    gap = F.try_divide(missing + t * extra, scale).alias("gap")
    min_gap = F.try_divide(missing + t * extra - (1 + t) * shared / 2, scale).alias(
        "least_gap"
    )
    return store(
        differences.join(unshared, "node", "left").select("crowd", "node", gap, min_gap)
    )


def _to_ngram_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngram_sets = build_ngram_sets(chunk["text"], similarity.width)
        offsets = lengths_to_offsets([len(ngrams) for ngrams in ngram_sets])
        ngrams = pa.ListArray.from_arrays(
            offsets, np.concatenate(ngram_sets).view(np.int64)
        )
        yield chunk.drop_columns("text").append_column("grams", ngrams)
