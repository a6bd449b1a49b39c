"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated into a single node.
2. Nodes are shuffled by band hash. Nodes that share a bucket are candidates.
3. Candidates are grouped by shared buckets. If a group is too large for one task, each member is
   compared with a pivot, and the resulting bounds decide most pairs without a direct comparison.
4. Candidates are partitioned into blocks of bounded size. Two blocks that share a bucket and are
   not decided by their bounds form a tile, which receives only the relevant nodes and verifies
   them on their full sets. A pair is compared in only one tile, however many bands it shares.
5. Each tile emits link counts and a spanning forest instead of pairs. The connected components
   are the duplicate clusters.

Bucket sizes are not capped. Comparisons are quadratic only for group members whose similarity is
too close to the threshold for the pivot bounds to decide, and that work is spread across tiles.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.chunks import iter_chunks, iter_runs, iter_group_chunks
from fitloom.llm.components import connected_components
from fitloom.llm.corpus import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    doc_id,
    to_keyed_rows,
    sanitize_utf8,
    row_key,
    exclude_keys,
)
from fitloom.llm.crowds import (
    DEFAULT_BOUNDS,
    compute_gap_bounds,
    is_decided_by_bounds,
    pool_rare_bounds,
    find_guaranteed_links,
)
from fitloom.llm.minhash import (
    SimilarityConfig,
    compute_band_hashes,
    build_ngram_sets,
    find_similar_pairs,
)
from fitloom.llm.storage import Store, join_summary, scratch_tables, materialize
from fitloom.sources.small import create_local_df

# Target number of nodes per block. Blocks hold fewer if nodes exceed _GRAMS_PER_NODE n-grams.
BLOCK_NODES, _GRAMS_PER_NODE = 512, 1024
# The side of a tile that a node is on. When a block is paired with itself, nodes are on both.
_LEFT, _BOTH, _RIGHT = -1, 0, 1

_SIGNATURES_SCHEMA = (
    f"key {KEY_TYPE}, doc_id long, digest binary, size long, buckets array<long>"
)
_LINKS_SCHEMA = "node long, parent long, links long"


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. A class is a connected component of the link graph. Its ID is the smallest
    document ID in it, or null if all of them are null.

    Words are split on whitespace and compared case-insensitively. A text shorter than one n-gram
    matches only texts with the same words. Null texts and texts without words have no links, long
    texts are not truncated, and the threshold is inclusive.
    """
    return _cluster_documents(docs, similarity, block_nodes, only_classes=False).drop(
        "key", "first_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster, the one with the smallest ID.

    Links are not counted, so near-duplicates of the same page skip pairwise comparison.
    """
    clusters = _cluster_documents(docs, similarity, block_nodes, only_classes=True)
    return exclude_keys(
        to_keyed_rows(docs).dropDuplicates(["key"]), clusters.filter("key != first_key")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int, only_classes: bool
) -> DataFrame:
    texts = docs.select(row_key(), doc_id(), sanitize_utf8())
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(
            texts.mapInArrow(
                partial(_compute_signatures, similarity), _SIGNATURES_SCHEMA
            )
        )
        nodes = store(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("key").alias("key"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        entries = _find_shared_buckets(nodes, store)
        members = _assign_candidate_groups(entries, nodes, store).hint("merge")
        members = store(
            members.join(texts.select("key", "text").dropDuplicates(["key"]), "key")
        )
        bounds = _compute_group_bounds(
            members, similarity, block_nodes, only_classes, store
        )
        member_bounds = (
            members.drop("key", "text")
            .join(bounds, "node", "left")
            .fillna(DEFAULT_BOUNDS)
        )
        member_bounds = store(member_bounds)
        links = store(
            _tile_seats(entries, member_bounds, block_nodes, store)
            .join(members.select("node", "copies", "text").hint("merge"), "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(partial(_verify_candidates, similarity), _LINKS_SCHEMA)
            .unionByName(find_guaranteed_links(member_bounds, store))
        )
        cluster_stats = _summarize_clusters(nodes, links, store)
        first_key = F.coalesce("first_key", "key")
        return materialize(
            signatures.join(cluster_stats, "digest", "left").select(
                "key",
                first_key.alias("first_key"),
                "doc_id",
                F.nullif(first_key.doc_id, F.lit(NULL_ID_SENTINEL)).alias("class_id"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def _find_shared_buckets(nodes: DataFrame, store: Store) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the smallest node as ``leader``."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return store(
        join_summary(entries, buckets.filter("n > 1").drop("n"), "bucket", store)
    )


def _assign_candidate_groups(
    entries: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    """Return each candidate with its ``load`` and group ID (``crowd``), its leader's leader."""
    node_leaders = store(entries.groupBy("node").agg(F.min("leader").alias("leader")))
    groups = node_leaders.join(
        node_leaders.toDF("leader", "crowd").hint("merge"), "leader"
    )
    load = F.greatest(F.col("size") / _GRAMS_PER_NODE, F.lit(1.0)).alias("load")
    return groups.drop("leader").join(
        nodes.select("node", "key", "copies", load), "node"
    )


def _compute_group_bounds(
    members: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    only_classes: bool,
    store: Store,
) -> DataFrame:
    """Compute ``low`` and ``high`` for each ``node`` in a group larger than two blocks."""
    sizes = members.groupBy("crowd").agg(
        F.count("*").alias("n_nodes"), F.sum("load").alias("load")
    )
    large_groups = store(sizes.filter(F.col("load") > 2 * block_nodes).drop("load"))
    if large_groups.isEmpty():
        return create_local_df(
            members.sparkSession, [], "node long, low long, high long"
        )
    bounds = compute_gap_bounds(
        members.join(large_groups, "crowd"), similarity, only_classes, store
    )
    return pool_rare_bounds(bounds, block_nodes // 2, store)


def _tile_seats(
    entries: DataFrame, members: DataFrame, block_nodes: int, store: Store
) -> DataFrame:
    """Assign each candidate node to every ``tile`` that needs it, with its ``side`` in that tile.

    Group members with the same bounds form a subgroup (``squad``), which is salted into blocks.
    """
    subgroup_keys = ["crowd", "low", "high"]
    subgroups = members.groupBy(*subgroup_keys).agg(
        F.ceil(F.sum("load") / block_nodes).alias("salts")
    )
    salt = F.pmod(F.xxhash64("node"), F.col("salts"))
    blocks = join_summary(members, subgroups, subgroup_keys, store).select(
        "node", F.struct(*subgroup_keys, "salts").alias("squad"), salt.alias("salt")
    )
    block_entries = store(entries.select("bucket", "node").join(blocks, "node"))

    # These arrays hold one entry per subgroup, regardless of its number of nodes.
    bucket_subgroups = block_entries.groupBy("bucket").agg(
        F.collect_set("squad").alias("squads")
    )
    candidate_subgroups = F.array_distinct(F.flatten(F.collect_set("squads"))).alias(
        "met"
    )
    undecided_subgroups = F.filter(
        "met", lambda subgroup: ~is_decided_by_bounds(F.col("squad"), subgroup)
    )
    assignments = (
        join_summary(block_entries, bucket_subgroups, "bucket", store)
        .groupBy("node", "squad", "salt")
        .agg(candidate_subgroups)
        .withColumn("other", F.explode(undecided_subgroups))
        .withColumn(
            "other_salt", F.explode(F.sequence(F.lit(0), F.col("other.salts") - 1))
        )
    )
    block = F.xxhash64("squad", "salt")
    other_block = F.xxhash64("other", "other_salt")
    tile = F.xxhash64(F.least(block, other_block), F.greatest(block, other_block))
    side = (
        F.when(block < other_block, _LEFT)
        .when(block > other_block, _RIGHT)
        .otherwise(_BOTH)
    )
    return assignments.select("node", tile.alias("tile"), side.alias("side"))


def _summarize_clusters(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Return ``n_links`` and the cluster's ``first_key`` and ``class_size`` for each ``digest``."""
    parents = connected_components(links.filter("parent < node"), store)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = store(
        nodes.join(parents, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "key",
            "copies",
            F.coalesce("parent", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    clusters = members.groupBy("root").agg(
        F.min("key").alias("first_key"), F.sum("copies").alias("class_size")
    )
    cluster_stats = join_summary(members, clusters, "root", store)
    return cluster_stats.select("digest", "n_links", "first_key", "class_size")


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngram_sets = build_ngram_sets(chunk["text"], similarity.width)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "doc_id": chunk["doc_id"],
                "digest": [
                    hashlib.blake2b(ngrams, digest_size=16).digest()
                    for ngrams in ngram_sets
                ],
                "size": [len(ngrams) for ngrams in ngram_sets],
                "buckets": list(
                    compute_band_hashes(ngram_sets, similarity).astype(
                        np.int64, order="C"
                    )
                ),
            }
        )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_group_chunks(batches, "tile", "text"):
        ngram_sets = build_ngram_sets(chunk["text"], similarity.width)
        nodes, sides, copies = (
            chunk[name].to_numpy() for name in ("node", "side", "copies")
        )
        link_counts = np.zeros(len(chunk), np.int64)
        parents = nodes.copy()
        for start, stop in iter_runs(chunk["tile"].to_numpy()):
            if stop - start > 1:
                tile = slice(start, stop)
                src, dst = _find_tile_links(
                    ngram_sets[tile], sides[tile], similarity.threshold
                )
                np.add.at(link_counts[tile], src, copies[tile][dst])
                parents[tile] = nodes[tile][
                    _find_component_roots(stop - start, src, dst)
                ]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)


def _find_tile_links(
    ngram_sets: list[np.ndarray], sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and destination indices of a tile's links, once in each direction."""
    left = np.flatnonzero(sides != _RIGHT)
    right = np.flatnonzero(sides != _LEFT)
    left, right = find_similar_pairs(ngram_sets, left, right, threshold)
    unique = (sides[left] != sides[right]) | (left < right)
    return np.concatenate([left[unique], right[unique]]), np.concatenate(
        [right[unique], left[unique]]
    )


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each tile member's connected component."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
