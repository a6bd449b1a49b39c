"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import numpy as np
import pytest

from fitloom.llm import jaccard
from fitloom.llm.components import connected_components
from fitloom.llm.jaccard import drop_near_duplicates, jaccard_join
from fitloom.llm.minhash import SimilarityConfig, compute_band_hashes, build_ngram_sets
from fitloom.llm.queries import near_duplicate_classes
from fitloom.llm.storage import scratch_tables
from fitloom.sources.small import create_local_df
from tests.llm import by_hand
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    to_string_array,
)
from tests.support import assert_rows_equal, load_arrow_table


def first_words(text: str, count: int) -> str:
    return " ".join(text.split()[:count])


def make_edge_case_rows() -> list[tuple]:
    page = generate_text("page", 104)
    long_text = generate_text("long", 60_000)
    chain = generate_text("chain", 200).split()
    texts = [
        None,
        "",
        " \n",
        "two words",
        "Two\tWORDS ",
        "two more words",
        page,
        page.upper(),
        # 80 and 79 of the page's 100 five-grams: exactly at the threshold, and just below it.
        first_words(page, 84),
        first_words(page, 83),
        long_text,
        replace_random_words(long_text, 500, seed=1),
        *(" ".join(chain[start : start + 100]) for start in range(0, 100, 9)),
        generate_text("alone", 80),
    ]
    duplicate_row = (70, generate_text("repeated", 30))
    id_edge_cases = [
        (70, generate_text("same id", 30)),
        (None, page),
        (None, generate_text("no id", 30)),
        (None, None),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *id_edge_cases]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_maximizes_rows_per_band_at_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 256 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (256 // (rows + 1)) < recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8)


def test_band_collision_rate_matches_theory():
    pages = [generate_text(seed, 104) for seed in range(400)]
    full, truncated = (
        compute_band_hashes(
            build_ngram_sets(to_string_array(texts), 5), SimilarityConfig()
        )
        for texts in (pages, [first_words(page, 84) for page in pages])
    )
    assert (full == truncated).mean() == pytest.approx(
        0.8 ** SimilarityConfig().banding()[1], abs=0.015
    )
    assert (full == truncated).any(axis=1).all() and not (
        full[1:] == truncated[:-1]
    ).any()


def test_join_matches_reference_on_edge_cases(spark):
    assert_rows_equal(
        jaccard_join(create_documents_df(spark, make_edge_case_rows())),
        by_hand.jaccard_clusters(make_edge_case_rows()),
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts assigned to each tile."""
    sizes, assign_tiles = [], jaccard._tile_seats

    def assign_tiles_spy(*args):
        assignments = assign_tiles(*args)
        sizes.extend(n for _, n in assignments.groupBy("tile").count().collect())
        return assignments

    monkeypatch.setattr(jaccard, "_tile_seats", assign_tiles_spy)
    return sizes


def test_large_group_is_verified_in_small_tiles_without_losing_matches(
    spark, tile_sizes
):
    page = generate_text("page", 150)
    template = generate_text("form", 84)
    texts = [replace_random_words(page, 1 + n % 4, n) for n in range(150)] + [
        page
    ] * 100
    # These share 80 n-grams, so a pair matches if it has at most 20 unshared n-grams in total.
    texts += [
        f"{template} {generate_text(n // 2, 1 + n // 2 % 25, 'east')}"
        for n in range(120)
    ]
    rows = list(enumerate(texts + [generate_text(n, 50) for n in range(50)]))
    assert_rows_equal(
        jaccard_join(create_documents_df(spark, rows), block_nodes=10),
        by_hand.jaccard_clusters(rows),
    )
    assert max(tile_sizes) < 45


def test_large_near_duplicate_and_template_groups_skip_pairwise_comparison(
    spark, tile_sizes
):
    page = generate_text("page", 300)
    template = generate_text("form", 100)
    texts = [f"{replace_random_words(page, 1 + n % 2, n)} {n}" for n in range(2_000)]
    texts += [f"{template} {n} {generate_text(n, 16, 'east')}" for n in range(2_000)]
    actual = jaccard_join(create_documents_df(spark, enumerate(texts)), block_nodes=100)
    expected = [
        (n, 0, 2_000, 1_999) if n < 2_000 else (n, n, 1, 0) for n in range(4_000)
    ]
    assert_rows_equal(actual, expected)
    assert sum(tile_sizes) < len(texts)


def test_deduplication_skips_pairwise_comparison_of_page_variants(spark, tile_sizes):
    page = generate_text("page", 150)
    texts = [
        *(replace_random_words(page, 3, n) for n in range(1_000)),
        page,
        replace_random_words(page, 12, "far"),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, enumerate(texts)), block_nodes=50
    )
    assert_rows_equal(deduplicated.select("doc_id"), [(0,), (1_001,)])
    assert sum(tile_sizes) < len(texts)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = [0, 1, 2, 3, 5, 6, 10, 12, 24, 70, 70, None, None]
    assert_rows_equal(
        deduplicated.select("doc_id", "key"), [(doc_id, "other") for doc_id in ids]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    pairs = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130))]
    edges = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]
    with scratch_tables(spark) as store:
        assert_rows_equal(connected_components(edges, store), expected)


def test_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_clusters_match_reference_on_full_corpus(spark, medium_dir):
    docs = load_arrow_table(medium_dir, "documents")
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    assert_rows_equal(
        near_duplicate_classes(spark, medium_dir), by_hand.jaccard_clusters(rows)
    )
