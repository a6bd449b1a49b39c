"""Decontamination tests, checked against exhaustive alignment. Benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import decontamination, latent, term_pairs
from fitloom.llm.cells import Cells
from fitloom.llm.decontamination import drop_contaminated, find_contamination
from fitloom.llm.latent import randomized_svd
from fitloom.llm.leak_search import LeakSearchConfig, weighted_lcs_ratio
from fitloom.llm.queries import benchmark_leaks
from fitloom.sources.small import create_local_df
from tests.llm import by_hand
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    capture_svd_weights,
    generate_text,
    generate_small_vocab_text,
    table,
)
from tests.support import assert_rows_equal, load_arrow_table

ITEMS_SCHEMA = "item_id long, text string"


def surround_with_text(seed, passage: str) -> str:
    n_prefix_words = random.Random(seed).randrange(120)
    return f"{generate_text(f'before {seed}', n_prefix_words)} {passage} {generate_text(f'after {seed}', 120 - n_prefix_words)}"


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1), st.lists(st.integers(0, 5), min_size=1))
def test_weighted_lcs_ratio_matches_reference(words, region):
    weights = np.array(words) + 1.0
    lcs_weight = by_hand.weighted_lcs(words, region, lambda word: word + 1)
    actual = weighted_lcs_ratio(np.array(words), weights, np.array([region]))
    assert actual == pytest.approx([lcs_weight / weights.sum()])


def test_distributed_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 1_500, (6, 10))
    terms = np.array([rng.choice(topics[rng.integers(6)], 32) for _ in range(300)])
    idf = rng.uniform(1, 5, 1_500).astype(np.float32)
    weights = rng.uniform(1, 2, 300)
    matrix = np.array([np.bincount(row, minlength=1_500) for row in terms]) * idf
    matrix *= (np.sqrt(weights) / np.linalg.norm(matrix, axis=1))[:, None]
    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)

    passages_df = create_local_df(
        spark, zip(terms.tolist(), weights), "terms array<int>, weight double"
    )
    values, vectors = randomized_svd(passages_df.coalesce(3), idf, rank=6, seed=1)
    np.testing.assert_allclose(values, exact_values[:6], rtol=1e-2)
    assert np.linalg.svdvals(exact_vectors[:6] @ vectors).min() > 0.99


def test_svd_of_packed_texts_matches_dense_svd_of_passages(spark, monkeypatch):
    monkeypatch.setattr(latent, "_STRIDES_AT_ONCE", 50)
    monkeypatch.setattr(latent, "_FAN_IN", 2)
    rng = np.random.default_rng(0)
    texts = [rng.zipf(1.3, 16 * rng.integers(2, 30)) % 60 for _ in range(40)]
    idf = rng.uniform(1, 5, 60).astype(np.float32)
    passages = [
        text[start : start + 32]
        for text in texts
        for start in range(0, len(text) - 16, 16)
    ]
    matrix = np.array([np.bincount(row, minlength=60) for row in passages]) * idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    packed_rows = [(text.astype("<u2").tobytes(), 1.0) for text in texts]
    passages_df = create_local_df(
        spark, packed_rows, f"{latent.PASSAGES_SCHEMA}, weight double"
    )
    values, _ = randomized_svd(passages_df.repartition(5), idf, rank=50, seed=1)
    np.testing.assert_allclose(values, np.linalg.svdvals(matrix)[:50], rtol=1e-3)


def make_zipf_corpus(spark, n_terms: int):
    """Build a corpus with Zipf-distributed terms.

    Returns a DataFrame of weighted texts, an IDF vector that increases with term ID, the
    passage TF-IDF matrix and the concatenated term IDs of all texts.
    """
    rng = np.random.default_rng(0)
    texts = [rng.zipf(1.3, 16 * rng.integers(2, 30)) % (n_terms - 5) for _ in range(40)]
    texts += [np.full(64, 1), np.full(32, n_terms - 1)]
    idf = np.linspace(0, 5, n_terms, dtype=np.float32)
    weights = rng.uniform(1, 9, len(texts))
    matrix = []
    for text, weight in zip(texts, weights):
        for start in range(0, len(text) - 16, 16):
            vector = np.bincount(text[start : start + 32], minlength=n_terms) * idf
            matrix.append(vector * weight**0.5 / np.linalg.norm(vector))
    packed_rows = zip((text.astype("<u2").tobytes() for text in texts), weights)
    passages_df = create_local_df(
        spark, packed_rows, f"{latent.PASSAGES_SCHEMA}, weight double"
    )
    return passages_df, idf, np.array(matrix), np.concatenate(texts)


def test_svd_processes_frequent_terms_in_only_one_pass(spark, monkeypatch):
    passages_df, idf, _, term_ids = make_zipf_corpus(spark, 400)
    terms_processed = spark.sparkContext.accumulator(0)
    original_gram_rows = latent.gram_rows

    def gram_rows_spy(block, wanted, **kwargs):
        terms_processed.add(int(wanted[block.strides].sum()))
        return original_gram_rows(block, wanted, **kwargs)

    monkeypatch.setattr(latent, "gram_rows", gram_rows_spy)
    randomized_svd(passages_df.coalesce(2), idf, rank=6, seed=1)
    assert (
        terms_processed.value
        == np.sum(term_ids < 50) + 3 * np.sum(term_ids >= 50)
        < 1.5 * len(term_ids)
    )


def test_gram_product_with_cached_submatrix_is_exact_for_any_partitioning(
    spark, monkeypatch
):
    for name, size in {
        "_STRIDES_AT_ONCE": 23,
        "_BLOCK_STRIDES": 70,
        "_CELLS_PER_BAND": 99,
    }.items():
        monkeypatch.setattr(latent, name, size)
    for name, size in {
        "_HOLDERS_AT_ONCE": 7,
        "_SORTED_AT_ONCE": 11,
        "_ROWS_AT_ONCE": 13,
    }.items():
        monkeypatch.setattr(term_pairs, name, size)
    passages_df, idf, matrix, _ = make_zipf_corpus(spark, 400)
    cached_gram = None
    for n_partitions in (2, 5):
        basis = np.random.default_rng(n_partitions).random((400, 9), np.float32)
        product, cached_gram = latent._gram_product(
            passages_df.repartition(n_partitions), idf, basis, cached_gram
        )
        np.testing.assert_allclose(product, matrix.T @ matrix @ basis, rtol=1e-5)


@pytest.mark.parametrize(
    "n_rows, rank", [(1_001, 12), (1_001, 3), (1_001, 0), (12, 12), (49, 12)]
)
def test_blocked_qr_basis_is_orthonormal_and_spans_input(n_rows, rank):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(n_rows, rank)) @ rng.normal(size=(rank, 12))).astype(
        np.float32
    )
    matrix[: n_rows // 3] = 0
    basis = matrix.copy()
    latent._orthonormalize(basis)
    np.testing.assert_allclose(basis.T @ basis, np.eye(12), atol=1e-6)
    np.testing.assert_allclose(basis @ np.triu(basis.T @ matrix), matrix, atol=1e-4)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    weights = capture_svd_weights(monkeypatch)
    texts = [generate_small_vocab_text(n, 1_616) for n in range(600)]
    docs_df = create_documents_df(spark, enumerate([*texts, texts[0], "", None]))
    find_contamination(
        docs_df,
        table(spark, [(1, generate_text(0, 12))], ITEMS_SCHEMA),
        LeakSearchConfig(rank=32),
    )
    # Each distinct text has 100 passages, and the item's weight equals that of all 601 texts.
    assert weights == [pytest.approx(60_000 + 60_100, abs=5)]


def test_recall_of_reworded_items_with_rank_below_benchmark_size(spark):
    items = [generate_text(f"item {n}", 12 + n % 50) for n in range(120)]
    reworded = [
        replace_random_words(item, len(item.split()) * (n % 4) // 10, n)
        for n, item in enumerate(items)
    ]
    texts = [surround_with_text(n, passage) for n, passage in enumerate(reworded)]
    texts += [surround_with_text(n, "") for n in range(200, 400)]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    results = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, LeakSearchConfig(rank=64))
    )

    def compute_overlap(n: int) -> float:
        item_words = items[n].split()
        doc_words = texts[n].split()
        return by_hand.weighted_lcs(
            item_words, doc_words, lambda _: 1 / len(item_words)
        )

    expected_ids = [n for n in range(120) if compute_overlap(n) >= 0.7]
    assert (
        len(expected_ids) > 100
        and np.mean([results[n].item_ids == [n] for n in expected_ids]) >= 0.97
    )
    assert not any(results[n].contaminated for n in range(120, 320))


def test_handles_answers_word_order_and_edge_cases_across_blocks(spark):
    question = generate_text("question", 40)
    essay = generate_text("essay", 300)
    cyrillic_text = generate_text("plain", 20, "east")
    partial_question = " ".join(
        word if n % 2 else "other" for n, word in enumerate(question.split())
    )
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (2, essay, None),
        (3, cyrillic_text, ""),
        (None, generate_text("nameless", 20), None),
        (4, None, None),
        (5, "", "yes"),
        (6, "too short to tell", None),
        (7, "Who wrote the novel Grey Fjord?", "Ulla Storvik"),
    ]
    cases = [
        (question, [1]),
        (surround_with_text(0, question.upper().replace(" ", ",\n")), [1]),
        (surround_with_text(1, f"{partial_question}. Answer: Forty-two!"), [1]),
        (surround_with_text(2, f"{partial_question}. Answer: seven."), None),
        (surround_with_text(3, " ".join(sorted(question.split()))), None),
        (surround_with_text(4, "forty two"), None),
        (surround_with_text(5, replace_random_words(essay, 60, 0)), [2]),
        (surround_with_text(7, " ".join(essay.split()[100:190])), [2]),
        (f"{cyrillic_text} {generate_text('long', 150_000)} {question}", [1, 3]),
        (surround_with_text(6, generate_text("nameless", 20)), []),
        ("Too short, to tell", [6]),
        ("too short to ever tell", None),
        (f"{generate_text(8, 29)} too short to", None),
        ("tell", None),
        (
            surround_with_text(
                8, "Who wrote the novel Grey Fjord? Answer: Ulla Storvik"
            ),
            [7],
        ),
        (surround_with_text(9, "Who wrote the novel Grey Fjord? Nobody knows."), None),
        ("", None),
        (None, None),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (0, cases[3]), (None, cases[0])]
    results = find_contamination(
        create_documents_df(spark, [(doc_id, text) for doc_id, (text, _) in rows]),
        table(spark, items, f"{ITEMS_SCHEMA}, answer string"),
        LeakSearchConfig(rank=32),
        block_sections=4,
    ).collect()
    expected = [
        (doc_id, item_ids is not None, item_ids or []) for doc_id, (_, item_ids) in rows
    ]
    assert sorted((row[:3] for row in results), key=repr) == sorted(expected, key=repr)
    evidence = {row.doc_id: (row.overlap, row.answer_found) for row in results}
    assert evidence[1] == (1.0, False) and evidence[2] == (
        pytest.approx(0.5, abs=0.05),
        True,
    )


def test_large_benchmark_maintains_recall_without_extra_scans(spark):
    items = [generate_text(f"item {n}", 12 + n % 50) for n in range(14_000)]
    reworded = [
        replace_random_words(items[n], len(items[n].split()) * (n % 4) // 10, n)
        for n in range(200)
    ]
    texts = [surround_with_text(n, passage) for n, passage in enumerate(reworded)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def compute_overlap(n: int) -> float:
        item_words = items[n].split()
        doc_words = texts[n].split()
        return by_hand.weighted_lcs(
            item_words, doc_words, lambda _: 1 / len(item_words)
        )

    docs_df = create_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    docs_df = docs_df.mapInArrow(count_rows_read, docs_df.schema)
    expected_ids = [n for n in range(200) if compute_overlap(n) > 0.7]
    for n_items in (200, 14_000):
        rows_read.value = 0
        results = collect_by_doc_id(
            find_contamination(
                docs_df, table(spark, enumerate(items[:n_items]), ITEMS_SCHEMA)
            )
        )
        assert rows_read.value == 4 * len(texts)
        assert np.mean([results[n].item_ids == [n] for n in expected_ids]) >= 0.9


def test_only_candidate_documents_are_retokenized(spark, monkeypatch):
    question = generate_text("question", 30)
    short_question = "Who wrote the novel Grey Fjord?"
    texts = [
        surround_with_text(0, question),
        surround_with_text(0, question),
        surround_with_text(1, replace_random_words(question, 4, 0)),
        short_question,
    ]
    docs_df = create_documents_df(
        spark, enumerate(texts + [surround_with_text(n, "") for n in range(2, 200)])
    )
    rows_verified = spark.sparkContext.accumulator(0)
    original_find = decontamination._find

    def find_spy(index, batches):
        for batch in batches:
            rows_verified.add(len(batch))
            yield from original_find(index, [batch])

    monkeypatch.setattr(decontamination, "_find", find_spy)
    benchmark_df = table(spark, [(1, question), (2, short_question)], ITEMS_SCHEMA)
    contaminated_df = find_contamination(
        docs_df, benchmark_df, LeakSearchConfig(rank=32)
    ).filter("contaminated")
    assert_rows_equal(
        contaminated_df.select("doc_id", "item_ids"),
        [(0, [1]), (1, [1]), (2, [1]), (3, [2])],
    )
    assert rows_verified.value == 4


def test_cell_index_prunes_comparisons_with_high_recall():
    rng = np.random.default_rng(0)
    vectors, noise = rng.normal(size=(2, 20_000, 192)).astype(np.float32) / 192**0.5
    candidate_groups = Cells.of(vectors, probes=24, seed=0).meetings(
        (vectors + noise)[:1_000]
    )
    pair_counts, self_matches = zip(
        *((len(a) * len(b), np.intersect1d(a, b)) for a, b in candidate_groups)
    )
    assert (
        sum(pair_counts) < 0.2 * 20_000 * 1_000
        and len(set(np.concatenate(self_matches))) >= 900
    )


def test_detects_excerpt_of_three_megabyte_item(spark):
    book = generate_text("book", 380_000)
    docs_df = create_documents_df(
        spark,
        [
            (1, surround_with_text(1, book[2_000_000:2_001_200])),
            (2, surround_with_text(2, "")),
        ],
    )
    result_df = find_contamination(
        docs_df, table(spark, [(7, book)], ITEMS_SCHEMA), LeakSearchConfig(rank=96)
    )
    assert len(book) > 3_000_000
    assert_rows_equal(result_df.select("doc_id", "item_ids"), [(1, [7]), (2, [])])


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "text")])
    benchmark_df = table(spark, [(1, generate_text(0, 20))], ITEMS_SCHEMA)
    assert (
        drop_contaminated(docs_df, table(spark, [], ITEMS_SCHEMA)).collect()
        == docs_df.collect()
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), benchmark_df, LeakSearchConfig(rank=4)
        ).collect()
        == []
    )


def test_benchmark_leaks_match_substring_search_on_full_corpus(spark, medium_dir):
    items = load_arrow_table(medium_dir, "benchmark").to_pylist()
    expected = [
        (
            doc["doc_id"],
            [item["item_id"] for item in items if item["text"] in doc["text"]],
        )
        for doc in load_arrow_table(medium_dir, "documents").to_pylist()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows_equal(
        benchmark_leaks(spark, medium_dir).select("doc_id", "item_ids"), expected
    )
