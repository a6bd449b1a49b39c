"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import repeats
from fitloom.llm.chunks import flatten_bytes
from fitloom.llm.corpus import to_keyed_rows
from fitloom.llm.prefix_free import Parser
from fitloom.llm.queries import repeated_passages
from fitloom.llm.repeats import remove_repeats, find_repeats, refine_repeats, with_spans
from tests.llm import by_hand
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    to_string_array,
)
from tests.support import assert_rows_equal, load_arrow_table


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5).filter(any),
    st.integers(1, 4),
    st.integers(2, 9),
)
def test_prefix_free_parsing_sorts_all_suffixes(texts, width, spacing):
    texts = [*texts, texts[0] * 3]
    data, offsets = flatten_bytes(to_string_array(texts))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = Parser(width, spacing).suffix_order(data, offsets, np.arange(len(data)))
    assert [suffixes[start] for start in order] == sorted(suffixes)


def assert_repeats_removed(spark, rows, min_length, **options):
    docs = create_documents_df(spark, rows)
    deduplicated = remove_repeats(docs, min_length, **options)
    assert deduplicated.columns == [
        *docs.columns,
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    expected = []
    for (doc_id, text), spans in zip(
        rows, by_hand.find_repeated_spans([t for _, t in rows], min_length)
    ):
        parts = by_hand.split_around_spans(text, spans)
        kept_text = "".join(part.decode(errors="ignore") for part in parts)
        expected.append((doc_id, text, spans, b"".join(parts), kept_text, "other"))
    actual = [
        (
            r.doc_id,
            r.text,
            list(map(tuple, r.removed_spans)),
            r.kept_bytes,
            r.kept_text,
            r.spans,
        )
        for r in deduplicated.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_edge_case_rows() -> list[tuple]:
    passage = generate_text(1, 200)
    other = generate_text(2, 200)
    long_text = generate_text(3, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"a{passage[:400]}b",
        f"c{passage[:400]}d",
        f"e{other[:399]}f",
        f"g{other[:399]}h",
        # Concatenated, these two equal the third, but matches do not cross document boundaries.
        other[500:750],
        other[750:1000],
        other[500:1000],
        f"{generate_text(4, 70)} | {generate_text(5, 30)} | {generate_text(4, 70)}",
        "x" * 400,
        "y" * 401,
        "ha " * 2_000,
        generate_text(6, 9) * 80,
        # These differ in the second byte of a character, so the removed span ends mid-character.
        f"{generate_text(7, 60, 'east')}а end",
        f"{generate_text(7, 60, 'east')}б end",
        long_text,
        long_text[49_700:50_500] + long_text[-450:],
    ]
    duplicate_row = (50, generate_text(8, 90))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, generate_text(9, 90)),
        (None, passage),
        (None, None),
    ]


def test_edge_cases_at_default_min_length(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_SLICE", 50_000)
    assert_repeats_removed(spark, make_edge_case_rows(), 400)


def test_refining_repeats_to_larger_min_length_matches_reference(spark):
    rng = random.Random(0)
    parts = [generate_text(f"part {n}", 40)[:110] for n in range(4)]
    # Randomly combining a few parts produces overlapping, nested, recurring and isolated spans.
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=n % 9))) for n in range(100, 160)
    ]
    docs = create_documents_df(spark, rows)
    actual = with_spans(
        to_keyed_rows(docs), refine_repeats(docs, find_repeats(docs, 200), 400)
    )
    actual = [
        ((r.row.doc_id, r.row.text), list(map(tuple, r.spans)))
        for r in actual.collect()
    ]
    expected = zip(rows, by_hand.find_repeated_spans([text for _, text in rows], 400))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("length, sort_bytes", [(2, 1 << 20), (13, 40)])
def test_removes_short_repeats_from_random_texts(spark, length, sort_bytes):
    rng = random.Random(length)
    alphabet = "ab" if length > 2 else [chr(code) for code in range(40, 120)]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(40)]
    assert_repeats_removed(spark, list(enumerate(texts)), length, sort_bytes=sort_bytes)


def test_sort_groups_stay_within_byte_limit_on_skewed_data(spark, monkeypatch):
    max_group_bytes, original_sort = [], repeats._sort

    def sort_spy(variants, length):
        sizes = (
            variants.selectExpr("anchor", "length(piece) AS n")
            .groupBy("anchor")
            .sum("n")
        )
        max_group_bytes.append(max((n for _, n in sizes.collect()), default=0))
        return original_sort(variants, length)

    monkeypatch.setattr(repeats, "_sort", sort_spy)
    banner = generate_text("banner", 100)[:395]
    page = generate_text("page", 150)
    texts = [
        f"{generate_text(n, 40)}{banner}{generate_text(-n, 40)}" for n in range(1, 101)
    ]
    texts += [page] * 100 + [replace_random_words(page, 2, n) for n in range(100)]
    assert_repeats_removed(spark, list(enumerate(texts)), 400, sort_bytes=5_000)
    assert len(max_group_bytes) == 3 and max(max_group_bytes) <= 5_000


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert remove_repeats(empty_df).collect() == []
    assert refine_repeats(empty_df, find_repeats(empty_df, 200), 400).collect() == []


def test_digests_and_remaining_text_match_reference_on_full_corpus(
    spark, small_dir, tmp_path
):
    short_words = " ".join(word[:4] for word in generate_text("brief", 51).split())
    texts = load_arrow_table(small_dir, "documents")["text"].to_pylist() + [None, ""]
    texts += [
        f"{delimiter}{shared}{delimiter}"
        for shared in (short_words, generate_text("few", 30))
        for delimiter in "(["
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for text, spans, candidates in zip(
        texts, *(by_hand.find_repeated_spans(texts, n) for n in (400, 200))
    ):
        data, kept_bytes = (text or "").encode(), b"".join(
            by_hand.split_around_spans(text, spans)
        )
        passages = [
            (a, b) for a, b in candidates if b - a >= 400 or len(data[a:b].split()) > 50
        ]
        remaining_text = "".join(
            p.decode(errors="ignore")
            for p in by_hand.split_around_spans(text, passages)
        )
        summary = (
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected.append((len(expected), *summary, remaining_text, bool(passages)))
    assert [(row[2], row[-1]) for row in expected[-4:]] == [(0, True)] * 2 + [
        (0, False)
    ] * 2
    assert_rows_equal(repeated_passages(spark, str(tmp_path)), expected)
