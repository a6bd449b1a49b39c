"""Tests for the source divergence audit, checked against dense vectors of Python integers."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.divergence import (
    find_distinctive_terms,
    intersect,
    compute_pair_divergences,
    rates,
)
from fitloom.llm.queries import SOURCE_DIVERGENCES_SQL, source_divergences
from fitloom.llm.term_profiles import profile_sources
from tests.llm.support import generate_text, table
from tests.support import assert_matches_sql, assert_rows_equal

SOURCE_TEXT_SCHEMA = "text string, lang string, source string"


def reference_audit(
    rows: list[tuple], min_documents: int, top: int
) -> tuple[list, list]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    pairs, distinctive_terms = [], []
    for lang, by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        p = {
            source: reference_term_rates(counts, vocab)
            for source, counts in by_source.items()
        }
        q = reference_term_rates(sum(by_source.values(), Counter()), vocab)
        source_terms = {
            source: {term for term in vocab if counts[term]}
            for source, counts in by_source.items()
        }
        l1_distances = {
            (a, b): sum(abs(p[a][t] - p[b][t]) for t in vocab)
            for a, b in permutations(p, 2)
        }
        for (a, b), distance in l1_distances.items():
            kl_bits = sum(p[a][t] / 1e9 * math.log2(p[a][t] / p[b][t]) for t in vocab)
            rank = sum(
                (-l1_distances[a, c], c.encode()) <= (-distance, b.encode())
                for c in p
                if c != a
            )
            n_shared = len(source_terms[a] & source_terms[b])
            n_exclusive = len(source_terms[a] - source_terms[b])
            pairs.append(
                (lang, a, b, distance, float(kl_bits), n_shared, n_exclusive, rank)
            )
        for a in p:
            overrepresented = sorted(
                (q[t] - p[a][t], t.encode(), t)
                for t in source_terms[a]
                if p[a][t] > q[t]
            )
            for rank, (neg_excess, _, t) in enumerate(overrepresented[:top], 1):
                distinctive_terms.append(
                    (lang, a, t, by_source[a][t], p[a][t], -neg_excess, rank)
                )
    return pairs, distinctive_terms


def reference_term_rates(counts: Counter, vocab: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)), st.integers(0, 300))
def test_galloping_intersection_matches_numpy(left, right, run_length):
    a, b = (
        np.array(sorted(values), int)
        for values in (left, right | set(range(run_length)))
    )
    _, *expected = np.intersect1d(a, b, return_indices=True)
    assert [indices.tolist() for indices in intersect(a, b)] == [
        indices.tolist() for indices in expected
    ]


@given(st.integers(0, 10**15), st.integers(0, 10**15), st.integers(1, 10**9))
def test_rates_are_exact_for_large_counts(count, other_count, n_terms):
    expected = 1 + 10**9 * (count + 5) // (count + other_count + 5 * n_terms)
    assert rates(np.array([count]), count + other_count, n_terms).tolist() == [expected]


def test_handles_edge_cases_with_sharded_vocabulary(spark):
    rows = [(generate_text(n, 60), "north", f"s{max(n % 6, 2)}") for n in range(90)]
    rows += [(generate_text(n, 40, "east"), "north", "ｚ") for n in range(9)]
    rows += [
        (generate_text("long", 200_000), "north", "s2"),
        (None, "north", "mute"),
        ("", "north", "😀"),
    ]
    rows += [
        ("Tie tie_ÉTÉ été x 9[😀]`ｚ@\0Z", None, source)
        for source in (None, "", "a", "b")
    ]
    rows += [("other words", "", "c")] * 3 + [
        ("too rare", "none", "a"),
        ("12", "none", "b"),
    ]
    rows += [("all alone", "lone", "a")] * 3
    profiles = profile_sources(
        table(spark, rows, SOURCE_TEXT_SCHEMA), min_documents=3, shard_terms=200
    )
    expected_pairs, expected_terms = reference_audit(rows, min_documents=3, top=7)
    assert_rows_equal(compute_pair_divergences(profiles), expected_pairs)
    assert_rows_equal(find_distinctive_terms(profiles, top=7), expected_terms)
    shard_sizes = [
        row.shard_terms for row in profiles.shards.filter("lang = 'north'").collect()
    ]
    assert len(shard_sizes) > 3 and max(shard_sizes) < 260


def test_handles_inputs_without_rows_or_terms(spark):
    for rows in ([], [(None, None, None), ("1 2", None, "a")]):
        profiles = profile_sources(table(spark, rows, SOURCE_TEXT_SCHEMA))
        assert_rows_equal(
            compute_pair_divergences(profiles), reference_audit(rows, 30, 50)[0]
        )
        assert find_distinctive_terms(profiles).collect() == []


def test_source_divergences_match_sql_on_full_corpus(spark, medium_dir, plan_of):
    audit_df = source_divergences(spark, medium_dir)
    assert_matches_sql(audit_df, SOURCE_DIVERGENCES_SQL, medium_dir)
    assert "WindowGroupLimit" in plan_of(audit_df) and "Cartesian" not in plan_of(
        audit_df
    )
