"""Naive reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def find_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data: bytes) -> list[bytes]:
        starts = range(len(data) - window_size + 1)
        return [
            hashlib.md5(data[start : start + window_size]).digest() for start in starts
        ]

    hashes_by_text = [hash_windows(data) for data in encoded]
    counts = Counter(digest for hashes in hashes_by_text for digest in hashes)
    spans_by_text = []
    for hashes in hashes_by_text:
        spans = []
        for start in (
            start for start, digest in enumerate(hashes) if counts[digest] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window_size))
        spans_by_text.append(spans)
    return spans_by_text


def split_around_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def word_ngrams(text: str | None, ngram_size: int = 5) -> set[tuple]:
    words = (text or "").lower().split()
    starts = range(max(len(words) - ngram_size, 0) + 1) if words else ()
    return {tuple(words[start : start + ngram_size]) for start in starts}


def jaccard_clusters(
    rows: list[tuple], ngram_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Return (doc_id, class_id, class_size, n_links) by comparing all pairs that share an n-gram."""
    ngram_sets = [word_ngrams(text, ngram_size) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, ngrams in enumerate(ngram_sets):
        for ngram in ngrams:
            inverted_index[ngram].append(i)
    candidate_groups = set(map(tuple, inverted_index.values()))
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if (
            len(ngram_sets[a] & ngram_sets[b]) / len(ngram_sets[a] | ngram_sets[b])
            >= threshold
        ):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (doc_id, min(member_ids[i], default=None), len(clusters[i]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def compute_text_stats(text: str | None) -> tuple:
    """Return a text's quality statistics, followed by whether it fails the base filter.

    Counts words, word characters, symbols, duplicate lines and words in repeated 5-grams.
    """
    word_pattern = r"[^ \t\n\v\f\r]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def weighted_lcs(words: list, other_words: list, weight_fn) -> float:
    current_row = [0.0] * (len(other_words) + 1)
    for word in words:
        previous_row, current_row = current_row, [0.0]
        for j, other_word in enumerate(other_words):
            match_score = (
                previous_row[j] + weight_fn(word) if word == other_word else 0.0
            )
            current_row.append(max(current_row[-1], previous_row[j + 1], match_score))
    return current_row[-1]
