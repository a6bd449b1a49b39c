"""MinHash LSH banding and exact Jaccard similarity for sets of word n-grams."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fitloom.llm.chunks import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    iter_runs,
)
from fitloom.llm.hashing import mix64, span_hashes
from fitloom.llm.words import is_visible, split_words

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``width``-word n-gram sets is at least
    ``threshold``. A pair exactly at the threshold is detected with probability ``recall``, and
    more similar pairs with higher probability.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    seed: int = 42

    def __post_init__(self):
        if not (self.width > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "need a positive width, 0 < threshold <= 1 and 0 < recall < 1"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and rows per band.

        Uses the most rows that still meet the target recall, to minimize false positives.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.max_hashes // rows_per_band) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def build_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text.

    A non-empty text with fewer than ``width`` words produces a single n-gram.
    """
    words = split_words(texts, is_visible)
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ngrams = span_hashes(words.hashes, starts, starts + np.repeat(widths, counts))
    sorted_hashes = (
        np.sort(ngrams[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts))
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def compute_band_hashes(
    ngram_sets: list[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return one row of LSH bucket hashes per set. Rows for empty sets are not meaningful."""
    n_bands, rows_per_band = config.banding()
    rng = np.random.default_rng(config.seed)
    multipliers, increments = rng.integers(
        2**32, size=(2, n_bands * rows_per_band), dtype=np.uint32
    )
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    ngrams = np.concatenate(ngram_sets).astype(np.uint32)
    signatures = np.zeros((n_bands * rows_per_band, len(ngram_sets)), np.uint64)
    permuted = np.empty_like(ngrams)
    for row, multiplier, increment in zip(signatures, multipliers | 1, increments):
        np.add(np.multiply(ngrams, multiplier, out=permuted), increment, out=permuted)
        row[non_empty] = np.minimum.reduceat(permuted, starts)
    buckets = mix64(np.arange(n_bands, dtype=np.uint64))[:, None]
    for band_minhashes in signatures.reshape(rows_per_band, n_bands, -1):
        buckets = mix64(buckets + band_minhashes)
    return buckets.T


def find_similar_pairs(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in ``left`` x ``right`` with Jaccard similarity of at least ``threshold``.

    ``left`` and ``right`` are indices into ``ngram_sets``. Intersection sizes are computed from
    incidence matrix products, which is much cheaper for dense groups than merging sets pairwise.
    Only n-grams shared by at least two sets need a column.
    """
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    is_first = is_run_start(ngrams[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = offsets_to_row_indices(lengths_to_offsets(sizes))[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for start, stop in iter_runs(columns // _COLUMN_BATCH_SIZE):
        batch_columns = columns[start:stop] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(ngram_sets), batch_columns[-1] + 1), np.float32)
        incidence[set_ids[start:stop], batch_columns] = 1
        intersections += incidence[left] @ incidence[right].T
    left_idx, right_idx = np.nonzero(
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    return left[left_idx], right[right_idx]
