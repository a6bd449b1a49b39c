"""Compute Gram matrix rows from term co-occurrences within passages.

Entry (s, t) is the sum over all passages of count(s) * count(t) * the passage's scale. Each term
occurrence therefore costs one addition per neighbour, whatever the matrix is later multiplied by.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from fitloom.llm.chunks import lengths_to_offsets, concat_ranges

# The first two limits keep working arrays in the CPU cache and keep float32 accumulations short.
_HOLDERS_AT_ONCE = 1024
_SORTED_AT_ONCE = 16_384
_ROWS_AT_ONCE = 256


class Passages(NamedTuple):
    """Overlapping passages stored as strides (rows of term IDs).

    Strides ``i`` and ``i + 1`` form a passage weighted by ``scales[i]``. The last stride of each
    text has scale 0.
    """

    strides: np.ndarray
    scales: np.ndarray


def gram_rows(
    block: Passages, wanted: np.ndarray, half: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of term IDs and Gram matrix rows for the ``wanted`` terms found in ``block``.

    The full matrix is too large for memory, so each batch overwrites the previous batch's rows.
    With ``half``, the rows come from a cheaper matrix H such that H + H.T is the Gram matrix.
    """
    strides, scales = block
    # A term co-occurs with the previous stride in one passage, the next stride in another, and its
    # own stride in both.
    prev_scales = np.pad(scales[:-1], (1, 0))
    if half:
        offsets, weights = [0, 1], np.column_stack([(prev_scales + scales) / 2, scales])
    else:
        offsets, weights = [-1, 0, 1], np.column_stack(
            [prev_scales, prev_scales + scales, scales]
        )
    tiled_offsets = np.tile(offsets, _HOLDERS_AT_ONCE)

    def sum_cooccurrences(postings: np.ndarray) -> np.ndarray:
        stride_indices = (
            postings.repeat(len(offsets))
            + tiled_offsets[: len(offsets) * len(postings)]
        )
        context_terms = (
            strides.take(stride_indices, axis=0, mode="clip").ravel().astype(np.intp)
        )
        sums = np.zeros(len(wanted), np.float32)
        np.add.at(
            sums, context_terms, weights.take(postings, axis=0).repeat(strides.shape[1])
        )
        return sums

    row_buffer = np.empty((_ROWS_AT_ONCE, len(wanted)), np.float32)
    for batch in batched(_iter_term_postings(strides, wanted), _ROWS_AT_ONCE):
        for row, (_, postings) in zip(row_buffer, batch):
            sums = sum_cooccurrences(postings[:_HOLDERS_AT_ONCE])
            for start in range(_HOLDERS_AT_ONCE, len(postings), _HOLDERS_AT_ONCE):
                sums = sums.astype(float, copy=False)
                sums += sum_cooccurrences(postings[start : start + _HOLDERS_AT_ONCE])
            row[:] = sums
        yield np.array([term for term, _ in batch]), row_buffer[: len(batch)]


def _iter_term_postings(
    strides: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the ``wanted`` terms and their postings (the stride index of each occurrence).

    Occurrences are sorted in chunks to save memory.
    """
    chunk_starts = range(0, len(strides), _SORTED_AT_ONCE)
    chunks = [
        strides[start : start + _SORTED_AT_ONCE].ravel() for start in chunk_starts
    ]
    counts = [np.bincount(terms, minlength=len(wanted)) * wanted for terms in chunks]
    offsets = lengths_to_offsets(sum(counts))
    postings = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for start, terms, chunk_counts in zip(chunk_starts, chunks, counts):
        positions = np.flatnonzero(wanted.take(terms))
        positions = positions.take(np.argsort(terms.take(positions), kind="stable"))
        postings[concat_ranges(write_offsets, chunk_counts)] = (
            start + positions // strides.shape[1]
        )
        write_offsets += chunk_counts
    observed_terms = np.flatnonzero(np.diff(offsets))
    return (
        (term, postings[offsets[term] : offsets[term + 1]]) for term in observed_terms
    )
