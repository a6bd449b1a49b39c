"""Detect benchmark contamination in a batch of texts by latent retrieval and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.llm.benchmark_items import MIN_PARAPHRASE_WORDS, Sections
from fitloom.llm.cells import Cells
from fitloom.llm.chunks import lengths_to_offsets, concat_ranges, iter_runs
from fitloom.llm.hashing import span_hashes
from fitloom.llm.latent import (
    PASSAGE,
    STRIDE,
    LatentSpace,
    Strides,
    terms_to_word_hashes,
    words_to_terms,
)

_PASSAGES_AT_ONCE = 8192
_COSINES_AT_ONCE = 1 << 18
_WORDS_AT_ONCE = 1 << 18
# Maximum gap in words between a short item and its answer, e.g. to allow for incorrect choices.
_ANSWER_DISTANCE = 2 * PASSAGE


@dataclass(frozen=True)
class LeakSearchConfig:
    """Passage retrieval settings and leak detection thresholds.

    The latent space has ``rank`` dimensions and is fitted on the whole corpus. The parts of all
    items are indexed by cell, and each passage searches its ``probes`` nearest cells.

    A passage is a candidate for a part if their cosine similarity is at least ``min_cosine`` and
    its projection onto the part's vector is at least ``min_reach`` times that vector's norm.
    Candidates are scored by overlap: the IDF-weighted longest common subsequence (LCS) of the item
    and the words around the passage, as a fraction of the item's total weight. A leak requires
    ``min_overlap``, or ``min_answered_overlap`` if the item's answer is also found.
    """

    rank: int = 192
    probes: int = 24
    min_cosine: float = 0.3
    min_reach: float = 0.25
    min_overlap: float = 0.6
    min_answered_overlap: float = 0.45
    seed: int = 42


class Leak(NamedTuple):
    text: int
    section: int
    cosine: float | None
    overlap: float
    answer_found: bool


class Candidates(NamedTuple):
    """Windows in a batch's padded word array that may contain a benchmark section.

    Each window spans ``[start, stop)``, and ``end`` is the end offset of the text containing it.
    """

    text: np.ndarray
    section: np.ndarray
    cosine: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    end: np.ndarray

    def take(self, indexer) -> "Candidates":
        return Candidates(*(values[indexer] for values in self))

    def by_text_and_section(self) -> Iterator["Candidates"]:
        ordered = self.take(np.lexsort([self.section, self.text]))
        return (
            ordered.take(slice(*run))
            for run in iter_runs(ordered.text << 32 | ordered.section)
        )


@dataclass(frozen=True)
class LeakIndex:
    """Approximate nearest-neighbour index over the latent vectors of section parts.

    Vectors are stored as unit ``directions`` and ``norms``, and partitioned into ``cells``.
    """

    sections: Sections
    space: LatentSpace
    search: LeakSearchConfig
    directions: np.ndarray
    norms: np.ndarray
    cells: Cells

    @classmethod
    def of(
        cls, sections: Sections, space: LatentSpace, config: LeakSearchConfig
    ) -> "LeakIndex":
        vectors = space.project(sections.parts.terms)
        norms = np.linalg.norm(vectors, axis=1).clip(min=1e-9)
        vectors /= norms[:, None]
        cells = Cells.of(vectors, config.probes, config.seed)
        return cls(sections, space, config, vectors, norms, cells)

    def find(self, texts: pa.Array) -> Iterator[Leak]:
        """Yield the best match for each (text, section) pair with a detected leak."""
        strides = Strides.of(texts)
        words = strides.words.ravel()
        for group in self._worth_aligning(
            self.candidates(strides), words
        ).by_text_and_section():
            yield from self._align(group, words)
        for group in self._quotations(strides).by_text_and_section():
            if self._answered(group, words).any():
                yield Leak(group.text[0], group.section[0], None, 1.0, True)

    def suspects(self, passages: pa.Array) -> np.ndarray:
        """Return the indices of texts, in ``PASSAGES_SCHEMA`` format, that ``find`` may match.

        This prefilter drops no matches: candidates and their overlap bounds depend only on terms,
        and an exact match on words is also an exact match on terms.
        """
        strides = Strides.of_terms(passages)
        candidates = self._worth_aligning(
            self.candidates(strides), strides.words.ravel()
        )
        return np.union1d(
            candidates.text, self._with_stand_ins._quotations(strides).text
        )

    def candidates(self, strides: Strides) -> Candidates:
        terms = words_to_terms(strides.words)
        is_passage_start = strides.opens_passage()
        hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for batch_start in range(0, len(is_passage_start), _PASSAGES_AT_ONCE):
            stride_vectors = self.space.project(
                terms[batch_start : batch_start + _PASSAGES_AT_ONCE + 1]
            )
            for rows, parts, cosines in self._near(
                stride_vectors[:-1] + stride_vectors[1:]
            ):
                hits.append((batch_start + rows, parts, cosines))
        rows, parts, cosines = map(np.concatenate, zip(*hits))

        # Widen the window around the passage to fit the whole section, even if it is 50% longer.
        sections = self.sections.parts.sections[parts]
        words_before = self.sections.parts.starts[parts]
        words_after = self.sections.lengths[sections] - words_before
        margins = STRIDE + words_before * 3 // 2, PASSAGE + words_after * 3 // 2
        return _extract_candidate_windows(
            strides, rows * STRIDE, *margins, sections, cosines
        ).take(is_passage_start[rows])

    def _near(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield vector indices, part indices and cosines of pairs meeting the retrieval thresholds."""
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)
        for query_rows, parts in self.cells.meetings(vectors):
            batch_size = _COSINES_AT_ONCE // max(len(parts), 1) + 1
            directions = self.directions[parts].T
            min_projections = self.search.min_reach * self.norms[parts]
            for batch_start in range(0, len(query_rows), batch_size):
                rows = query_rows[batch_start : batch_start + batch_size]
                projections = vectors[rows] @ directions
                hit_indices = np.flatnonzero(projections >= min_projections)
                row, part = np.divmod(hit_indices, len(parts))
                cosines = projections[row, part] / norms[rows[row]]
                is_similar = cosines >= self.search.min_cosine
                yield rows[row[is_similar]], parts[part[is_similar]], cosines[
                    is_similar
                ]

    def _worth_aligning(self, candidates: Candidates, words: np.ndarray) -> Candidates:
        """Prune candidates by unordered term overlap, an upper bound on the LCS overlap."""
        postings = words_to_terms(words).astype(np.int64) << 32 | np.arange(len(words))
        postings = np.append(np.sort(postings), 2**62)
        lengths = self.sections.lengths[candidates.section]
        upper_bounds = np.empty(len(candidates.section))
        for batch_start, batch_stop in iter_runs(np.cumsum(lengths) // _WORDS_AT_ONCE):
            batch = candidates.take(slice(batch_start, batch_stop))
            counts = lengths[batch_start:batch_stop]
            section_words = self.sections.words[
                concat_ranges(self.sections.offsets[batch.section], counts)
            ]
            terms = words_to_terms(section_words).astype(np.int64)
            next_postings = postings[
                np.searchsorted(postings, terms << 32 | batch.start.repeat(counts))
            ]
            in_window = next_postings < (terms << 32 | batch.stop.repeat(counts))
            idf = self.space.idf[terms]
            matched_idf, total_idf = np.add.reduceat(
                [idf * in_window, idf], lengths_to_offsets(counts)[:-1], axis=1
            )
            upper_bounds[batch_start:batch_stop] = matched_idf / total_idf
        threshold = min(self.search.min_overlap, self.search.min_answered_overlap)
        return candidates.take(upper_bounds >= threshold - 1e-4)

    def _align(self, candidates: Candidates, words: np.ndarray) -> Iterator[Leak]:
        """Verify the candidates for one (text, section) pair and yield the best match, if any."""
        section = candidates.section[0]
        width = (candidates.stop - candidates.start).max()
        section_words = self.sections.words[
            slice(*self.sections.offsets[section : section + 2])
        ]
        overlaps = np.empty(len(candidates.start))
        for batch_start, batch_stop in iter_runs(
            np.arange(len(overlaps)) * width // _WORDS_AT_ONCE
        ):
            batch = candidates.take(slice(batch_start, batch_stop))
            positions = batch.start[:, None] + np.arange(width)
            windows = np.where(
                positions < batch.stop[:, None], words.take(positions, mode="clip"), 0
            )
            overlaps[batch_start:batch_stop] = weighted_lcs_ratio(
                section_words, self.space.idf[words_to_terms(section_words)], windows
            )
        has_answer = self._answered(candidates, words)
        is_leak = has_answer & (overlaps >= self.search.min_answered_overlap)
        is_leak |= overlaps >= self.search.min_overlap
        if is_leak.any():
            evidence = (
                values[is_leak].tolist()
                for values in (overlaps, has_answer, candidates.cosine)
            )
            overlap, answer_found, cosine = max(zip(*evidence))
            yield Leak(
                candidates.text[0], section, min(cosine, 1.0), overlap, answer_found
            )

    def _answered(self, candidates: Candidates, words: np.ndarray) -> np.ndarray:
        """Return a mask of the windows in which the answer starts, for one (text, section) pair."""
        section = candidates.section[0]
        answer_length = self.sections.answer_words[section]
        starts = np.arange(
            candidates.start.min(),
            min(candidates.stop.max(), candidates.end[0] - answer_length + 1),
        )
        hashes = span_hashes(words, starts, starts + answer_length)
        answer_starts = starts[hashes == self.sections.answer_hashes[section]]
        return np.searchsorted(answer_starts, candidates.stop) > np.searchsorted(
            answer_starts, candidates.start
        )

    def _quotations(self, strides: Strides) -> Candidates:
        """Return candidate windows around exact matches of short items."""
        words = strides.words.ravel()
        hits = [(np.empty(0, int), np.empty(0, int))]
        short_sections, item_hashes, first_terms = self._short_items
        candidate_starts = np.flatnonzero(
            np.isin(words_to_terms(words), first_terms, kind="table")
        )
        for length in np.unique(self.sections.lengths[short_sections]):
            starts = candidate_starts[candidate_starts + length <= len(words)]
            query_hashes = span_hashes(words, starts, starts + length)
            left, right = (
                np.searchsorted(item_hashes, query_hashes, side)
                for side in ("left", "right")
            )
            hits.append(
                (
                    starts.repeat(right - left),
                    short_sections[concat_ranges(left, right - left)],
                )
            )
        starts, sections = map(np.concatenate, zip(*hits))
        lengths = self.sections.lengths[sections]
        margins = _ANSWER_DISTANCE, lengths + _ANSWER_DISTANCE
        candidates = _extract_candidate_windows(
            strides, starts, *margins, sections, np.ones(len(starts))
        )
        return candidates.take(starts + lengths <= candidates.end)

    @cached_property
    def _with_stand_ins(self) -> "LeakIndex":
        words = terms_to_word_hashes(words_to_terms(self.sections.words))
        return replace(self, sections=replace(self.sections, words=words))

    @cached_property
    def _short_items(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Section indices and hashes of short items, both sorted by hash, plus their first terms."""
        short_sections = np.flatnonzero(self.sections.lengths < MIN_PARAPHRASE_WORDS)
        words = self.sections.words
        offsets = self.sections.offsets
        hashes = span_hashes(
            words, offsets[short_sections], offsets[short_sections + 1]
        )
        return (
            short_sections[np.argsort(hashes)],
            np.sort(hashes),
            words_to_terms(words[offsets[short_sections]]),
        )


def weighted_lcs_ratio(
    words: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return each window's maximum common subsequence weight with ``words``, divided by the total
    weight. With equal weights this is the standard longest common subsequence ratio."""
    scores = np.zeros((len(windows), windows.shape[1] + 1))
    total_weight = 0.0
    for word, weight in zip(words, weights.tolist()):
        np.maximum(
            scores[:, 1:],
            scores[:, :-1] + weight * (windows == word),
            out=scores[:, 1:],
        )
        np.maximum.accumulate(scores, axis=1, out=scores)
        total_weight += weight
    return scores[:, -1] / total_weight


def _extract_candidate_windows(
    strides: Strides,
    positions: np.ndarray,
    words_before,
    words_after,
    sections: np.ndarray,
    cosines: np.ndarray,
) -> Candidates:
    """Build a window of words around each position, clipped to the boundaries of its text."""
    text_offsets = strides.offsets * STRIDE
    text_indices = np.searchsorted(text_offsets, positions, "right") - 1
    starts = np.maximum(positions - words_before, text_offsets[text_indices])
    text_ends = text_offsets[text_indices + 1]
    return Candidates(
        text_indices,
        sections,
        cosines,
        starts,
        np.minimum(positions + words_after, text_ends),
        text_ends,
    )
