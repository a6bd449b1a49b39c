"""Byte-level kernels for ``repeats``: assign anchors to windows and detect duplicate windows.

A window is any ``length`` consecutive bytes of one text. Its anchor depends only on its content,
so equal windows get equal anchors. Adjacent windows usually share an anchor and are shuffled
together as one piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fitloom.llm.chunks import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    iter_group_chunks,
)
from fitloom.llm.hashing import rolling_hashes, span_hashes
from fitloom.llm.prefix_free import Parser

Batches = Iterator[pa.RecordBatch]

_NO_PHRASE = 0
_WINDOWS_PER_PIECE = 1024
_SORTED_AT_ONCE = 1 << 17
_RECUT_AT_ONCE = 1 << 14
_COMPARED_AT_ONCE = 1 << 19


def anchor_by_phrase(length: int, batches: Batches) -> Batches:
    """Anchor each window at the longest phrase it fully contains.

    Yields the ``key``, ``start``, ``size`` and ``anchor`` of each piece, without its bytes.
    ``recurs`` flags pieces that remain candidates even if no other piece shares their anchor:
    either the phrase occurs more than once (possibly within the piece), or there is no phrase.
    """
    parser = Parser.for_matches_of(length)
    for chunk in iter_chunks(batches, "piece"):
        data, offsets = flatten_bytes(chunk["piece"])
        triggers = parser.triggers(data)
        starts = triggers[:-1]
        stops = triggers[1:] + parser.width
        sizes = np.minimum(stops - starts, 511).astype(np.uint64)
        phrase_keys = (sizes << 55) | (span_hashes(data, starts, stops) >> 9)

        # A window's phrase set only changes when a phrase enters or leaves, or at a text boundary.
        events = np.concatenate(
            [stops - length, starts + 1, offsets, offsets - length + 1]
        )
        events = np.sort(events.clip(min=0))
        events = events[is_run_start(events)]
        in_bounds = (
            events[:-1] + length
            <= offsets[np.searchsorted(offsets, events[:-1], "right")]
        )
        run_starts = events[:-1][in_bounds]
        counts = np.diff(events)[in_bounds]
        low = np.searchsorted(starts, run_starts)
        high = np.searchsorted(stops, run_starts + length, "right")
        bounds = np.column_stack([low, high]).ravel()
        longest_phrases = np.maximum.reduceat(
            np.append(phrase_keys, np.uint64(0)), bounds
        )[::2]
        anchors = np.where(low < high, longest_phrases, np.uint64(_NO_PHRASE))

        run_starts, counts, anchors = _merge_window_runs(
            run_starts, counts, anchors, _WINDOWS_PER_PIECE
        )
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        recurs = _flag_duplicate_anchors(anchors, phrase_keys) | (anchors == _NO_PHRASE)
        locations = _build_location_columns(
            chunk, rows, run_starts - offsets[rows], anchors
        )
        yield pa.record_batch(
            locations | {"recurs": recurs, "size": counts + length - 1}
        )


def anchor_by_core(length: int, slack: int, batches: Batches) -> Batches:
    """Subdivide pieces so windows share an anchor only if they share all but ``slack`` bytes."""
    for chunk in iter_chunks(batches, "piece", _RECUT_AT_ONCE):
        data, offsets = flatten_bytes(chunk["piece"])
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        core_hashes = rolling_hashes(data, length - slack)
        anchors = sliding_window_view(core_hashes, slack + 1)[window_starts].min(axis=1)
        # Only periodic text has longer runs of one anchor, and this cap gives it few variants.
        max_windows = 4 * (slack + 1)
        run_starts, counts, anchors = _merge_window_runs(
            window_starts, np.ones_like(window_starts), anchors, max_windows
        )
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        sizes = counts + length - 1
        yield pa.record_batch(
            {
                **_build_location_columns(
                    chunk, rows, run_starts - offsets[rows], anchors
                ),
                "recurs": _flag_duplicate_anchors(anchors, core_hashes),
                "piece": binary_array(
                    data[concat_ranges(run_starts, sizes)], lengths_to_offsets(sizes)
                ),
                "copies": chunk["copies"].take(rows),
            }
        )


def repeats_in_pieces(length: int, batches: Batches) -> Batches:
    """Yield ``key``, ``start`` and ``stop`` for each piece's spans of repeated windows.

    Input pieces must be deduplicated and sorted by anchor, with occurrence counts in ``copies``.
    """
    parser = Parser.for_matches_of(length)
    for chunk in iter_group_chunks(batches, "anchor", "piece", _SORTED_AT_ONCE):
        counts = np.diff(flatten_bytes(chunk["piece"])[1]) - length + 1
        anchors = chunk["anchor"].to_numpy()
        has_copies = chunk["copies"].to_numpy() > 1
        # Every window of a duplicated piece is repeated, and no window is repeated if its anchor
        # occurs only once. The remaining pieces are resolved by suffix sorting.
        is_repeated = np.repeat(has_copies, counts)
        recurs = chunk["recurs"].to_numpy(
            zero_copy_only=False
        ) | _flag_duplicate_anchors(anchors, anchors)
        needs_sort = recurs & np.isin(anchors, anchors[~has_copies])
        if needs_sort.any():
            pieces = chunk["piece"].filter(needs_sort)
            is_repeated[np.repeat(needs_sort, counts)] |= _flag_duplicate_windows(
                parser, pieces, length
            )

        # Leave a gap in the window numbering after each piece so runs never cross piece boundaries.
        piece_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        repeat_indices = np.flatnonzero(is_repeated)
        run_offsets = np.flatnonzero(
            is_run_start(
                repeat_indices
                + piece_indices[repeat_indices]
                - np.arange(len(repeat_indices))
            )
        )
        rows = piece_indices[repeat_indices[run_offsets]]
        starts = repeat_indices[run_offsets] - lengths_to_offsets(counts)[rows]
        stops = starts + np.diff(run_offsets, append=len(repeat_indices)) + length - 1
        yield pa.record_batch(
            {"key": chunk["key"].take(rows), "start": starts, "stop": stops}
        )


def _flag_duplicate_windows(
    parser: Parser, pieces: pa.Array, length: int
) -> np.ndarray:
    """Flag duplicate windows. Equal ones are adjacent in suffix order, so compare only neighbours."""
    data, offsets = flatten_bytes(pieces)
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    order = parser.suffix_order(data, offsets, starts)
    windows = sliding_window_view(data, length)
    is_duplicate = np.zeros(len(data), bool)
    batch_size = max(1, _COMPARED_AT_ONCE // length)
    for batch_start in range(0, len(order) - 1, batch_size):
        positions = order[batch_start : batch_start + batch_size + 1]
        window_bytes = windows[positions]
        matches_next = (window_bytes[1:] == window_bytes[:-1]).all(axis=1)
        is_duplicate[positions[1:][matches_next]] = is_duplicate[
            positions[:-1][matches_next]
        ] = True
    return is_duplicate[starts]


def _merge_window_runs(
    run_starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, max_windows: int
) -> tuple[np.ndarray, ...]:
    """Merge adjacent window runs with the same anchor, then split any over ``max_windows``."""
    is_new_run = is_run_start(anchors)
    is_new_run[1:] |= run_starts[1:] != (run_starts + counts)[:-1]
    merged_counts = np.add.reduceat(counts, np.flatnonzero(is_new_run))
    n_splits = -(-merged_counts // max_windows)
    split_offsets = concat_ranges(0, n_splits) * max_windows
    counts = np.minimum(np.repeat(merged_counts, n_splits) - split_offsets, max_windows)
    return (
        np.repeat(run_starts[is_new_run], n_splits) + split_offsets,
        counts,
        np.repeat(anchors[is_new_run], n_splits),
    )


def _flag_duplicate_anchors(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag anchors that occur more than once in ``hashes``."""
    sorted_hashes = np.sort(hashes)
    return (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )


def _build_location_columns(
    chunk: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, anchors: np.ndarray
) -> dict:
    return {
        "key": chunk["key"].take(rows),
        "start": chunk["start"].to_numpy()[rows] + starts,
        "anchor": anchors.view(np.int64),
    }
