"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A trigger is a byte window whose rolling hash is below a threshold. A phrase spans from the start
of one trigger to the end of the next, so identical text is parsed the same way at any position.
No phrase suffix longer than a trigger can be a proper prefix of another. Text suffixes can
therefore be sorted by the remainder of their phrase, with ties broken by the subsequent phrases.
Only the dictionary and the parse need sorting, and for repetitive text both are much smaller than
the input.
"""

from dataclasses import dataclass

import numpy as np

from fitloom.llm.chunks import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from fitloom.llm.hashing import rolling_hashes

# Bytes packed into the initial sort key. Each takes nine bits to allow an end-of-text sentinel.
_BYTES_PER_KEY = 7


@dataclass(frozen=True)
class Parser:
    """A prefix-free parser with ``width``-byte triggers, about ``spacing`` bytes apart on average."""

    width: int
    spacing: int

    @classmethod
    def for_matches_of(cls, length: int) -> "Parser":
        """Create a parser that produces about 12 phrases per ``length`` bytes."""
        return cls(width=min(10, max(1, length // 8)), spacing=max(2, length // 12))

    def triggers(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(rolling_hashes(data, self.width) < 2**64 // self.spacing)

    def suffix_order(
        self, data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return ``positions`` sorted by suffix. Each suffix stops at the end of its own text."""
        starts, stops, n_remaining = self._phrases(data, offsets)
        lengths = stops - starts
        phrases = binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        phrases = phrases.dictionary_encode()
        dictionary, entry_offsets = flatten_bytes(phrases.dictionary)
        entry_starts = entry_offsets[phrases.indices.to_numpy()]

        dictionary_ranks = _byte_suffix_ranks(dictionary, entry_offsets)
        parse_ranks = _suffix_ranks(dictionary_ranks[entry_starts], n_remaining, span=1)
        next_parse_ranks = np.where(n_remaining > 1, np.roll(parse_ranks, -1), 0)

        phrase_indices = np.searchsorted(starts, positions, "right") - 1
        phrase_suffix_ranks = dictionary_ranks[
            entry_starts[phrase_indices] + positions - starts[phrase_indices]
        ]
        return positions[
            np.argsort(
                phrase_suffix_ranks * (len(starts) + 1)
                + next_parse_ranks[phrase_indices]
            )
        ]

    def _phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each phrase's start, stop and count of phrases left in its text (inclusive)."""
        triggers = self.triggers(data)
        in_bounds = (
            triggers + self.width
            <= offsets[np.searchsorted(offsets, triggers, "right")]
        )
        starts = np.union1d(offsets[offsets < len(data)], triggers[in_bounds])
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        stops = np.minimum(np.append(starts[1:], len(data)) + self.width, text_ends)
        return (
            starts,
            stops,
            np.searchsorted(starts, text_ends) - np.arange(len(starts)),
        )


def _byte_suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    symbols = np.append(data + np.int16(1), np.zeros(_BYTES_PER_KEY, np.int16))
    keys = np.zeros(len(data), np.int64)
    for byte_offset in range(_BYTES_PER_KEY):
        keys <<= 9
        keys |= symbols[byte_offset : byte_offset + len(data)]
    padding_bits = 9 * np.maximum(_BYTES_PER_KEY - suffix_lengths, 0)
    return _suffix_ranks(
        keys >> padding_bits << padding_bits, suffix_lengths, _BYTES_PER_KEY
    )


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, span: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array by prefix doubling. Equal suffixes share a rank.

    Suffix i has ``suffix_lengths[i]`` symbols, and ``keys[i]`` is the sort key for its first
    ``span`` symbols.
    """
    ranks = np.empty(len(keys), np.int64)
    sorted_positions = np.arange(1, len(keys) + 1)
    unresolved = np.arange(len(keys))
    while len(unresolved):
        order = np.argsort(keys)
        unresolved = unresolved[order]
        is_first = is_run_start(keys[order])
        ranks[unresolved] = np.maximum.accumulate(sorted_positions * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True)) & (
            suffix_lengths[unresolved] >= span
        )
        unresolved = unresolved[is_tied]
        sorted_positions = sorted_positions[is_tied]
        next_ranks = ranks.take(unresolved + span, mode="clip") * (
            suffix_lengths[unresolved] > span
        )
        keys = ranks[unresolved] * (len(ranks) + 1) + next_ranks
        span = 2 * span
    return ranks
