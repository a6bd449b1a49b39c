"""Vectorized case folding and word tokenization for a chunk of texts."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.llm.chunks import code_points, find_true_runs
from fitloom.llm.hashing import span_hashes

SEPARATOR = ord(" ")


class TokenizedTexts(NamedTuple):
    """Word i is ``codes[starts[i]:stops[i]]``; ``offsets`` delimit the words of each text."""

    hashes: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def is_visible(character: str) -> bool:
    return not character.isspace()


def is_alphabetic(character: str) -> bool:
    """Return True for letters and for combining marks, which many scripts use for vowels."""
    return unicodedata.category(character)[0] in "LM"


def is_alphanumeric(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def normalize_texts(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and the offsets of each text.

    ``SEPARATOR`` replaces every character that fails ``is_word_char`` and is appended to each text.
    """
    codes, offsets = code_points(texts)
    counts = np.bincount(codes[codes >= 128], minlength=128)
    lookup = np.full(len(counts), SEPARATOR, np.uint32)
    for code in [*range(128), *np.flatnonzero(counts).tolist()]:
        if is_word_char(chr(code)):
            lookup[code] = ord(chr(code).lower()[0])
    return np.insert(lookup.take(codes), offsets[1:], SEPARATOR), offsets + np.arange(
        len(offsets)
    )


def split_words(
    texts: pa.Array, is_word_char: Callable[[str], bool] = is_alphanumeric
) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of characters that satisfy ``is_word_char``."""
    codes, offsets = normalize_texts(texts, is_word_char)
    starts, stops = find_true_runs(codes != SEPARATOR)
    hashes = span_hashes(codes, starts, stops)
    return TokenizedTexts(
        hashes, np.searchsorted(starts, offsets), codes, starts, stops
    )
