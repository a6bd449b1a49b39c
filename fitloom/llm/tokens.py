"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.chunks import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_runs,
)
from fitloom.llm.corpus import doc_id, sanitize_utf8

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CHUNK_BYTES, _ENCODED_AT_ONCE = 1 << 24, 1 << 11
# Possible final bytes of a UTF-8 whitespace character, under any common definition of whitespace.
_WHITESPACE_END_BYTES = bytes(
    [*range(0x21), *range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
# Latin or Cyrillic letters with an optional leading space, which byte-level BPE does not pre-split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    defuse: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed little-endian
    32-bit integers). A null or empty text produces one piece containing only ``end_id``. Long texts
    are never truncated, and duplicate rows each produce their own pieces.

    The IDs match the tokenizer's output, so a special-token string is encoded as that token. With
    ``defuse``, it is encoded as ordinary text, so a document cannot inject a document boundary.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    tokenize = partial(_tokenize_batches, definition, capacity, end_id, defuse)
    return docs.select(doc_id(), sanitize_utf8()).mapInArrow(tokenize, _PIECES_SCHEMA)


class Encoder:
    """A ``Tokenizer`` wrapper that produces the same IDs, several times faster for byte-level BPE.

    Byte-level BPE never merges across word boundaries, so each distinct word in a chunk is encoded
    once and the texts are reassembled from the results. Plain words bypass the pre-tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._specials = (
            []
            if tokenizer.encode_special_tokens
            else [token.content for token in added_tokens]
        )
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(token.special for token in added_tokens)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        needs_fallback = np.full(len(texts), not self._by_word)
        for special_token in self._specials:
            needs_fallback |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        if not needs_fallback.any():
            return self._encode_by_word(texts)
        ids, offsets = self._encode_by_word(pc.if_else(needs_fallback, "", texts))
        ids_per_text = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(needs_fallback):
            ids_per_text[row] = _encode_parts(self._tokenizer, [texts[row].as_py()])
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(text_ids) for text_ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = binary_array(data, split_points).dictionary_encode()
        encoded = self._ids_by_word(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _ids_by_word(self, words: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_plain, kind="stable")
        num_plain = is_plain.sum()
        words = words.take(order)
        _, offsets = flatten_bytes(words)
        parts = (
            _to_byte_level_alphabet(words[:num_plain]) + words[num_plain:].to_pylist()
        )
        id_batches = []
        for start, stop in iter_runs(
            offsets[1:] // _ENCODED_AT_ONCE + ~is_plain[order]
        ):
            tokenizer = self._model_alone if start < num_plain else self._tokenizer
            id_batches.append(_encode_parts(tokenizer, parts[start:stop]))
        ids = np.concatenate([np.empty(0, ID_TYPE), *id_batches])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids).take(np.argsort(order))


def _encode_parts(tokenizer: Tokenizer, parts: list[str]) -> np.ndarray:
    encoded = tokenizer.encode_batch_fast(
        [parts], is_pretokenized=True, add_special_tokens=False
    )
    return np.array(encoded[0].ids, ID_TYPE)


def _to_byte_level_alphabet(words: pa.Array) -> list[str]:
    """Map words to the byte-level alphabet, where unprintable bytes use code points from 256 up."""
    code_points = np.arange(256, dtype="<u4")
    is_unprintable = ~np.isin(code_points, list(map(ord, ByteLevel.alphabet())))
    code_points[is_unprintable] = 256 + np.arange(is_unprintable.sum())
    data, offsets = flatten_bytes(words)
    return (
        np.insert(code_points[data], offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-32-le")
        .split()
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where byte-level BPE splits in any context.

    These splits occur at the start of a whitespace run, at punctuation following a letter, and
    between a single newline and a following letter.
    """

    def match_bytes(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    is_letter = match_bytes(string.ascii_letters.encode())
    is_non_space = ~match_bytes(_WHITESPACE_END_BYTES)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_non_space[:-1] & match_bytes(b" \n")[1:]
    is_split[1:-1] |= is_letter[:-1] & match_bytes(string.punctuation.encode())[1:]
    is_split[2:-1] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _tokenize_batches(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    defuse: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task, so the tokenizer must not start a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        if not encoder:
            tokenizer = Tokenizer.from_buffer(definition.value)
            tokenizer.encode_special_tokens = defuse
            encoder = Encoder(tokenizer)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(token_counts[row_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
                "ids": binary_array(
                    ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )
