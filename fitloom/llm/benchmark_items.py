"""Split benchmark items into bounded-size sections, and sections into passage-sized parts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.chunks import (
    iter_chunks,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from fitloom.llm.corpus import sanitize_utf8
from fitloom.llm.hashing import span_hashes
from fitloom.llm.latent import (
    PASSAGE,
    PASSAGES_SCHEMA,
    to_passage_batch,
    words_to_terms,
)
from fitloom.llm.words import split_words

# Shorter items require a full exact match, since most of their words could co-occur by chance.
MIN_PARAPHRASE_WORDS = 8

# Longer items are matched section by section so that partial contamination is also detected.
_SECTION_WORDS = 2 * PASSAGE
# A section with no answer is treated as a completion task, with this many final words as the answer.
_CLOSING_WORDS = 4
_SECTIONS_SCHEMA = (
    "item_id long, words array<long>, answer_hash long, answer_words long"
)


class SectionParts(NamedTuple):
    """One row of terms per part, with its section index and start offset within that section."""

    terms: np.ndarray
    sections: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Sections:
    """``build_item_sections`` rows as arrays. ``offsets`` delimit each section's word hashes."""

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    answer_hashes: np.ndarray
    answer_words: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Sections":
        return cls(
            batch["item_id"],
            batch["words"].flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(batch["words"].value_lengths().to_numpy()),
            batch["answer_hash"].to_numpy().view(np.uint64),
            batch["answer_words"].to_numpy(),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def parts(self) -> SectionParts:
        """Passage-sized parts of the sections that are long enough for paraphrase detection."""
        eligible_lengths = self.lengths * (self.lengths >= MIN_PARAPHRASE_WORDS)
        section_indices, starts, sizes = _split_evenly(eligible_lengths, PASSAGE)
        words = np.zeros((len(section_indices), PASSAGE), np.uint64)
        word_indices = concat_ranges(self.offsets[section_indices] + starts, sizes)
        words[np.arange(PASSAGE) < sizes[:, None]] = self.words[word_indices]
        return SectionParts(words_to_terms(words), section_indices, starts)


def build_item_sections(benchmark: DataFrame) -> DataFrame:
    """Split items into distinct sections, each with up to 64 hashed ``words`` and an answer hash."""
    answer = (
        sanitize_utf8("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_utf8(), answer)
    return items.mapInArrow(cut_items, _SECTIONS_SCHEMA).distinct()


def build_section_parts(sections: DataFrame) -> DataFrame:
    """Split the output of ``build_item_sections`` into parts and return them as passages."""

    def to_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_passage_batch(Sections.of(batch).parts.terms) for batch in batches)

    return sections.mapInArrow(to_passages, PASSAGES_SCHEMA)


def cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        answers = split_words(chunk["answer"])
        item_indices, _, lengths = _split_evenly(np.diff(words.offsets), _SECTION_WORDS)
        offsets = lengths_to_offsets(lengths)
        answer_lengths = np.diff(answers.offsets)[item_indices]
        suffix_lengths = np.minimum(lengths, _CLOSING_WORDS)
        answer_hashes = span_hashes(
            answers.hashes, answers.offsets[:-1], answers.offsets[1:]
        )[item_indices]
        suffix_hashes = span_hashes(
            words.hashes, offsets[1:] - suffix_lengths, offsets[1:]
        )
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(item_indices),
                "words": pa.ListArray.from_arrays(offsets, words.hashes.view(np.int64)),
                "answer_hash": np.where(
                    answer_lengths, answer_hashes, suffix_hashes
                ).view(np.int64),
                "answer_words": np.where(
                    answer_lengths, answer_lengths, suffix_lengths
                ),
            }
        )


def _split_evenly(
    lengths: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each length into the fewest near-equal parts; return row indices, starts and sizes."""
    counts = -(-lengths // max_size)
    row_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    part_indices = concat_ranges(0, counts)
    starts, stops = (
        lengths[row_indices] * n // counts[row_indices]
        for n in (part_indices, part_indices + 1)
    )
    return row_indices, starts, stops - starts
