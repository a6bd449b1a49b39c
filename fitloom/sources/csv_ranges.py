"""Parallel reading of multiline CSV files by byte range.

Spark splits text files at line boundaries, but a task cannot tell whether its range starts inside
a quoted field. A first pass therefore tracks the quote state through each range for both possible
initial states, and counts the records that end in it. Chaining these summaries gives each range
its actual initial state and first record number. Tasks then assemble their records locally. Only
fragments of records that span ranges are extracted, in a separate pass, and shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.small import BroadcastModel, collect_at_most

MAX_RANGES = 2_000_000

_RANGE_SUMMARY_SCHEMA = (
    "file string, start long, range long, records array<long>, ends_open array<boolean>"
)
_FRAGMENT_SCHEMA = "file string, number long, position long, start long, record binary"


class _Range(NamedTuple):
    """A byte range's location, initial quote state, and first record number and position."""

    file: str
    start: int
    is_open: bool
    number: int
    position: int


def read_records(
    spark: SparkSession, path: str, line_end: str = "\n", delimiter: str = ","
) -> DataFrame:
    """Read each raw ``record`` with its ``file`` and its zero-based ``number`` within that file.

    ``position`` indexes the non-header records across all files in path order. Line terminators
    are stripped, quoted line breaks are preserved, and empty lines are skipped. An LF ``line_end``
    also handles CRLF. Raises ``ValueError`` if a file ends inside a quoted field. Range size is
    limited by ``spark.sql.files.maxPartitionBytes`` and does not affect the result.
    """
    lines_df = _read_lines(spark, path, line_end)
    summaries_df = lines_df.mapInArrow(
        partial(_summarize_ranges, delimiter), _RANGE_SUMMARY_SCHEMA
    )
    ranges = _resolve_ranges(collect_at_most(summaries_df, MAX_RANGES, "byte ranges"))
    assemble = partial(
        _assemble_records, BroadcastModel(spark, ranges), line_end.encode(), delimiter
    )
    complete_df, fragments_df = (
        lines_df.select("range", "line")
        .mapInArrow(partial(assemble, whole), _FRAGMENT_SCHEMA)
        .withColumn("record", F.col("record").cast("string"))
        for whole in (True, False)
    )
    records_df = complete_df.drop("start")
    if any(byte_range.is_open for byte_range in ranges.values()):
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("start", "record"))
        ).record
        merged_record = F.array_join(sorted_fragments, line_end).alias("record")
        records_df = records_df.unionByName(
            fragments_df.groupBy("file", "number", "position").agg(merged_record)
        )
    return records_df.withColumn("record", F.rtrim("record", F.lit("\r")))


def ends_within_quotes(
    lines: pa.Array, in_quotes: np.ndarray | bool, delimiter: str = ","
) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial state ``in_quotes``.

    A line preserves the state, toggles it or, with a stray quote, resets it to a fixed value. The
    result is the state after the latest reset, XORed with the parity of the toggles since then.
    """
    opens, stays_open = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _open_quote_patterns(delimiter)
    )
    parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return np.where(last_reset >= 0, (opens ^ parity)[last_reset], in_quotes) ^ parity


def _open_quote_patterns(delimiter: str) -> tuple[str, str]:
    """Build two regexes that match a line ending inside a quoted field.

    The first assumes the line starts outside quotes; the second assumes it starts inside them.
    As in Python's csv module, a quote opens a quoted field only at the start of the field.
    """
    quoted_text = '(?:[^"]|"")*'
    field_end = f'(?:[^"{delimiter}][^{delimiter}]*)?[{delimiter}]'
    fields = f'(?:(?:"{quoted_text}")?{field_end})*'
    return (
        f'^{fields}"{quoted_text}$',
        f'^(?:{quoted_text}"{field_end}{fields}")?{quoted_text}$',
    )


def _read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    lines_df = spark.read.text(path, lineSep=line_end).select(
        file_path.alias("file"),
        block_start.alias("start"),
        F.xxhash64(file_path, block_start).alias("range"),
        F.col("value").cast("binary").alias("line"),
    )
    # Spark would recompute file splits for each pass, based on the cores available at the time.
    # Rebuilding from the scan's RDD pins the splits; the RDD stays in the JVM and copies no data.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines_df._jdf.rdd(), lines_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _summarize_ranges(
    delimiter: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each range's record count and final quote state for both possible initial states."""
    for _, range_batches in _group_by_range(batches):
        in_quotes = np.array([[False], [True]])
        record_counts = 0
        for batch in range_batches:
            quote_states = ends_within_quotes(batch["line"], in_quotes, delimiter)
            record_counts += (~quote_states & ~_is_empty(batch["line"])).sum(axis=1)
            in_quotes = quote_states[:, -1:]
        metadata = batch.drop_columns("line").slice(0, 1).to_pydict()
        yield pa.record_batch(
            metadata | {"records": [record_counts], "ends_open": [in_quotes.ravel()]}
        )


def _resolve_ranges(summaries: list) -> dict[int, _Range]:
    ranges, position_offset = {}, 0
    for file_path, file_summaries in groupby(sorted(summaries), itemgetter(0)):
        in_quotes, record_number = False, 0
        for _, start, range_id, record_counts, ends_open in file_summaries:
            ranges[range_id] = _Range(
                file_path,
                start,
                in_quotes,
                record_number,
                position_offset + record_number - 1,
            )
            in_quotes, record_number = (
                ends_open[in_quotes],
                record_number + record_counts[in_quotes],
            )
        if in_quotes:
            raise ValueError(
                f"record {record_number} of {file_path} never closes its quotes"
            )
        position_offset += max(record_number - 1, 0)
    return ranges


def _assemble_records(
    ranges: BroadcastModel,
    line_end: bytes,
    delimiter: str,
    whole: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each range's complete records if ``whole`` is true, otherwise its record fragments."""
    for range_id, range_batches in _group_by_range(batches):
        byte_range, n_seen = ranges.value[range_id], 0
        line_batches = (batch["line"] for batch in range_batches)
        for records, is_complete in _iter_record_chunks(
            line_batches, byte_range.is_open, delimiter
        ):
            indices = np.arange(n_seen, n_seen + len(records))
            n_seen = n_seen + len(records)
            if is_complete == whole:
                yield pa.record_batch(
                    {
                        "file": pa.repeat(byte_range.file, len(indices)),
                        "number": byte_range.number + indices,
                        "position": byte_range.position + indices,
                        "start": pa.repeat(byte_range.start, len(indices)),
                        "record": pc.binary_join(records, line_end),
                    }
                )


def _iter_record_chunks(
    line_batches: Iterator[pa.Array], in_quotes: bool, delimiter: str
) -> Iterator[tuple[pa.ListArray, bool]]:
    """Yield ``(records, is_complete)`` chunks for a range, with each record as a list of lines."""
    buffered_lines, starts_mid_record = [], in_quotes
    for lines in line_batches:
        quote_states = ends_within_quotes(lines, in_quotes, delimiter)
        in_quotes = quote_states[-1]
        keep_mask = quote_states | ~_is_empty(lines)
        end_offsets = (
            np.flatnonzero(~quote_states[keep_mask]) + 1 + sum(map(len, buffered_lines))
        )
        buffered_lines.append(lines.filter(keep_mask))
        if len(end_offsets):
            lines = pa.concat_arrays(buffered_lines)
            records = pa.ListArray.from_arrays(np.append(0, end_offsets), lines)
            if starts_mid_record:
                yield records[:1], False
            yield records[int(starts_mid_record) :], True
            buffered_lines = [lines[end_offsets[-1] :]]
            starts_mid_record = False
    if in_quotes:
        lines = pa.concat_arrays(buffered_lines)
        yield pa.ListArray.from_arrays([0, len(lines)], lines), False


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(split_batches(), lambda batch: batch["range"][0].as_py())


def _is_empty(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array([b"", b"\r"])).to_numpy(zero_copy_only=False)
