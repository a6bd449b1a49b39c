"""Pack document pieces into training sequences to reduce padding.

Spark computes a histogram of piece lengths, and ``packing_plan`` converts it into layouts.
Pieces are then ranked within each length and joined to their placements by length and rank.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.chunks import iter_chunks, flatten_bytes
from fitloom.llm.packing_plan import MAX_CAPACITY, Layout, plan_layouts
from fitloom.llm.storage import materialize
from fitloom.llm.tokens import ID_TYPE
from fitloom.operators.columns import flatten_struct
from fitloom.sources.small import create_local_df

_PLACEMENTS_SCHEMA = (
    "length long, first_rank long, count long, first_sequence long, offset long"
)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to pieces, e.g. from ``tokenize_into_pieces``.

    Every row gets its own placement, including duplicates. Sequences are numbered from 0 and
    filled contiguously from offset 0. Pieces of equal length are assigned in input order, and
    sequences with the same layout have consecutive IDs, so shuffle them before training.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be between 1 and {MAX_CAPACITY}")
    length = F.col("length").cast("long")
    indexed_df = materialize(
        pieces_df.select(
            F.struct("*").alias("row"),
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    counts_df = materialize(
        indexed_df.groupBy("length", "part").agg(F.count("*").alias("n"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in counts_df.groupBy("length").sum("n").collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: the capacity bounds this table's size, regardless of the piece count.
    placements_df = create_local_df(
        pieces_df.sparkSession,
        _iter_placements(plan_layouts(histogram)),
        _PLACEMENTS_SCHEMA,
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    joined_df = _rank_within_length(indexed_df, counts_df).join(
        F.broadcast(placements_df), "length"
    )
    new_columns = {
        "sequence_id": F.col("first_sequence") + relative_rank,
        "offset": F.col("offset"),
    }
    return flatten_struct(
        joined_df.filter((relative_rank >= 0) & (relative_rank < F.col("count"))),
        "row",
        new_columns,
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one training row per sequence from packed ``tokenize_into_pieces`` output.

    ``input_ids`` holds ``n_tokens`` token IDs, right-padded to ``capacity``. The ``doc_ids``,
    ``starts`` and ``lengths`` arrays describe the pieces in order, for building attention masks.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    sequences_df = grouped_df.select(
        "sequence_id",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.start").alias("starts"),
        F.col("all.length").alias("lengths"),
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    schema = (
        "sequence_id long, doc_ids array<long>, starts array<long>, lengths array<long>, "
        "n_tokens long, input_ids array<int>"
    )
    return sequences_df.mapInArrow(partial(_pad_sequences, capacity, pad_id), schema)


def _rank_within_length(indexed_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Rank rows from 0 within each length, using windows no larger than an input partition."""
    partition_offset = F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("n")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("serial")) - 1
    )
    joined_df = indexed_df.join(
        counts_df.withColumn("earlier", partition_offset), ["length", "part"]
    )
    return joined_df.select(
        "row", "length", (F.col("earlier") + local_rank).alias("rank")
    )


def _iter_placements(layouts: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for layout, count in layouts.items():
        offset = 0
        for length in layout:
            yield length, next_rank[length], count, first_sequence, offset
            next_rank[length] += count
            offset += length
        first_sequence += count


def _pad_sequences(
    capacity: int, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids"):
        data, offsets = flatten_bytes(chunk["ids"])
        n_tokens = np.diff(offsets) // ID_TYPE.itemsize
        padded = np.full((len(chunk), capacity), pad_id, np.int32)
        padded[np.arange(capacity) < n_tokens[:, None]] = data.view(ID_TYPE)
        input_ids = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * capacity, padded.ravel()
        )
        metadata_batch = chunk.drop_columns("ids").append_column(
            "n_tokens", pa.array(n_tokens)
        )
        yield metadata_batch.append_column("input_ids", input_ids)
