"""Tall matrices stored as DataFrames of row blocks and multiplied with MLlib's ``BlockMatrix``.

``BlockMatrix.multiply`` sends all the input blocks for an output partition to one task. By default,
it would compute AᵀA in a single task, and A times a small matrix in very few. To increase
parallelism, the first product splits its inner dimension, and the second arranges the blocks in a
square grid. In both cases a task holds about ``BLOCKS_PER_TASK`` blocks. MLlib also collects all
block coordinates on the driver, so a matrix is multiplied in slabs of at most ``BLOCKS_PER_SLAB``.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fitloom.sources.shared import checkpointed
from fitloom.sources.small import collect_at_most, create_local_df

BLOCK_VALUES = 1 << 18
BLOCKS_PER_TASK = 8
BLOCKS_PER_SLAB = 1 << 16

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_MAX_PARTITIONS = 2_000_000


@dataclass(frozen=True)
class RowBlocks:
    """A distributed matrix stored as indexed row blocks.

    ``table`` has one dense ``block`` of ``width`` columns for each ``number`` below ``count``.
    A block may have fewer than ``height`` rows. Both products treat the missing rows as zeros.
    """

    table: DataFrame
    count: int
    height: int
    width: int

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix AᵀA, the sum of the outer products of all rows."""
        total = np.zeros((self.width, self.width))
        for _, num_blocks, matrix in self._slabs(across=1):
            # Only the JVM version of ``multiply`` accepts the number of splits.
            product = _to_java_matrix(matrix.transpose()).multiply(
                _to_java_matrix(matrix), _count_tasks(num_blocks)
            )
            total += (
                BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()
            )
        return total

    def times(self, local_matrix: np.ndarray) -> "RowBlocks":
        """Right-multiply by a small local matrix.

        The blocks are arranged in a grid and multiplied by a block-diagonal matrix made of copies
        of ``local_matrix``.
        """
        sc = self.table.sparkSession.sparkContext
        across = math.isqrt(min(self.count, BLOCKS_PER_SLAB))
        diagonal_block = DenseMatrix(*local_matrix.shape, local_matrix.ravel(order="F"))
        slab_dfs = []
        for start, num_blocks, matrix in self._slabs(across):
            indices = sc.parallelize(range(across), _count_tasks(num_blocks))
            diagonal = indices.map(lambda i: ((i, i), diagonal_block))
            shape = (across * dim for dim in local_matrix.shape)
            product = matrix.multiply(
                BlockMatrix(diagonal, *local_matrix.shape, *shape)
            )
            blocks_df = callMLlibFunc("getMatrixBlocks", _to_java_matrix(product)).toDF(
                "at", "block"
            )
            block_index = F.col("at._1").cast("long") * across + F.col("at._2") + start
            slab_dfs.append(blocks_df.select(block_index.alias("number"), "block"))
        return RowBlocks(
            reduce(DataFrame.union, slab_dfs),
            self.count,
            self.height,
            local_matrix.shape[1],
        )

    def _slabs(self, across: int) -> Iterator[tuple[int, int, BlockMatrix]]:
        """Yield each slab's start index, block count and matrix, with ``across`` blocks per row."""
        for start in range(0, self.count, BLOCKS_PER_SLAB):
            num_blocks = min(BLOCKS_PER_SLAB, self.count - start)
            local_index = F.col("number") - start
            coordinates = F.struct(F.floor(local_index / across), local_index % across)
            blocks_df = self.table.where(
                F.col("number").between(start, start + num_blocks - 1)
            )
            dims = (
                self.height,
                self.width,
                -(-num_blocks // across) * self.height,
                across * self.width,
            )
            # The constructor would serialize the blocks value by value through Python workers.
            java_matrix = callMLlibFunc(
                "createBlockMatrix", blocks_df.select(coordinates, "block"), *dims
            )
            yield start, num_blocks, BlockMatrix(java_matrix, self.height, self.width)


@contextmanager
def centred_blocks(rows: DataFrame, centre: np.ndarray) -> Iterator[RowBlocks]:
    """Subtract ``centre`` from each ``vector`` and pack the results into blocks without a shuffle.

    The blocks stay checkpointed until the context exits. Every other column becomes one array per
    block, in row order.
    """
    height = max(1, BLOCK_VALUES // len(centre))
    schema = StructType().add("block", MatrixUDT())
    for field in rows.drop("vector").schema:
        schema.add(field.name, ArrayType(field.dataType))
    packed_df = rows.mapInArrow(partial(_pack_batches, centre, height), schema)
    with checkpointed(
        packed_df.withColumn("serial", F.monotonically_increasing_id())
    ) as blocks_df:
        blocks_df = blocks_df.withColumn("part", F.shiftright("serial", _ROW_BITS))
        counts = collect_at_most(
            blocks_df.groupBy("part").count(), _MAX_PARTITIONS, "partitions"
        )
        offsets = list(accumulate((count for _, count in sorted(counts)), initial=0))
        partition_offsets = [
            (partition, offset)
            for (partition, _), offset in zip(sorted(counts), offsets)
        ]
        partition_offsets = create_local_df(
            rows.sparkSession, partition_offsets, "part long, first long"
        )
        block_index = F.col("first") + F.col("serial") % (1 << _ROW_BITS)
        indexed_df = blocks_df.join(F.broadcast(partition_offsets), "part").withColumn(
            "number", block_index
        )
        yield RowBlocks(
            indexed_df.select("number", *schema.names), offsets[-1], height, len(centre)
        )


def unpack_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode each ``block`` into one ``vector`` per row, along with any other array columns."""
    schema = StructType().add("vector", ArrayType(DoubleType()))
    for field in blocks_df.drop("block").schema:
        schema.add(field.name, field.dataType.elementType)
    return blocks_df.withColumn("block", F.unwrap_udt("block")).mapInArrow(
        _unpack_batches, schema
    )


def _pack_batches(
    centre: np.ndarray, height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), height):
            rows = batch.slice(start, height)
            values = rows["vector"].flatten().to_numpy().reshape(len(rows), -1) - centre
            metadata = {
                "type": 1,
                "numRows": len(rows),
                "numCols": len(centre),
                "isTransposed": False,
            }
            block = pa.array(
                [metadata | {"values": values.ravel("F")}], to_arrow_type(MatrixUDT())
            )
            passthrough = rows.drop_columns("vector")
            lists = (
                pa.ListArray.from_arrays([0, len(rows)], column)
                for column in passthrough.columns
            )
            yield pa.record_batch([block, *lists], ["block", *passthrough.column_names])


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("block")
        for block, *lists in zip(batch["block"], *passthrough.columns):
            height = block["numRows"].as_py()
            width = block["numCols"].as_py()
            order = "C" if block["isTransposed"].as_py() else "F"
            values = (
                block["values"].values.to_numpy().reshape(height, width, order=order)
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(height + 1) * width, values.ravel()
            )
            columns = [vectors, *(list_scalar.values for list_scalar in lists)]
            yield pa.record_batch(columns, ["vector", *passthrough.column_names])


def _count_tasks(num_blocks: int) -> int:
    return -(-num_blocks // BLOCKS_PER_TASK)


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model
