"""A latent semantic space for passages: TF-IDF, reduced by a randomised SVD that runs on Spark.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011). The passage matrix A
stays on the executors. Each iteration multiplies a thin basis by the Gram matrix A^T A there and
returns only the product to the driver. The submatrix of A^T A for the common terms (the "corner"),
which most words contribute to, is aggregated once and stored as a table. The driver holds little
more than two basis-sized matrices at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.chunks import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
)
from fitloom.llm.storage import scratch_tables, materialize, temporary_results
from fitloom.llm.term_pairs import Passages, gram_rows
from fitloom.llm.words import split_words
from fitloom.models.examples import partitions_for

# Passages are sliding windows that are two strides long and advance by one stride.
STRIDE = 16
PASSAGE = 2 * STRIDE
# Words are hashed into this many terms, which fixes the size of the space. One extra term pads
# short passages. It has zero weight and corresponds to word hash 0.
PADDING = 1 << 14
# The strides of a text, packed at two bytes per term. Consecutive stride pairs form passages.
PASSAGES_SCHEMA = "terms binary"

_OVERSAMPLING, _POWER_STEPS = 10, 1
_STRIDES_AT_ONCE = 4096
_CELLS_PER_BAND = 1 << 18
_ROWS_IN_CACHE = 512
# One in this many terms counts as common, which makes the corner about as large as the basis.
_TERMS_PER_COMMON = 8
# Passages needed to justify another task. A task holds one block, at about 130 bytes per stride.
_PASSAGES_PER_TASK = 1 << 19
_BLOCK_STRIDES = 9 << 18
# Number of partial sums of a band that are merged at once during tree aggregation.
_FAN_IN = 32
_BANDS_SCHEMA = "band long, part long, sums binary"


class Strides(NamedTuple):
    """Texts as rows of ``STRIDE`` word hashes, at least two rows each, delimited by ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Strides":
        words = split_words(texts)
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(
            np.maximum(-(-lengths // STRIDE), 2) * (lengths > 0)
        )
        padded = np.zeros(offsets[-1] * STRIDE, np.uint64)
        padded[concat_ranges(offsets[:-1] * STRIDE, lengths)] = words.hashes
        return cls(padded.reshape(-1, STRIDE), offsets)

    @classmethod
    def of_terms(cls, rows: pa.Array) -> "Strides":
        """Build strides from ``PASSAGES_SCHEMA`` rows, with a representative hash for each term."""
        terms, offsets = _unpack_terms(rows)
        return cls(terms_to_word_hashes(terms).reshape(-1, STRIDE), offsets // STRIDE)

    def opens_passage(self) -> np.ndarray:
        """Return whether each row except the last forms a passage with the next row."""
        return np.diff(offsets_to_row_indices(self.offsets)) == 0

    def passages(self) -> np.ndarray:
        terms = words_to_terms(self.words)
        return np.hstack([terms[:-1], terms[1:]])[self.opens_passage()]


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings. ``loadings`` holds each term's vector, with a norm equal to its ``idf``."""

    idf: np.ndarray
    loadings: np.ndarray

    @classmethod
    def of(cls, idf: np.ndarray, vectors: np.ndarray) -> "LatentSpace":
        """Rescale each term vector to its IDF so that common words do not dominate."""
        norms = np.linalg.norm(vectors, axis=1).clip(min=1e-12)
        return cls(
            idf, np.ascontiguousarray(vectors * (idf / norms)[:, None], np.float32)
        )

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Return the latent vector of each row of terms. The projection is additive over terms."""
        return _sum_rows(self.loadings, terms)


def words_to_terms(words: np.ndarray) -> np.ndarray:
    return np.where(words == 0, PADDING, words & (PADDING - 1)).astype(np.int32)


def terms_to_word_hashes(terms: np.ndarray) -> np.ndarray:
    """Return a representative word hash that maps to each term."""
    return terms.astype(np.uint16) ^ PADDING


def to_passage_batch(terms: np.ndarray) -> pa.RecordBatch:
    """Pack rows of ``PASSAGE`` terms into a batch with ``PASSAGES_SCHEMA``."""
    return pa.record_batch(
        {"terms": _pack_terms(terms, np.arange(len(terms) + 1) * PASSAGE)}
    )


def extract_distinct_passages(texts: DataFrame) -> DataFrame:
    """Return the packed ``terms`` and ``text_hash`` of each distinct ``text`` that has words."""
    hashed = texts.select("text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(
        _list_passages, f"{PASSAGES_SCHEMA}, text_hash long"
    ).distinct()


def fit_latent_space(
    texts: DataFrame, passages: DataFrame, queries: DataFrame, rank: int, seed: int
) -> LatentSpace:
    """Fit a latent space on the passages of ``texts`` and on ``queries`` (``PASSAGES_SCHEMA``).

    IDF weights are computed from all passages. The SVD uses every passage of every distinct text,
    plus the queries, which together weigh as much as the corpus so the space can distinguish them.
    ``passages`` is the output of ``extract_distinct_passages(texts)``. It is scanned several
    times, so materialise it first.
    """
    counts = texts.mapInArrow(_count_passages, "term long, n long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(PADDING + 1)
    frequencies[counts["term"].to_numpy()] = counts["n"].to_numpy()
    total = frequencies[PADDING]
    idf = (np.log((total + 1) / (frequencies + 1)) + 1).astype(np.float32)
    idf[PADDING] = 0

    spark = texts.sparkSession
    n_passages = max(1, int(total))
    n_queries = max(1, queries.count())
    # Each task multiplies one row per term by the basis and emits a basis-sized product,
    # so it needs many passages to amortise that cost.
    n_rows = n_passages + n_queries
    cores = spark.sparkContext.defaultParallelism
    n_tasks = min(partitions_for(n_rows, cores), -(-n_rows // _PASSAGES_PER_TASK))
    with scratch_tables(spark) as store:
        weighted_queries = store(
            queries.withColumn("weight", F.lit(n_passages / n_queries))
        )
        rows = passages.select("terms", F.lit(1.0).alias("weight")).unionByName(
            weighted_queries
        )
        _, vectors = randomized_svd(rows.coalesce(n_tasks), idf, rank, seed)
    return LatentSpace.of(idf, vectors)


def randomized_svd(
    rows: DataFrame, idf: np.ndarray, rank: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (as columns) of a TF-IDF matrix.

    Each row holds the ``terms`` of two or more strides, as an array or packed as in
    ``PASSAGES_SCHEMA``. Each passage is scaled so that its squared norm is the row's ``weight``.
    """
    width = min(rank + _OVERSAMPLING, len(idf))
    sketch = np.random.default_rng(seed).standard_normal((len(idf), width), np.float32)
    corner = None
    with temporary_results(rows.sparkSession):
        for _ in range(2 + _POWER_STEPS):
            basis = sketch
            _orthonormalize(basis)
            sketch, corner = _gram_product(rows, idf, basis, corner)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    del sketch
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(eigenvalues[top_indices].clip(min=0)),
        basis @ eigenvectors[:, top_indices],
    )


def _orthonormalize(matrix: np.ndarray) -> None:
    """Overwrite a tall matrix with the Q factor of its QR decomposition, one row block at a time.

    Factorising the whole matrix at once would make NumPy hold four double-precision copies of it.
    """
    blocks = np.array_split(matrix, isqrt(len(matrix) // matrix.shape[1]))
    r_factors = np.vstack([np.linalg.qr(block.astype(float), "r") for block in blocks])
    for block, q_block in zip(blocks, np.split(np.linalg.qr(r_factors).Q, len(blocks))):
        block[:] = np.linalg.qr(block.astype(float)).Q @ q_block


def _gram_product(
    rows: DataFrame, idf: np.ndarray, basis: np.ndarray, corner: DataFrame | None
) -> tuple[np.ndarray, DataFrame]:
    """Return A^T A times the basis, and the common-term submatrix.

    If that submatrix is passed as ``corner``, tasks skip the Gram rows of the common terms.
    """
    common_terms = np.sort(
        np.argsort(idf, kind="stable")[: len(idf) // _TERMS_PER_COMMON]
    )
    sc = rows.sparkSession.sparkContext
    width = basis.shape[1]
    shared = sc.broadcast((idf, basis * idf[:, None], common_terms, corner is None))
    sums = _tree_aggregate_bands(rows, shared)
    in_corner = F.col("band") >= len(idf)
    if corner is None:
        corner = sums.filter(in_corner)
    corner_bands = corner.mapInArrow(
        partial(_multiply_corner, shared), _BANDS_SCHEMA
    ).collect()
    stacked = np.zeros((len(idf) + len(common_terms), width), np.float32)
    for row in chain(sums.filter(~in_corner).toLocalIterator(), corner_bands):
        band = np.frombuffer(row.sums, np.float32).reshape(-1, width)
        stacked[row.band : row.band + len(band)] = band
    shared.destroy()
    product, corner_product = np.split(stacked, [len(idf)])
    product *= idf[:, None]
    product[common_terms] += corner_product * idf[common_terms, None]
    return product, corner


def _tree_aggregate_bands(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """Tree-aggregate ``_compute_partition_bands`` over all partitions, with bands in parallel."""
    sums = _merge_partial_sums(
        rows.mapInArrow(partial(_compute_partition_bands, shared), _BANDS_SCHEMA)
    )
    max_part_id = rows.rdd.getNumPartitions() - 1
    while (max_part_id := max_part_id // _FAN_IN) > 0:
        sums = _merge_partial_sums(sums)
    # Materialising the result frees the shuffle files of the partial sums.
    return materialize(sums)


def _compute_partition_bands(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield row bands of the product, then of the corner. ``band`` is the starting row index."""
    product, corner = _compute_partition_sums(batches, *shared.value)
    partition_id = TaskContext.get().partitionId()
    for offset, matrix in (0, product), (len(product), corner):
        rows_per_band = -(-_CELLS_PER_BAND // max(1, matrix.shape[1]))
        for start in range(0, len(matrix), rows_per_band):
            sums = matrix[start : start + rows_per_band].astype(np.float32).tobytes()
            yield pa.record_batch(
                {"band": [offset + start], "part": [partition_id], "sums": [sums]}
            )


def _multiply_corner(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, weighted_basis, common_terms, _ = shared.value
        bands = (np.frombuffer(cell.as_buffer(), np.float32) for cell in batch["sums"])
        products = (
            band.reshape(-1, len(common_terms)) @ weighted_basis[common_terms]
            for band in bands
        )
        sums = pa.array(
            [product.astype(np.float32).tobytes() for product in products], pa.binary()
        )
        yield batch.drop_columns("sums").append_column("sums", sums)


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch],
    idf: np.ndarray,
    weighted_basis: np.ndarray,
    common_terms: np.ndarray,
    with_corner: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the Gram matrix, excluding its corner, by ``weighted_basis``.

    Return the product and the corner, which is empty unless ``with_corner`` is set.
    """
    corner_size = len(common_terms) if with_corner else 0
    product = np.zeros(weighted_basis.shape)
    corner = np.zeros((corner_size, corner_size))
    is_common = np.isin(np.arange(len(idf)), common_terms)
    for block in _iter_passage_blocks(_iter_scaled_passages(batches, idf), len(idf)):
        for terms, rows in gram_rows(block, ~is_common):
            product[terms] += rows @ weighted_basis
            # By symmetry, these rows also give the common terms' entries outside the corner.
            product[common_terms] += (
                rows.take(common_terms, axis=1).T @ weighted_basis[terms]
            )
        if with_corner:
            for terms, rows in gram_rows(block, is_common, half=True):
                corner[np.searchsorted(common_terms, terms)] += rows.take(
                    common_terms, axis=1
                )
    return product, corner + corner.T


def _iter_scaled_passages(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[Passages]:
    """Yield passages in chunks. Each passage's scale is its weight divided by its squared norm."""
    for batch in batches:
        terms, offsets = _unpack_terms(batch["terms"])
        strides = terms.reshape(-1, STRIDE)
        offsets = offsets // STRIDE
        weights = batch["weight"].to_numpy().repeat(np.diff(offsets))
        weights[offsets[1:] - 1] = 0
        for start in range(0, len(strides) - 1, _STRIDES_AT_ONCE):
            chunk = strides[start : start + _STRIDES_AT_ONCE + 1]
            scales = weights[start : start + len(chunk) - 1] / _squared_norms(
                chunk, idf
            )
            yield Passages(chunk, np.append(scales, 0))


def _iter_passage_blocks(
    chunks: Iterator[Passages], n_terms: int
) -> Iterator[Passages]:
    """Concatenate chunks into blocks of at most ``_BLOCK_STRIDES`` strides.

    The buffers are reused, so each block overwrites the previous one.
    """
    strides = np.empty((_BLOCK_STRIDES, STRIDE), np.min_scalar_type(n_terms))
    scales = np.empty(_BLOCK_STRIDES, np.float32)
    size = 0
    for chunk in chunks:
        if size + len(chunk.scales) > _BLOCK_STRIDES:
            yield Passages(strides[:size], scales[:size])
            size = 0
        start, size = size, size + len(chunk.scales)
        strides[start:size], scales[start:size] = chunk
    if size:
        yield Passages(strides[:size], scales[:size])


def _squared_norms(strides: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared norm of the TF-IDF vector of each pair of consecutive strides."""
    idf_squared = idf**2
    stride_sums = idf_squared.take(strides) @ np.ones(STRIDE, idf_squared.dtype)
    # Successive occurrences of a term contribute 1, 3, 5, ..., which sums to the squared count.
    positions, terms = _find_repeated_terms(strides)
    indices = np.arange(len(positions))
    prior_counts = (
        indices + 1 - np.maximum.accumulate(indices * is_run_start(positions - indices))
    )
    repeat_sums = np.bincount(
        positions // PASSAGE, prior_counts * idf_squared.take(terms), len(strides) - 1
    )
    return (stride_sums[:-1] + stride_sums[1:] + 2 * repeat_sums).clip(min=1e-12)


def _find_repeated_terms(strides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each pair of consecutive strides and return the flat indices and terms of repeats."""
    terms = np.hstack([strides[:-1], strides[1:]], dtype=np.int32)
    terms.sort(axis=1)
    is_repeat = ~is_run_start(terms.ravel())
    is_repeat[::PASSAGE] = False
    positions = np.flatnonzero(is_repeat)
    return positions, terms.take(positions)


def _merge_partial_sums(parts: DataFrame) -> DataFrame:
    groups = parts.withColumn("part", F.floor(F.col("part") / _FAN_IN)).groupBy(
        "band", "part"
    )
    return groups.applyInArrow(_sum_band, _BANDS_SCHEMA)


def _sum_band(parts: pa.Table) -> pa.Table:
    partial_sums = (
        np.frombuffer(cell.as_buffer(), np.float32) for cell in parts["sums"]
    )
    sums = (
        sum(values.astype(float) for values in partial_sums)
        .astype(np.float32)
        .tobytes()
    )
    return pa.table(
        {"band": parts["band"][:1], "part": parts["part"][:1], "sums": [sums]}
    )


def _count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term. The padding term holds the total passage count."""
    counts = np.zeros(PADDING + 1, np.int64)
    for chunk in iter_chunks(batches):
        passages = np.sort(Strides.of(chunk["text"]).passages(), axis=1)
        distinct_terms = passages[np.diff(passages, axis=1, prepend=np.int32(-1)) != 0]
        counts[:-1] += np.bincount(distinct_terms, minlength=len(counts))[:-1]
        counts[-1] += len(passages)
    yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})


def _list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, offsets = Strides.of(chunk["text"])
        terms = _pack_terms(words_to_terms(words), offsets * STRIDE)
        rows = pa.record_batch({"terms": terms, "text_hash": chunk["text_hash"]})
        yield rows.filter(np.diff(offsets) > 0)


def _pack_terms(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(terms.astype("<u2").ravel(), 2 * offsets)


def _unpack_terms(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened terms and row offsets of a list or ``PASSAGES_SCHEMA`` column."""
    if pa.types.is_list(rows.type):
        return rows.flatten().to_numpy(), lengths_to_offsets(
            rows.value_lengths().to_numpy()
        )
    data, offsets = flatten_bytes(rows)
    return data.view("<u2"), offsets // 2


def _sum_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = np.empty((len(rows), table.shape[1]), table.dtype)
    ones = np.ones(rows.shape[1], table.dtype)
    chunk_size = _ROWS_IN_CACHE // rows.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(ones, table.take(rows[chunk], axis=0), out=sums[chunk])
    return sums
