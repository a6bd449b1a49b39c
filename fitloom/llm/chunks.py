"""Split a task's Arrow batches into bounded-size chunks and flatten texts into NumPy arrays.

Texts are concatenated into one array with separate ``offsets``: text i occupies
``[offsets[i], offsets[i+1])``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# Fixed per-row overhead, so that empty texts also count toward the chunk size.
_ROW_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes of ``column``, not counting the first row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        for start, stop in iter_runs(np.cumsum(row_sizes) // size):
            yield batch.slice(start, stop - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    group_col: str,
    column: str,
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, but never split a group. Rows must be sorted by ``group_col``."""
    pending = []
    for chunk in iter_chunks(batches, column, size):
        group_keys = chunk[group_col].to_numpy()
        last_group_start = int(np.searchsorted(group_keys, group_keys[-1]))
        if last_group_start or (
            pending and pending[-1][group_col][-1].as_py() != group_keys[0]
        ):
            yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and offsets of a string array."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets (the inverse of ``flatten_bytes``)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal values."""
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of all runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
