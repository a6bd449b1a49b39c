"""Vectorized 64-bit hashing of array slices. The hashes are fast but not cryptographic."""

import numpy as np

from fitloom.llm.chunks import iter_runs

# An odd base, and its inverse modulo 2**64, for polynomial hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to diffuse each input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each ``values[start:stop]`` independently of position. Starts must be non-decreasing."""
    hashes = np.empty(len(starts), np.uint64)
    powers = inverses = np.empty(0, np.uint64)
    for first, last in iter_runs(starts // _BLOCK):
        offset = starts[first]
        low = starts[first:last] - offset
        high = stops[first:last] - offset
        size = high.max()
        if len(powers) <= size:
            powers, inverses = (
                _compute_powers(base, size + 1024) for base in (_BASE, _INVERSE)
            )
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[offset : offset + size] * powers[:size], out=sums[1:])
        polynomial = (sums[high] - sums[low]) * inverses[low]
        hashes[first:last] = mix64(
            polynomial * np.uint64(_BASE) + (high - low).astype(np.uint64)
        )
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a Karp-Rabin hash per window of ``width`` values. The high bits are best mixed."""
    hashes = np.empty(max(0, len(values) - width + 1), np.uint64)
    max_size = min(len(values), _BLOCK + width)
    powers = _compute_powers(_BASE, max_size) * np.uint64(_BASE)
    inverses = _compute_powers(_INVERSE, max_size)
    sums = np.zeros(max_size + 1, np.uint64)
    for start in range(0, len(hashes), _BLOCK):
        block = values[start : start + _BLOCK + width - 1]
        size, count = len(block), len(block) - width + 1
        np.cumsum(block * powers[:size], out=sums[1 : size + 1])
        hashes[start : start + count] = (
            sums[width : size + 1] - sums[:count]
        ) * inverses[:count]
    return hashes


def look_up(
    sorted_hashes: np.ndarray, values: np.ndarray, query_hashes: np.ndarray, default
):
    """Return the value for each query hash, or ``default`` if the hash is not found."""
    if not len(sorted_hashes):
        return np.full(query_hashes.shape, default, values.dtype)
    indices = np.searchsorted(sorted_hashes, query_hashes).clip(
        max=len(sorted_hashes) - 1
    )
    return np.where(sorted_hashes[indices] == query_hashes, values[indices], default)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
