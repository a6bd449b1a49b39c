"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Planning cost depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The piece lengths that make up one sequence.
Layout = tuple[int, ...]

# There are about capacity**2 / 12 combinations, and the solver stores a capacity x capacity matrix.
MAX_CAPACITY = 4096


def plan_layouts(histogram: np.ndarray) -> Counter[Layout]:
    """Return the layout counts needed to pack all ``histogram[n]`` pieces of each length n.

    The last histogram index is the capacity. Repeat counts for the combinations that exactly fill
    a sequence are fitted to the histogram and rounded. Remaining pieces are packed greedily.
    """
    fills = enumerate_exact_fills(histogram)
    # A loose tolerance is enough, since rounding discards fractional residuals.
    repeats = non_negative_least_squares(fills, histogram, tolerance=0.25)
    remaining, layouts = histogram.copy(), Counter()
    for fill_index in sorted(np.flatnonzero(repeats >= 0.5), key=lambda i: -repeats[i]):
        layout = tuple(int(length) for length in fills[fill_index] if length)
        max_repeats = min(
            remaining[length] // n for length, n in Counter(layout).items()
        )
        layouts[layout] = int(min(round(repeats[fill_index]), max_repeats))
        np.subtract.at(remaining, list(layout), layouts[layout])
    return layouts + _best_fit_decreasing(remaining)


def enumerate_exact_fills(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the capacity.

    Unused slots are 0.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths, fills = np.flatnonzero(is_present), []
    for first in lengths:
        third = capacity - first - lengths
        is_valid = (
            (lengths <= first)
            & (third >= 0)
            & (third <= lengths)
            & is_present[third.clip(min=0)]
        )
        fills.append(
            np.column_stack(
                [np.full(is_valid.sum(), first), lengths[is_valid], third[is_valid]]
            )
        )
    return np.concatenate(fills)


def non_negative_least_squares(
    fills: np.ndarray, histogram: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``fills`` that best fit the histogram.

    Uses the Lawson-Hanson active-set method, which selects no more fills than there are lengths
    and so keeps rounding loss small. Stops when no gradient exceeds ``tolerance``.
    """
    repeats = np.zeros(len(fills))
    active_set = _ActiveFills(fills, len(histogram))
    tolerance = max(tolerance, 1e-9 * histogram[:-1].max())
    first, second, third = np.ascontiguousarray(fills.T)

    def compute_residual() -> np.ndarray:
        weights = np.repeat(repeats[active_set.members], 3)
        residual = histogram - np.bincount(
            fills[active_set.members].ravel(), weights, len(histogram)
        )
        residual[0] = 0
        return residual

    # The iteration limit only guards against cycling from rounding errors; any iterate is feasible.
    for _ in range(30 * len(histogram) if len(fills) else 0):
        residual = compute_residual()
        gradient = residual[first] + residual[second] + residual[third]
        best_index = gradient.argmax()
        if gradient[best_index] <= tolerance or not active_set.add(best_index):
            break
        while True:
            current = repeats[active_set.members]
            step = active_set.newton_step(compute_residual())
            step_limits = np.divide(
                current, -step, out=np.full(len(current), np.inf), where=step < 0
            )
            blocking_index = step_limits.argmin()
            repeats[active_set.members] = np.maximum(
                current + min(step_limits[blocking_index], 1) * step, 0
            )
            if step_limits[blocking_index] > 1:
                break
            repeats[active_set.members[blocking_index]] = 0
            active_set.remove(blocking_index)
    return repeats


class _ActiveFills:
    """The active set of fills and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, fills: np.ndarray, n_lengths: int):
        self.members = np.empty(0, np.int64)
        self._fills = fills
        self._room = np.zeros((n_lengths, n_lengths))

    @property
    def _inverse(self) -> np.ndarray:
        return self._room[: len(self.members), : len(self.members)]

    def newton_step(self, residual: np.ndarray) -> np.ndarray:
        return self._inverse @ residual[self._fills[self.members]].sum(axis=1)

    def add(self, fill_index: int) -> bool:
        """Add a fill, or return False if it is linearly dependent on the active fills."""
        column = np.bincount(self._fills[fill_index], minlength=len(self._room)).astype(
            float
        )
        column[0] = 0
        dot_products = column[self._fills[self.members]].sum(axis=1)
        nonzero_indices = np.flatnonzero(dot_products)
        weights = dot_products[nonzero_indices] @ self._inverse[nonzero_indices]
        schur_complement = column @ column - dot_products @ weights
        if schur_complement < 1e-9:
            return False
        self.members = np.append(self.members, fill_index)
        self._inverse[-1] = self._inverse[:, -1] = 0
        self._update(np.append(weights, -1), 1 / schur_complement)
        return True

    def remove(self, position: int) -> None:
        inverse = self._inverse
        self._update(inverse[position].copy(), -1 / inverse[position, position])
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.members[position] = self.members[-1]
        self.members = self.members[:-1]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        for start in range(0, len(vector), 64):
            rows = slice(start, start + 64)
            self._inverse[rows] += np.outer(vector[rows] * factor, vector)


def _best_fit_decreasing(histogram: np.ndarray) -> Counter[Layout]:
    """Pack pieces longest first into the fullest sequence that fits, batching equal lengths."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Layout, int]] = []
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, layout, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), 0)
            )
            pieces_per_bin = min(free_space // length, remaining)
            n_bins = min(remaining // pieces_per_bin, count or remaining)
            if count > n_bins:
                insort(bins, (free_space, layout, count - n_bins))
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    layout + (length,) * pieces_per_bin,
                    n_bins,
                ),
            )
            remaining -= pieces_per_bin * n_bins
    layouts = Counter()
    for _, layout, count in bins:
        layouts[layout] += count
    return layouts
