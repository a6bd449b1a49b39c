"""Inverted file (IVF) index for approximate nearest neighbor search over unit vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitloom.llm.chunks import lengths_to_offsets

# Create one cell per _CELL_SIZE vectors, and assign each vector to its _HOMES nearest cells.
_CELL_SIZE, _HOMES = 32, 4
_ROUNDS, _ROWS_AT_ONCE = 3, 2048


@dataclass(frozen=True)
class Cells:
    """IVF index of unit-norm ``centres`` and their ``members``. A query scans ``probes`` cells."""

    centres: np.ndarray
    members: list[np.ndarray]
    probes: int

    @classmethod
    def of(cls, vectors: np.ndarray, probes: int, seed: int) -> "Cells":
        """Build the index with spherical k-means. Use one cell if probing would scan all vectors."""
        n_cells = len(vectors) // _CELL_SIZE
        if n_cells <= probes * _HOMES:
            return cls(vectors[:1], [np.arange(len(vectors))], probes)
        centroids = np.random.default_rng(seed).choice(vectors, n_cells, replace=False)
        for _ in range(_ROUNDS):
            clusters = _assign_to_nearest_centroids(centroids, vectors, 1)
            centroids = centroids + np.array(
                [vectors[members].sum(axis=0) for members in clusters]
            )
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-9)
        return cls(
            centroids, _assign_to_nearest_centroids(centroids, vectors, _HOMES), probes
        )

    def meetings(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each cell, return the indices of the queries that probe it and of its members."""
        if len(self.members) == 1:
            return zip([np.arange(len(queries))], self.members)
        return zip(
            _assign_to_nearest_centroids(self.centres, queries, self.probes),
            self.members,
        )


def _assign_to_nearest_centroids(
    centroids: np.ndarray, vectors: np.ndarray, count: int
) -> list[np.ndarray]:
    """Assign vectors to their ``count`` nearest centroids; return vector indices per centroid."""
    batches = np.split(vectors, range(_ROWS_AT_ONCE, len(vectors), _ROWS_AT_ONCE))
    assignments = np.concatenate(
        [
            np.argpartition(batch @ centroids.T, -count)[:, -count:].ravel()
            for batch in batches
        ]
    )
    split_points = lengths_to_offsets(
        np.bincount(assignments, minlength=len(centroids))
    )[1:-1]
    return np.split(np.argsort(assignments) // count, split_points)
