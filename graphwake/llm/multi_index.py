"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) over unit vectors.

Each half of a vector has its own k-means codebook, and the Cartesian product of the two forms a grid. Searching
K * K cells therefore takes only 2 * K distance computations per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 2000
_DISTANCE_BATCH_SIZE = 1 << 21


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    tiny = np.finfo(np.float64).tiny
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


@dataclass(frozen=True)
class ProductGrid:
    """Two codebooks of equal size. Cell i * size + j pairs centroid i of the first with centroid j of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int, seed: int) -> "ProductGrid":
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _kmeans(half, codebook_size, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def nearest_cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's nearest cell, then its second nearest, and so on, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The next cell is
        the nearest one that either extends a visited row or starts the next row.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _centroid_distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        row_ids, column_ids = (
            np.argsort(values, axis=1, kind="stable") for values in distances
        )
        row_distances, column_distances = (
            np.sort(values, axis=1) for values in distances
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        vector_idx = np.arange(len(vectors))
        next_column = np.zeros(row_distances.shape, np.int32)
        frontier = row_distances + column_distances[:, :1]
        for step in range(self.size**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield row_ids[vector_idx, row] * self.size + column_ids[
                vector_idx, next_column[vector_idx, row]
            ]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, next_column[vector_idx, row]]
            )

    def visits_for(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int
    ) -> int:
        """Estimate the number of cells to probe per vector to reach ``recall``. A recall of 1 probes all cells.

        The target must be met on two sets of pairs. Synthetic pairs at exactly the ``cosine`` threshold are built by
        rotating sample vectors in directions in which the sample varies. The sample's real single-neighbor pairs
        can be harder to find, since they lie in dense regions where cells are small.
        """
        if recall >= 1:
            return self.size**2
        rng = np.random.default_rng(seed)
        vectors, end_points, start_points = sample[
            rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
        ]
        directions = (
            end_points - start_points + 1e-6 * rng.standard_normal(vectors.shape)
        )
        directions = normalize_rows(
            directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
        )
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * directions
        return max(
            self._visits_to_meet(*pairs, recall)
            for pairs in (
                (vectors, rotated),
                _find_single_neighbor_pairs(sample, cosine),
            )
        )

    def _visits_to_meet(
        self, vectors: np.ndarray, neighbors: np.ndarray, recall: float
    ) -> int:
        neighbor_cells = next(self.nearest_cells(neighbors))
        is_found = np.zeros(len(vectors), bool)
        for num_probes, cells in enumerate(self.nearest_cells(vectors), start=1):
            is_found |= cells == neighbor_cells
            if is_found.sum() >= recall * len(vectors):
                return num_probes
        return self.size**2


def _find_single_neighbor_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors with exactly one neighbor at or above ``cosine``, and those neighbors, by brute force.

    A vector with many neighbors can join its component through any of them, so recall matters most for these pairs.
    """
    pairs = []
    for batch_indices in np.array_split(
        np.arange(len(sample)), 1 + len(sample) ** 2 // _DISTANCE_BATCH_SIZE
    ):
        is_neighbor = sample[batch_indices] @ sample.T >= cosine
        is_neighbor[np.arange(len(batch_indices)), batch_indices] = False
        pairs.append(
            np.stack([batch_indices, is_neighbor.argmax(axis=1)])[
                :, is_neighbor.sum(axis=1) == 1
            ]
        )
    return tuple(sample[np.concatenate(pairs, axis=1)])


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each vector's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    batches = np.array_split(
        points, 1 + len(points) * num_clusters // _DISTANCE_BATCH_SIZE
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
