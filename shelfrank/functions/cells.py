"""Two-level centroid index that partitions vectors into cells by direction.

A cell's centroid is a region centroid plus one of the offsets shared by all regions (Chen, Guan and Wang,
"Approximate Nearest Neighbor Search by Residual Vector Quantization", 2010). Ten million cells thus need
only a few thousand vectors, and a query probes only the cells of its nearest regions.
"""

from __future__ import annotations

import math

import numpy as np

from shelfrank.functions.matrices import top_k_per_row

CLUSTERING_PASSES = 6

_SCORES_PER_BATCH = 2**21


class CellIndex:
    """Residual quantization index. Cell `r * len(offsets) + o` has centroid `regions[r] + offsets[o]`."""

    def __init__(self, regions: np.ndarray, offsets: np.ndarray):
        self.regions, self.offsets = regions, offsets
        squared_norms = np.add.outer(
            np.sum(regions**2, axis=1), np.sum(offsets**2, axis=1)
        )
        squared_norms += 2 * regions @ offsets.T
        self._lengths = np.sqrt(np.maximum(squared_norms, 1e-12))

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> CellIndex:
        """Fit `k` regions and `k` offsets with k-means on the normalized sample, which must be shuffled."""
        unit_vectors = _l2_normalize(sample)
        regions = _k_means(unit_vectors, unit_vectors[:k])
        residuals = (
            unit_vectors
            - regions[_assign_centroids(unit_vectors, _l2_normalize(regions), 0.0)]
        )
        return cls(regions, _k_means(residuals, residuals[-k:]))

    def nearest(
        self, vectors: np.ndarray, num_regions: int, num_cells: int
    ) -> np.ndarray:
        """Return each vector's `num_cells` nearest cells within its `num_regions` nearest regions."""
        nearest_cells = []
        for batch in _split_into_batches(vectors, num_regions * len(self.offsets)):
            cells, similarities = self._candidates(batch, num_regions)
            nearest_cells.append(cells[top_k_per_row(similarities, num_cells)[:2]])
        return np.concatenate(nearest_cells).reshape(len(vectors), -1)

    def region_ranks(self, vectors: np.ndarray, cells: np.ndarray) -> list[int]:
        """Return the number of regions each vector must probe to reach its target cell's region."""
        centroids = _l2_normalize(self.regions)
        region_ids = cells // len(self.offsets)
        return [
            _rank(centroids @ vector, region_id)
            for vector, region_id in zip(vectors, region_ids)
        ]

    def cell_ranks(
        self, vectors: np.ndarray, cells: np.ndarray, num_regions: int
    ) -> list[int]:
        """Return the number of cells each vector must probe to reach its target cell.

        If the target is outside the `num_regions` nearest regions, all cells in those regions are counted.
        """
        ranks = []
        for vector, cell in zip(vectors, cells):
            (candidates,), (similarities,) = self._candidates(vector[None], num_regions)
            indices = np.flatnonzero(candidates == cell)
            ranks.append(
                _rank(similarities, indices[0]) if len(indices) else len(candidates)
            )
        return ranks

    def _candidates(
        self, vectors: np.ndarray, num_regions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells in each vector's `num_regions` nearest regions and their similarity scores."""
        rows, regions, _ = top_k_per_row(
            vectors @ _l2_normalize(self.regions).T, num_regions
        )
        dot_products = (vectors @ self.regions.T)[rows, regions, None] + (
            vectors @ self.offsets.T
        )[rows]
        cells = regions[:, None] * len(self.offsets) + np.arange(len(self.offsets))
        return cells.reshape(len(vectors), -1), (
            dot_products / self._lengths[regions]
        ).reshape(len(vectors), -1)


def _rank(scores: np.ndarray, index: int) -> int:
    return (
        1
        + np.count_nonzero(scores > scores[index])
        + np.count_nonzero(scores[:index] == scores[index])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def _split_into_batches(
    vectors: np.ndarray, scores_per_vector: int
) -> list[np.ndarray]:
    return np.array_split(
        vectors,
        min(
            len(vectors),
            math.ceil(len(vectors) * scores_per_vector / _SCORES_PER_BATCH),
        ),
    )


def _assign_centroids(
    vectors: np.ndarray, centroids: np.ndarray, penalties: np.ndarray | float
) -> np.ndarray:
    return np.concatenate(
        [
            np.argmax(batch @ centroids.T - penalties, axis=1)
            for batch in _split_into_batches(vectors, len(centroids))
        ]
    )


def _k_means(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(CLUSTERING_PASSES):
        labels = _assign_centroids(vectors, centroids, np.sum(centroids**2, axis=1) / 2)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, vectors)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
