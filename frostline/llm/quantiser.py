"""Product quantiser for unit vectors (IVF-PQ): coarse inverted lists, with one code per residual subspace."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_POINTS_PER_CODEWORD = 24
_CELLS_PER_STEP = 1 << 21


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, math.ceil(len(points) * len(centroids) / _CELLS_PER_STEP)
    )
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first ``count`` points. The points must be in random order."""
    centroids = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors.astype(np.float32),
        math.ceil(vectors.shape[1] / SUBSPACE_DIMENSIONS),
        axis=1,
    )


@dataclass(frozen=True, eq=False)
class ProductQuantiser:
    """Coarse centroids and per-subspace residual codebooks.

    ``spread`` is the effective dimensionality of the residuals, from 1 for a line up to the vector dimension.
    """

    centroids: np.ndarray
    codebooks: tuple[np.ndarray, ...]
    spread: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> ProductQuantiser:
        centroids = kmeans(sample.astype(np.float32), num_lists).astype(np.float64)
        codebook_sample = sample[-CODEWORDS * _POINTS_PER_CODEWORD :]
        residuals = (
            codebook_sample - centroids[_nearest_centroids(codebook_sample, centroids)]
        )
        variances = np.linalg.svd(residuals, compute_uv=False) ** 2
        effective_dim = max(
            1.0, variances.sum() ** 2 / max((variances**2).sum(), 1e-30)
        )
        return cls(
            centroids,
            tuple(
                kmeans(subvectors, CODEWORDS)
                for subvectors in _split_subspaces(residuals)
            ),
            float(effective_dim),
        )

    def probe(
        self, unit_vectors: np.ndarray, radius: float, deviations: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a mask of the lists to probe for neighbours within ``radius``.

        If two neighbours are in different lists, one lies within ``radius / 2`` of the boundary, and typically within
        that distance divided by ``sqrt(spread)``. Probing covers ``deviations`` times the typical distance. Centroids
        within ``radius`` of each other split a single cluster along the directions in which it varies, so the
        worst-case distance is used for them.
        """
        distances = squared_distances(unit_vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        scaled_distances = (
            min(1.0, deviations / math.sqrt(self.spread)) * centroid_distances
        )
        margin = radius * np.maximum(
            scaled_distances, np.minimum(centroid_distances, radius)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True) <= margin + 1e-9,
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and Euclidean reconstruction error."""
        codes = []
        squared_errors = np.zeros(len(unit_vectors))
        for subvectors, codebook in zip(
            _split_subspaces(unit_vectors - self.centroids[list_ids]), self.codebooks
        ):
            codes.append(_nearest_centroids(subvectors, codebook))
            squared_errors += ((subvectors - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    @cached_property
    def _table_factors(self) -> list[np.ndarray]:
        """Each codeword ``w`` as ``[-2w, w.w, 1]``, whose dot product with ``[x, 1, x.x]`` is the squared distance."""
        return [
            np.column_stack(
                [
                    -2 * codebook,
                    (codebook**2).sum(axis=1),
                    np.ones(len(codebook), np.float32),
                ]
            )
            for codebook in self.codebooks
        ]

    def table_distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances within one inverted list, using a lookup table per subspace.

        The result is indexed as ``[encoded vector, exact vector]``.
        """
        distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        ones = np.ones(len(unit_vectors), np.float32)
        # Column-major order keeps each subspace contiguous in memory.
        subspaces = _split_subspaces(
            np.asfortranarray(unit_vectors - self.centroids[list_id], np.float32)
        )
        for subvectors, factors, subspace_codes in zip(
            subspaces, self._table_factors, codes.T
        ):
            table = factors @ np.vstack(
                [subvectors.T, ones, (subvectors**2).sum(axis=1)]
            )
            distances += table.take(subspace_codes, axis=0)
        return distances
