"""An inverted-list product quantiser for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to an inverted list by the nearest centroid of each of its two halves, so
``k`` centroids per half give ``k * k`` lists. The residual from the list's centroid is encoded as
one byte per eight dimensions. The norm of the quantisation error is also stored, which turns the
asymmetric distance into a bound: there are no false negatives within a probed list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

HALVES = 2
SUBSPACE_DIM = 8
CODEWORDS = 256
TRAINING_STEPS = 8
ROWS_PER_CENTROID = 32
ROWS_PER_BATCH = 1024
# Allows for rounding error in single-precision distances.
TOLERANCE = 1e-3


def padded_dimension(dimension: int) -> int:
    """Return the dimension after zero-padding to a whole number of subspaces."""
    return max(1, math.ceil(dimension / SUBSPACE_DIM)) * SUBSPACE_DIM


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and product quantisation codebooks for approximate neighbour search.

    A query probes every list whose squared distance is within ``reach`` of the nearest list's.
    """

    coarse: np.ndarray
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: float, threshold: float, recall: float
    ) -> Quantiser:
        """Train on unit vectors, targeting ``recall`` for pairs at cosine similarity ``threshold``.

        Recall is higher for closer pairs. ``reach`` is calibrated on synthetic neighbours, made by
        rotating each sample vector towards another by exactly the threshold angle.
        """
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        n_centroids = max(
            1, min(math.ceil(math.sqrt(lists)), len(sample) // ROWS_PER_CENTROID)
        )
        coarse = np.stack(
            [
                _fit_kmeans(half, n_centroids, rng)
                for half in _split_subvectors(sample, HALVES)
            ]
        )
        coarse_model = cls(coarse, np.zeros(0), 0.0)
        residuals = sample - coarse_model.centres(coarse_model.homes(sample))
        subspaces = _split_subvectors(residuals, sample.shape[1] // SUBSPACE_DIM)
        codebooks = np.stack(
            [_fit_kmeans(subspace, CODEWORDS, rng) for subspace in subspaces]
        )

        queries = sample[: 8 * ROWS_PER_BATCH]
        list_ids = coarse_model.homes(_rotate_randomly(queries, threshold, rng))
        required_reach = [
            coarse_model._excess_of(queries[rows], list_ids[rows])
            for rows in _batch_slices(len(queries))
        ]
        reach = float(
            np.quantile(np.concatenate(required_reach), recall, method="higher")
        )
        return replace(coarse_model, codebooks=codebooks, reach=reach)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted list id of each vector."""
        first, second = map(
            _nearest_centroids, _split_subvectors(vectors, HALVES), self.coarse
        )
        return first * self.coarse.shape[1] + second

    def centres(self, lists: np.ndarray) -> np.ndarray:
        first, second = np.divmod(lists, self.coarse.shape[1])
        return np.hstack([self.coarse[0][first], self.coarse[1][second]])

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes of each vector's residual and the norm of its quantisation error."""
        residuals = _split_subvectors(
            vectors - self.centres(list_ids), len(self.codebooks)
        )
        codes = np.stack(list(map(_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of ``vectors`` paired with the list ids to probe, in row order."""
        first_excess, second_excess = self._excess(vectors)
        rows, first_ids = np.nonzero(first_excess <= self.reach)
        remaining_reach = self.reach - first_excess[rows, first_ids]
        pairs, second_ids = np.nonzero(second_excess[rows] <= remaining_reach[:, None])
        return rows[pairs], first_ids[pairs] * self.coarse.shape[1] + second_ids

    def within(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a (list member, query) mask of candidate pairs that may be within ``radius``."""
        residuals = _split_subvectors(
            queries.astype(np.float32) - self.centres(list_id), len(self.codebooks)
        )
        distances = np.zeros((len(codes), len(queries)), dtype=np.float32)
        for codebook, subvectors, code in zip(
            self.codebooks, residuals, codes.T, strict=True
        ):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances <= np.square(radius + errors[:, None]) + TOLERANCE

    def _excess(self, vectors: np.ndarray) -> np.ndarray:
        distances = np.stack(
            list(
                map(_squared_distances, _split_subvectors(vectors, HALVES), self.coarse)
            )
        )
        return distances - distances.min(axis=2, keepdims=True)

    def _excess_of(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        centroid_ids = np.stack(np.divmod(lists, self.coarse.shape[1]))[:, :, None]
        return np.take_along_axis(self._excess(vectors), centroid_ids, axis=2).sum(
            axis=(0, 2)
        )


def _split_subvectors(vectors: np.ndarray, count: int) -> np.ndarray:
    return vectors.reshape(len(vectors), count, vectors.shape[1] // count).transpose(
        1, 0, 2
    )


def _batch_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, n_rows, ROWS_PER_BATCH)
    ]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (points[rows] for rows in _batch_slices(len(points)))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. Empty clusters keep their previous centroid."""
    points = rng.permutation(points)[: ROWS_PER_CENTROID * max(n_clusters, CODEWORDS)]
    centroids = points[:n_clusters].copy()
    for _ in range(TRAINING_STEPS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    targets = rng.permutation(vectors) + TOLERANCE * rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return (cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)
