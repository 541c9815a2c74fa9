"""Product quantisation of unit vectors over coarse inverted lists (Jégou, Douze and Schmid, 2011).

The lists form an inverted multi-index (Babenko and Lempitsky, 2012): each list is identified by a pair of centroids,
one for each half of the vector. ``K`` centroids per half give ``K * K`` lists, so the lists stay short even when
the dataset is far larger than the bounded training sample.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 40
_ROW_BATCH_SIZE = 1024
_TRIAL_PAIRS = 4000
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class Quantiser:
    """A trained coarse quantiser and its residual codebooks.

    ``centroids`` is indexed by (half, centroid, dimension) and ``codewords`` by (subspace, codeword, dimension).
    """

    centroids: np.ndarray
    codewords: np.ndarray

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return 2 * self.centroids.shape[2]

    @property
    def n_lists(self) -> int:
        """The number of coarse inverted lists."""
        return self.centroids.shape[1] ** 2

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of the ``k`` nearest inverted lists for each vector, nearest first."""
        n_centroids = self.centroids.shape[1]
        # Prune candidates: the pair of the i-th and j-th nearest centroids has a rank of at least i * j.
        ranks = np.arange(1, min(k, n_centroids) + 1)
        candidate_ranks = np.nonzero(np.outer(ranks, ranks) <= k)
        distances, list_ids = 0, 0
        for half, centroids, half_ranks in zip(
            np.hsplit(vectors, 2), self.centroids, candidate_ranks, strict=True
        ):
            half_distances = _distances(half, centroids)
            centroid_ids = np.argsort(half_distances, axis=1, kind="stable")[
                :, half_ranks
            ]
            distances = distances + np.take_along_axis(half_distances, centroid_ids, 1)
            list_ids = list_ids * n_centroids + centroid_ids
        return np.take_along_axis(
            list_ids, np.argsort(distances, axis=1, kind="stable")[:, :k], 1
        )

    def centres(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the full-width centroid of each inverted list."""
        first_ids, second_ids = np.divmod(list_ids, self.centroids.shape[1])
        return np.hstack([self.centroids[0, first_ids], self.centroids[1, second_ids]])

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual codes and a lower bound on the :meth:`closeness` of its neighbours.

        Residuals are relative to the centroids of the assigned ``list_ids``. By the triangle inequality, a query
        within ``radius`` of a vector is within ``radius`` plus the quantisation error of its reconstruction, so
        filtering on the bound produces no false negatives.
        """
        residuals = vectors - self.centres(list_ids)
        subvectors = np.hsplit(residuals, len(self.codewords))
        codes = np.column_stack(
            [
                _nearest_centroids(subvector, codebook)
                for subvector, codebook in zip(subvectors, self.codewords, strict=True)
            ]
        )
        errors = residuals - self.codewords[
            np.arange(len(self.codewords)), codes
        ].reshape(residuals.shape)
        max_distances = radius + np.linalg.norm(errors, axis=1)
        lower_bounds = (
            ((vectors - errors) ** 2).sum(axis=1) - max_distances**2
        ) / 2 - _ROUNDING_MARGIN
        return codes.astype(np.uint8), lower_bounds.astype(np.float32)

    def closeness(
        self, codes: np.ndarray, list_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Score encoded vectors against unquantised queries using lookup tables.

        The score is ``(|x|^2 - d^2) / 2`` for a reconstructed vector ``x`` at asymmetric distance ``d``.
        """
        unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
        scores = (
            self.centres(unique_list_ids) @ queries.T - (queries**2).sum(axis=1) / 2
        )[inverse]
        for codebook, subvector, code in zip(
            self.codewords,
            np.hsplit(queries, len(self.codewords)),
            codes.T,
            strict=True,
        ):
            scores += (codebook @ subvector.T)[code]
        return scores


def indexed_width(n_dims: int) -> int:
    """Round ``n_dims`` up to a width that splits evenly into halves and subspaces."""
    return math.ceil(n_dims / SUBSPACE_WIDTH) * SUBSPACE_WIDTH


def fit_quantiser(sample: np.ndarray, n_lists: float, seed: int) -> Quantiser:
    """Fit centroids for about ``n_lists`` inverted lists, limited by the sample size, and the residual codebooks."""
    rng = np.random.default_rng(seed)
    n_centroids = max(min(math.ceil(math.sqrt(n_lists)), len(sample) // 8), 1)
    halves = np.hsplit(sample, 2)
    centroids = np.stack([_fit_kmeans(half, n_centroids, rng) for half in halves])
    residuals = np.hstack(
        [
            half - half_centroids[_nearest_centroids(half, half_centroids)]
            for half, half_centroids in zip(halves, centroids, strict=True)
        ]
    )
    subvectors = np.hsplit(residuals, sample.shape[1] // SUBSPACE_WIDTH)
    return Quantiser(
        centroids,
        np.stack(
            [
                _fit_kmeans(subvector, min(CODEWORDS, len(sample)), rng)
                for subvector in subvectors
            ]
        ),
    )


def estimate_probe_count(
    quantiser: Quantiser, sample: np.ndarray, cosine: float, recall: float, seed: int
) -> int:
    """Estimate how many lists to probe to reach the target ``recall`` for pairs with similarity exactly ``cosine``.

    Each synthetic pair is a sampled vector and a copy rotated by that angle in a direction in which the data
    varies. More similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    vectors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
    ]
    direction = (
        sample_a - sample_b + rng.normal(0, 1e-3, vectors.shape).astype(np.float32)
    )
    direction -= (direction * vectors).sum(axis=1, keepdims=True) * vectors
    rotated = cosine * vectors + math.sqrt(
        1 - cosine**2
    ) * direction / np.linalg.norm(direction, axis=1, keepdims=True)
    n_probes = 2
    while n_probes < quantiser.n_lists:
        list_ids = quantiser.nearest_lists(vectors, n_probes)
        rotated_list_ids = quantiser.nearest_lists(rotated, n_probes)
        if (
            (list_ids == rotated_list_ids[:, :1])
            | (rotated_list_ids == list_ids[:, :1])
        ).any(axis=1).mean() >= recall:
            return n_probes
        n_probes = math.ceil(n_probes * 1.25)
    return quantiser.n_lists


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared Euclidean distance to each centroid, minus a per-point constant."""
    return (centroids**2).sum(axis=1) / 2 - points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = points[
        rng.permutation(len(points))[
            : max(n_clusters, CODEWORDS) * _POINTS_PER_CENTROID
        ]
    ]
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinate, n_clusters)
                for coordinate in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
