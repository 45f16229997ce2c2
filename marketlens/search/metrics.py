"""Distance metrics, each with a cheap lower bound for pruning whole cells during a search.

A *sketch* summarizes a vector with two numbers: its component along a cell's centroid and the size of
the residual. The distance between two sketches is a lower bound on the distance between their vectors.
"""

from dataclasses import dataclass

import numpy as np

from marketlens.functions.geometry import squared_distances, squared_norms, unit_vectors

MAX_DISTANCE = np.finfo(
    float
).max  # Unlike infinity, this can be masked by multiplying by zero.


class Euclidean:
    """Euclidean (L2) distance between arrays of doubles."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(left, right))

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors as points in the coordinate space of the cell centroids."""
        return vectors

    def sketches(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return scalar projections and residual norms as an array of shape (2, points, centres)."""
        projections = points @ unit_vectors(centres).T
        return np.stack(
            [
                projections,
                np.sqrt(np.maximum(squared_norms(points)[:, None] - projections**2, 0)),
            ]
        )

    def sketch_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.hypot(*(left - right))


class Cosine(Euclidean):
    """Cosine distance between unit vectors, equal to half their squared Euclidean distance."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 1 - left @ right.T

    def sketch_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return super().sketch_distances(left, right) ** 2 / 2


class Jaccard:
    """Jaccard distance (1 - intersection / union) between non-empty, packed bit sets."""

    def words(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.view(np.uint64)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = self.words(left), self.words(right)
        count_dtype = np.min_scalar_type(
            64 * left.shape[1]
        )  # A narrower dtype makes each pass faster.
        intersection = np.zeros((len(left), len(right)), count_dtype)
        for left_word, right_word in zip(left.T, np.ascontiguousarray(right.T)):
            intersection += np.bitwise_count(left_word[:, None] & right_word)
        union = (
            count_bits(left).astype(count_dtype)[:, None]
            - intersection
            + count_bits(right).astype(count_dtype)
        )
        return (union - intersection) / union

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.ascontiguousarray(self.words(vectors)).view(np.uint8), axis=1
        ).astype(float)

    def sketches(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Count each point's set bits inside and outside each cell's majority bit mask."""
        overlap = points @ (centres > 0.5).T
        return np.stack([overlap, points.sum(axis=1, keepdims=True) - overlap])

    def sketch_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 1 - np.minimum(left, right).sum(axis=0) / np.maximum(left, right).sum(
            axis=0
        )

    def likely_bounds(
        self, points: np.ndarray, means: np.ndarray, depth: float
    ) -> np.ndarray:
        """Estimate the mean distance to each cell's members minus ``depth`` standard deviations.

        Assumes that the members' bits are independent.
        """
        intersection = points @ means.T
        bit_variances = means * (1 - means)
        union = points.sum(axis=1, keepdims=True) + means.sum(axis=1) - intersection
        variance = points @ bit_variances.T + (intersection / union) ** 2 * (
            (1 - points) @ bit_variances.T
        )
        return 1 - (intersection + depth * np.sqrt(variance)) / union


@dataclass(frozen=True)
class MinHashJaccard(Jaccard):
    """Jaccard distance for pairs that collide in at least one MinHash table, otherwise ``MAX_DISTANCE``.

    Each vector holds the packed bit set followed by its MinHash signature of ``n_tables`` values.
    """

    n_tables: int

    def words(self, vectors: np.ndarray) -> np.ndarray:
        return super().words(vectors)[:, : -self.n_tables]

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = self.true_distances(left, right)
        distances[self.tables_missed(left, right) == self.n_tables] = MAX_DISTANCE
        return distances

    def true_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return super().distances(left, right)

    def tables_missed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of tables before each pair's first collision, or ``n_tables`` if there is none."""
        miss_counts = np.zeros(
            (len(left), len(right)), np.min_scalar_type(self.n_tables)
        )
        no_collision = np.ones(miss_counts.shape, bool)
        for table in range(-self.n_tables, 0):
            no_collision &= left[:, table, None].astype(np.int32) != right[
                :, table
            ].astype(np.int32)
            miss_counts += no_collision
        return miss_counts


Metric = Euclidean | Jaccard


def count_bits(words: np.ndarray) -> np.ndarray:
    return sum(map(np.bitwise_count, words.T), np.zeros(len(words), np.int32))
