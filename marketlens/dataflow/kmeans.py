"""Lloyd's k-means and silhouette scoring, with multiple models sharing each pass over a ``vector`` column.

MLlib's estimator doesn't accept initial centres, and its result depends on the partitioning even with
a fixed seed. This implementation exists because saved cluster ids must be stable across runs. In each
pass, every task assigns its vectors and emits one count and sum per cluster, so skewed cluster sizes
add no cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.reductions import sum_over_batches
from marketlens.functions.arrays import numpy_udf, to_numpy
from marketlens.functions.geometry import (
    TIE_TOLERANCE,
    sum_by_group,
    nearest_centroid,
    squared_distances,
    squared_norms,
)

MAX_ITERATIONS = 30
SEEDING_DRAWS = 3
CANDIDATES_PER_CENTRE = 2  # Per sampling round.
SEEDING_TRIALS = 8
ROUNDING_TOLERANCE = 1e-20

Coordinates = Callable[
    [np.ndarray], np.ndarray
]  # Transforms a batch of stored vectors into the points to cluster.


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics, one row per group: point count, sum of squared norms and vector sum."""

    table: np.ndarray

    @staticmethod
    def tabulate(points: np.ndarray, labels: np.ndarray, n_groups: int) -> np.ndarray:
        values = np.column_stack([np.ones(len(points)), squared_norms(points), points])
        return sum_by_group(values, labels, n_groups)

    @property
    def counts(self) -> np.ndarray:
        return self.table[:, 0]

    @property
    def means(self) -> np.ndarray:
        return self.table[:, 2:] / np.maximum(self.counts, 1)[:, None]

    @property
    def spreads(self) -> np.ndarray:
        """Mean squared distance from each group's points to its centroid."""
        return self.table[:, 1] / np.maximum(self.counts, 1) - squared_norms(self.means)


class KMeansFit(NamedTuple):
    centres: np.ndarray
    members: Moments


def group_moments(assignments: DataFrame, n_groups: int, n_dims: int) -> Moments:
    """Compute per-group moments from materialized (vector, group) rows with zero-based group ids."""

    def compute_batch_moments(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return Moments.tabulate(points, labels, n_groups)

    return Moments(
        sum_over_batches(
            assignments.select("vector", "group"),
            compute_batch_moments,
            (n_groups, n_dims + 2),
        )
    )


def init_centroids(
    vector_counts: DataFrame, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Choose initial centroids for each k using k-means|| (Bahmani et al., 2012).

    ``vector_counts`` must be materialized, with one row per distinct ``vector`` and its ``count``.

    Each round samples vectors weighted by their count times their squared distance to the nearest
    existing candidate. Only the sampled candidates are collected, and k-means++ then selects k of them.
    Random values are derived from a hash, so the result is independent of the partitioning.
    """
    candidates = None
    for round_index in range(SEEDING_DRAWS):
        min_sq_dist = (
            F.lit(1.0)
            if candidates is None
            else numpy_udf(partial(_min_squared_distances, candidates), "double")(
                "vector"
            )
        )
        uniform = (
            F.pmod(F.xxhash64("vector", F.lit(seed), F.lit(round_index)), 1 << 52) + 0.5
        ) / (1 << 52)
        priorities = vector_counts.select(
            "vector", (F.col("count") * min_sq_dist / -F.log(uniform)).alias("pace")
        )
        sample = (
            priorities.orderBy(F.desc("pace"), "vector")
            .limit(CANDIDATES_PER_CENTRE * max(k_values))
            .toArrow()
        )
        new_candidates = to_numpy(sample["vector"])[to_numpy(sample["pace"]) > 0]
        candidates = (
            new_candidates
            if candidates is None
            else np.vstack([candidates, new_candidates])
        )

    def compute_weights(points: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            nearest_centroid(points, candidates), counts, len(candidates)
        )

    weights = np.maximum(
        sum_over_batches(
            vector_counts.select("vector", "count"), compute_weights, (len(candidates),)
        ),
        1,
    )
    return [_greedy_kmeans_plus_plus(candidates, weights, k, seed) for k in k_values]


def _min_squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return squared_norms(
        points - centres[squared_distances(points, centres).argmin(axis=1)]
    )


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select k centres with greedy k-means++, taking the lowest-cost of several weighted trials at each step."""
    rng = np.random.default_rng(seed)
    centre_indices = [rng.choice(len(candidates), p=weights / weights.sum())]
    min_sq_dists = squared_distances(candidates, candidates[centre_indices])[:, 0]
    while len(centre_indices) < k:
        trials = rng.choice(
            len(candidates),
            SEEDING_TRIALS,
            p=weights * min_sq_dists / (weights @ min_sq_dists),
        )
        trial_sq_dists = np.minimum(
            min_sq_dists[:, None], squared_distances(candidates, candidates[trials])
        )
        best_trial = (weights @ trial_sq_dists).argmin()
        centre_indices.append(trials[best_trial])
        min_sq_dists = trial_sq_dists[:, best_trial]
    return candidates[centre_indices]


def fit_kmeans(
    vectors: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = ROUNDING_TOLERANCE,
    coordinates: Coordinates = np.asarray,
) -> list[KMeansFit]:
    """Fit one k-means model per set of initial centres on the materialized ``vectors``.

    Empty clusters keep their centres. A model has converged when updating its centres would reduce the
    sum of squared distances by no more than the relative ``tolerance``. With the default, this means
    that no assignment has changed.
    """
    points = vectors.select("vector")
    active_centres = dict(enumerate(initial_centres))
    fits = {}
    for iteration in range(max_iterations + 1):
        if not active_centres:
            break
        for model_id, moments in zip(
            list(active_centres),
            _assign(points, list(active_centres.values()), coordinates),
        ):
            new_centres = np.where(
                moments.counts[:, None] > 0, moments.means, active_centres[model_id]
            )
            cost_reduction = moments.counts @ squared_norms(
                new_centres - active_centres[model_id]
            )
            if iteration == max_iterations or cost_reduction <= tolerance * max(
                moments.counts @ moments.spreads, 1.0
            ):
                fits[model_id] = KMeansFit(active_centres.pop(model_id), moments)
            else:
                active_centres[model_id] = new_centres
    return [fits[model_id] for model_id in range(len(initial_centres))]


def _assign(
    vectors: DataFrame, models: list[np.ndarray], coordinates: Coordinates
) -> list[Moments]:
    def compute_batch_moments(raw_vectors: np.ndarray) -> np.ndarray:
        points = coordinates(raw_vectors)
        return np.vstack(
            [
                Moments.tabulate(
                    points, nearest_centroid(points, centres), len(centres)
                )
                for centres in models
            ]
        )

    *boundaries, n_rows = accumulate(map(len, models))
    stacked_moments = sum_over_batches(
        vectors, compute_batch_moments, (n_rows, models[0].shape[1] + 2)
    )
    return [Moments(rows) for rows in np.split(stacked_moments, boundaries)]


def mean_silhouettes(vectors: DataFrame, fits: Sequence[KMeansFit]) -> list[float]:
    """Compute the mean silhouette score of each fitted model in a single pass."""

    def sum_silhouettes(points: np.ndarray) -> np.ndarray:
        return np.array(
            [
                silhouettes(
                    points, nearest_centroid(points, fit.centres), fit.members
                ).sum()
                for fit in fits
            ]
        )

    sums = sum_over_batches(vectors.select("vector"), sum_silhouettes, (len(fits),))
    return (sums / fits[0].members.counts.sum()).tolist()


def silhouettes(points: np.ndarray, labels: np.ndarray, moments: Moments) -> np.ndarray:
    """Compute each point's silhouette score using squared Euclidean distance.

    The score is 0 for singleton clusters or when there is only one cluster. The mean squared distance
    to a cluster equals the squared distance to its centroid plus its total variance, so no pairwise
    distances are needed.
    """
    row_indices = np.arange(len(points))
    cluster_dists = squared_distances(points, moments.means) + moments.spreads
    cluster_dists[cluster_dists < TIE_TOLERANCE] = 0.0
    cluster_sizes = moments.counts[labels]
    intra_dists = (
        cluster_dists[row_indices, labels]
        * cluster_sizes
        / np.maximum(cluster_sizes - 1, 1)
    )

    cluster_dists[:, moments.counts == 0] = np.inf
    cluster_dists[row_indices, labels] = np.inf
    inter_dists = cluster_dists.min(axis=1)
    denominator = np.maximum(intra_dists, inter_dists)
    is_defined = (cluster_sizes > 1) & (denominator > 0) & np.isfinite(inter_dists)
    return np.divide(
        inter_dists - intra_dists,
        denominator,
        out=np.zeros(len(points)),
        where=is_defined,
    )
