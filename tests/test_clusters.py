"""Tests for k-means on synthetic vectors with and without cluster structure."""

from unittest.mock import Mock

import numpy as np
import pytest

from marketlens.dataflow import kmeans
from marketlens.dataflow.kmeans import Moments, silhouettes
from marketlens.operators.clusters import sweep_clusters
from marketlens.sources.tables import constant_table
from tests import brute_force
from tests.support import rows_of, run_concurrently


def make_vector_table(spark, points: np.ndarray):
    rows = [(f"T{i:05d}", "STOCK", point) for i, point in enumerate(points.tolist())]
    return constant_table(
        spark, rows, "ticker string, source string, vector array<double>"
    )


def test_recovers_true_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    true_labels = np.concatenate([np.zeros(1000, int), rng.integers(5, size=2000)])
    points = 6 * np.eye(8)[true_labels] + rng.normal(0, 0.5, (len(true_labels), 8))
    points[:1000] = points[0]
    vectors = make_vector_table(spark, points)

    def fit_predict(n_partitions: int) -> list[int]:
        clustered = sweep_clusters(
            vectors.repartition(n_partitions), [3, 5]
        ).clustered()
        return [
            cluster
            for _, cluster in sorted(rows_of(clustered.select("ticker", "cluster")))
        ]

    single_partition, multi_partition = (
        future.result() for future in run_concurrently(fit_predict, [1, 5]).values()
    )
    assert single_partition == multi_partition
    assert (
        len(set(zip(true_labels, single_partition))) == len(set(single_partition)) == 5
    )


@pytest.mark.parametrize(("max_iterations", "settled_share"), [(2, 0.8), (30, 0.95)])
def test_runs_one_full_pass_per_iteration_up_to_max_iterations(
    spark, monkeypatch, max_iterations, settled_share
):
    monkeypatch.setattr(kmeans, "_assign", Mock(wraps=kmeans._assign))
    points = np.random.default_rng(4).normal(size=(6000, 12))
    sweep = sweep_clusters(
        make_vector_table(spark, points).coalesce(2),
        [10, 25],
        max_iterations=max_iterations,
    )
    assert (
        kmeans._assign.call_count == max_iterations + 1
    )  # The final pass does not update the centroids.
    assert [fit.members.counts.sum() for fit in sweep.fits] == [6000, 6000]
    labels = np.array(
        [
            cluster
            for _, cluster in sorted(
                rows_of(sweep.clustered().select("ticker", "cluster"))
            )
        ]
    )
    assert (
        brute_force.nearest_group(points, points, labels) == labels
    ).mean() >= settled_share


def test_raises_on_too_few_distinct_vectors(spark):
    with pytest.raises(ValueError, match="Cannot cluster 5 distinct vectors"):
        sweep_clusters(make_vector_table(spark, np.tile(np.eye(5), (4, 1))))


def test_singleton_cluster_has_zero_silhouette():
    points = np.array([[0.0], [1.0], [10.0]])
    labels = np.array([0, 0, 1])
    scores = silhouettes(points, labels, Moments(Moments.tabulate(points, labels, 3)))
    assert scores == pytest.approx([99 / 100, 80 / 81, 0])
