"""Group instruments into behavioural clusters, and describe the clusters."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.kmeans import (
    MAX_ITERATIONS,
    KMeansFit,
    fit_kmeans,
    mean_silhouettes,
    init_centroids,
)
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import numpy_udf
from marketlens.functions.bits import to_bit_string
from marketlens.functions.columns import array_literal, total
from marketlens.functions.geometry import nearest_centroid
from marketlens.operators.features import (
    FIXED_POINT_SCALE,
    STATISTICS,
    FeatureSpace,
    Universe,
    monthly_histories,
)
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.sources.tables import constant_table

CLUSTER_COUNTS = (5, 10, 15, 20, 25)
SEED = 42
TOLERANCE = 1e-5


@dataclass(frozen=True)
class ClusterSweep:
    """K-means fits for increasing values of k, with the mean silhouette score of each."""

    vectors: DataFrame
    fits: list[KMeansFit]
    silhouettes: list[float]

    @property
    def best(self) -> KMeansFit:
        """The fit with the highest silhouette score, with ties broken by the smallest k."""
        return self.fits[int(np.argmax(self.silhouettes))]

    def scores(self) -> DataFrame:
        rows = [
            (len(fit.centres), score, fit is self.best)
            for fit, score in zip(self.fits, self.silhouettes)
        ]
        return constant_table(
            self.vectors.sparkSession, rows, "k int, silhouette double, is_best boolean"
        )

    def clustered(self) -> DataFrame:
        """Return each instrument with its ``vector`` and its ``cluster`` in the best fit."""
        return self.vectors.withColumn(
            "cluster", nearest_cluster(self.best.centres, F.col("vector"))
        )

    def all_assignments(self) -> DataFrame:
        """Return each instrument's cluster assignment for every k."""
        assignments = [
            F.struct(
                F.lit(len(centroids)).alias("k"),
                nearest_cluster(centroids, F.col("vector")).alias("cluster"),
            )
            for centroids, _ in self.fits
        ]
        return self.vectors.select(
            *INSTRUMENT_KEY, F.inline(F.array(*assignments))
        ).join(self.scores(), "k")


def sweep_clusters(
    vectors: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> ClusterSweep:
    """Fit k-means for each k that is below the number of distinct vectors. The result is deterministic."""
    vectors = materialize(vectors)
    distinct = materialize(vectors.groupBy("vector").count())
    n_distinct = distinct.count()
    valid_ks = sorted({k for k in cluster_counts if k < n_distinct})
    if not valid_ks:
        raise ValueError(
            f"Cannot cluster {n_distinct} distinct vectors: k={min(cluster_counts)} needs more than that."
        )
    fits = fit_kmeans(
        vectors, init_centroids(distinct, valid_ks, seed), max_iterations, TOLERANCE
    )
    return ClusterSweep(vectors, fits, mean_silhouettes(vectors, fits))


def nearest_cluster(centroids: np.ndarray, vector: Column) -> Column:
    """Return the index of the nearest centroid, breaking ties by the lowest index."""
    return numpy_udf(lambda points: nearest_centroid(points, centroids), "int")(vector)


def cluster_composition(clustered: DataFrame) -> DataFrame:
    """Count instruments per cluster and source, sorted by those columns."""
    counts = clustered.groupBy("cluster", "source").agg(
        F.count("*").alias("n_instruments")
    )
    return counts.orderBy("cluster", "source")


def cluster_monthly_profiles(universe: Universe, centroids: np.ndarray) -> DataFrame:
    """Compute each cluster's unscaled mean return and volatility per month. Missing values count as 0."""
    space = universe.space
    members = universe.histories.withColumn(
        "cluster", nearest_cluster(centroids, space.z_scores())
    )
    months = members.select(
        "cluster", F.posexplode(space.aligned_history()).alias("position", "statistics")
    )
    year_month = array_literal(space.months, "string")[F.col("position")]
    return months.groupBy("cluster", year_month.alias("year_month")).agg(
        F.count("*").alias("n_members"),
        F.count("statistics").alias("n_present"),
        *[
            (total(F.col("statistics")[name]) / F.count("*") / FIXED_POINT_SCALE).alias(
                f"avg_{name}_ret"
            )
            for name in STATISTICS
        ],
    )


@dataclass(frozen=True)
class ClusterModel:
    """The feature space and the mean of each non-empty cluster, used to assign new instruments to clusters."""

    space: FeatureSpace
    means: dict[int, list[float]]

    @classmethod
    def from_fit(cls, space: FeatureSpace, fit: KMeansFit) -> Self:
        non_empty = np.flatnonzero(fit.members.counts)
        return cls(
            space, dict(zip(non_empty.tolist(), fit.members.means[non_empty].tolist()))
        )

    def place(self, returns: DataFrame) -> DataFrame:
        """Return each instrument's bit string and nearest cluster. Months outside the feature space are ignored."""
        clusters = sorted(self.means)
        nearest = nearest_cluster(
            np.array([self.means[cluster] for cluster in clusters]),
            self.space.z_scores(),
        )
        return monthly_histories(returns).select(
            *INSTRUMENT_KEY,
            to_bit_string(self.space.above_average()).alias("bit_string"),
            array_literal(clusters, "int")[nearest].alias("cluster"),
        )
