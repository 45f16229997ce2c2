"""Compare instrument behaviour with listed sectors using clustering and classification."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.kmeans import (
    MAX_ITERATIONS,
    Moments,
    fit_kmeans,
    group_moments,
    silhouettes,
)
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import numpy_udf
from marketlens.functions.columns import total
from marketlens.functions.geometry import (
    argmin_with_tolerance,
    squared_distances,
    unit_vectors,
)
from marketlens.operators.clusters import nearest_cluster
from marketlens.operators.features import Universe
from marketlens.schemas import INSTRUMENT_KEY


def with_sector(instruments: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the listed ``sector`` to each instrument row, or null if it is unknown."""
    return instruments.join(
        listings.select(*INSTRUMENT_KEY, "sector"), INSTRUMENT_KEY, "left"
    )


def most_frequent_sector(members: DataFrame, group_col: str) -> DataFrame:
    """Return the member count, labelled count, most frequent sector and purity for each group.

    Purity is that sector's share of the labelled members. Ties are broken by sector name in code point order.
    """
    n_labelled = F.when(F.col("sector").isNotNull(), F.col("count"))
    sort_key = F.when(F.col("sector").isNotNull(), F.struct(-F.col("count"), "sector"))
    return (
        members.groupBy(group_col, "sector")
        .count()
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("n_members"),
            total(n_labelled).alias("n_labelled"),
            F.min(sort_key)["sector"].alias("top_sector"),
            (F.max(n_labelled) / F.sum(n_labelled)).alias("purity"),
        )
    )


@dataclass(frozen=True)
class SectorGroups:
    """Materialized vectors with their ``sector`` and sector index (``group``), plus per-sector moments."""

    instruments: DataFrame
    names: list[str]
    moments: Moments

    @classmethod
    def build(cls, vectors: DataFrame, n_features: int, listings: DataFrame) -> Self:
        labelled = materialize(with_sector(vectors, listings))
        names = sorted(
            row.sector
            for row in labelled.select("sector").dropna().distinct().collect()
        )
        sector_index = (
            F.array_position(F.lit(names).cast("array<string>"), F.col("sector")) - 1
        )
        instruments = labelled.withColumn("group", F.coalesce(sector_index, F.lit(-1)))
        return cls(
            instruments,
            names,
            group_moments(instruments.dropna(subset="sector"), len(names), n_features),
        )

    def name_of(self, sector_index: Column) -> Column:
        return F.get(F.lit(self.names).cast("array<string>"), sector_index)


def sector_silhouette(universe: Universe, listings: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per listed sector and across all labelled instruments.

    The result is empty if there are fewer than two sectors.
    """
    sectors = SectorGroups.build(
        universe.vectors(), len(universe.space.features), listings
    )
    moments = sectors.moments
    silhouette = numpy_udf(
        lambda points, groups: silhouettes(points, groups, moments), "double"
    )("vector", "group")
    scores = materialize(
        sectors.instruments.filter(
            F.col("sector").isNotNull() & F.lit(len(sectors.names) > 1)
        )
        .select("sector", silhouette.alias("value"))
        .groupBy("sector")
        .agg(F.count("*").alias("n_instruments"), F.avg("value").alias("silhouette"))
    )
    overall = scores.agg(
        F.sum(F.col("silhouette") * F.col("n_instruments")) / F.sum("n_instruments")
    )
    return scores.withColumn("overall_silhouette", overall.scalar())


def sector_seeded_kmeans(
    universe: Universe, listings: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means on all instruments, with one cluster per listed sector initialized at that sector's mean."""
    sectors = SectorGroups.build(
        universe.vectors(), len(universe.space.features), listings
    )
    instruments, centroids = sectors.instruments, sectors.moments.means
    if sectors.names:
        centroids = fit_kmeans(instruments, [centroids], max_iterations)[0].centres
    else:
        instruments = instruments.limit(0)
    distance_udf = numpy_udf(
        lambda points: np.sqrt(squared_distances(points, centroids).min(axis=1)),
        "double",
    )
    return instruments.select(
        *INSTRUMENT_KEY,
        F.col("sector").alias("listed_sector"),
        sectors.name_of(nearest_cluster(centroids, F.col("vector"))).alias(
            "behaviour_sector"
        ),
        F.round(distance_udf("vector"), 6).alias("distance"),
    )


def predict_sectors(universe: Universe, listings: DataFrame) -> DataFrame:
    """Predict each instrument's sector with a nearest-centroid classifier on its monthly returns.

    The features are the return half of the behaviour vector, L2-normalized. Volatility and return
    magnitude reflect risk rather than line of business, and make the sectors harder to separate.
    Predictions are leave-one-out: a labelled instrument is excluded from its own sector's centroid.
    """
    n_months = len(universe.space.months)
    features_udf = numpy_udf(
        lambda points: unit_vectors(points[:, :n_months]), "array<double>"
    )
    sectors = SectorGroups.build(
        universe.vectors().withColumn("vector", features_udf("vector")),
        n_months,
        listings,
    )
    moments = sectors.moments
    predict_udf = numpy_udf(
        lambda points, groups: _nearest_leave_one_out(points, groups, moments), "int"
    )
    sector_index = (
        predict_udf("vector", "group") if moments.counts.sum() > 1 else F.lit(None)
    )
    return sectors.instruments.select(
        *INSTRUMENT_KEY,
        F.col("sector").alias("listed_sector"),
        sectors.name_of(sector_index).alias("predicted_sector"),
    )


def _nearest_leave_one_out(
    points: np.ndarray, groups: np.ndarray, moments: Moments
) -> np.ndarray:
    """Return the index of each point's nearest centroid, excluding the point from its own group's mean.

    Removing a point from a group of size n scales its distance to the centroid by n / (n - 1).
    """
    sq_distances = squared_distances(points, moments.means)
    labelled_idx = np.flatnonzero(groups >= 0)
    group_sizes = moments.counts[groups[labelled_idx]]
    adjusted = (
        sq_distances[labelled_idx, groups[labelled_idx]]
        * (group_sizes / np.maximum(group_sizes - 1, 1)) ** 2
    )
    sq_distances[labelled_idx, groups[labelled_idx]] = np.where(
        group_sizes > 1, adjusted, np.inf
    )
    return argmin_with_tolerance(sq_distances)


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the leave-one-out prediction accuracy over labelled instruments."""
    is_correct = F.col("listed_sector") == F.col("predicted_sector")
    counts = predictions.agg(
        F.count("listed_sector").alias("n_labelled"),
        F.count_if(is_correct).alias("n_right"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_right", "n_labelled"))
