"""Cell metadata, the only part of a cell index that is shared with all tasks.

The directory stores each cell's mean and summary statistics, which are enough to bound the distance
from any point to the cell. For n targets there are ``CELLS_PER_ROOT`` * sqrt(n) cells, so the
directory for a billion 108-bit sets takes under 100 MB.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, inf, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.kmeans import fit_kmeans
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import numpy_udf, to_arrow, to_numpy
from marketlens.functions.geometry import (
    nearest_centroid,
    squared_distances,
    squared_norms,
)
from marketlens.search.metrics import Metric

CELLS_PER_ROOT = 3
SHELF_TARGETS = (
    1024  # Shuffling a query to a shard costs as much as a few hundred comparisons.
)
LLOYD_STEPS = 1
CENTRE_GRID = 1024  # Quantizing centroids makes sums over bits exact, so routing is deterministic.

DIRECTORY_SCHEMA = "number bigint, centre array<double>, facts array<double>"
N_FACTS = 5


@dataclass(frozen=True)
class Directory:
    """Centroids and per-cell statistics used to route queries.

    ``facts`` has shape (5, scopes, centres) and holds each cell's size, followed by the two minima
    and two maxima of its sketch components.

    The distance methods take points and their scopes, and return one value per point and centroid.
    """

    metric: Metric
    centres: np.ndarray
    facts: np.ndarray

    @classmethod
    def from_frame(cls, metric: Metric, rows: DataFrame) -> Self:
        table = rows.toArrow().sort_by("number")
        stats = to_numpy(table["facts"]).T
        return cls(
            metric,
            to_numpy(table["centre"]),
            stats.reshape(N_FACTS, len(stats) // N_FACTS, len(table)),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = {
            "number": np.arange(len(self.centres)),
            "centre": self.centres,
            "facts": np.vstack(self.facts).T,
        }
        return spark.createDataFrame(
            pa.table({name: to_arrow(values) for name, values in columns.items()})
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.facts[0]

    @property
    def cells_per_shelf(self) -> int:
        return max(1, int(SHELF_TARGETS * self.sizes.size / max(self.sizes.sum(), 1)))

    def lower_bounds(
        self, points: np.ndarray, scopes: np.ndarray, depth: float | None = None
    ) -> np.ndarray:
        """Return a lower bound on the distance to each cell's members. With ``depth``, the bound is probabilistic."""
        sketches = self.metric.sketches(points, self.centres)
        clipped_sketches = np.clip(
            sketches, self.facts[1:3, scopes], self.facts[3:5, scopes]
        )
        bounds = self.metric.sketch_distances(sketches, clipped_sketches)
        if depth is not None:
            bounds = np.maximum(
                bounds, self.metric.likely_bounds(points, self.centres, depth)
            )
        return np.where(self.sizes[scopes] > 0, bounds, inf)

    def centre_distances(self, points: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        return np.where(
            self.sizes[scopes] > 0, squared_distances(points, self.centres), inf
        )


def assign_cells(targets: DataFrame, metric: Metric) -> tuple[DataFrame, Directory]:
    """Assign each target a ``cell`` by scope and nearest centroid, along with that cell's ``shelf`` (shard).

    Returns the materialized targets and the cell directory.
    """
    n_centres = ceil(CELLS_PER_ROOT * sqrt(targets.count()))
    if not n_centres:
        empty_directory = Directory(metric, np.empty((0, 0)), np.empty((N_FACTS, 0, 0)))
        return (
            targets.withColumns({"cell": F.lit(0), "shelf": F.lit(0)}),
            empty_directory,
        )
    centres, means = _fit_centres(targets, metric, n_centres)

    assign_udf = numpy_udf(
        partial(_assign_vectors, metric, centres, means), "array<double>"
    )
    centre_id, *sketch = (F.col("place")[position] for position in range(3))
    assigned = materialize(targets.withColumn("place", assign_udf("vector")))
    assigned = assigned.withColumn(
        "cell", F.col("scope") * len(centres) + centre_id.cast("int")
    )

    stats_df = assigned.groupBy("cell").agg(
        F.count("*"), *map(F.min, sketch), *map(F.max, sketch)
    )
    cell_ids, *stat_columns = map(to_numpy, stats_df.toArrow().columns)
    stats = np.zeros((N_FACTS, cell_ids.max() // len(centres) + 1, len(centres)))
    stats.reshape(N_FACTS, -1)[:, cell_ids] = stat_columns
    directory = Directory(metric, means, stats)
    return (
        assigned.withColumn(
            "shelf", (F.col("cell") / directory.cells_per_shelf).cast("int")
        ).drop("place"),
        directory,
    )


def _fit_centres(
    targets: DataFrame, metric: Metric, n_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means on all targets, seeded with the distinct vectors that have the lowest hashes.

    Returns the centroids and quantized member means of the non-empty clusters.
    """
    seeds = (
        targets.select("vector")
        .distinct()
        .orderBy(F.xxhash64("vector"), "vector")
        .limit(n_centres)
    )
    seeds = metric.points(to_numpy(seeds.toArrow()["vector"]))
    ((centres, cluster_stats),) = fit_kmeans(
        targets, [seeds], LLOYD_STEPS, coordinates=metric.points
    )
    means = np.rint(cluster_stats.means * CENTRE_GRID) / CENTRE_GRID
    order = _order_by_locality(means, np.flatnonzero(cluster_stats.counts))
    return centres[order], means[order]


def _order_by_locality(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order the indices in ``rows`` by recursive bisection along the approximate direction of greatest spread."""
    if len(rows) <= 2:
        return rows
    subset = points[rows]
    left_pivot = subset[squared_norms(subset - subset[0]).argmax()]
    right_pivot = subset[squared_norms(subset - left_pivot).argmax()]
    halves = np.array_split(
        rows[np.argsort(subset @ (right_pivot - left_pivot), kind="stable")], 2
    )
    return np.concatenate([_order_by_locality(points, half) for half in halves])


def _assign_vectors(
    metric: Metric, centres: np.ndarray, means: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return each vector's nearest centroid id and its sketch relative to that cell's mean."""
    points = metric.points(vectors)
    labels = nearest_centroid(points, centres)
    sketches = np.empty((len(points), 2))
    for centre_id in np.unique(labels):
        sketches[labels == centre_id] = np.hstack(
            metric.sketches(points[labels == centre_id], means[[centre_id]])
        )
    return np.column_stack([labels, sketches])
