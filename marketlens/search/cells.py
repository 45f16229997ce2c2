"""Vector index that clusters targets into cells and routes queries to candidate cells."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.search.directory import Directory, assign_cells
from marketlens.search.metrics import Metric
from marketlens.search.routing import (
    VISITS_TYPE,
    CellSelector,
    choose_home,
    choose_within_reach,
    route_batches,
)


@dataclass(frozen=True)
class CellIndex:
    """Materialized targets with their ``cell`` and ``shelf`` (shard) assignments.

    Searches are exact when ``depth`` is None. Otherwise, they also prune cells whose mean distance
    exceeds the search radius by more than ``depth`` standard deviations. The same rule applies
    regardless of query or data size.

    Routing takes rows with a ``query`` id, ``vectors`` and a ``scope``, sets ``visits`` to the cells
    to probe, and materializes the result.
    """

    targets: DataFrame
    directory: Directory
    depth: float | None = None

    @property
    def metric(self) -> Metric:
        return self.directory.metric

    @property
    def n_targets(self) -> int:
        return int(self.directory.sizes.sum())

    def route_home(self, queries: DataFrame) -> DataFrame:
        """Route each query to the nearest cells with enough targets to fill its top-k results."""
        return self._route(queries, choose_home)

    def route_within_reach(self, queries: DataFrame) -> DataFrame:
        """Route each query to all unvisited cells that may contain a target within its search radius, ``reach``."""
        return self._route(queries, partial(choose_within_reach, self.depth))

    def _route(self, queries: DataFrame, selector: CellSelector) -> DataFrame:
        schema = (
            queries.drop("visits")
            .withColumn("visits", F.lit(None).cast(VISITS_TYPE))
            .schema
        )
        rebalanced = queries.filter(F.col("scope") < len(self.directory.sizes)).hint(
            "rebalance", "query", "vectors"
        )
        return materialize(
            rebalanced.mapInArrow(
                partial(route_batches, self.directory, selector), schema
            )
        )


def with_defaults(df: DataFrame, **defaults: Column) -> DataFrame:
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def build_index(
    targets: DataFrame, metric: Metric, depth: float | None = None
) -> CellIndex:
    """Index materialized rows with a unique ``name`` and a ``vector``. ``depth`` is only supported for bit sets.

    The ``scope`` and ``tag`` columns are optional. A query only matches targets in its own ``scope``,
    a small zero-based integer. It can also exclude targets by ``tag``, which defaults to the name.
    """
    return CellIndex(
        *assign_cells(
            with_defaults(targets, scope=F.lit(0), tag=F.col("name")), metric
        ),
        depth
    )
