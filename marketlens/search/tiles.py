"""A salted equi-join of queries and targets on ``shelf`` (a bucket of cells), with bounded group sizes on both sides.

A skewed shelf's targets are salted into *shards* and its queries into *lanes*. Each (shard, lane) pair
is a *tile*, the unit of work, so even a shelf with most of the data is distributed across the cluster.

A query is replicated to every shelf that it visits. To limit replication, adjacent shelves are coalesced
into a few wide ones, and their number only grows once they are as wide as memory allows.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.functions.arrays import row_blocks, to_numpy
from marketlens.functions.columns import value_at
from marketlens.functions.ragged import segment_ids, concat_ranges, start_offsets
from marketlens.search.metrics import Metric

SHARD_TARGETS = 4096  # Targets per shard, for every two shelves coalesced.
FEW_SHELVES = 4
MAX_SHELF_WIDTH = 32
MIN_LANE_VECTORS = 2048
MAX_LANE_VECTORS = 8192
COMPARISONS_PER_TASK = 1 << 18
TILES_PER_TASK = 128
MAX_TASKS = 100_000

TILE = ["shelf", "shard", "lane"]


class Block(NamedTuple):
    """Distances between the query ``rows`` that visit a cell and a slice of the cell's target ``columns``.

    Each query vector has a row of ``distances``, an index into the tile's vectors (``vector_numbers``)
    and an index into ``rows`` (``owners``).
    """

    rows: np.ndarray
    columns: np.ndarray
    owners: np.ndarray
    vector_numbers: np.ndarray
    distances: np.ndarray


class Tile:
    """One lane's queries with their distinct ``vectors``, and one shard's targets sorted by name."""

    def __init__(self, queries: pa.Table, targets: pa.Table):
        self.queries = queries.combine_chunks()
        self.targets = targets.sort_by("name").combine_chunks()
        self.target_vectors = to_numpy(self.targets["vector"])
        query_vectors = to_numpy(pc.list_flatten(self.queries["vectors"]))
        self.vectors, self._numbers = np.unique(
            query_vectors, axis=0, return_inverse=True
        )
        self._sizes = to_numpy(pc.list_value_length(self.queries["vectors"]))

    def blocks(self, metric: Metric) -> Iterator[Block]:
        """Yield distances from queries to the targets in the cells they visit. Duplicate vectors are compared once."""
        starts = start_offsets(self._sizes)
        query_rows = to_numpy(pc.list_parent_indices(self.queries["cells"]))
        query_cells = to_numpy(pc.list_flatten(self.queries["cells"]))
        target_cells = to_numpy(self.targets["cell"])
        for cell in np.intersect1d(query_cells, target_cells):
            rows = query_rows[query_cells == cell]
            columns = np.flatnonzero(target_cells == cell)
            vector_ids = self._numbers[concat_ranges(starts[rows], self._sizes[rows])]
            query_idx = segment_ids(self._sizes[rows])
            unique_ids, inverse = np.unique(vector_ids, return_inverse=True)
            for chunk in row_blocks(len(columns), len(vector_ids)):
                distances = metric.distances(
                    self.vectors[unique_ids], self.target_vectors[columns[chunk]]
                )
                yield Block(
                    rows, columns[chunk], query_idx, vector_ids, distances[inverse]
                )


def join_tiles(
    queries: DataFrame,
    targets: DataFrame,
    compare: Callable[[Tile], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``compare``, which yields batches of result columns, to every tile.

    Queries have a ``query`` id, their ``vectors`` and the ``visits`` assigned by routing. Targets
    come from a cell index. Both are read more than once, so they should be materialized.

    A tile's results are buffered in memory until it finishes, which suits a few rows per query or target.
    """
    lanes, shards, n_tasks = _partition_into_tiles(queries, targets)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compare_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        tables = [
            arrow_schema.empty_table(),
            *_results(compare, arrow_schema, tile_queries, tile_targets),
        ]
        return pa.concat_tables(tables).combine_chunks()

    lanes, shards = (
        side.repartition(n_tasks, *TILE).groupBy(*TILE) for side in [lanes, shards]
    )
    return lanes.cogroup(shards).applyInArrow(compare_tile, result_schema)


def stream_tiles(
    queries: DataFrame,
    targets: DataFrame,
    compare: Callable[[Tile], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Like ``join_tiles``, but for results with a row per pair: each batch is emitted before the next is computed.

    A cogroup must return its whole result at once, so both sides are unioned into a single group instead.
    """
    lanes, shards, n_tasks = _partition_into_tiles(queries, targets)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        sides = [
            pa.Table.from_struct_array(rows[side].combine_chunks().drop_null())
            for side in ["query", "target"]
        ]
        for table in _results(compare, arrow_schema, *sides):
            yield from table.to_batches()

    lanes = lanes.select(*TILE, F.struct("*").alias("query"))
    combined = lanes.unionByName(
        shards.select(*TILE, F.struct("*").alias("target")), allowMissingColumns=True
    )
    return (
        combined.repartition(n_tasks, *TILE)
        .groupBy(*TILE)
        .applyInArrow(compare_tile, result_schema)
    )


def _results(
    compare: Callable[[Tile], Iterator[dict]],
    schema: pa.Schema,
    queries: pa.Table,
    targets: pa.Table,
) -> Iterator[pa.Table]:
    if queries.num_rows and targets.num_rows:
        yield from (
            pa.table(batch, schema) for batch in compare(Tile(queries, targets))
        )


def _partition_into_tiles(
    queries: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the salted and replicated queries and targets, keyed by ``TILE``, and the number of tasks to use."""
    visits = queries.select("*", F.inline("visits")).drop("visits")
    loads = _shelf_loads(visits, targets)
    width = min(max(len(loads) // FEW_SHELVES, 1), MAX_SHELF_WIDTH)
    if width > 1:
        visits, targets = _coalesce_shelves(queries, targets, width)
        loads = _shelf_loads(visits, targets)
    n_shards = {
        load.shelf: ceil(load.n_targets / (SHARD_TARGETS * ceil(width / 2)))
        for load in loads
    }
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_lanes = _count_lanes(n_cores, loads)
    n_tiles = sum(n_shards[shelf] * n_lanes[shelf] for shelf in n_shards)
    n_tasks = _count_tasks(n_cores, loads, n_tiles * width)
    if n_tiles * width > TILES_PER_TASK:
        targets = targets.repartition(
            n_tasks, "name"
        )  # Replicating to this many lanes is worth parallelizing.
    n_salts = {
        "shard": value_at(n_shards, F.col("shelf")),
        "lane": value_at(n_lanes, F.col("shelf")),
    }

    def salt_and_replicate(
        df: DataFrame, salt_keys: list[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.where(n_salts[salt_col] > 0).withColumn(
            salt_col, F.pmod(F.hash(*salt_keys), n_salts[salt_col])
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_salts[replica_col] - 1))
        )
        # Re-alias every column, since a cogroup rejects two sides that take a column from the same table.
        return replicated.selectExpr(
            *[f"`{name}` AS `{name}`" for name in [*df.columns, salt_col, replica_col]]
        )

    return (
        salt_and_replicate(visits, ["query", "vectors"], "lane", "shard"),
        salt_and_replicate(targets, ["name"], "shard", "lane"),
        n_tasks,
    )


def query_field(queries: DataFrame) -> str:
    """Return the DDL field definition of the ``query`` id, which may be of any type."""
    return f"query {queries.schema['query'].dataType.simpleString()}"


def _coalesce_shelves(
    queries: DataFrame, targets: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the visits and targets with every ``width`` adjacent shelves merged into one."""

    def to_coalesced_id(shelf: Column) -> Column:
        return (shelf / width).cast("int")

    visits = queries.withColumn(
        "shelf",
        F.explode(F.array_distinct(F.transform("visits.shelf", to_coalesced_id))),
    )
    shelf_visits = F.filter(
        "visits", lambda visit: to_coalesced_id(visit["shelf"]) == F.col("shelf")
    )
    visits = visits.withColumn("cells", F.flatten(shelf_visits["cells"])).drop("visits")
    return visits, targets.withColumn("shelf", to_coalesced_id(F.col("shelf")))


def _shelf_loads(visits: DataFrame, targets: DataFrame) -> list[Row]:
    """Collect query vector and target counts for each shelf that has both. The index bounds the number of shelves."""
    vector_counts = visits.select("shelf", F.size("vectors").alias("n_vectors"))
    target_counts = targets.select("shelf", F.lit(1).alias("n_targets"))
    by_shelf = vector_counts.unionByName(
        target_counts, allowMissingColumns=True
    ).groupBy("shelf")
    totals = by_shelf.agg(
        F.sum("n_vectors").alias("n_vectors"), F.sum("n_targets").alias("n_targets")
    )
    return totals.where((F.col("n_vectors") > 0) & (F.col("n_targets") > 0)).collect()


def _count_lanes(n_cores: int, loads: list[Row]) -> dict[int, int]:
    """Return the lane count per shelf. Targets are replicated to each lane, so use just enough to keep cores busy."""
    balanced_size = sum(load.n_vectors for load in loads) // (4 * n_cores)
    vectors_per_lane = min(max(balanced_size, MIN_LANE_VECTORS), MAX_LANE_VECTORS)
    return {load.shelf: ceil(load.n_vectors / vectors_per_lane) for load in loads}


def _count_tasks(n_cores: int, loads: list[Row], n_tiles: int) -> int:
    """Derive the task count from the number of comparisons. Spark would size tasks by bytes, but tiles are small."""
    n_comparisons = sum(load.n_vectors * load.n_targets for load in loads)
    parallelism = min(2 * n_cores, ceil(n_comparisons / COMPARISONS_PER_TASK))
    return min(MAX_TASKS, max(1, parallelism, n_tiles // TILES_PER_TASK))
