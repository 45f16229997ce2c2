"""Exact maximum inner product search by ball-tree branch and bound (Ram and Gray, 2012).

Vectors are hash-partitioned into shards of bounded size, each indexed by a ball tree. A query's score
within a ball is at most its score with the centre plus the radius times the query's norm. Blocks
of queries visit balls in order of this upper bound and prune those that can't beat their k-th
score. Shards are searched in batches of increasing size, each seeded with the current k-th scores.
"""

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import top_n_per_group
from marketlens.functions.arrays import to_numpy
from marketlens.sources.tables import constant_table

SHARD_VALUES = (
    1 << 21
)  # Average number of vector components per shard and, below, per query block.
BLOCK_VALUES = 1 << 19
LEAF_POINTS = 128
WAVE_GROWTH = 8

MAX_SQUARED_LENGTH = (
    9e18  # Squared norms below this guarantee that inner products fit in a long.
)
NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max

BALLS = "shard int, ball int, centre array<double>, radius double, min_id long, ids array<long>, points array<long>"
MATCHES = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(``scale`` * x). Return null if any component is null, NaN or infinite."""
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Find the top ``k`` ``vectors`` by inner product for each query, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id,
    and a query never matches its own id. Identical vectors with different ids are all candidates.

    Rows are dropped if the id, the vector or a component is null, or if the norm is so large that a score
    could overflow a long. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors, including empty ones, are zero-padded. If either input is empty, so is the result.
    """
    spark = vectors.sparkSession
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
    (n_vectors, dim), (n_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in [vectors, queries]
    )
    dim = max(dim or 1, query_dim or 1)
    n_shards = max(
        ceil(n_vectors * dim / SHARD_VALUES), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(1, ceil(n_queries * (dim + k) / BLOCK_VALUES))

    shards = _pad_and_bucket(vectors, dim, "shard", n_shards).repartitionById(
        n_shards, "shard"
    )
    nodes = stage(shards.groupBy("shard").applyInArrow(build_tree, BALLS), "ball-trees")
    blocks = _pad_and_bucket(queries, dim, "block", n_blocks).withColumnRenamed(
        "vec_id", "query_id"
    )

    top_k = constant_table(spark, [], f"{MATCHES}, rank int")
    for shard_ids in _iter_shard_batches(n_shards):
        matches = _search_shard_batch(
            nodes,
            blocks.join(top_k.filter(F.col("rank") == k), "query_id", "left"),
            shard_ids,
            n_blocks,
            k,
        )
        top_k = top_n_per_group(
            top_k.drop("rank").unionByName(matches),
            ["query_id"],
            [F.desc("score"), "vec_id"],
            k,
        )
        top_k = stage(top_k, "best-matches")
    return top_k.select("query_id", "rank", "vec_id", "score")


def build_tree(shard: pa.Table) -> pa.Table:
    """Build a ball tree with one row per node. Only leaves store points.

    Node b is split in half along its direction of greatest spread into nodes 2b and 2b + 1.
    """
    ids = to_numpy(shard["vec_id"])
    points = to_numpy(shard["vector"])
    nodes, stack = [], [(1, np.argsort(ids))]
    while stack:
        node_id, members = stack.pop()
        node_points = points[members].astype(float)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        leaf_members = members if len(members) <= LEAF_POINTS else members[:0]
        node_key = {
            "shard": np.int32(shard["shard"][0].as_py()),
            "ball": np.int32(node_id),
        }
        bounds = {
            "centre": centre,
            "radius": distances.max(),
            "min_id": ids[members].min(),
        }
        nodes.append(
            node_key
            | bounds
            | {"ids": ids[leaf_members], "points": points[leaf_members].ravel()}
        )
        if not len(leaf_members):
            left_pivot = node_points[distances.argmax()]
            right_pivot = node_points[
                np.linalg.norm(node_points - left_pivot, axis=1).argmax()
            ]
            sorted_members = members[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ]
            stack += enumerate(np.array_split(sorted_members, 2), 2 * node_id)
    return pa.Table.from_pylist(nodes)


class BlockSearch:
    """Search one tree for a block of queries. Each top-k list starts as k copies of the query's current k-th match."""

    def __init__(self, block: pa.Table, k: int):
        self.query_ids = to_numpy(block["query_id"])
        self.queries = to_numpy(block["vector"])
        self.floats = self.queries.astype(float)
        self.lengths = np.linalg.norm(self.floats, axis=1)
        self.floor_scores = to_numpy(block["score"].fill_null(NO_SCORE))[:, None]
        self.floor_ids = to_numpy(block["vec_id"].fill_null(NO_ID))[:, None]
        self.scores, self.ids = np.tile(self.floor_scores, k), np.tile(
            self.floor_ids, k
        )
        self.n_products = 0

    def run(self, tree: pa.Table) -> pa.Table:
        """Return the matches in ``tree`` that improve on the top-k results of earlier shard batches."""
        row_by_node = {
            node_id: row for row, node_id in enumerate(tree["ball"].to_pylist())
        }
        centres, radii, min_ids = (
            to_numpy(tree[name]) for name in ["centre", "radius", "min_id"]
        )
        heap = [
            (0, 1, np.arange(len(self.queries)), np.full(len(self.queries), -NO_SCORE))
        ]
        while heap:
            _, node_id, active, bounds = heapq.heappop(heap)
            row, kth_scores = row_by_node[node_id], self.scores[active, -1]
            active = active[
                (bounds > kth_scores)
                | (bounds == kth_scores) & (min_ids[row] < self.ids[active, -1])
            ]
            if not len(active):
                continue
            if 2 * node_id not in row_by_node:
                self._scan(
                    active,
                    tree["ids"][row].values.to_numpy(),
                    tree["points"][row].values.to_numpy(),
                )
                continue
            for child in [2 * node_id, 2 * node_id + 1]:
                bounds = self._upper_bounds(
                    active, centres[row_by_node[child]], radii[row_by_node[child]]
                )
                heapq.heappush(heap, (-bounds.max(), child, active, bounds))

        query_indices, ranks = np.nonzero(
            (self.scores != self.floor_scores) | (self.ids != self.floor_ids)
        )
        matches = {
            "vec_id": self.ids[query_indices, ranks],
            "score": self.scores[query_indices, ranks],
        }
        return pa.table({"query_id": self.query_ids[query_indices]} | matches)

    def _upper_bounds(
        self, active: np.ndarray, centre: np.ndarray, radius: float
    ) -> np.ndarray:
        tolerance = 1e-10 * (radius + np.linalg.norm(centre))
        bounds = self.floats[active] @ centre + self.lengths[active] * (
            radius + tolerance
        )
        return np.floor(
            np.clip(bounds, -MAX_SQUARED_LENGTH, MAX_SQUARED_LENGTH)
        ).astype(np.int64)

    def _scan(self, active: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        points = points.reshape(len(ids), -1)
        # Matrix multiplication is much faster with doubles, and exact while every partial sum stays below 2 ** 53.
        if self.lengths[active].max() * np.linalg.norm(points, axis=1).max() < 2.0**52:
            products = (self.floats[active] @ points.T.astype(float)).astype(np.int64)
        else:
            products = self.queries[active] @ points.T
        self.n_products += products.size

        can_improve = products.max(axis=1) >= self.scores[active, -1]
        active, is_self_match = (
            active[can_improve],
            self.query_ids[active[can_improve], None] == ids,
        )
        scores = np.hstack(
            [
                self.scores[active],
                np.where(is_self_match, NO_SCORE, products[can_improve]),
            ]
        )
        ids = np.hstack([self.ids[active], np.where(is_self_match, NO_ID, ids)])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[active], self.ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
    )
    return stage(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")


def _pad_and_bucket(rows: DataFrame, dim: int, name: str, n_buckets: int) -> DataFrame:
    padded = F.concat(
        "vector", F.array_repeat(F.lit(0).cast("long"), dim - F.size("vector"))
    )
    return rows.withColumns(
        {"vector": padded, name: F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")}
    )


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * WAVE_GROWTH


def _search_shard_batch(
    nodes: DataFrame, blocks: DataFrame, shard_ids: range, n_blocks: int, k: int
) -> DataFrame:
    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        if len(tree) and len(block):
            return BlockSearch(block, k).run(tree)
        return block.select(["query_id", "vec_id", "score"])[:0]

    trees = nodes.filter(
        F.col("shard").between(shard_ids[0], shard_ids[-1])
    ).withColumn("block", explode_range(range(n_blocks)))
    # Each (shard, block) pair is compute-heavy for its size, so set the partition count rather than rely on AQE.
    n_partitions = min(
        len(shard_ids) * n_blocks,
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    trees, blocks = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in [trees, blocks.withColumn("shard", explode_range(shard_ids))]
    )
    return trees.cogroup(blocks).applyInArrow(search, MATCHES)
