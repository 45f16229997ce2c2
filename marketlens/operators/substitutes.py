"""Group ETFs with almost identical behaviour so that near-duplicates do not dominate recommendations."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.components import connected_components, merge_components
from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.arrays import to_numpy, nonzero_indices
from marketlens.operators.similarity import etf_targets
from marketlens.search.cells import build_index
from marketlens.search.metrics import Jaccard
from marketlens.search.pairs import single_vector_queries
from marketlens.search.tiles import Tile, join_tiles

LINK_THRESHOLD = 0.25


def substitute_groups(
    instruments: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Group indexed ETFs into connected components, with an edge for each distance strictly below ``threshold``.

    A dense component has a quadratic number of edges, so the edge list is never materialized. ETFs with
    identical bitsets collapse into one weighted node, and each tile emits only edge counts and a spanning forest.
    """
    if threshold <= 0:
        raise ValueError("The link threshold must be above 0.")
    etfs = etf_targets(instruments)
    unique_vectors = materialize(
        etfs.groupBy("vector").agg(
            F.min("name").alias("name"), F.count("*").alias("weight")
        )
    )
    index = build_index(unique_vectors, Jaccard())
    queries = single_vector_queries(
        unique_vectors.select(F.col("name").alias("query"), "vector"), threshold
    )
    forest = materialize(
        join_tiles(
            index.route_within_reach(queries),
            index.targets,
            partial(_spanning_forest, threshold),
            "left string, right string, n_close bigint",
        )
    )

    # Subtract 1 to exclude each ETF's self-match.
    degrees = forest.groupBy(F.col("left").alias("name")).agg(
        (F.sum("n_close") - 1).alias("n_links")
    )
    components = connected_components(forest.select("left", "right")).withColumnRenamed(
        "node", "name"
    )
    nodes = materialize(unique_vectors.join(degrees, "name").join(components, "name"))
    groups = nodes.groupBy("component").agg(
        F.min("name").alias("group_ticker"), F.sum("weight").alias("group_size")
    )
    group_lookup = materialize(lookup_join(nodes, groups, ["component"]).drop("name"))
    return lookup_join(etfs, group_lookup, ["vector"]).select(
        F.col("name").alias("etf_ticker"), "group_ticker", "group_size", "n_links"
    )


def _spanning_forest(threshold: float, tile: Tile) -> Iterator[dict]:
    """Yield an edge from each matched query to one of its matches, and from each non-root target to its root."""
    queries, targets = tile.queries, tile.targets
    weights = to_numpy(targets["weight"])
    roots = np.arange(len(targets))
    representatives = np.full(len(queries), -1)
    match_counts = np.zeros(len(queries), np.int64)
    for block in tile.blocks(Jaccard()):
        block_row_idx, target_idx = nonzero_indices(block.distances < threshold)
        query_idx = block.rows[block_row_idx]
        target_idx = block.columns[target_idx]
        representatives[query_idx] = np.where(
            representatives[query_idx] < 0, target_idx, representatives[query_idx]
        )
        roots = merge_components(roots, representatives[query_idx], target_idx)
        np.add.at(match_counts, query_idx, weights[target_idx])
    matched_idx = np.flatnonzero(match_counts)
    yield {
        "left": queries["query"].take(matched_idx),
        "right": targets["name"].take(representatives[matched_idx]),
        "n_close": match_counts[matched_idx],
    }
    non_root_idx = np.flatnonzero(roots != np.arange(len(targets)))
    yield {
        "left": targets["name"].take(non_root_idx),
        "right": targets["name"].take(roots[non_root_idx]),
        "n_close": np.zeros(len(non_root_idx), np.int64),
    }
