"""Similarity join on bit sets that finds all targets within a Jaccard distance threshold of each query."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import nonzero_indices
from marketlens.functions.bits import jaccard_distance
from marketlens.search.cells import CellIndex
from marketlens.search.metrics import Jaccard, count_bits
from marketlens.search.tiles import Tile, query_field, stream_tiles


def pairs_within(queries: DataFrame, index: CellIndex, threshold: float) -> DataFrame:
    """Find the targets with a distance strictly below ``threshold`` for each (query, vector) row.

    Returns (query, name, n_shared, n_either, distance). An approximate index may miss pairs, but
    it returns no false positives and its distances are exact.
    """
    routed = index.route_within_reach(single_vector_queries(queries, threshold))
    schema = f"{query_field(routed)}, name string, n_shared int, n_either int"
    pairs = stream_tiles(
        routed, index.targets, partial(_close_pairs, index.metric, threshold), schema
    )
    return pairs.withColumn(
        "distance", jaccard_distance(F.col("n_shared"), F.col("n_either"))
    )


def single_vector_queries(queries: DataFrame, radius: float) -> DataFrame:
    """Convert (query, vector) rows to the routing input schema."""
    columns = {
        "vectors": F.array("vector"),
        "scope": F.lit(0),
        "reach": F.lit(float(radius)),
    }
    return queries.withColumns(columns).drop("vector")


def _close_pairs(metric: Jaccard, threshold: float, tile: Tile) -> Iterator[dict]:
    query_words = metric.words(tile.vectors)
    target_words = metric.words(tile.target_vectors)
    for block in tile.blocks(metric):
        query_idx, target_idx = nonzero_indices(block.distances < threshold)
        left_words = query_words[block.vector_numbers[query_idx]]
        right_words = target_words[block.columns[target_idx]]
        yield {
            "query": tile.queries["query"].take(block.rows[query_idx]),
            "name": tile.targets["name"].take(block.columns[target_idx]),
            "n_shared": count_bits(left_words & right_words),
            "n_either": count_bits(left_words | right_words),
        }
