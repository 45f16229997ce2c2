"""Instrument similarity search queries."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import neighbours
from marketlens.operators.holdings import resolve_symbols
from marketlens.operators.minhash import minhash_recall
from marketlens.operators.recommend import THRESHOLD
from marketlens.operators.similarity import APPROXIMATE_DEPTH, Search
from marketlens.operators.substitutes import substitute_groups
from marketlens.queries.inputs import (
    load_stored_bars,
    build_similarity_index,
    build_indexed_instruments,
    build_universe,
)
from marketlens.sources.tables import read_table


def resolve_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match user-entered symbols to the index and report the reason for each unmatched symbol."""
    bits = build_universe(spark, tables_dir).behaviour_bits()
    return resolve_symbols(
        read_table(spark, tables_dir, "holdings"),
        load_stored_bars(spark, tables_dir),
        bits,
    )


def holding_etf_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all ETFs within the distance threshold of each holding using exact search."""
    return _holding_neighbours(spark, tables_dir, Search.EXACT)


def holding_etf_neighbours_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find holding-ETF pairs within the threshold, probing only cells likely to match (about 99% recall)."""
    return _holding_neighbours(spark, tables_dir, Search.APPROXIMATE).drop(
        "n_shared", "n_either"
    )


def holding_etf_neighbours_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find holding-ETF pairs within the threshold that collide in at least one of ten MinHash tables."""
    return _holding_neighbours(spark, tables_dir, Search.MINHASH).drop(
        "n_shared", "n_either"
    )


def minhash_recall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report MinHash candidate counts and recall for stock-ETF pairs by number of hash tables."""
    return minhash_recall(build_indexed_instruments(spark, tables_dir), THRESHOLD)


def nearest_etfs_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most similar ETFs for each indexed stock."""
    return neighbours.find_nearest_etfs(build_indexed_instruments(spark, tables_dir))


def nearest_etfs_by_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stock's ten nearest ETFs by full-vector cosine distance, which the bit sets approximate."""
    return neighbours.nearest_etfs_by_cosine(
        build_universe(spark, tables_dir).vectors()
    )


def nearest_instruments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each stock and ETF, probing only nearby cells."""
    return neighbours.find_nearest_instruments(
        build_indexed_instruments(spark, tables_dir), depth=APPROXIMATE_DEPTH
    )


def etf_substitute_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ETFs that behave almost identically."""
    return substitute_groups(build_indexed_instruments(spark, tables_dir))


def _holding_neighbours(
    spark: SparkSession, tables_dir: str, search: Search
) -> DataFrame:
    holdings = read_table(spark, tables_dir, "holdings")
    return neighbours.find_holding_neighbours(
        holdings, build_similarity_index(spark, tables_dir, search), THRESHOLD
    )
