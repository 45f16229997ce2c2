"""Instrument similarity searches: distance threshold joins and k-nearest neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import top_n_per_group
from marketlens.functions.arrays import numpy_udf
from marketlens.functions.columns import is_stock
from marketlens.functions.geometry import unit_vectors
from marketlens.operators.holdings import held_instruments
from marketlens.operators.similarity import SimilarityIndex, etf_targets
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.cells import build_index, with_defaults
from marketlens.search.metrics import Cosine, Euclidean, Jaccard, Metric
from marketlens.search.pairs import pairs_within
from marketlens.search.ranking import nearest_targets

NEIGHBOURS = 10
DISTANCE_PLACES = 6
NAME_SEPARATOR = "\0"  # Sorts before any other character, so composite keys order by ticker, then source.


def find_holding_neighbours(
    holdings: DataFrame, index: SimilarityIndex, threshold: float
) -> DataFrame:
    """Return all ETFs at a distance strictly below ``threshold`` from each holding, excluding its own ticker."""
    held_df = held_instruments(holdings, index.instruments)
    pairs = pairs_within(
        held_df.select(F.struct(*INSTRUMENT_KEY).alias("query"), "vector"),
        index.etfs,
        threshold,
    )
    return pairs.filter(F.col("query.ticker") != F.col("name")).select(
        F.col("query.ticker").alias("input_ticker"),
        F.col("query.source").alias("input_source"),
        F.col("name").alias("etf_ticker"),
        "n_shared",
        "n_either",
        "distance",
    )


def find_nearest_etfs(instruments: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each indexed stock's ``k`` nearest ETFs by Jaccard distance, excluding its own ticker."""
    return _find_nearest_etfs(instruments, Jaccard(), k, places=None)


def nearest_etfs_by_cosine(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each stock's ``k`` nearest ETFs by cosine distance, excluding its own ticker.

    All-zero behaviour vectors are dropped because their cosine distance is undefined.
    """
    normalized = materialize(
        vectors.withColumn("vector", numpy_udf(unit_vectors, "array<double>")("vector"))
    )
    nonzero = normalized.filter(F.exists("vector", lambda value: value != 0))
    return _find_nearest_etfs(nonzero, Cosine(), k, DISTANCE_PLACES).withColumnRenamed(
        "distance", "cosine_distance"
    )


def find_nearest_instruments(
    instruments: DataFrame, k: int = NEIGHBOURS, depth: float | None = None
) -> DataFrame:
    """Return each indexed instrument's ``k`` nearest neighbours across all sources.

    The search is exact by default and approximate when ``depth`` is set.
    """
    targets = instruments.select(_instrument_key().alias("name"), "vector")
    queries = targets.select(
        F.col("name").alias("query"), "vector", F.col("name").alias("excluded")
    )
    return _find_k_nearest(queries, targets, Jaccard(), k, depth=depth).select(
        *_split_instrument_key("query"),
        *_split_instrument_key("name", "neighbour_"),
        F.col("rank").alias("neighbour_rank"),
        F.col("score").alias("distance"),
    )


def cluster_mates(
    holdings: DataFrame, clustered_vectors: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each holding's ``k`` nearest neighbours within its cluster, by Euclidean distance."""
    members = materialize(clustered_vectors).select(
        "ticker",
        _instrument_key().alias("name"),
        "vector",
        F.col("cluster").alias("scope"),
    )
    queries = held_instruments(holdings, members).select(
        F.struct("name", "scope").alias("query"),
        "vector",
        "scope",
        F.col("name").alias("excluded"),
    )
    return _find_k_nearest(
        queries, members.drop("ticker"), Euclidean(), k, DISTANCE_PLACES
    ).select(
        *_split_instrument_key("query.name"),
        *_split_instrument_key("name", "mate_"),
        F.col("query.scope").alias("cluster"),
        F.col("rank").alias("mate_rank"),
        F.col("score").alias("distance"),
    )


def _find_nearest_etfs(
    instruments: DataFrame, metric: Metric, k: int, places: int | None
) -> DataFrame:
    stocks = instruments.filter(is_stock())
    queries = stocks.select(
        F.col("ticker").alias("query"), "vector", F.col("ticker").alias("excluded")
    )
    return _find_k_nearest(queries, etf_targets(instruments), metric, k, places).select(
        F.col("query").alias("ticker"),
        F.col("name").alias("etf_ticker"),
        F.col("rank").alias("etf_rank"),
        F.col("score").alias("distance"),
    )


def _find_k_nearest(
    queries: DataFrame,
    targets: DataFrame,
    metric: Metric,
    k: int,
    places: int | None = None,
    depth: float | None = None,
) -> DataFrame:
    """Return the ``k`` nearest targets for each query.

    Ties are broken by name and each query excludes at most one target, so only the first k + 1
    targets with the same scope and vector need to be indexed.
    """
    candidates = top_n_per_group(
        with_defaults(targets, scope=F.lit(0)), ["scope", "vector"], ["name"], k + 1
    )
    index = build_index(materialize(candidates.drop("rank")), metric, depth)
    return nearest_targets(queries, index, k, places)


def _instrument_key() -> Column:
    return F.concat_ws(NAME_SEPARATOR, *INSTRUMENT_KEY)


def _split_instrument_key(name: str, prefix: str = "") -> list[Column]:
    source = F.substring_index(name, NAME_SEPARATOR, -1)
    ticker = F.left(name, F.length(name) - F.length(source) - 1)
    return [ticker.alias(f"{prefix}ticker"), source.alias(f"{prefix}source")]
