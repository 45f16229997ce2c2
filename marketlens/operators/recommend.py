"""Recommend the ETFs whose historical behaviour is most similar to a portfolio's holdings.

A holding *matches* an ETF if their Jaccard distance is strictly below the threshold. An ETF's score is
the mean distance of its matching holdings, rounded to four decimal places. Ties are broken by ticker
in code point order. ETFs already in the portfolio are excluded.

``held_df`` is always the result of ``holdings.portfolio_holdings`` on the index's instruments.
"""

from collections.abc import Iterable, Mapping
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.functions.columns import is_etf
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.similarity import SimilarityIndex
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.cells import build_index
from marketlens.search.metrics import Jaccard
from marketlens.search.ranking import Scoring, top_targets
from marketlens.sources.tables import constant_table

TOP_N = 10
THRESHOLD = 0.6
MEAN_DISTANCE_SCORING = Scoring("mean", places=4)


class RecommendationResult(NamedTuple):
    found: list[str]
    recommendations: DataFrame


def recommend(
    held_df: DataFrame,
    index: SimilarityIndex,
    top_n: int | Column = TOP_N,
    threshold: float | Column = THRESHOLD,
) -> DataFrame:
    """Return the top ETFs for all portfolios in one batch.

    Pass columns of ``held_df`` as ``top_n`` or ``threshold`` to set them per portfolio.
    """
    top_etfs = top_targets(
        to_search_members(held_df, top_n, threshold), index.etfs, MEAN_DISTANCE_SCORING
    )
    return top_etfs.select(*_recommendation_columns())


def recommend_for_symbols(
    symbols: Iterable[str],
    index: SimilarityIndex,
    top_n: int = TOP_N,
    threshold: float = THRESHOLD,
) -> RecommendationResult:
    """Return the symbols found in the index and the top ETFs in rank order, for a single portfolio."""
    holdings = create_holdings_table(index.instruments.sparkSession, {"": symbols})
    held_df = portfolio_holdings(holdings, index.instruments)
    found = sorted({row.ticker for row in held_df.select("ticker").collect()})
    return RecommendationResult(
        found,
        recommend(held_df, index, top_n, threshold)
        .drop("portfolio_id")
        .orderBy("etf_rank"),
    )


def recommend_by_all_holdings(
    held_df: DataFrame, index: SimilarityIndex, top_n: int = TOP_N
) -> DataFrame:
    """Score ETFs against all holdings, with no threshold, so one close holding cannot dominate the ranking."""
    return recommend(held_df, index, top_n, inf).withColumnRenamed(
        "n_matched", "n_holdings"
    )


def recommend_outside_clusters(
    holdings: DataFrame,
    instruments: DataFrame,
    clusters: DataFrame,
    top_n: int = TOP_N,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the top ETFs, with their ``etf_cluster``, from clusters where the portfolio has no holdings."""
    cluster_tags = clusters.select(
        *INSTRUMENT_KEY, F.col("cluster").cast("string").alias("tag")
    )
    tagged = materialize(instruments.join(cluster_tags, INSTRUMENT_KEY))
    etf_index = build_index(
        tagged.filter(is_etf()).select(F.col("ticker").alias("name"), "vector", "tag"),
        Jaccard(),
    )
    members = to_search_members(
        portfolio_holdings(holdings, tagged), top_n, threshold, excluded=F.col("tag")
    )
    top_etfs = top_targets(members, etf_index, MEAN_DISTANCE_SCORING)
    return top_etfs.select(
        *_recommendation_columns(), F.col("tag").cast("int").alias("etf_cluster")
    )


def create_holdings_table(
    spark: SparkSession, portfolios: Mapping[str, Iterable[str]]
) -> DataFrame:
    """A holdings table whose ``portfolio_id`` is the portfolio's name."""
    rows = [
        (name, symbol) for name, symbols in portfolios.items() for symbol in symbols
    ]
    return constant_table(spark, rows, "portfolio_id string, symbol string")


def to_search_members(
    held_df: DataFrame,
    top_n: int | Column,
    threshold: float | Column,
    excluded: Column | None = None,
) -> DataFrame:
    """Convert holdings to the input schema of ``top_targets``. By default, held ETFs are marked as excluded."""
    return held_df.select(
        F.col("portfolio_id").alias("query"),
        "vector",
        (F.when(is_etf(), F.col("ticker")) if excluded is None else excluded).alias(
            "excluded"
        ),
        F.lit(top_n).cast("int").alias("top_n"),
        F.lit(threshold).cast("double").alias("threshold"),
    )


def _recommendation_columns() -> list[Column]:
    aliases = {
        "query": "portfolio_id",
        "name": "etf_ticker",
        "rank": "etf_rank",
        "score": "avg_distance",
    }
    return [
        *(F.col(old).alias(new) for old, new in aliases.items()),
        F.col("n_matched"),
    ]
