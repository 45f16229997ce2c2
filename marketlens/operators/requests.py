"""Process recommendation requests, each with its own symbols, result limit and distance threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.recommend import THRESHOLD, TOP_N, recommend
from marketlens.operators.similarity import SimilarityIndex


def is_rejected() -> Column:
    """Return a predicate for invalid requests: ``top_n`` is below 1, or the threshold is NaN or outside [0, 1]."""
    return (_top_n_or_default() < 1) | ~_threshold_or_default().between(0, 1)


def recommend_for_requests(requests: DataFrame, index: SimilarityIndex) -> DataFrame:
    """Return one row per valid request and recommended ETF. Redelivered requests are deduplicated."""
    return _recommend(_requested_holdings(requests, index), index)


def answer_requests(requests: DataFrame, index: SimilarityIndex) -> DataFrame:
    """Return one row per request with its ETFs in rank order, or a ``status`` explaining why there are none.

    ``requests`` must already be deduplicated.
    """
    held_df = _requested_holdings(requests, index)
    holding_counts = held_df.groupBy(F.col("portfolio_id").alias("request_id")).agg(
        F.count("*").alias("n_holdings")
    )
    ranked_tickers = F.sort_array(F.collect_list(F.struct("etf_rank", "etf_ticker")))[
        "etf_ticker"
    ]
    recommendations = (
        _recommend(held_df, index)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_etfs"),
            F.array_join(ranked_tickers, ",").alias("etf_tickers"),
            F.min("avg_distance").alias("best_distance"),
        )
    )
    status = (
        F.when(is_rejected(), "rejected")
        .when(F.col("n_holdings").isNull(), "no_holding")
        .when(F.col("n_etfs").isNull(), "no_match")
        .otherwise("answered")
    )
    return (
        requests.join(holding_counts, "request_id", "left")
        .join(recommendations, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            F.coalesce("n_etfs", F.lit(0)).alias("n_etfs"),
            "etf_tickers",
            "best_distance",
        )
    )


def _requested_holdings(requests: DataFrame, index: SimilarityIndex) -> DataFrame:
    holdings = requests.filter(~is_rejected()).select(
        F.col("request_id").alias("portfolio_id"),
        "top_n",
        "distance_threshold",
        F.explode("user_tickers").alias("symbol"),
    )
    return portfolio_holdings(holdings, index.instruments)


def _recommend(held_df: DataFrame, index: SimilarityIndex) -> DataFrame:
    return recommend(
        held_df, index, _top_n_or_default(), _threshold_or_default()
    ).withColumnRenamed("portfolio_id", "request_id")


def _top_n_or_default() -> Column:
    return F.coalesce("top_n", F.lit(TOP_N))


def _threshold_or_default() -> Column:
    return F.coalesce("distance_threshold", F.lit(THRESHOLD))
