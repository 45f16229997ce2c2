"""Explain, compare and tune recommendations. ``held`` is the result of ``holdings.portfolio_holdings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.bits import (
    count_union_bits,
    jaccard_distance,
    pack_bits,
    shared_bits,
)
from marketlens.functions.columns import is_etf, total
from marketlens.operators.holdings import portfolio_holdings, normalize_symbols
from marketlens.operators.recommend import THRESHOLD, TOP_N, to_search_members
from marketlens.operators.sectors import most_frequent_sector
from marketlens.operators.similarity import SimilarityIndex
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.ranking import Scoring, top_targets

RECOMMENDATION_KEY = ["portfolio_id", "etf_ticker"]
THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


def explain(
    recommendations: DataFrame,
    held: DataFrame,
    instruments: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute the Jaccard distance and shared bit counts between each recommended ETF and its portfolio's holdings."""
    etfs = instruments.filter(is_etf()).select(
        F.col("ticker").alias("etf_ticker"), *_pack_return_and_volatility_bits("etf")
    )
    recommended = materialize(recommendations.select(*RECOMMENDATION_KEY))
    holdings = held.select(
        "portfolio_id", *INSTRUMENT_KEY, *_pack_return_and_volatility_bits("input")
    )
    pairs = lookup_join(
        holdings, lookup_join(recommended, etfs, ["etf_ticker"]), ["portfolio_id"]
    ).select(
        *RECOMMENDATION_KEY,
        F.col("ticker").alias("input_ticker"),
        F.col("source").alias("input_source"),
        shared_bits("input_mean", "etf_mean").alias("shared_mean_bits"),
        shared_bits("input_std", "etf_std").alias("shared_std_bits"),
        (
            count_union_bits("input_mean", "etf_mean")
            + count_union_bits("input_std", "etf_std")
        ).alias("n_either"),
    )
    distance = jaccard_distance(
        F.col("shared_mean_bits") + F.col("shared_std_bits"), F.col("n_either")
    )
    return pairs.select(
        *RECOMMENDATION_KEY,
        "input_ticker",
        "input_source",
        distance.alias("distance"),
        (distance < threshold).alias("is_match"),
        "shared_mean_bits",
        "shared_std_bits",
    )


def _pack_return_and_volatility_bits(prefix: str) -> list[Column]:
    """Pack the return bits and the volatility bits into separate columns."""
    n_months = (F.length("bit_string") / 2).cast("int")
    return [
        pack_bits(F.left("bit_string", n_months)).alias(f"{prefix}_mean"),
        pack_bits(F.right("bit_string", n_months)).alias(f"{prefix}_std"),
    ]


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ETFs that entered, left or changed rank in each portfolio's recommendations."""
    before = old.select(*RECOMMENDATION_KEY, F.col("etf_rank").alias("old_rank"))
    after = new.select(*RECOMMENDATION_KEY, F.col("etf_rank").alias("new_rank"))
    change_type = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .otherwise("moved")
    )
    return (
        before.join(after, RECOMMENDATION_KEY, "full")
        .filter(~F.equal_null("old_rank", "new_rank"))
        .select(
            *RECOMMENDATION_KEY,
            change_type.alias("change_type"),
            "old_rank",
            "new_rank",
        )
    )


def etf_reach(
    recommendations: DataFrame, holdings: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return the recommendation count, rank statistics and holder count of every indexed ETF."""
    recommendation_stats = recommendations.groupBy("etf_ticker").agg(
        F.count("*").alias("n_recommended"),
        F.count_if(F.col("etf_rank") == 1).alias("n_first"),
        F.avg("etf_rank").alias("mean_rank"),
    )
    holder_counts = (
        normalize_symbols(holdings)
        .groupBy(F.col("ticker").alias("etf_ticker"))
        .agg(F.count_distinct("portfolio_id").alias("n_holders"))
    )
    return (
        instruments.filter(is_etf())
        .select(F.col("ticker").alias("etf_ticker"))
        .join(recommendation_stats, "etf_ticker", "left")
        .join(holder_counts, "etf_ticker", "left")
        .fillna(0, ["n_recommended", "n_first", "n_holders"])
    )


def sector_agreement(
    recommendations: DataFrame, held: DataFrame, listings: DataFrame
) -> DataFrame:
    """Group portfolios by most frequent sector and compute the share of labelled recommendations in that sector."""
    sectors = listings.dropna(subset="sector").select(*INSTRUMENT_KEY, "sector")
    portfolios = most_frequent_sector(
        lookup_join(held, sectors, INSTRUMENT_KEY), "portfolio_id"
    )
    etf_sectors = sectors.filter(is_etf()).select(
        F.col("ticker").alias("etf_ticker"), "sector"
    )
    recommended = lookup_join(
        materialize(recommendations), etf_sectors, ["etf_ticker"], "left"
    )
    counts = (
        portfolios.select("portfolio_id", F.col("top_sector").alias("portfolio_sector"))
        .join(recommended, "portfolio_id", "left")
        .groupBy("portfolio_sector")
        .agg(
            F.count_distinct("portfolio_id").alias("n_portfolios"),
            F.count("etf_ticker").alias("n_recommendations"),
            F.count("sector").alias("n_labelled"),
            F.count_if(F.col("sector") == F.col("portfolio_sector")).alias("n_same"),
        )
    )
    return counts.withColumn("agreement", F.try_divide("n_same", "n_labelled"))


def threshold_coverage(
    holdings: DataFrame,
    index: SimilarityIndex,
    thresholds: Sequence[float] = THRESHOLDS,
    top_n: int = TOP_N,
) -> DataFrame:
    """For each threshold, count the portfolios with at least one recommendation and those with all ``top_n``.

    One search covers all thresholds, since only a portfolio's nearest and ``top_n``-th nearest ETFs are needed.
    """
    held = portfolio_holdings(holdings, index.instruments)
    nearest = top_targets(
        to_search_members(held, top_n, max(thresholds)), index.etfs, Scoring("min")
    )
    metrics = nearest.select("rank", "score")
    for name, df in {"n_portfolios": holdings, "n_resolved": held}.items():
        metrics = metrics.unionByName(
            df.agg(F.count_distinct("portfolio_id").alias(name)),
            allowMissingColumns=True,
        )
    coverage_exprs = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            total("n_portfolios").alias("n_portfolios"),
            total("n_resolved").alias("n_resolved"),
            F.count_if((F.col("rank") == 1) & (F.col("score") < threshold)).alias(
                "n_served"
            ),
            F.count_if((F.col("rank") == top_n) & (F.col("score") < threshold)).alias(
                "n_full"
            ),
        )
        for threshold in thresholds
    ]
    return metrics.agg(F.array(*coverage_exprs).alias("outcomes")).select(
        F.inline("outcomes")
    )
