"""Second pipeline job: read the saved returns and write clusters and ETF recommendations."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.concurrency import run_concurrently
from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.columns import is_etf
from marketlens.operators.clusters import (
    CLUSTER_COUNTS,
    ClusterSweep,
    cluster_composition,
    sweep_clusters,
)
from marketlens.operators.features import Universe
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.recommend import (
    THRESHOLD,
    TOP_N,
    create_holdings_table,
    recommend,
)
from marketlens.operators.similarity import Search, SimilarityIndex
from marketlens.plans.prepare_returns import DEFAULT_OUTPUT_DIR, load_returns
from marketlens.plans.reports import publish_reports
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.sources.outputs import save_csv

CLUSTERS_FOLDER = "ticker_clusters"
RECOMMENDATIONS_FOLDER = "recommendations"


@dataclass(frozen=True)
class RecommendationSettings:
    top_n: int = TOP_N
    threshold: float = THRESHOLD
    search: Search = Search.EXACT
    cluster_counts: Sequence[int] = CLUSTER_COUNTS


DEFAULT_SETTINGS = RecommendationSettings()


def recommend_for_named_portfolios(
    spark: SparkSession,
    portfolios: Mapping[str, Sequence[str]],
    output_dir: str = DEFAULT_OUTPUT_DIR,
    settings: RecommendationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a ``recommendations_NAME`` folder for each of a few portfolios, and return the union of the saved rows.

    Every folder is overwritten, so a portfolio with no matches keeps no stale results from an earlier run.
    """
    if not portfolios or not all(re.fullmatch(r"[\w-]+", name) for name in portfolios):
        raise ValueError(
            "Give at least one portfolio, each named with letters, digits, _ or -."
        )
    ranked_etfs = materialize(
        _cluster_and_recommend(
            create_holdings_table(spark, portfolios), output_dir, settings
        )
    )
    saved_dfs = []
    for name in portfolios:
        top_etfs = (
            ranked_etfs.filter(F.col("portfolio_id") == name)
            .orderBy("etf_rank")
            .limit(settings.top_n)
        )
        output_df = top_etfs.select("etf_ticker", "etf_cluster", "avg_distance")
        folder = f"{output_dir}/{RECOMMENDATIONS_FOLDER}_{name}"
        saved_dfs.append(
            save_csv(output_df, folder).select(F.lit(name).alias("portfolio"), "*")
        )
    return reduce(DataFrame.unionByName, saved_dfs)


def recommend_for_all_portfolios(
    holdings: DataFrame,
    output_dir: str = DEFAULT_OUTPUT_DIR,
    settings: RecommendationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a single ``recommendations`` folder for all portfolios in ``holdings``, and return the saved rows."""
    return save_recommendations(
        _cluster_and_recommend(holdings, output_dir, settings), output_dir
    )


def save_recommendations(recommendations: DataFrame, output_dir: str) -> DataFrame:
    return save_csv(recommendations, f"{output_dir}/{RECOMMENDATIONS_FOLDER}")


def save_clusters(sweep: ClusterSweep, output_dir: str) -> DataFrame:
    return save_csv(
        sweep.clustered().select(*INSTRUMENT_KEY, "cluster"),
        f"{output_dir}/{CLUSTERS_FOLDER}",
    )


def _cluster_and_recommend(
    holdings: DataFrame, output_dir: str, settings: RecommendationSettings
) -> DataFrame:
    """Save the clusters and reports, and rank ETFs. Cluster labels are informational and never used to filter."""
    returns = load_returns(holdings.sparkSession, output_dir)
    universe = Universe.from_returns(returns)

    def run_clustering() -> tuple[ClusterSweep, DataFrame]:
        sweep = sweep_clusters(universe.vectors(), settings.cluster_counts)
        return sweep, save_clusters(sweep, output_dir)

    def rank_etfs() -> tuple[DataFrame, DataFrame]:
        index = SimilarityIndex.build(universe.behaviour_bits(), settings.search)
        matched_holdings = portfolio_holdings(holdings, index.instruments)
        return matched_holdings, materialize(
            recommend(matched_holdings, index, settings.top_n, settings.threshold)
        )

    (sweep, clusters), (matched_holdings, ranked_etfs) = run_concurrently(
        holdings.sparkSession, run_clustering, rank_etfs
    )
    publish_reports(
        output_dir,
        feature_overview=returns.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.lit(len(universe.space.features)).alias("n_features"),
        ),
        silhouette_per_k=sweep.scores().coalesce(1),
        cluster_composition=cluster_composition(clusters),
        matched_holdings=matched_holdings.select("portfolio_id", *INSTRUMENT_KEY),
    )
    labels = clusters.filter(is_etf()).select(
        F.col("ticker").alias("etf_ticker"), F.col("cluster").alias("etf_cluster")
    )
    return lookup_join(ranked_etfs, labels, ["etf_ticker"]).select(
        *ranked_etfs.columns, "etf_cluster"
    )
