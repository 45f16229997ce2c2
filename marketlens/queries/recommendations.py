"""Queries that generate and evaluate ETF recommendations for portfolios."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import new_work_folder
from marketlens.operators import co_holdings, insights, recommend
from marketlens.operators.backtest import backtest
from marketlens.operators.clusters import sweep_clusters
from marketlens.operators.cover import greedy_etf_cover
from marketlens.operators.features import Universe
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.returns import ReturnHistory
from marketlens.operators.similarity import Search, SimilarityIndex, indexed_instruments
from marketlens.plans.recommend_etfs import save_recommendations
from marketlens.plans.saved_models import (
    INDEX_FOLDER,
    recommend_from_saved_index,
    save_index,
)
from marketlens.queries.inputs import (
    load_stored_bars,
    build_similarity_index,
    build_universe,
)
from marketlens.sources.tables import read_table

# Simulates user input: mixed case, one duplicate and one unknown symbol.
EXAMPLE_SYMBOLS = ["tkazqv", "TKEZRW", "Tkozpx", "TKAZQV", "NOSUCH"]
BACKTEST_START = date(2013, 1, 1)

log = logging.getLogger(__name__)


def recommend_one_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend the ETFs most similar to a single example portfolio's holdings."""
    result = recommend.recommend_for_symbols(
        EXAMPLE_SYMBOLS, build_similarity_index(spark, tables_dir)
    )
    log.info("Symbols found: %s", ", ".join(result.found) or "none")
    return result.recommendations


def recommend_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the top ten ETFs per portfolio by exact distance, write them to CSV and read them back."""
    _, recommendations = _recommend(
        spark, tables_dir, build_similarity_index(spark, tables_dir)
    )
    return save_recommendations(recommendations, new_work_folder(spark, "output"))


def recommend_portfolios_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ETFs by approximate search, scoring only the index cells nearest to the holdings."""
    _, recommendations = _recommend(
        spark, tables_dir, build_similarity_index(spark, tables_dir, Search.APPROXIMATE)
    )
    return recommendations


def recommend_portfolios_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ETFs by MinHash LSH, matching each holding only to ETFs that share a hash value with it."""
    _, recommendations = _recommend(
        spark, tables_dir, build_similarity_index(spark, tables_dir, Search.MINHASH)
    )
    return recommendations


def recommend_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process a batch of requests against a saved index, each with its own symbols, top-N limit and threshold."""
    output_dir = output_dir or new_work_folder(spark, "output")
    index_dir = f"{output_dir}/{INDEX_FOLDER}"
    save_index(build_universe(spark, tables_dir), index_dir)
    return recommend_from_saved_index(
        read_table(spark, tables_dir, "etf_requests"), index_dir, output_dir
    )


def recommend_outside_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend similar ETFs outside a portfolio's current clusters, for diversification."""
    universe = build_universe(spark, tables_dir)
    return recommend.recommend_outside_clusters(
        read_table(spark, tables_dir, "holdings"),
        indexed_instruments(universe.behaviour_bits()),
        sweep_clusters(universe.vectors()).clustered(),
    )


def recommend_by_all_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank ETFs by distance to all of a portfolio's holdings, including those beyond the match threshold."""
    index = build_similarity_index(spark, tables_dir)
    return recommend.recommend_by_all_holdings(
        _load_holdings(spark, tables_dir, index.instruments), index
    )


def recommend_by_return_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ETFs with positive returns in the same months as the holdings, regardless of the universe average."""
    _, recommendations = _recommend(
        spark,
        tables_dir,
        SimilarityIndex.build(build_universe(spark, tables_dir).gain_bits()),
    )
    return recommendations


def etf_cover_per_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use greedy set cover to select a few ETFs that together match a portfolio's holdings."""
    index = build_similarity_index(spark, tables_dir)
    return greedy_etf_cover(_load_holdings(spark, tables_dir, index.instruments), index)


def recommend_from_co_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use collaborative filtering to recommend ten ETFs that a portfolio lacks but similar portfolios hold."""
    holdings = read_table(spark, tables_dir, "holdings")
    return co_holdings.recommend_from_co_holdings(
        holdings, read_table(spark, tables_dir, "listings")
    )


def threshold_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count portfolios with at least one recommendation, and with a full list, at thresholds from 0.3 to 0.7."""
    return insights.threshold_coverage(
        read_table(spark, tables_dir, "holdings"),
        build_similarity_index(spark, tables_dir),
    )


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the holdings each recommended ETF matches, attributing the similarity to returns or volatility."""
    index = build_similarity_index(spark, tables_dir)
    holdings, recommendations = _recommend(spark, tables_dir, index)
    return insights.explain(recommendations, holdings, index.instruments)


def etf_recommendation_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the portfolios each ETF is recommended to and the portfolios that already hold it."""
    index = build_similarity_index(spark, tables_dir)
    _, recommendations = _recommend(spark, tables_dir, index)
    return insights.etf_reach(
        recommendations, read_table(spark, tables_dir, "holdings"), index.instruments
    )


def recommendation_sector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure agreement between the sectors of portfolios and those of their recommended ETFs."""
    holdings, recommendations = _recommend(
        spark, tables_dir, build_similarity_index(spark, tables_dir)
    )
    return insights.sector_agreement(
        recommendations, holdings, read_table(spark, tables_dir, "listings")
    )


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest how well ETFs recommended from pre-2013 bars track each portfolio out of sample."""
    history = ReturnHistory(load_stored_bars(spark, tables_dir))
    train_universe = Universe.from_returns(history.before(BACKTEST_START))
    holdings, recommendations = _recommend(
        spark, tables_dir, SimilarityIndex.build(train_universe.behaviour_bits())
    )
    return backtest(
        recommendations,
        holdings,
        history.returns.filter(F.col("trade_date") >= BACKTEST_START),
    )


def _load_holdings(
    spark: SparkSession, tables_dir: str, instruments: DataFrame
) -> DataFrame:
    return portfolio_holdings(read_table(spark, tables_dir, "holdings"), instruments)


def _recommend(
    spark: SparkSession, tables_dir: str, index: SimilarityIndex
) -> tuple[DataFrame, DataFrame]:
    """Return the holdings found in ``index`` and the recommendations for all portfolios."""
    holdings = _load_holdings(spark, tables_dir, index.instruments)
    return holdings, recommend.recommend(holdings, index)
