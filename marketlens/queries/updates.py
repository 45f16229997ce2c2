"""Queries that apply a batch of bar updates to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.features import Universe
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.insights import rank_changes
from marketlens.operators.recommend import recommend
from marketlens.operators.returns import minimal_log_returns
from marketlens.operators.similarity import SimilarityIndex
from marketlens.operators.updates import apply_updates
from marketlens.queries.inputs import build_price_store, load_stored_bars
from marketlens.sources.tables import read_table


def merge_bar_updates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge bar inserts, updates and deletes into the stored history and return the result."""
    store = build_price_store(spark, tables_dir, output_dir)
    updates = read_table(spark, tables_dir, "bar_updates")
    store.set_aside_undated(updates)
    store.apply(updates)
    return store.bars()


def refresh_cleaned_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored returns, recomputing only the months that the updates may affect."""
    store = build_price_store(spark, tables_dir)
    updates = read_table(spark, tables_dir, "bar_updates")
    store.build_returns()
    store.apply(updates)
    return store.returns()


def refresh_monthly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored monthly statistics and return the resulting inserts, updates and deletes."""
    store = build_price_store(spark, tables_dir)
    updates = read_table(spark, tables_dir, "bar_updates")
    store.build_monthly_statistics()
    return store.apply(updates)


def recommendation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ETFs added, removed or re-ranked in each portfolio's recommendations after the updates.

    New months and instruments shift every feature's mean, so the index is fully rebuilt.
    """

    def build_recommendations(bars: DataFrame) -> DataFrame:
        index = SimilarityIndex.build(
            Universe.from_returns(minimal_log_returns(bars)).behaviour_bits()
        )
        return recommend(
            portfolio_holdings(
                read_table(spark, tables_dir, "holdings"), index.instruments
            ),
            index,
        )

    stored_bars = load_stored_bars(spark, tables_dir)
    updated_bars = apply_updates(
        stored_bars, read_table(spark, tables_dir, "bar_updates")
    )
    return rank_changes(
        build_recommendations(stored_bars), build_recommendations(updated_bars)
    )
