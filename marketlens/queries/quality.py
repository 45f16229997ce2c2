"""Queries that profile and validate the stored bars and their returns."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profiling, validation
from marketlens.queries.inputs import load_stored_bars, compute_returns
from marketlens.sources.tables import read_table


def raw_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row count, distinct ticker count and date range of the raw bars."""
    return profiling.raw_overview(ticker_statistics(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw bars."""
    return profiling.null_profile(load_stored_bars(spark, tables_dir))


def ticker_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the raw bar count, volume and price statistics, and date range per instrument."""
    return profiling.ticker_statistics(load_stored_bars(spark, tables_dir))


def history_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the distribution of raw bar counts across instruments as a completeness check."""
    return profiling.history_distribution(ticker_statistics(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row and ticker counts before and after cleaning, plus the remaining asset classes and date range."""
    return profiling.cleaning_report(
        ticker_statistics(spark, tables_dir), compute_returns(spark, tables_dir)
    )


def return_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of the daily log returns."""
    return profiling.return_distribution(compute_returns(spark, tables_dir))


def repeated_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate (ticker, trade_date) keys in the stored bars."""
    return validation.find_duplicate_bar_keys(load_stored_bars(spark, tables_dir))


def bar_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bars per instrument that violate column constraints or the market calendar."""
    calendar = read_table(spark, tables_dir, "market_calendar")
    return validation.bar_rule_violations(load_stored_bars(spark, tables_dir), calendar)


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps of five or more trading days (halts or missing data) that one daily return would silently span."""
    calendar = read_table(spark, tables_dir, "market_calendar")
    return validation.trading_gaps(load_stored_bars(spark, tables_dir), calendar)


def approx_ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct ticker counts per month, per year and overall to identify sparse periods."""
    return profiling.ticker_coverage(load_stored_bars(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per asset class and year."""
    return profiling.return_quantiles(compute_returns(spark, tables_dir))
