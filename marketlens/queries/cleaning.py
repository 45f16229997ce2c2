"""Queries that clean the stored bars and report the effects of cleaning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profiling, returns, validation
from marketlens.queries.inputs import load_stored_bars, compute_returns

GRID_MIN_DATES = [date(year, 1, 1) for year in range(2009, 2013)]
GRID_MIN_DAYS = [126, 252, 504]


def clean_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily log returns since 2010 for instruments with at least a year of traded bars.

    These returns are the input to all downstream jobs.
    """
    return returns.log_returns(load_stored_bars(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bars removed by each cleaning rule per instrument, and flag whether enough history remains."""
    return profiling.cleaning_funnel(load_stored_bars(spark, tables_dir))


def cleaning_parameter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size of the cleaned universe for each combination of minimum date and minimum history."""
    return profiling.cleaning_parameter_grid(
        load_stored_bars(spark, tables_dir), GRID_MIN_DATES, GRID_MIN_DAYS
    )


def final_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate repeated and intraday versions of each daily bar, keeping the most complete one."""
    return returns.deduplicate_daily_bars(load_stored_bars(spark, tables_dir))


def adjusted_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute log returns from the adjusted close, so splits and dividends don't appear as losses."""
    return returns.log_returns(
        load_stored_bars(spark, tables_dir), returns.CleaningRules(price="adj_close")
    )


def split_distorted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days where the unadjusted and adjusted returns diverge, such as after a stock split."""
    return validation.split_distorted_returns(load_stored_bars(spark, tables_dir))


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find returns over six standard deviations from their instrument's mean, which would dominate its volatility."""
    return validation.return_outliers(compute_returns(spark, tables_dir))
