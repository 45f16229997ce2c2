"""Data profiling reports for raw bars, cleaned returns and the impact of the cleaning rules."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    finite_or_null,
    is_etf,
    is_finite,
    is_stock,
    month_start,
    total,
    year_month,
)
from marketlens.operators.returns import (
    DEFAULT_RULES,
    CleaningRules,
    minimal_log_returns,
)
from marketlens.schemas import INSTRUMENT_KEY

SKETCH_BITS = 14  # 2^14 registers give a standard error of 0.8%.
QUANTILE_ACCURACY = 10_000  # Relative rank error of 1/10,000.
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def null_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column. NaN does not count as null."""
    return df.agg(
        *[(F.count("*") - F.count(col_name)).alias(col_name) for col_name in df.columns]
    )


def ticker_statistics(bars: DataFrame) -> DataFrame:
    """Compute the bar count, volume and price statistics, and date range of each instrument's raw history.

    Reports that take ``ticker_stats`` are built from this table, so materializing it lets them share one
    scan of the bars. Otherwise, Spark prunes the columns that each report does not use.
    """
    return bars.groupBy(*INSTRUMENT_KEY).agg(
        F.count("*").alias("trading_days"),
        F.round(F.avg("volume")).alias("avg_volume"),
        F.round(F.stddev_samp("volume")).alias("std_volume"),
        *[
            F.round(agg_func("close_price"), 4).alias(f"{name}_close")
            for name, agg_func in {
                "avg": F.avg,
                "std": F.stddev_samp,
                "min": F.min,
                "max": F.max,
            }.items()
        ],
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
    )


def raw_overview(ticker_stats: DataFrame) -> DataFrame:
    """Return a single row with the total bar count, distinct ticker count and date range."""
    return ticker_stats.agg(
        total("trading_days").alias("total_rows"),
        F.count_distinct("ticker").alias("total_tickers"),
        F.min("start_date").alias("earliest"),
        F.max("end_date").alias("latest"),
    )


def history_distribution(ticker_stats: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the number of bars per instrument."""
    return ticker_stats.agg(
        F.count("*").alias("n_instruments"),
        F.avg("trading_days").alias("mean_days"),
        F.stddev_samp("trading_days").alias("stddev_days"),
        F.min("trading_days").alias("min_days"),
        F.max("trading_days").alias("max_days"),
    )


def return_distribution(returns: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the finite returns.

    Non-finite values are counted separately so that a NaN cannot propagate into the aggregates.
    """
    finite_return = finite_or_null("log_return")
    return returns.agg(
        F.count("*").alias("n_returns"),
        (F.count("*") - F.count(finite_return)).alias("n_not_finite"),
        F.avg(finite_return).alias("mean_return"),
        F.stddev_samp(finite_return).alias("stddev_return"),
        F.min(finite_return).alias("min_return"),
        F.max(finite_return).alias("max_return"),
    )


def cleaning_report(ticker_stats: DataFrame, returns: DataFrame) -> DataFrame:
    """Return a single row comparing the raw bars with the cleaned returns derived from them."""
    combined = ticker_stats.select(
        *INSTRUMENT_KEY, "trading_days", F.lit(False).alias("is_clean")
    ).unionByName(
        returns.select(*INSTRUMENT_KEY, F.lit(True).alias("is_clean"), "trade_date"),
        allowMissingColumns=True,
    )
    is_clean = F.col("is_clean")
    per_ticker = combined.groupBy("ticker").agg(
        total("trading_days").alias("n_raw"),
        F.count_if(is_clean).alias("n_clean"),
        F.bool_or(is_clean & is_stock()).alias("is_clean_stock"),
        F.bool_or(is_clean & is_etf()).alias("is_clean_etf"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_ticker.agg(
        total("n_raw").alias("raw_rows"),
        F.count_if(F.col("n_raw") > 0).alias("raw_tickers"),
        total("n_clean").alias("clean_rows"),
        F.count_if(F.col("n_clean") > 0).alias("clean_tickers"),
        F.count_if("is_clean_stock").alias("stock_tickers"),
        F.count_if("is_clean_etf").alias("etf_tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def cleaning_funnel(bars: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count the bars dropped by each cleaning step and the resulting returns, per instrument."""
    step_counts = bars.groupBy(*INSTRUMENT_KEY).agg(
        F.count("*").alias("n_bars"),
        F.count_if(rules.is_recent()).alias("n_recent"),
        F.count_if(rules.is_recent() & rules.has_price()).alias("n_priced"),
        F.count_if(rules.is_valid()).alias("n_valid"),
    )
    return_counts = (
        minimal_log_returns(bars, rules)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.count("*").alias("n_returns"))
    )
    n_valid = F.col("n_valid")
    n_returns = F.coalesce("n_returns", F.lit(0))
    is_eligible = n_valid >= rules.min_days
    return step_counts.join(return_counts, INSTRUMENT_KEY, "left").select(
        *INSTRUMENT_KEY,
        "n_bars",
        (F.col("n_bars") - F.col("n_recent")).alias("n_early"),
        (F.col("n_recent") - F.col("n_priced")).alias("n_no_close"),
        (F.col("n_priced") - n_valid).alias("n_not_traded"),
        F.when(is_eligible, 0).otherwise(n_valid).alias("n_short_history"),
        F.when(is_eligible, n_valid - n_returns).otherwise(0).alias("n_no_return"),
        n_returns.alias("n_kept"),
        is_eligible.alias("is_eligible"),
    )


def cleaning_parameter_grid(
    bars: DataFrame,
    min_dates: Sequence[date],
    min_days: Sequence[int],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the eligible universe size for each combination of ``min_dates`` and ``min_days`` in one scan."""
    valid_bars = bars.filter(replace(rules, min_date=min(min_dates)).is_valid())
    counts = F.array(
        *[F.count_if(F.col("trade_date") >= min_date) for min_date in min_dates]
    )
    history_lengths = valid_bars.groupBy(*INSTRUMENT_KEY).agg(
        counts.alias("bars_since")
    )

    grid_exprs = []
    for position, min_date in enumerate(min_dates):
        n_bars = F.col("bars_since")[position]
        for days in min_days:
            is_eligible = n_bars >= max(days, 1)
            grid_exprs.append(
                F.struct(
                    F.lit(min_date).alias("min_date"),
                    F.lit(days).alias("min_days"),
                    F.count_if(is_eligible).alias("n_instruments"),
                    F.count_if(is_eligible & is_etf()).alias("n_etfs"),
                    total(F.when(is_eligible, n_bars)).alias("n_bars"),
                )
            )
    return history_lengths.agg(F.array(*grid_exprs).alias("grid")).select(
        F.inline("grid")
    )


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Count bars and approximate distinct tickers per source and period (month, year and ``all``).

    Monthly HyperLogLog sketches are merged into the longer periods to avoid rescanning the bars.
    """
    monthly_sketches = (
        bars.filter(F.col("trade_date").isNotNull())
        .groupBy("source", month_start("trade_date").alias("month"))
        .agg(
            F.count("*").alias("n_bars"),
            F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_BITS).alias("sketch"),
        )
    )
    period_names = F.array(
        year_month("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    period_sketches = (
        monthly_sketches.withColumn("period_name", F.explode(period_names))
        .groupBy("source", "period_name")
        .agg(F.sum("n_bars").alias("n_bars"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # Self-union for determinism: a merged sketch is estimated from its registers alone, regardless of row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return period_sketches.select(
        "source", "period_name", "n_bars", estimate.alias("approx_tickers")
    )


def return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the finite returns per source and year, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = (
        returns.filter(is_finite("log_return"))
        .groupBy("source", F.year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx("log_return", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = yearly_quantiles.select(
        "*", F.explode(percentile_map).alias("percent_level", "approx_return")
    )
    return exploded.select(
        "source", "trade_year", "percent_level", "n_returns", "approx_return"
    )
