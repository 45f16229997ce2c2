"""Clean daily bars, compute log returns and aggregate them into monthly statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize, stage
from marketlens.dataflow.skew import lookup_join, with_previous
from marketlens.functions.columns import finite_or_null, month_start, year_month
from marketlens.schemas import BAR_KEY, BAR_VALUES, INSTRUMENT_KEY, MONTHLY_VALUES

MONTHLY_PLACES = 6

# Columns used to pick the most complete version of a duplicated bar, in priority order.
VERSION_PRECEDENCE = [
    "volume",
    "close_price",
    "adj_close",
    "high_price",
    "low_price",
    "open_price",
]


@dataclass(frozen=True)
class CleaningRules:
    """Filters that select the bars and instruments used to compute returns.

    A bar is *valid* if it is dated on or after ``min_date`` and has a non-null ``price`` and positive volume.
    An instrument is *eligible* if it has at least ``min_days`` valid bars (one trading year by default).
    """

    min_date: date = date(2010, 1, 1)
    min_days: int = 252
    price: str = "close_price"

    def is_recent(self) -> Column:
        return F.col("trade_date") >= self.min_date

    def has_price(self) -> Column:
        return F.col(self.price).isNotNull()

    def is_traded(self) -> Column:
        return F.col("volume") > 0

    def is_valid(self) -> Column:
        return self.is_recent() & self.has_price() & self.is_traded()


DEFAULT_RULES = CleaningRules()


def log_returns(
    bars: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute log returns for eligible instruments, with one row per valid bar that has a return.

    Bars are filtered first, so a return spans any dropped days. Bars are not deduplicated.
    To avoid a scan, pass ``sizes`` with each instrument's bar count in ``group_size``.
    """
    returns = valid_returns(
        bars.select("trade_date", *INSTRUMENT_KEY, rules.price, "volume"),
        rules,
        sizes=sizes,
    )
    return returns.filter(F.col("group_size") >= rules.min_days).drop(
        "previous", "group_size"
    )


def minimal_log_returns(
    bars: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute the same rows as ``log_returns``, without the price and volume columns.

    Volume only breaks ties between bars with the same date and price, which does not affect this output.
    Dropping it shrinks the largest shuffle in most jobs by a third.
    """
    returns = valid_returns(
        bars.select(*BAR_KEY, rules.price), rules, tie_breaks=(), sizes=sizes
    )
    return returns.filter(F.col("group_size") >= rules.min_days).select(
        *BAR_KEY, "log_return"
    )


class ReturnHistory:
    """Log returns that are computed once and support point-in-time queries.

    Later bars never change a return, only an instrument's eligibility. A single aggregation provides the
    eligibility counts for all ``days`` and the group sizes for the return window. Querying any other
    date requires an additional aggregation.
    """

    def __init__(
        self,
        bars: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        days: Sequence[date] = (),
    ):
        self._valid_bars = bars.filter(rules.is_valid())
        self._min_days = rules.min_days
        self._days = sorted(set(days))
        self._counts = (
            materialize(_count_bars(bars, rules, self._days)) if days else None
        )
        self.returns = stage(
            minimal_log_returns(bars, rules, sizes=self._counts), "returns"
        )

    def before(self, day: date) -> DataFrame:
        """Return the equivalent of ``minimal_log_returns`` applied to the bars dated before ``day``."""
        prior_returns = self.returns.filter(F.col("trade_date") < day)
        return lookup_join(
            prior_returns, self.eligible_before(day), INSTRUMENT_KEY, "left_semi"
        )

    def eligible_before(self, day: date) -> DataFrame:
        """Return the instruments with at least ``min_days`` valid bars dated before ``day``."""
        if day in self._days:
            return self._counts.filter(
                F.col(f"n_before_{day}") >= self._min_days
            ).select(*INSTRUMENT_KEY)
        counts = (
            self._valid_bars.filter(F.col("trade_date") < day)
            .groupBy(*INSTRUMENT_KEY)
            .count()
        )
        return materialize(
            counts.filter(F.col("count") >= self._min_days).select(*INSTRUMENT_KEY)
        )


def _count_bars(
    bars: DataFrame, rules: CleaningRules, days: Sequence[date]
) -> DataFrame:
    """Count each instrument's total bars (``group_size``) and its valid bars before each date in ``days``."""
    valid_counts = [
        F.count_if(rules.is_valid() & (F.col("trade_date") < day)).alias(
            f"n_before_{day}"
        )
        for day in days
    ]
    return bars.groupBy(*INSTRUMENT_KEY).agg(
        F.count("*").alias("group_size"), *valid_counts
    )


def valid_returns(
    bars: DataFrame,
    rules: CleaningRules,
    tie_breaks: Sequence[str] = ("volume",),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the valid bars whose current and ``previous`` prices are positive, with their ``log_return``.

    No minimum history is enforced; ``group_size`` is the instrument's valid bar count. Bars on the same
    date are sorted by price, then ``tie_breaks``, so the result is independent of input order. Skewed
    instruments are detected from ``sizes`` if given, or else from the unfiltered bars, which requires
    scanning only the two key columns.
    """
    price_col = rules.price
    valid_bars = bars.filter(rules.is_valid())
    lagged = with_previous(
        valid_bars,
        INSTRUMENT_KEY,
        ["trade_date", price_col, *tie_breaks],
        price_col,
        measured=bars,
        sizes=sizes,
    )
    both_positive = (F.col(price_col) > 0) & (F.col("previous") > 0)
    log_return = F.when(both_positive, F.log(F.try_divide(price_col, "previous")))
    return lagged.withColumn("log_return", log_return).filter(
        F.col("log_return").isNotNull()
    )


def monthly_statistics(returns: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of returns per instrument and month, or 0 if undefined."""
    monthly_stats = returns.groupBy(
        *INSTRUMENT_KEY, month_start("trade_date").alias("month")
    ).agg(
        F.avg("log_return").alias("monthly_mean_ret"),
        F.stddev_samp("log_return").alias("monthly_std_ret"),
    )
    rounded_cols = [
        F.coalesce(F.round(finite_or_null(col_name), MONTHLY_PLACES), F.lit(0.0)).alias(
            col_name
        )
        for col_name in MONTHLY_VALUES
    ]
    return monthly_stats.select(
        *INSTRUMENT_KEY, year_month("month").alias("year_month"), *rounded_cols
    )


def deduplicate_daily_bars(
    bars: DataFrame, values: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Deduplicate bars by instrument and date, keeping the ``values`` columns of the most complete version.

    Volume accumulates during the day, so the highest takes precedence. Numbers rank above NaN, and NaN
    above null. Bars with a null date are dropped. ``n_versions`` is the number of input rows per key.
    """
    sort_keys = []
    for col_name in VERSION_PRECEDENCE[
        : max(map(VERSION_PRECEDENCE.index, values)) + 1
    ]:
        is_number = F.col(col_name).isNotNull() & ~F.isnan(col_name)
        sort_keys += [is_number.alias(f"has_{col_name}"), F.col(col_name)]
    grouped = bars.filter(F.col("trade_date").isNotNull()).groupBy(*BAR_KEY)
    deduped = grouped.agg(
        F.max(F.struct(*sort_keys)).alias("best"), F.count("*").alias("n_versions")
    )
    return deduped.select(
        *BAR_KEY,
        *[F.col("best")[col_name].alias(col_name) for col_name in values],
        "n_versions",
    )
