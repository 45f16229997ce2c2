"""Resolve the latest bar updates and plan the minimal incremental recomputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import (
    lookup_join,
    bloom_filter_by_keys,
    top_n_per_group,
    unbounded_window,
)
from marketlens.functions.columns import any_of, month_start, total, year_month
from marketlens.operators.returns import CleaningRules, valid_returns
from marketlens.schemas import BAR_KEY, INSTRUMENT_KEY, MONTH_KEY, MONTHLY_VALUES

INSTRUMENT_MONTH_KEY = [*INSTRUMENT_KEY, "month"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest published update per bar key, breaking ties by highest ID. Undated updates are dropped."""
    latest_first = [F.desc("published_at"), F.desc("update_id")]
    return top_n_per_group(
        updates.dropna(subset="trade_date"), BAR_KEY, latest_first, 1
    ).drop("rank")


def apply_updates(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``bars``. The latest update per bar key upserts or deletes all bars with that key."""
    latest = materialize(latest_updates(updates))
    unchanged_bars = lookup_join(bars, latest.select(*BAR_KEY), BAR_KEY, "left_anti")
    return unchanged_bars.unionByName(
        latest.filter(~F.col("is_delete")).select(bars.columns)
    )


def new_instrument_bars(
    bars: DataFrame, updates: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the updated bars of instruments that appear in ``updates`` but not in ``known``."""
    new_keys = materialize(
        updates.select(*INSTRUMENT_KEY)
        .distinct()
        .join(known, INSTRUMENT_KEY, "left_anti")
    )
    matched_bars, matched_updates = (
        lookup_join(df, new_keys, INSTRUMENT_KEY, "left_semi") for df in [bars, updates]
    )
    return materialize(apply_updates(matched_bars, matched_updates))


def valid_bar_counts(
    bars: DataFrame, rules: CleaningRules, with_invalid: bool = False
) -> DataFrame:
    """Count valid bars as ``n_valid`` per instrument and ``month``, so a refresh can be planned without the bars.

    Months with no valid bars are omitted. ``with_invalid`` adds ``n_bars``, which counts all bars;
    each instrument's invalid bars are counted in a row with a null month.
    """
    grouped = bars.groupBy(
        *INSTRUMENT_KEY,
        F.when(rules.is_valid(), month_start("trade_date")).alias("month"),
    )
    counts = grouped.agg(F.count("*").alias("n_bars"))
    counts = counts.withColumn(
        "n_valid", F.when(F.isnull("month"), 0).otherwise(F.col("n_bars"))
    )
    return (
        counts if with_invalid else counts.filter(F.isnotnull("month")).drop("n_bars")
    )


def history_sizes(counts: DataFrame) -> DataFrame:
    """Return each instrument's bar count as ``group_size``, given ``valid_bar_counts(..., with_invalid=True)``."""
    return counts.groupBy(*INSTRUMENT_KEY).agg(F.sum("n_bars").alias("group_size"))


def plan_refresh(
    counts: DataFrame, updates: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the months to read for each instrument after ``updates``, given the pre-update ``counts``.

    ``is_stale`` flags months whose returns may have changed: each updated month, and the instrument's
    next month with a valid bar, whose first return depends on it. If the updates could change the
    instrument's eligibility, all its months are stale. The month before a stale one is read for its
    last close. ``stays_eligible`` is true if the months without updates already meet the minimum history.
    """
    updated = updates.filter(rules.is_recent()).select(
        *INSTRUMENT_KEY, month_start("trade_date").alias("month")
    )
    monthly_counts = (
        counts.unionByName(updated, allowMissingColumns=True)
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .agg(
            total("n_valid").alias("n_valid"),
            F.count_if(F.isnull("n_valid")).alias("n_updates"),
        )
    )
    n_valid = F.col("n_valid")
    is_updated = F.col("n_updates") > 0
    is_stale = F.col("is_stale")
    by_month = Window.partitionBy(*INSTRUMENT_KEY).orderBy("month")
    instrument_window = unbounded_window(by_month)
    stays_eligible = (
        F.sum(F.when(is_updated, 0).otherwise(n_valid)).over(instrument_window)
        >= rules.min_days
    )
    may_be_eligible = (
        F.sum(n_valid + F.col("n_updates")).over(instrument_window) >= rules.min_days
    )
    needs_full_refresh = (
        F.bool_or(is_updated).over(instrument_window)
        & may_be_eligible
        & ~stays_eligible
    )
    prev_updated = F.lag(is_updated, default=False).over(by_month)
    return (
        monthly_counts.withColumns(
            {
                "is_stale": is_updated | prev_updated | needs_full_refresh,
                "stays_eligible": stays_eligible,
            }
        )
        .withColumn(
            "is_read", is_stale | F.lead(is_stale, default=False).over(by_month)
        )
        .filter("is_read")
        .select(
            *INSTRUMENT_MONTH_KEY,
            year_month("month").alias("year_month"),
            "is_stale",
            "stays_eligible",
        )
    )


def bars_covering_months(bars: DataFrame, month_keys: DataFrame) -> DataFrame:
    """Add a ``month`` column and Bloom-filter the bars by the materialized (ticker, source, month) keys.

    False positives may include a few extra months, always in full.
    """
    return bloom_filter_by_keys(
        bars.withColumn("month", month_start("trade_date")),
        month_keys,
        INSTRUMENT_MONTH_KEY,
    )


def recompute_returns(
    bars: DataFrame, plan: DataFrame, rules: CleaningRules, counts: DataFrame
) -> DataFrame:
    """Recompute returns for the plan's stale months from the updated ``bars``, and add ``is_eligible``.

    ``bars`` must cover the plan's months. Extra months don't affect the result, because the plan includes
    the month before each stale one and all months of any instrument whose eligibility may change.
    ``counts`` is ``valid_bar_counts(bars, rules, with_invalid=True)``, used to size the window and the join.
    """
    sizes = counts.withColumnRenamed("n_valid", "group_size")
    stale = plan.filter("is_stale").drop("is_stale")
    returns = lookup_join(
        valid_returns(bars, rules, sizes=history_sizes(counts)),
        stale,
        INSTRUMENT_MONTH_KEY,
        sizes=sizes,
    )
    return returns.withColumn(
        "is_eligible", F.col("stays_eligible") | (F.col("group_size") >= rules.min_days)
    )


def monthly_changes(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Diff two monthly statistics tables, returning the inserts, updates and deletes with their new values."""
    old_prefixed = old_stats.withColumnsRenamed(
        {name: f"old_{name}" for name in MONTHLY_VALUES}
    )
    change_type = (
        F.when(F.isnull("old_monthly_mean_ret"), "insert")
        .when(F.isnull("monthly_mean_ret"), "delete")
        .otherwise("update")
    )
    return (
        new_stats.join(old_prefixed, MONTH_KEY, "full")
        .filter(any_of(~F.equal_null(name, f"old_{name}") for name in MONTHLY_VALUES))
        .select(*MONTH_KEY, *MONTHLY_VALUES, change_type.alias("change_type"))
    )
