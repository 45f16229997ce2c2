"""Data quality checks for price history errors that would silently distort returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize, stage
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.columns import any_of, finite_or_null, is_finite, month_start
from marketlens.operators.returns import (
    DEFAULT_RULES,
    CleaningRules,
    deduplicate_daily_bars,
)
from marketlens.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUES,
    INSTRUMENT_KEY,
    PRICE_COLUMNS,
)


def find_duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Find duplicate (ticker, trade_date) keys and classify the cause. Only those keys' values are shuffled."""
    ticker_date_key = ["ticker", "trade_date"]
    key_counts = (
        bars.filter(F.col("trade_date").isNotNull()).groupBy(*ticker_date_key).count()
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("count") > 1).select(*ticker_date_key)
    )
    versions = (
        lookup_join(bars, duplicate_keys, ticker_date_key, "left_semi")
        .groupBy(*BAR_COLUMNS)
        .count()
    )
    per_source = versions.groupBy(*BAR_KEY).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    per_day = per_source.groupBy(*ticker_date_key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_sources"),
        F.sum("n_versions").alias("n_versions"),
    )
    cause = (
        F.when(F.col("n_sources") > 1, "two_sources")
        .when(F.col("n_versions") > 1, "conflict")
        .otherwise("copy")
    )
    return per_day.withColumn("cause", cause)


def bar_rule_violations(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the number of violating bars and their date range, per instrument and violated rule."""
    calendar_days = calendar.select(
        F.col("calendar_date").alias("trade_date"), "is_open"
    )
    rules = _bar_rules()
    violated_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    return (
        lookup_join(bars, calendar_days, ["trade_date"], "left")
        .filter(any_of(rules.values()))
        .select(*BAR_KEY, F.explode(violated_rules).alias("rule_name"))
        .groupBy(*INSTRUMENT_KEY, "rule_name")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def _bar_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a bar violates the rule."""
    high = finite_or_null("high_price")
    low = finite_or_null("low_price")
    open_and_close = [finite_or_null("open_price"), finite_or_null("close_price")]
    return {
        "missing_value": any_of(F.isnull(name) for name in ["trade_date", *BAR_VALUES]),
        "not_finite": any_of(~is_finite(name) for name in BAR_VALUES),
        "closed_day": F.col("trade_date").isNotNull()
        & ~F.coalesce("is_open", F.lit(False)),
        "price_not_positive": any_of(
            finite_or_null(name) <= 0 for name in PRICE_COLUMNS
        ),
        "negative_volume": finite_or_null("volume") < 0,
        "outside_range": (high < low)
        | any_of((price > high) | (price < low) for price in open_and_close),
    }


def trading_gaps(
    bars: DataFrame,
    calendar: DataFrame,
    min_missed_days: int = 5,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Find gaps of at least ``min_missed_days`` trading days between an instrument's consecutive valid bars.

    Dates are grouped into buckets too short to contain a gap, and only each bucket's first and last
    valid dates are shuffled. Each instrument's window partition is therefore bounded by its date range.
    """
    date_bucket = F.floor(F.unix_date("trade_date") / (min_missed_days + 1))
    candidate_gaps = (
        bars.filter(rules.is_valid())
        .groupBy(*INSTRUMENT_KEY, date_bucket)
        .agg(
            F.min("trade_date").alias("first_after"),
            F.max("trade_date").alias("last_date"),
        )
        .withColumn(
            "last_before",
            F.lag("last_date").over(
                Window.partitionBy(*INSTRUMENT_KEY).orderBy("first_after")
            ),
        )
        .filter(F.datediff("first_after", "last_before") > min_missed_days)
    )

    # Equi-join on the months each gap spans to avoid a range join against the calendar.
    gap_months = F.sequence(
        month_start("last_before"),
        month_start("first_after"),
        F.expr("interval 1 month"),
    )
    open_days = (
        calendar.filter("is_open")
        .groupBy(month_start("calendar_date").alias("month"))
        .agg(F.collect_set("calendar_date").alias("open_days"))
    )
    missed_dates = F.filter(
        "open_days",
        lambda day: (day > F.col("last_before")) & (day < F.col("first_after")),
    )
    return (
        lookup_join(
            candidate_gaps.withColumn("month", F.explode(gap_months)),
            open_days,
            ["month"],
        )
        .groupBy(*INSTRUMENT_KEY, "last_before", "first_after")
        .agg(F.sum(F.size(missed_dates)).alias("missed_days"))
        .filter(F.col("missed_days") >= min_missed_days)
    )


def split_distorted_returns(
    bars: DataFrame, tolerance: float = 0.1, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find days where the unadjusted and adjusted log returns differ by more than ``tolerance``.

    ``implied_ratio`` is about 2 after a two-for-one split. Bars are deduplicated to one per day, so each
    instrument's window partition is bounded by its date range.
    """
    value_columns = ["close_price", "adj_close", "volume"]
    daily_bars = deduplicate_daily_bars(bars.filter(rules.is_recent()), value_columns)
    for name in value_columns:
        daily_bars = daily_bars.filter(finite_or_null(name) > 0)
    by_date = Window.partitionBy(*INSTRUMENT_KEY).orderBy("trade_date")

    def log_return(price_column: str) -> Column:
        return F.log(F.col(price_column) / F.lag(price_column).over(by_date))

    returns = daily_bars.select(
        *BAR_KEY,
        log_return("close_price").alias("close_return"),
        log_return("adj_close").alias("adjusted_return"),
    )
    difference = F.col("adjusted_return") - F.col("close_return")
    return returns.filter(F.abs(difference) > tolerance).withColumn(
        "implied_ratio", F.exp(difference)
    )


def return_outliers(returns: DataFrame, max_z_score: float = 6.0) -> DataFrame:
    """Find finite returns more than ``max_z_score`` standard deviations from their instrument's mean."""
    finite_returns = stage(
        returns.filter(is_finite("log_return")).select(*BAR_KEY, "log_return"),
        "finite-returns",
    )
    stats = finite_returns.groupBy(*INSTRUMENT_KEY).agg(
        F.avg("log_return").alias("mean"),
        F.stddev_samp("log_return").alias("deviation"),
        F.min("log_return").alias("lowest"),
        F.max("log_return").alias("highest"),
    )

    def z_score(name: str) -> Column:
        return F.try_divide(F.col(name) - F.col("mean"), "deviation")

    has_variance = F.col("lowest") < F.col("highest")
    affected_stats = stats.filter(
        has_variance
        & (F.greatest(z_score("highest"), -z_score("lowest")) > max_z_score)
    )
    return (
        lookup_join(finite_returns, materialize(affected_stats), INSTRUMENT_KEY)
        .select(*BAR_KEY, "log_return", z_score("log_return").alias("z_score"))
        .filter(F.abs("z_score") > max_z_score)
    )


def reconcile_closes(downloaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Count days with matching, mismatched or missing closes within each downloaded instrument's date range.

    A day matches if both sides have the same set of distinct closes, so duplicates are ignored.
    """

    def select_closes(bars: DataFrame, in_file: bool) -> DataFrame:
        non_null_bars = bars.dropna(subset=["trade_date", "close_price"])
        return non_null_bars.select(
            *BAR_KEY, "close_price", F.lit(in_file).alias("in_file")
        )

    file_closes = stage(select_closes(downloaded, True), "file-closes")
    min_date, max_date = file_closes.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    stored_closes = select_closes(
        stored.filter(F.col("trade_date").between(min_date, max_date)), False
    )

    in_file = F.col("in_file")
    in_store = F.col("in_store")
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY)
    file_date = F.when(in_file, F.col("trade_date"))
    daily_comparison = (
        file_closes.unionByName(stored_closes)
        .groupBy(*BAR_KEY, "close_price")
        .agg(F.bool_or(in_file).alias("in_file"), F.bool_or(~in_file).alias("in_store"))
        .groupBy(*BAR_KEY)
        .agg(
            F.bool_and(in_file & in_store).alias("is_same"),
            F.bool_or(in_file).alias("in_file"),
            F.bool_or(in_store).alias("in_store"),
        )
        .withColumns(
            {
                "first_date": F.min(file_date).over(instrument_window),
                "last_date": F.max(file_date).over(instrument_window),
            }
        )
        .filter(F.col("trade_date").between(F.col("first_date"), F.col("last_date")))
    )
    return daily_comparison.groupBy(*INSTRUMENT_KEY, "first_date", "last_date").agg(
        F.count_if("is_same").alias("n_same"),
        F.count_if(in_file & in_store & ~F.col("is_same")).alias("n_different"),
        F.count_if(~in_store).alias("n_only_file"),
        F.count_if(~in_file).alias("n_only_stored"),
    )
