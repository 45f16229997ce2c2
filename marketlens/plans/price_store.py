"""Store the price history and incrementally maintain its derived tables as bar updates arrive.

Build the derived tables you need; ``apply`` then keeps them all up to date. ``apply`` is idempotent,
so an interrupted call can be completed by retrying with the same updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.dataflow.scratch import materialize, stage
from marketlens.dataflow.skew import lookup_join_by_period
from marketlens.functions.columns import year_month
from marketlens.operators.returns import (
    DEFAULT_RULES,
    CleaningRules,
    minimal_log_returns,
    log_returns,
    monthly_statistics,
)
from marketlens.operators.updates import (
    INSTRUMENT_MONTH_KEY,
    bars_covering_months,
    history_sizes,
    monthly_changes,
    plan_refresh,
    recompute_returns,
    valid_bar_counts,
    latest_updates,
)
from marketlens.schemas import BAR_COLUMNS, BAR_KEY, INSTRUMENT_KEY, MONTH_KEY
from marketlens.sources.keyed_table import KeyedTable

STORED_RETURNS = f"{schemas.RETURNS_SCHEMA}, year_month string"
FEED_RETURNS = (
    "ticker string, source string, trade_date date, close_price double, previous_close double, "
    "log_return double, year_month string"
)
VALID_BAR_COUNTS = "ticker string, source string, month date, n_valid bigint"
REVISED_COLUMNS = ["trade_date", "close_price", "volume", "update_id"]


class PriceStore:
    """Bars and derived tables in one folder. Deletes leave tombstones so older updates can't restore a bar."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        if rules.price != DEFAULT_RULES.price:
            raise ValueError(f"The stored returns are those of {DEFAULT_RULES.price}.")
        self.rules = rules
        self._bars = KeyedTable(
            spark,
            f"{folder}/bars",
            schemas.BAR_UPDATES_SCHEMA,
            BAR_KEY,
            year_month("trade_date"),
        )
        self._undated = KeyedTable(
            spark,
            f"{folder}/undated_updates",
            schemas.BAR_UPDATES_SCHEMA,
            ["update_id"],
        )
        self._counts = KeyedTable(
            spark, f"{folder}/valid_bar_counts", VALID_BAR_COUNTS, INSTRUMENT_MONTH_KEY
        )
        self._returns = KeyedTable(
            spark, f"{folder}/returns", STORED_RETURNS, MONTH_KEY, F.col("year_month")
        )
        self._feed_returns = KeyedTable(
            spark, f"{folder}/feed_returns", FEED_RETURNS, MONTH_KEY
        )
        self._monthly = KeyedTable(
            spark, f"{folder}/monthly", schemas.MONTHLY_STATISTICS_SCHEMA, MONTH_KEY
        )

    def exists(self) -> bool:
        return self._bars.exists() or self._counts.exists()

    def load_history(self, bars: DataFrame) -> None:
        """Initialize a new store from ``bars`` without cleaning or deduplicating them."""
        if self.exists():
            raise FileExistsError(
                f"{self._bars.path} is in use already; load a new history into a new store."
            )
        default_metadata = {
            "update_id": F.lit(None),
            "published_at": F.lit(None),
            "is_delete": F.lit(False),
        }
        self._bars.overwrite(bars.withColumns(default_metadata))

    def build_returns(self) -> None:
        sizes = self._build_counts()
        returns = log_returns(self.bars(), self.rules, sizes)
        self._build(
            self._returns, returns.withColumn("year_month", year_month("trade_date"))
        )

    def build_monthly_statistics(self) -> None:
        sizes = self._build_counts()
        self._build(
            self._monthly,
            monthly_statistics(minimal_log_returns(self.bars(), self.rules, sizes)),
        )

    def build_feed_returns(self) -> None:
        """Start maintaining returns for bars that arrive from the feed, with no minimum history requirement."""
        self._build(self._feed_returns, self._feed_returns.read())

    def apply(self, updates: DataFrame) -> DataFrame | None:
        """Merge new and stored updates; the latest per bar key upserts or deletes all bars with that key.

        Returns the changes to the monthly statistics, or None if that table has not been built.
        """
        updated_keys = materialize(updates.select(*BAR_KEY).distinct())
        stored_updates = self._bars.rows_of(
            updated_keys, lambda rows: rows.filter(F.isnotnull("update_id"))
        )
        latest = stage(latest_updates(stored_updates.unionByName(updates)), "winners")
        self._bars.replace(latest, latest)
        return self._revise(latest) if self._counts.exists() else None

    def set_aside_undated(self, updates: DataFrame) -> None:
        """Quarantine updates with a null ``trade_date``, which ``apply`` ignores."""
        undated = updates.filter(F.isnull("trade_date")).distinct()
        self._undated.replace(undated, undated)

    def bars(self) -> DataFrame:
        """Return the current bars. ``update_id`` is null for bars that have never been updated."""
        return (
            self._bars.read()
            .filter(~F.col("is_delete"))
            .select(*BAR_COLUMNS, "update_id")
        )

    def undated_updates(self) -> DataFrame:
        return self._undated.read()

    def returns(self) -> DataFrame:
        return self._returns.read().drop("year_month")

    def feed_returns(self) -> DataFrame:
        return self._feed_returns.read().drop("year_month")

    def monthly_statistics(self) -> DataFrame:
        return self._monthly.read()

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to remove."""
        tables = [
            self._bars,
            self._undated,
            self._counts,
            self._returns,
            self._feed_returns,
            self._monthly,
        ]
        return [folder for table in tables for folder in table.superseded_folders()]

    def _build(self, table: KeyedTable, rows: DataFrame) -> None:
        self._build_counts()
        table.overwrite(rows)

    def _build_counts(self) -> DataFrame | None:
        """Build the counts table and return ``history_sizes`` from the same pass, or None if the table exists."""
        if self._counts.exists():
            return None
        counts = materialize(
            valid_bar_counts(self.bars(), self.rules, with_invalid=True)
        )
        self._counts.overwrite(counts.filter(F.isnotnull("month")))
        return history_sizes(counts)

    def _revise(self, applied_updates: DataFrame) -> DataFrame | None:
        """Refresh all derived tables with a single scan of the bars in the affected months.

        The counts are written last, so retrying an interrupted call produces the same refresh plan.
        """
        plan = materialize(
            plan_refresh(self._counts.read(), applied_updates, self.rules)
        )
        months = [
            row.year_month for row in plan.select("year_month").distinct().collect()
        ]
        affected = self._bars.read(
            months, lambda rows: bars_covering_months(rows, plan)
        )
        bars = stage(
            affected.filter(~F.col("is_delete")).select(
                *INSTRUMENT_MONTH_KEY, *REVISED_COLUMNS
            ),
            "revised-bars",
        )
        counts = materialize(valid_bar_counts(bars, self.rules, with_invalid=True))
        returns = recompute_returns(bars, plan, self.rules, counts)
        stale = plan.filter("is_stale")

        if self._returns.exists():
            self._returns.replace(stale, returns.filter("is_eligible"))
        if self._feed_returns.exists():
            feed_returns = returns.filter(F.isnotnull("update_id")).withColumnRenamed(
                "previous", "previous_close"
            )
            self._feed_returns.replace(stale, feed_returns)
        changes = (
            self._revise_monthly(stale, returns.filter("is_eligible"))
            if self._monthly.exists()
            else None
        )
        self._counts.replace(plan, counts.join(plan, INSTRUMENT_MONTH_KEY, "left_semi"))
        return changes

    def _revise_monthly(self, stale: DataFrame, returns: DataFrame) -> DataFrame:
        """Recompute statistics for the stale months, write only those that changed, and return the changes."""
        old_stats = lookup_join_by_period(
            self._monthly.read(),
            stale[MONTH_KEY],
            INSTRUMENT_KEY,
            "year_month",
            "left_semi",
        )
        changes = materialize(monthly_changes(old_stats, monthly_statistics(returns)))
        self._monthly.replace(changes, changes.filter(F.col("change_type") != "delete"))
        return changes
