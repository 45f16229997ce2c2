"""Streaming jobs for the bar update feed, which may contain late events, duplicates and deletes.

Corrections can arrive arbitrarily late, so these streams use no watermark. Upserts use the target
table itself as their state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.dataflow.scratch import materialize
from marketlens.operators.returns import DEFAULT_RULES, CleaningRules
from marketlens.plans.price_store import PriceStore
from marketlens.sources.keyed_table import KeyedTable
from marketlens.streaming.runner import Schedule

PROFILE_KEY = ["published_date", "source"]
TICKER_COUNTS_KEY = [*PROFILE_KEY, "ticker"]
TICKER_COUNTS_SCHEMA = (
    "published_date date, source string, ticker string, n_updates bigint, n_deletes bigint, n_late bigint, "
    "n_invalid bigint"
)


def start_upsert_stream(
    updates: DataFrame, store: PriceStore, schedule: Schedule
) -> StreamingQuery:
    """Start a stream that applies each micro-batch to the store's bars and their derived tables."""
    return schedule.start(updates, lambda batch_df, _batch_id: store.apply(batch_df))


class FeedProfile:
    """Track feed volume, late updates and invalid bars per publication date and source.

    Streaming aggregations don't support exact distinct counts. Counts are therefore kept per ticker and
    day, which also avoids state skew, and ``read`` rolls them up.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.tallies = KeyedTable(
            spark, table_dir, TICKER_COUNTS_SCHEMA, TICKER_COUNTS_KEY
        )

    def start(self, updates: DataFrame, schedule: Schedule) -> StreamingQuery:
        ticker_counts = (
            updates.dropDuplicates(["update_id"])
            .withColumn("published_date", F.col("published_at").cast("date"))
            .groupBy(*TICKER_COUNTS_KEY)
            .agg(
                F.count("*").alias("n_updates"),
                F.count_if("is_delete").alias("n_deletes"),
                F.count_if(F.col("trade_date") < F.col("published_date")).alias(
                    "n_late"
                ),
                F.count_if(
                    ~F.col("is_delete")
                    & ~F.coalesce(self.rules.is_valid(), F.lit(False))
                ).alias("n_invalid"),
            )
        )
        return schedule.start(ticker_counts, self._save_batch, mode="update")

    def read(self) -> DataFrame:
        daily_groups = self.tallies.read().groupBy(*PROFILE_KEY)
        return daily_groups.agg(
            F.sum("n_updates").alias("n_updates"),
            F.count("*").alias("n_tickers"),
            *[F.sum(name).alias(name) for name in ["n_deletes", "n_late", "n_invalid"]],
        )

    def _save_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        updated_counts = materialize(batch_df)
        self.tallies.replace(updated_counts, updated_counts)
