"""Ingest price files as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.operators.returns import DEFAULT_RULES, CleaningRules
from marketlens.sources.price_files import data_lines, parse_bars, stream_lines
from marketlens.streaming.runner import FILES_PER_BATCH, AppendTable, Schedule

PROFILE_SCHEMA = (
    "ticker string, source string, n_bars bigint, n_valid bigint, start_date date, end_date date, "
    "is_eligible boolean"
)


class PriceFileLoader:
    """Append each new file's parsed rows to ``bars`` and its instrument summary to ``profile``.

    Each instrument has one file, and files arrive complete, so a micro-batch's profile rows are final.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.rules = rules
        self.bars = AppendTable(spark, f"{output_dir}/bars", schemas.BARS_SCHEMA)
        self.profile = AppendTable(spark, f"{output_dir}/profile", PROFILE_SCHEMA)

    def start(
        self, data_dir: str, schedule: Schedule, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        return schedule.start(
            stream_lines(self.spark, data_dir, files_per_batch), self._load_batch
        )

    def _load_batch(self, lines: DataFrame, batch_id: int) -> None:
        bars = self.bars.append(parse_bars(data_lines(lines)), batch_id)
        n_valid = F.count_if(self.rules.is_valid())
        instrument_stats = bars.groupBy(*schemas.INSTRUMENT_KEY).agg(
            F.count("*").alias("n_bars"),
            n_valid.alias("n_valid"),
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            (n_valid >= self.rules.min_days).alias("is_eligible"),
        )
        self.profile.append(instrument_stats, batch_id)
