"""Shared streaming utilities: landing directory sources, checkpointing and idempotent sinks."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.sources import filesystem
from marketlens.sources.outputs import read_folders, save_parquet
from marketlens.sources.tables import landing_reader

FILES_PER_BATCH = 10_000
BATCHES_PER_FOLD = 100
FOLDS_FOLDER = "_folds"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval (e.g. ``"1 minute"``) for a streaming query.

    Without an ``interval``, the query processes all available input and then stops.
    """

    checkpoint_dir: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint_dir).start()


@dataclass(frozen=True)
class AppendTable:
    """Idempotent append sink with one Parquet directory per batch. A replayed batch overwrites its own directory.

    Each group of ``BATCHES_PER_FOLD`` consecutive batches is compacted into one directory, which readers use instead.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the saved rows, read back using the table's own SparkSession."""
        batch_dir = f"{self.path}/batch-{batch_id:010d}"
        save_parquet(rows, batch_dir)
        group_id, offset = divmod(batch_id, BATCHES_PER_FOLD)
        if offset == BATCHES_PER_FOLD - 1 and group_id not in self._folds():
            group_df = read_folders(
                self.spark, self._batches(lambda group: group == group_id), self.schema
            )
            save_parquet(
                group_df.hint("rebalance"),
                f"{self.path}/{FOLDS_FOLDER}/{group_id:010d}",
            )
        return read_folders(self.spark, [batch_dir], self.schema)

    def read(self) -> DataFrame:
        compacted = self._folds()
        return read_folders(
            self.spark,
            [*compacted.values(), *self._batches(lambda group: group not in compacted)],
            self.schema,
        )

    def superseded_folders(self) -> list[str]:
        """List batch directories that new readers skip after compaction. Deletion is left to the retention policy."""
        compacted = self._folds()
        return self._batches(lambda group: group in compacted)

    def _folds(self) -> dict[int, str]:
        parent_dir = f"{self.path}/{FOLDS_FOLDER}"
        return {
            int(name): f"{parent_dir}/{name}"
            for name in filesystem.complete_subfolders(self.spark, parent_dir)
        }

    def _batches(self, group_filter: Callable[[int], bool]) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in filesystem.complete_subfolders(self.spark, self.path)
            if group_filter(int(name.removeprefix("batch-")) // BATCHES_PER_FOLD)
        ]


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int,
) -> DataFrame:
    """Stream Parquet files from a landing directory."""
    if not filesystem.exists(spark, landing_dir):
        raise FileNotFoundError(f"The landing folder {landing_dir} doesn't exist.")
    return (
        landing_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(filesystem.escape_glob(landing_dir))
    )


def replay(feed_df: DataFrame, landing_dir: str, n_batches: int) -> DataFrame:
    """Write a recorded feed to a new landing directory and stream it back in about ``n_batches`` micro-batches."""
    spark = feed_df.sparkSession
    feed_df.write.option(
        "maxRecordsPerFile", ceil(feed_df.count() / n_batches)
    ).parquet(landing_dir)
    n_files = (
        filesystem.count_files(spark, landing_dir) - 1
    )  # Exclude the _SUCCESS marker.
    return read_feed(
        spark, landing_dir, feed_df.schema, max(1, ceil(n_files / n_batches))
    )
