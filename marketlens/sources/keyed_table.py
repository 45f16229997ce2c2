"""Merge-on-read upserts on plain Parquet: a snapshot folder and change folders, merged with an anti-join.

A feed that corrects old bars touches nearly every partition, so rewriting partitions would rewrite
the table for each batch. Instead, a batch writes only what it changes. A folder becomes visible once
its write has finished and is then immutable, so writes are atomic even if interrupted, and concurrent
readers are unaffected. A table supports only one writer at a time.
"""

import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.dataflow.skew import lookup_join, lookup_join_by_period
from marketlens.sources import filesystem
from marketlens.sources.outputs import load_bundle_part, read_folders, save_bundle

SNAPSHOT = "snapshot"
CHANGES = "changes"
FOLDED = "folded"  # A compacted change folder that supersedes all earlier ones since the snapshot.
MAX_CHANGE_FOLDERS = 16
MAX_CHANGE_SHARE = 0.1
PERIOD = "period"

RowFilter = Callable[
    [DataFrame], DataFrame
]  # Must evaluate each row independently of the others.


def _keep_all(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class KeyedTable:
    """A table in which all rows of a ``key`` are replaced or deleted together. It starts empty.

    A large table sets ``period``: a string expression over its key, such as the month. Its snapshot is then
    partitioned by period, and a period with few changes is read without a shuffle, even if others have many.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    period: Column | None = None

    def exists(self) -> bool:
        return bool(self._folders())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        rows = self._with_period(self._conform(rows))
        if self.period is not None:
            rows = rows.hint("rebalance", PERIOD).sortWithinPartitions(
                PERIOD, *self.key
            )
        rows.write.partitionBy(PERIOD).parquet(self._next_folder(SNAPSHOT))

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching the distinct ``keys`` and insert ``rows``. Atomic and idempotent."""
        self._write_changes(keys, rows, CHANGES)
        snapshot, changes = self._live_folders()
        if len(changes) > MAX_CHANGE_FOLDERS:
            self._compact(snapshot, changes)

    def read(
        self, periods: list[str] | None = None, row_filter: RowFilter = _keep_all
    ) -> DataFrame:
        """Return the current contents, optionally limited to ``periods``. Later writes don't affect the result.

        ``row_filter`` runs before the snapshot is joined with the changes, so the rows that it drops cost only a scan.
        """
        rows = self._combine(*self._live_folders(), row_filter)
        return (
            rows if periods is None else rows.filter(F.col(PERIOD).isin(periods))
        ).drop(PERIOD)

    def rows_of(self, keys: DataFrame, row_filter: RowFilter = _keep_all) -> DataFrame:
        """Return the current rows for the distinct ``keys``, which are read twice. Only their periods are scanned."""
        lookup_keys = self._with_period(keys.select(*self.key))
        rows = self._combine(*self._live_folders(), row_filter)
        return lookup_join_by_period(
            rows, lookup_keys, self.key, PERIOD, "left_semi"
        ).drop(PERIOD)

    def superseded_folders(self) -> list[str]:
        """Return the folders that no new reader needs. The table never deletes them; that is left to retention."""
        folders, (snapshot, changes) = self._folders(), self._live_folders()
        return [folder for folder in folders if folder not in snapshot + changes]

    def _compact(self, snapshot: list[str], changes: list[str]) -> None:
        """Merge the changes into one folder, or rewrite the snapshot if they exceed ``MAX_CHANGE_SHARE`` of it."""
        if self._bytes(changes) > MAX_CHANGE_SHARE * self._bytes(snapshot):
            self.overwrite(self._combine(snapshot, changes))
        else:
            keys = self._versions(changes, "keys").select(*self.key).distinct()
            self._write_changes(keys, self._changed_rows(changes), FOLDED)

    def _combine(
        self, snapshot: list[str], changes: list[str], row_filter: RowFilter = _keep_all
    ) -> DataFrame:
        snapshot_rows = read_folders(
            self.spark, snapshot, f"{self.schema}, {PERIOD} string"
        )
        if snapshot and not filesystem.has_match(
            self.spark, snapshot[0], f"{PERIOD}=*"
        ):
            snapshot_rows = self._with_period(
                snapshot_rows
            )  # The snapshot is not partitioned by period.
        snapshot_rows = row_filter(snapshot_rows)
        if not changes:
            return snapshot_rows
        changed_rows = row_filter(self._with_period(self._changed_rows(changes)))
        if not snapshot:
            return changed_rows
        keys = self._with_period(self._versions(changes, "keys").drop("version"))
        return changed_rows.unionByName(
            lookup_join_by_period(snapshot_rows, keys, self.key, PERIOD, "left_anti")
        )

    def _changed_rows(self, changes: list[str]) -> DataFrame:
        """Return the rows of the change folders that are not superseded by a later version."""
        rows = self._versions(changes, "rows")
        if len(changes) > 1:
            version = F.col("version")
            later_keys = self._versions(changes, "keys").filter(version > 1)
            latest_versions = later_keys.groupBy(*self.key).agg(
                F.max(version).alias("latest")
            )
            earlier_rows = lookup_join(
                rows.filter(version < len(changes)), latest_versions, self.key, "left"
            )
            earlier_rows = earlier_rows.filter(
                version >= F.coalesce("latest", F.lit(0))
            ).drop("latest")
            rows = rows.filter(version == len(changes)).unionByName(earlier_rows)
        return self._conform(rows)

    def _with_period(self, rows: DataFrame) -> DataFrame:
        default = F.lit("other")
        return rows.withColumn(
            PERIOD, default if self.period is None else F.coalesce(self.period, default)
        )

    def _versions(self, changes: list[str], part: str) -> DataFrame:
        """Union the ``keys`` or ``rows`` of the change folders, numbering the folders from 1 in ``version``."""
        fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if part == "rows" or field.name in self.key
        ]
        versions = [
            load_bundle_part(self.spark, folder, part, StructType(fields)).withColumn(
                "version", F.lit(version)
            )
            for version, folder in enumerate(changes, 1)
        ]
        return reduce(DataFrame.unionByName, versions)

    def _write_changes(self, keys: DataFrame, rows: DataFrame, kind: str) -> None:
        save_bundle(
            {"keys": keys.select(*self.key), "rows": self._conform(rows)},
            self._next_folder(kind),
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _bytes(self, folders: list[str]) -> int:
        return sum(filesystem.count_bytes(self.spark, folder) for folder in folders)

    def _folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in filesystem.complete_subfolders(self.spark, self.path)
        ]

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot folder, if any, and its active change folders in write order."""
        snapshot, changes = [], []
        for folder in self._folders():
            if folder.endswith(SNAPSHOT):
                snapshot, changes = [folder], []
            else:
                changes = [folder] if folder.endswith(FOLDED) else [*changes, folder]
        return snapshot, changes

    def _next_folder(self, kind: str) -> str:
        last_seq = max(
            (
                int(posixpath.basename(folder).partition("-")[0])
                for folder in self._folders()
            ),
            default=0,
        )
        return f"{self.path}/{last_seq + 1:010d}-{uuid.uuid4().hex[:8]}-{kind}"
