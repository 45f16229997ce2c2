"""Checkpoint and stage intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="marketlens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet staging directory and read it back.

    Prefer this to ``materialize`` for large tables such as the price bars, as Parquet is compressed and columnar.
    """
    staging_dir = new_work_folder(df.sparkSession, prefix)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    They are never read again once the result is written, so Spark need not keep them until garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
