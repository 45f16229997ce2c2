"""Hadoop FileSystem helpers that work on any storage Spark supports. None of them deletes anything."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` completed."""
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def require_complete(spark: SparkSession, folder: str) -> None:
    if not is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} is missing or half-written; run the job that writes it."
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, unless it exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the fully written folders directly inside ``folder``."""
    return sorted(
        marker.getPath().getParent().getName()
        for marker in _glob(spark, folder, f"*/{COMPLETION_MARKER}")
    )


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob(spark, folder, pattern)) > 0


def matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of each file in ``folder`` that matches the glob ``pattern``."""
    files = (status for status in _glob(spark, folder, pattern) if status.isFile())
    return [
        (file.getPath().getName(), file.getLen(), file.getModificationTime())
        for file in files
    ]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def count_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI, in the format of Spark's ``_metadata.file_path``."""
    fs, hadoop_path = _locate(spark, path)
    _, qualified = _locate(spark, fs.makeQualified(hadoop_path).toString())
    return qualified.toUri().toString()


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
