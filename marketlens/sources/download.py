"""Unpack an archive table into a download folder, and list the folder's files.

Spark's readers skip a file whose name starts with ``.`` or ``_``, and fail on a colon. So that streams
see every file of an archive, these characters are percent-escaped on unpacking (``.DJI.csv`` becomes
``%2EDJI.csv``), and a marker file is written. In a folder without the marker, names are taken literally.
"""

import io
import os
import posixpath
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import total
from marketlens.schemas import ETF, STOCK
from marketlens.sources import filesystem

SOURCE_OF_FOLDER = {"stocks": STOCK, "etfs": ETF}
STAGING_FOLDER = "_staging"
ESCAPES_MARKER = f"{STAGING_FOLDER}/_NAMES_ARE_ESCAPED"
LISTING_BATCH = 10_000

# The percent sign is escaped only where it could be mistaken for an escape, and is unescaped last.
NAME_ESCAPES = {".": "%2E", "_": "%5F", ":": "%3A", "%": "%25"}
NEEDS_ESCAPE = r"(?<![^/])[._]|:|%(?=2E|5F|3A|25)"


def stored_path(file_path: str) -> str:
    """Return the escaped relative path at which a file is stored. It never points outside the download folder."""
    if "" in file_path.split("/"):
        raise ValueError(f"Not a relative file path: {file_path!r}")
    return re.sub(NEEDS_ESCAPE, lambda match: NAME_ESCAPES[match.group()], file_path)


def original_path(spark: SparkSession, data_dir: str, stored: Column) -> Column:
    """Invert ``stored_path`` if ``unpack_archive`` wrote the folder; otherwise return the path unchanged."""
    if not filesystem.exists(spark, f"{data_dir}/{ESCAPES_MARKER}"):
        return stored
    for character, escape in NAME_ESCAPES.items():
        stored = F.replace(stored, F.lit(escape), F.lit(character))
    return stored


def unpack_archive(archive: DataFrame, data_dir: str) -> int:
    """Write each (file_path, file_text) row as a file under ``data_dir``, and return the file count.

    Executors stage each file and move it into place when complete, so a failed or retried task
    never exposes a partial file to readers.
    """
    spark = archive.sparkSession
    for folder in [*SOURCE_OF_FOLDER, STAGING_FOLDER]:
        filesystem.make_folder(spark, f"{data_dir}/{folder}")
    filesystem.touch(spark, f"{data_dir}/{ESCAPES_MARKER}")
    contents = archive.select("file_path", F.col("file_text").cast("binary"))
    file_counts = contents.mapInArrow(
        partial(_write_files, filesystem.to_uri(spark, data_dir)), "n_files bigint"
    )
    return file_counts.agg(total("n_files")).first()[0]


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``file_path`` of every file under ``data_dir``, including empty ones. Listing runs on executors."""
    list_folders = partial(_list_folders, filesystem.to_uri(spark, data_dir))
    root = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(False).alias("is_file")
    )
    top_level = root.mapInArrow(partial(list_folders, False), root.schema)
    repartitioned = top_level.filter(F.col("path") != STAGING_FOLDER).repartition(
        len(SOURCE_OF_FOLDER)
    )
    entries = repartitioned.mapInArrow(partial(list_folders, True), root.schema)
    return entries.filter("is_file").select(
        original_path(spark, data_dir, F.col("path")).alias("file_path")
    )


def read_blocks(blocks: DataFrame, data_dir: str, block_bytes: int) -> DataFrame:
    """Expand (file_path, file_size, block) rows to one row per line, in ``value``. Executors open the files directly.

    As with Spark's text reader, a block contains the lines that start in the ``block_bytes`` bytes from its offset.
    """
    read = partial(
        _read_blocks, filesystem.to_uri(blocks.sparkSession, data_dir), block_bytes
    )
    lines = blocks.mapInArrow(read, blocks.withColumn("value", F.lit(b"")).schema)
    return lines.withColumn("value", F.col("value").cast("string"))


def _read_blocks(
    root_uri: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_storage(root_uri)
    for batch in batches:
        for row_idx, entry in enumerate(batch.to_pylist()):
            start, lines = entry["block"], []
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{entry['file_path']}")
            ) as file:
                if start:
                    file.seek(start - 1)
                    file.readline()
                elif file.read(len(BOM_UTF8)) != BOM_UTF8:
                    file.seek(0)
                if (remaining_bytes := start + block_bytes - file.tell()) > 0:
                    text = file.read(remaining_bytes - 1) + file.readline()
                    lines = text.removesuffix(b"\n").split(b"\n") if text else []
            yield batch.take(np.full(len(lines), row_idx)).append_column(
                "value", pa.array(lines, pa.binary())
            )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_storage(root_uri)
    for batch in batches:
        target_paths = [
            f"{root}/{stored_path(path)}" for path in batch["file_path"].to_pylist()
        ]
        for folder in {posixpath.dirname(target_path) for target_path in target_paths}:
            fs.create_dir(folder)
        for target_path, content in zip(target_paths, batch["file_text"]):
            staging_path = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
            with fs.open_output_stream(staging_path) as stream:
                stream.write(content.as_buffer())
            fs.move(staging_path, target_path)
        yield pa.record_batch({"n_files": [len(target_paths)]})


def _list_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through, and replace each folder row with the folder's entries."""
    fs, root = _open_storage(root_uri)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for entry in batch.to_pylist():
            if not entry["is_file"]:
                listing = _entries(fs, f"{root}/{entry['path']}", recursive)
                rows = (
                    {"path": posixpath.relpath(path, root), "is_file": is_file}
                    for path, is_file in listing
                )
                while chunk := list(islice(rows, LISTING_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def _entries(
    fs: FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, bool]]:
    """Yield (path, is_file) pairs. Local listings are streamed; remote ones are fetched a folder at a time."""
    if isinstance(fs, LocalFileSystem):
        entries = ((entry.path, not entry.is_dir()) for entry in os.scandir(folder))
    else:
        entries = (
            (info.path, info.type != FileType.Directory)
            for info in fs.get_file_info(FileSelector(folder))
        )
    for path, is_file in entries:
        yield path, is_file
        if recursive and not is_file:
            yield from _entries(fs, path, recursive)


def _open_storage(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
