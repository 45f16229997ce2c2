"""Read downloaded per-ticker CSV files, ``stocks/NAME.csv`` and ``etfs/NAME.csv``, as typed price bars.

Files are read as text and parsed against the declared ``FILE_SCHEMA``. Spark's CSV reader would fail
the job on a single bad header, or map its columns incorrectly, and can't report which line was malformed.
Large files are split into *blocks* that are read in parallel; file-level statistics are aggregated from
one summary row per block. The few files that Spark treats as hidden, such as ``.DJI.csv``, are also read.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.parsing import parse_date, parse_number
from marketlens.sources import filesystem
from marketlens.sources.download import SOURCE_OF_FOLDER, original_path, read_blocks
from marketlens.sources.tables import constant_table, landing_reader


class FileColumn(NamedTuple):
    heading: str
    name: str
    parse: Callable[[Column], Column]


FILE_SCHEMA = [
    FileColumn("Date", "trade_date", parse_date),
    FileColumn("Open", "open_price", parse_number),
    FileColumn("High", "high_price", parse_number),
    FileColumn("Low", "low_price", parse_number),
    FileColumn("Close", "close_price", parse_number),
    FileColumn("Adj Close", "adj_close", parse_number),
    FileColumn("Volume", "volume", parse_number),
]
HEADER = ",".join(column.heading for column in FILE_SCHEMA)
EXTENSION = ".csv"
BYTE_ORDER_MARK = "\ufeff"
MAX_WHOLE_FILE_BYTES = 4 << 20
HEADERS_PER_RUN = 10_000
FILE_FACTS = "file_path string, file_size bigint, changed_at bigint"

Reader = DataFrameReader | DataStreamReader

log = logging.getLogger(__name__)


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price files under ``data_dir`` and parse them into bars."""
    return parse_bars(read_data_lines(spark, data_dir))


def read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``data_lines`` of all price files. Small files are read whole and validated in a single pass."""
    is_small = F.col("file_size") <= MAX_WHOLE_FILE_BYTES
    files = _scan(spark, spark.read.format("binaryFile"), data_dir)
    text = F.concat(F.col("content").cast("string"), F.lit("\n"))
    text_without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.array_remove(
        F.split(F.replace(text_without_bom, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    body = F.when(F.get("lines", 0) == HEADER, F.slice("lines", 2, F.size("lines")))
    line_dfs = [
        files.filter(is_small)
        .withColumn("lines", lines)
        .select("file_path", F.explode(body).alias("line"))
    ]

    # Pass explicit paths for large files to avoid a second listing. The driver already holds these paths.
    if large_paths := [
        row.path for row in files.filter(~is_small).select("path").collect()
    ]:
        line_dfs.append(data_lines(_lines(spark, spark.read, data_dir, large_paths)))
    if hidden := hidden_files(spark, data_dir):
        line_dfs.append(data_lines(_hidden_lines(spark, data_dir, hidden)))
    return reduce(DataFrame.unionByName, line_dfs)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price file lines as (file_path, file_size, block, line), preserving order within each block."""
    lines = _lines(spark, spark.read, data_dir)
    hidden = hidden_files(spark, data_dir)
    return (
        lines.unionByName(_hidden_lines(spark, data_dir, hidden)) if hidden else lines
    )


def hidden_files(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    """List (path, size, modification time) for price files that Spark skips because of a ``.`` or ``_`` prefix."""
    return [
        (f"{folder}/{name}", size, mtime)
        for folder in SOURCE_OF_FOLDER
        for name, size, mtime in filesystem.matching_files(
            spark, f"{data_dir}/{folder}", f"[._]*{EXTENSION}"
        )
    ]


def download_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a hash that changes when a non-empty price file is added, removed or rewritten. Reads only metadata."""
    hidden = constant_table(spark, hidden_files(spark, data_dir), FILE_FACTS)
    visible = _scan(spark, spark.read.format("binaryFile"), data_dir)
    files = hidden.union(
        visible.select("file_path", "file_size", F.unix_millis("modificationTime"))
    )
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])


def stream_lines(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """Stream the ``read_lines`` rows, reading each file once and in full. Skip ``hidden_files`` with a warning."""
    for file_path, *_ in hidden_files(spark, data_dir):
        log.warning(
            "%s is left out: a stream can't read a file whose name starts with . or _",
            file_path,
        )
    return _lines(spark, landing_reader(spark, files_per_batch), data_dir)


def parse_bars(lines: DataFrame) -> DataFrame:
    """Parse each data line into a bar. Missing or malformed fields become null; other fields are preserved."""
    file_name = F.substring_index("file_path", "/", -1)
    return with_fields(lines).select(
        F.left(file_name, F.length(file_name) - len(EXTENSION)).alias("ticker"),
        source_of_file().alias("source"),
        *[
            column.parse(field(index)).alias(column.name)
            for index, column in enumerate(FILE_SCHEMA)
        ],
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, for files that start with the expected header.

    The lookup contains only malformed files, so the join normally avoids shuffling the lines. All header
    lines are filtered out, then any duplicates of a file's leading header are restored as data.
    """
    file_stats = summarise_files(lines)
    malformed_files = materialize(
        file_stats.filter(~F.col("has_header") | (F.col("n_headers") > 1))
    )
    rejected_files = malformed_files.filter(~F.col("has_header")).select("file_path")
    body = lines.filter(~F.col("line").isin("", HEADER)).select("file_path", "line")
    return lookup_join(body, rejected_files, ["file_path"], "left_anti").unionByName(
        _repeated_headers(malformed_files)
    )


def _repeated_headers(malformed_files: DataFrame) -> DataFrame:
    """Generate one line per duplicate header in each accepted file, in chunks to keep array sizes bounded."""
    chunk_starts = F.sequence(F.lit(1), F.col("n_headers") - 1, F.lit(HEADERS_PER_RUN))
    chunks = malformed_files.filter("has_header").withColumn(
        "start", F.explode(chunk_starts)
    )
    chunk_size = F.least(
        F.col("n_headers") - F.col("start"), F.lit(HEADERS_PER_RUN)
    ).cast("int")
    return chunks.select(
        "file_path", F.explode(F.array_repeat(F.lit(HEADER), chunk_size)).alias("line")
    )


def summarise_files(
    lines: DataFrame, **metrics: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Compute ``has_header``, ``n_headers`` and any extra metrics for each file with a non-empty line.

    Each metric is an (aggregate function, expression) pair evaluated over non-empty lines. The function
    is applied per block and then per file, so it must be able to merge partial results, as sum and min do.
    """
    is_header = F.col("line") == HEADER
    metrics = {"n_headers": (F.sum, is_header.cast("int")), **metrics}
    block_stats = (
        lines.filter(F.col("line") != "")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_path", "block")
        .agg(
            F.min_by(is_header, "position").alias("has_header"),
            *[agg_func(expr).alias(name) for name, (agg_func, expr) in metrics.items()],
        )
    )
    return block_stats.groupBy("file_path").agg(
        F.min_by("has_header", "block").alias("has_header"),
        *[agg_func(F.col(name)).alias(name) for name, (agg_func, _) in metrics.items()],
    )


def is_price_file(file_path: Column) -> Column:
    return file_path.rlike(rf"^({'|'.join(SOURCE_OF_FOLDER)})/[^/]+\{EXTENSION}\z")


def source_of_file() -> Column:
    folder = F.substring_index("file_path", "/", 1)
    return F.coalesce(
        *[F.when(folder == name, source) for name, source in SOURCE_OF_FOLDER.items()]
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` column by splitting each line on commas. The format has no quoting."""
    return lines.withColumn("fields", F.split("line", ","))


def field(index: int) -> Column:
    return F.get("fields", index)


def _lines(
    spark: SparkSession, reader: Reader, data_dir: str, paths: Sequence[str] = ()
) -> DataFrame:
    return _without_line_end(
        _scan(spark, reader.format("text").option("lineSep", "\n"), data_dir, paths)
    )


def _hidden_lines(spark: SparkSession, data_dir: str, hidden: list[tuple]) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.col("file_size"), F.lit(MAX_WHOLE_FILE_BYTES))
    blocks = (
        constant_table(spark, hidden, FILE_FACTS)
        .withColumn("block", F.explode(offsets))
        .drop("changed_at")
    )
    partitioned_blocks = blocks.repartition(
        spark.sparkContext.defaultParallelism, "file_path", "block"
    )
    return _without_line_end(
        read_blocks(partitioned_blocks, data_dir, MAX_WHOLE_FILE_BYTES)
    )


def _without_line_end(rows: DataFrame) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return rows.withColumn("line", line).drop("value")


def _scan(
    spark: SparkSession, reader: Reader, data_dir: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Load all price files, or just ``paths``, with ``reader``, adding ``file_path``, ``file_size`` and ``block``."""
    existing_folders = [
        folder
        for folder in SOURCE_OF_FOLDER
        if filesystem.exists(spark, f"{data_dir}/{folder}")
    ]
    if not existing_folders:
        raise FileNotFoundError(
            f"{data_dir} has no folder named {' or '.join(SOURCE_OF_FOLDER)}."
        )
    root = filesystem.escape_glob(data_dir)
    if isinstance(reader, DataStreamReader):
        input_paths = f"{root}/{{{','.join(SOURCE_OF_FOLDER)}}}"  # Stream readers accept only one path, so use a glob.
    else:
        input_paths = [*map(filesystem.escape_glob, paths)] or [
            f"{root}/{folder}" for folder in existing_folders
        ]
    rows = reader.load(
        input_paths, pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )

    root_uri = filesystem.to_uri(spark, data_dir).rstrip("/") + "/"
    encoded_path = F.substr(F.col("_metadata.file_path"), F.lit(len(root_uri) + 1))
    # Escape plus signs: they are literal in paths, but url_decode would convert them to spaces.
    decoded_path = original_path(
        spark, data_dir, F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    )
    return rows.filter(is_price_file(encoded_path)).select(
        F.when(encoded_path.contains("%"), decoded_path)
        .otherwise(encoded_path)
        .alias("file_path"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        *rows.columns,
    )
