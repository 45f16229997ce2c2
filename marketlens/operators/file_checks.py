"""Data quality checks for downloaded price files. ``lines`` is the result of ``price_files.read_lines``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import unbounded_window
from marketlens.functions.columns import any_of
from marketlens.functions.parsing import is_integer, is_number, parse_date
from marketlens.sources.price_files import (
    FILE_SCHEMA,
    HEADER,
    field,
    is_price_file,
    source_of_file,
    summarise_files,
    with_fields,
)

MISSING_VALUES = ["", "null"]
FIELD_KINDS = ["empty", "date", "integer", "decimal", "text"]


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's load status and, if loaded, its row count, malformed row count and date range."""
    trade_date = parse_date(field(0))
    summaries = summarise_files(
        with_fields(lines),
        n_lines=(F.sum, F.lit(1)),
        n_faults=(F.sum, _malformed_reason().isNotNull().cast("int")),
        first_date=(F.min, trade_date),
        last_date=(F.max, trade_date),
    )
    status = (
        F.when(~is_price_file(F.col("file_path")), "ignored")
        .when(F.col("has_header").isNull(), "empty")
        .when(~F.col("has_header"), "bad_header")
        .otherwise("loaded")
    )
    is_loaded = status == "loaded"
    # Subtract the header from both counts: it has no valid date, so it is also flagged as malformed.
    return files.join(summaries, "file_path", "left").select(
        "file_path",
        status.alias("status"),
        F.when(is_loaded, F.col("n_lines") - 1).otherwise(0).alias("n_rows"),
        F.when(is_loaded, F.col("n_faults") - 1).otherwise(0).alias("n_malformed"),
        F.when(is_loaded, F.col("first_date")).alias("first_date"),
        F.when(is_loaded, F.col("last_date")).alias("last_date"),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines of the loaded files, with their line number and the reason.

    A single scan keeps each malformed line and aggregates valid lines into a count per block. A line number
    is the position within its block plus the line count of preceding blocks, which avoids sorting the file.
    """
    position, line = F.col("position"), F.col("line")
    validated = with_fields(lines).withColumns(
        {"position": F.monotonically_increasing_id(), "reason": _malformed_reason()}
    )
    is_malformed = F.col("reason").isNotNull()
    line_stats = materialize(
        validated.groupBy(
            "file_path",
            "block",
            "reason",
            F.when(is_malformed, position).alias("fault_position"),
            F.when(is_malformed, line).alias("line_text"),
        ).agg(
            F.count("*").alias("n_lines"),
            F.max(position).alias("last_line"),
            F.min(F.when(line != "", position)).alias("first_text"),
            F.min(F.when(line == HEADER, position)).alias("first_header"),
        )
    )
    line_number = F.col("fault_position") + F.col("shift")
    return (
        line_stats.filter(is_malformed)
        .join(_compute_block_offsets(line_stats), ["file_path", "block"])
        .filter(line_number > F.col("header_number"))
        .select("file_path", line_number.alias("line_number"), "reason", "line_text")
    )


def _compute_block_offsets(line_stats: DataFrame) -> DataFrame:
    """Compute the position-to-line-number offset (``shift``) and header line number per block of a loaded file."""
    blocks = line_stats.groupBy("file_path", "block").agg(
        F.sum("n_lines").alias("n_lines"),
        F.max("last_line").alias("last_line"),
        F.min("first_text").alias("first_text"),
        F.min("first_header").alias("first_header"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")

    def min_line_number(position_col: str) -> Column:
        return F.min(F.col(position_col) + F.col("shift")).over(
            unbounded_window(file_window)
        )

    return (
        blocks.withColumn(
            "shift", F.sum("n_lines").over(file_window) - F.col("last_line")
        )
        .withColumns(
            {
                "header_number": min_line_number("first_header"),
                "text_number": min_line_number("first_text"),
            }
        )
        .filter(F.col("header_number") == F.col("text_number"))
        .select("file_path", "block", "shift", "header_number")
    )


def infer_column_types(data_lines: DataFrame) -> DataFrame:
    """Count values by type for each source and column, and infer the narrowest type that fits them all."""
    cells = [
        F.struct(F.lit(column.heading).alias("column_name"), field(index).alias("text"))
        for index, column in enumerate(FILE_SCHEMA)
    ]
    text = F.col("text")
    kind = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(is_number(text), F.when(is_integer(text), "integer").otherwise("decimal"))
        .when(parse_date(text).isNotNull(), "date")
        .otherwise("text")
    )
    counts = (
        with_fields(data_lines)
        .select(source_of_file().alias("source"), F.inline(F.array(*cells)))
        .withColumn("kind", kind)
        .groupBy("source", "column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in FIELD_KINDS
            ]
        )
    )
    n_numeric = F.col("n_integer") + F.col("n_decimal")
    n_non_empty = n_numeric + F.col("n_date") + F.col("n_text")
    inferred_type = (
        F.when(n_non_empty == 0, "string")
        .when(F.col("n_date") == n_non_empty, "date")
        .when(F.col("n_integer") == n_non_empty, "integer")
        .when(n_numeric == n_non_empty, "double")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def _malformed_reason() -> Column:
    """Return the reason a line is malformed, or null if it is valid. Empty lines and missing values are allowed."""
    bad_date, *bad_numbers = [
        ~field(index).isin(MISSING_VALUES) & column.parse(field(index)).isNull()
        for index, column in enumerate(FILE_SCHEMA)
    ]
    return (
        F.when(F.col("line") == "", None)
        .when(F.size("fields") != len(FILE_SCHEMA), "field_count")
        .when(bad_date, "bad_date")
        .when(any_of(bad_numbers), "bad_number")
    )
