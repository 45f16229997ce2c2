"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a shared directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketlens import schemas

TABLE_SCHEMAS = {
    "price_bars": schemas.BARS_SCHEMA,
    "price_files": schemas.PRICE_FILES_SCHEMA,
    "bar_updates": schemas.BAR_UPDATES_SCHEMA,
    "holdings": schemas.HOLDINGS_SCHEMA,
    "holding_entries": schemas.HOLDING_ENTRIES_SCHEMA,
    "etf_requests": schemas.ETF_REQUESTS_SCHEMA,
    "listings": schemas.LISTINGS_SCHEMA,
    "market_calendar": schemas.MARKET_CALENDAR_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def landing_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader. Override ``maxFileAge``, whose default skips late files over a week old."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameter or model rows. Using Arrow embeds the rows in the query plan."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
