"""Write job outputs and read them back. Loading a partially written folder raises an error."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources import filesystem
from marketlens.sources.tables import constant_table

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as Parquet, and read the result back."""
    rows.write.parquet(folder, mode="overwrite")
    return load_parquet(rows.sparkSession, folder, rows.schema)


def load_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    filesystem.require_complete(spark, folder)
    return read_folders(spark, [folder], schema)


def save_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as CSV with a header, and read the result back."""
    rows.write.options(**CSV_DIALECT).csv(folder, mode="overwrite")
    return load_csv(rows.sparkSession, folder, rows.schema)


def load_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``save_csv``. An unquoted empty field is null, while a quoted one is an empty string."""
    filesystem.require_complete(spark, folder)
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, lineSep="\n", nullValue="\0"
    )
    return reader.csv(filesystem.escape_glob(folder))


def save_bundle(parts: Mapping[str, DataFrame], folder: str) -> None:
    """Save related tables in a single write, so that they are committed atomically."""
    labelled = [df.withColumn("part", F.lit(name)) for name, df in parts.items()]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
    writer = combined.write.partitionBy("part").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite")


def load_bundle_part(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    filesystem.require_complete(spark, folder)
    partition_path = f"{folder}/part={name}"
    return read_folders(
        spark,
        [partition_path] if filesystem.exists(spark, partition_path) else [],
        schema,
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return constant_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(filesystem.escape_glob, folders))
