"""Queries that ingest and validate the raw per-ticker price files."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.dataflow.scratch import new_work_folder
from marketlens.operators import file_checks, validation
from marketlens.queries.inputs import load_stored_bars, unpack_download
from marketlens.sources.download import list_files
from marketlens.sources.outputs import save_parquet
from marketlens.sources.price_files import read_bars, read_data_lines, read_lines


def ingest_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read stocks/ and etfs/ into one typed DataFrame, deriving ticker and source from each file path."""
    return read_bars(spark, unpack_download(spark, tables_dir))


def price_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each downloaded file's status (loaded, ignored, empty or bad header), row counts and date range."""
    data_dir = unpack_download(spark, tables_dir)
    return file_checks.audit_files(
        list_files(spark, data_dir), read_lines(spark, data_dir)
    )


def price_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed lines for repair, recording their file path, line number and failure reason."""
    lines = read_lines(spark, unpack_download(spark, tables_dir))
    return save_parquet(
        file_checks.find_malformed_lines(lines), new_work_folder(spark, "quarantine")
    )


def price_file_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer column types per folder from all lines, counting the values that force type widening."""
    return file_checks.infer_column_types(
        read_data_lines(spark, unpack_download(spark, tables_dir))
    )


def reconcile_files_with_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile downloaded and stored close prices per instrument before the stored ones are overwritten."""
    return validation.reconcile_closes(
        ingest_price_files(spark, tables_dir), load_stored_bars(spark, tables_dir)
    )
