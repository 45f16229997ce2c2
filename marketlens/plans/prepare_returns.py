"""First pipeline job: ingest downloaded price files and save cleaned log returns."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.dataflow.scratch import materialize, stage
from marketlens.operators import profiling
from marketlens.operators.returns import DEFAULT_RULES, CleaningRules, log_returns
from marketlens.plans.reports import publish_reports
from marketlens.sources import filesystem
from marketlens.sources.outputs import load_parquet, save_parquet
from marketlens.sources.price_files import read_bars

DEFAULT_DATA_DIR = "data/"
DEFAULT_OUTPUT_DIR = "output/"
RETURNS_FOLDER = "cleaned_stocks"


def prepare_returns(
    spark: SparkSession,
    data_dir: str = DEFAULT_DATA_DIR,
    output_dir: str = DEFAULT_OUTPUT_DIR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Profile and clean the files in ``data_dir``, overwrite the saved log returns, and return the new ones.

    The text files are parsed once and staged as Parquet, so later passes benefit from column pruning.
    """
    bars = stage(read_bars(spark, data_dir), "typed-bars")
    statistics = materialize(profiling.ticker_statistics(bars))
    publish_reports(
        output_dir,
        raw_overview=profiling.raw_overview(statistics),
        null_profile=profiling.null_profile(bars),
        ticker_statistics=statistics,
        history_distribution=profiling.history_distribution(statistics),
    )
    returns = save_returns(log_returns(bars, rules), output_dir)
    publish_reports(
        output_dir,
        cleaning_report=profiling.cleaning_report(statistics, returns),
        return_distribution=profiling.return_distribution(returns),
    )
    filesystem.touch(spark, completion_marker_path(spark, data_dir, output_dir, rules))
    return returns


def save_returns(returns: DataFrame, output_dir: str) -> DataFrame:
    return save_parquet(returns, f"{output_dir}/{RETURNS_FOLDER}")


def load_returns(spark: SparkSession, output_dir: str) -> DataFrame:
    """The saved returns. Raises ``FileNotFoundError`` if they are missing or half-written."""
    return load_parquet(spark, f"{output_dir}/{RETURNS_FOLDER}", schemas.RETURNS_SCHEMA)


def completion_marker_path(
    spark: SparkSession, data_dir: str, output_dir: str, rules: CleaningRules
) -> str:
    """Return the completion marker path for ``data_dir`` and ``rules``. The marker is deleted with the returns."""
    config_hash = hashlib.sha256(
        f"{filesystem.to_uri(spark, data_dir)} {rules}".encode()
    ).hexdigest()
    return f"{output_dir}/{RETURNS_FOLDER}/_PREPARED_{config_hash[:16]}"
