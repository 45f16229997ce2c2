"""Queries that run a batch job end to end and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.dataflow.scratch import new_work_folder
from marketlens.operators.replay import replay_purchases
from marketlens.operators.returns import log_returns
from marketlens.operators.similarity import Search
from marketlens.plans.files_to_recommendations import files_to_recommendations
from marketlens.plans.prepare_returns import (
    RETURNS_FOLDER,
    prepare_returns,
    save_returns,
)
from marketlens.plans.recommend_etfs import (
    RecommendationSettings,
    recommend_for_named_portfolios,
)
from marketlens.plans.saved_models import (
    INDEX_FOLDER,
    build_saved_index,
    index_contents,
)
from marketlens.queries.inputs import load_stored_bars, unpack_download
from marketlens.sources.tables import read_table

EXAMPLE_PORTFOLIOS = {
    "tech": ["TKAZQV", "TKEZRW", "TKOZPX"],
    "diversified": ["HLAZQM", "STUZKB", "STIZVD", "FNEZJR"],
    "energy": ["NRAZXC", "NROZWG"],
}
REPLAY_DATES = [date(2012, 1, 1), date(2013, 1, 1), date(2014, 1, 1)]


def prepare_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the first job: read, profile and clean the price files, then write their log returns to Parquet."""
    return prepare_returns(
        spark, unpack_download(spark, tables_dir), new_work_folder(spark, "output")
    )


def recommend_etfs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the second job: fit clusters from saved returns and recommend ETFs for three example portfolios."""
    output_dir = new_work_folder(spark, "output")
    save_returns(log_returns(load_stored_bars(spark, tables_dir)), output_dir)
    return recommend_for_named_portfolios(spark, EXAMPLE_PORTFOLIOS, output_dir)


def files_to_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both jobs from the raw price files and save recommendations for all portfolios using approximate search."""
    holdings = read_table(spark, tables_dir, "holdings")
    data_dir = unpack_download(spark, tables_dir)
    output_dir = new_work_folder(spark, "output")
    settings = RecommendationSettings(search=Search.APPROXIMATE)
    return files_to_recommendations(holdings, data_dir, output_dir, settings=settings)


def build_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the full similarity index from saved returns, then read its instruments back."""
    output_dir = new_work_folder(spark, "output")
    save_returns(log_returns(load_stored_bars(spark, tables_dir)), output_dir)
    build_saved_index(
        spark, f"{output_dir}/{RETURNS_FOLDER}", f"{output_dir}/{INDEX_FOLDER}"
    )
    return index_contents(spark, f"{output_dir}/{INDEX_FOLDER}")


def purchase_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate recommendations and a popularity baseline against subsequent purchases at three cutoff dates."""
    entries = read_table(spark, tables_dir, "holding_entries")
    return replay_purchases(load_stored_bars(spark, tables_dir), entries, REPLAY_DATES)
