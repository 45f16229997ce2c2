"""Input stages shared by most queries, using the default settings."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.dataflow.scratch import new_work_folder
from marketlens.operators.features import Universe
from marketlens.operators.returns import minimal_log_returns
from marketlens.operators.similarity import Search, SimilarityIndex, indexed_instruments
from marketlens.plans.price_store import PriceStore
from marketlens.sources.download import unpack_archive
from marketlens.sources.tables import read_table


def load_stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def compute_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minimal_log_returns(load_stored_bars(spark, tables_dir))


def build_universe(spark: SparkSession, tables_dir: str) -> Universe:
    return Universe.from_returns(compute_returns(spark, tables_dir))


def build_indexed_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexed_instruments(build_universe(spark, tables_dir).behaviour_bits())


def build_similarity_index(
    spark: SparkSession, tables_dir: str, search: Search = Search.EXACT
) -> SimilarityIndex:
    return SimilarityIndex.build(
        build_universe(spark, tables_dir).behaviour_bits(), search
    )


def unpack_download(spark: SparkSession, tables_dir: str) -> str:
    """Extract the archived price files into a new directory and return its path."""
    data_dir = new_work_folder(spark, "download")
    unpack_archive(read_table(spark, tables_dir, "price_files"), data_dir)
    return data_dir


def build_price_store(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> PriceStore:
    """Create a price store and load the ``price_bars`` table into it."""
    store = PriceStore(spark, store_dir or new_work_folder(spark, "store"))
    store.load_history(load_stored_bars(spark, tables_dir))
    return store
