"""Queries that replay a recorded feed through a streaming job in micro-batches and return its output table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from marketlens.dataflow.scratch import new_work_folder
from marketlens.plans.price_store import PriceStore
from marketlens.plans.saved_models import INDEX_FOLDER, load_index, save_index
from marketlens.queries.inputs import build_price_store, build_universe, unpack_download
from marketlens.sources.tables import read_table
from marketlens.streaming.bar_feed import FeedProfile, start_upsert_stream
from marketlens.streaming.file_loader import PriceFileLoader
from marketlens.streaming.request_desk import RequestProcessor
from marketlens.streaming.runner import Schedule, replay

N_BATCHES = 3


def stream_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each price file once on arrival and return a running profile per instrument."""
    files_per_batch = max(
        1, ceil(read_table(spark, tables_dir, "price_files").count() / N_BATCHES)
    )
    loader = PriceFileLoader(spark, new_work_folder(spark, "output"))
    loader.start(
        unpack_download(spark, tables_dir),
        _available_now_schedule(spark),
        files_per_batch,
    ).awaitTermination()
    return loader.profile.read()


def stream_bar_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each bar from a feed with late, duplicate and delete messages."""
    store = PriceStore(spark, new_work_folder(spark, "store"))
    start_upsert_stream(
        _replay_table(spark, tables_dir, "bar_updates"),
        store,
        _available_now_schedule(spark),
    ).awaitTermination()
    return store.bars()


def stream_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the feed's log returns on top of the stored history, updating them when late bars arrive."""
    store = build_price_store(spark, tables_dir)
    updates = _replay_table(spark, tables_dir, "bar_updates")
    store.build_feed_returns()
    start_upsert_stream(
        updates, store, _available_now_schedule(spark)
    ).awaitTermination()
    return store.feed_returns()


def stream_monthly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the monthly statistics from a stream of bars and corrections."""
    store = build_price_store(spark, tables_dir)
    updates = _replay_table(spark, tables_dir, "bar_updates")
    store.build_monthly_statistics()
    start_upsert_stream(
        updates, store, _available_now_schedule(spark)
    ).awaitTermination()
    return store.monthly_statistics()


def stream_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the feed's updates, late arrivals and invalid bars per publication date."""
    profile = FeedProfile(spark, new_work_folder(spark, "feed-profile"))
    profile.start(
        _replay_table(spark, tables_dir, "bar_updates"), _available_now_schedule(spark)
    ).awaitTermination()
    return profile.read()


def stream_recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one response per request from a saved index, including the reason if no ETF is recommended."""
    output_dir = new_work_folder(spark, "output")
    index_dir = f"{output_dir}/{INDEX_FOLDER}"
    save_index(build_universe(spark, tables_dir), index_dir)
    processor = RequestProcessor(load_index(spark, index_dir), output_dir)
    processor.start(
        _replay_table(spark, tables_dir, "etf_requests"), _available_now_schedule(spark)
    ).awaitTermination()
    return processor.answers.read()


def _replay_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return replay(
        read_table(spark, tables_dir, name),
        new_work_folder(spark, "landing"),
        N_BATCHES,
    )


def _available_now_schedule(spark: SparkSession) -> Schedule:
    return Schedule(new_work_folder(spark, "stream-checkpoint"))
