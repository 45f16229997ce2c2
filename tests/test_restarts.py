"""Verify that a stream restarted after a mid-batch failure produces the same table as an uninterrupted run."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from marketlens.dataflow.scratch import new_work_folder
from marketlens.plans.price_store import PriceStore
from marketlens.queries.inputs import (
    build_price_store,
    build_similarity_index,
    unpack_download,
)
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.tables import read_table
from marketlens.streaming.bar_feed import FeedProfile, start_upsert_stream
from marketlens.streaming.file_loader import PriceFileLoader
from marketlens.streaming.request_desk import RequestProcessor
from marketlens.streaming.runner import Schedule, replay
from tests.support import assert_matches_sql, run_concurrently, get_query_sql


@dataclass(frozen=True)
class FailingSchedule(Schedule):
    """Fails after the second micro-batch writes its output, but before it is committed to the checkpoint."""

    def start(self, stream, handle_batch, mode="append"):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        return super().start(stream, handle_batch_then_fail, mode)


def fail_and_restart(spark, start) -> None:
    checkpoint_dir = new_work_folder(spark, "checkpoint")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        start(FailingSchedule(checkpoint_dir)).awaitTermination()
    start(Schedule(checkpoint_dir)).awaitTermination()


def replay_table(spark, tables_dir, table_name, n_batches=3):
    return replay(
        read_table(spark, tables_dir, table_name),
        new_work_folder(spark, "landing"),
        n_batches,
    )


def load_files(spark, tables_dir):
    data_dir = unpack_download(spark, tables_dir)
    loader = PriceFileLoader(spark, new_work_folder(spark, "output"))
    fail_and_restart(
        spark, lambda schedule: loader.start(data_dir, schedule, files_per_batch=25)
    )
    return {
        "ingest_price_files": loader.bars.read(),
        "stream_price_files": loader.profile.read(),
    }


def profile_feed(spark, tables_dir):
    updates = replay_table(spark, tables_dir, "bar_updates")
    profile = FeedProfile(spark, new_work_folder(spark, "profile"))
    fail_and_restart(spark, lambda schedule: profile.start(updates, schedule))
    return {"stream_feed_profile": profile.read()}


def answer_requests(spark, tables_dir):
    requests = replay_table(spark, tables_dir, "etf_requests", n_batches=2)
    processor = RequestProcessor(
        build_similarity_index(spark, tables_dir), new_work_folder(spark, "output")
    )
    fail_and_restart(spark, lambda schedule: processor.start(requests, schedule))
    return {"stream_recommend_requests": processor.answers.read()}


def upsert_bars(spark, tables_dir):
    updates = replay_table(spark, tables_dir, "bar_updates")
    store = PriceStore(spark, new_work_folder(spark, "store"))
    fail_and_restart(
        spark, lambda schedule: start_upsert_stream(updates, store, schedule)
    )
    return {"stream_bar_upserts": store.bars()}


def follow_returns(spark, tables_dir):
    updates = replay_table(spark, tables_dir, "bar_updates", n_batches=2)
    store = build_price_store(spark, tables_dir)
    store.build_feed_returns()
    fail_and_restart(
        spark, lambda schedule: start_upsert_stream(updates, store, schedule)
    )
    return {"stream_log_returns": store.feed_returns()}


def stop_between_tables(spark, tables_dir):
    """Retry an update that failed after writing bars and returns, but before writing monthly statistics."""
    store_dir = new_work_folder(spark, "store")
    updates = read_table(spark, tables_dir, "bar_updates")
    store = PriceStore(spark, store_dir)
    store.load_history(read_table(spark, tables_dir, "price_bars"))
    store.build_returns()
    store.build_monthly_statistics()

    def fail_on_monthly_replace(table, keys, rows, original_replace=KeyedTable.replace):
        if table.path == f"{store_dir}/monthly":
            raise RuntimeError("stopped on purpose")
        original_replace(table, keys, rows)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "replace", fail_on_monthly_replace)
        store.apply(updates)
    reopened_store = PriceStore(spark, store_dir)
    return {
        "refresh_monthly_statistics": reopened_store.apply(updates),
        "stream_monthly_statistics": reopened_store.monthly_statistics(),
        "refresh_cleaned_returns": reopened_store.returns(),
        "merge_bar_updates": reopened_store.bars(),
    }


SCENARIOS = [
    load_files,
    profile_feed,
    answer_requests,
    upsert_bars,
    follow_returns,
    stop_between_tables,
]


@pytest.fixture(scope="module")
def outcomes(spark, odd_tables_dir):
    return run_concurrently(lambda scenario: scenario(spark, odd_tables_dir), SCENARIOS)


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_restart_does_not_lose_or_duplicate_rows(outcomes, odd_tables_dir, scenario):
    for name, df in outcomes[scenario].result().items():
        assert_matches_sql(df.toArrow(), odd_tables_dir, get_query_sql(name))
