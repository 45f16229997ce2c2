"""Tests that an update batch scans the stored history without a full shuffle. Bars are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from marketlens import schemas
from marketlens.dataflow import skew
from marketlens.operators.returns import minimal_log_returns, monthly_statistics
from marketlens.operators.updates import valid_bar_counts
from marketlens.plans.price_store import PriceStore
from marketlens.sources.tables import constant_table
from tests.support import assert_same_rows


def bar(ticker_id: int, day_offset: int, close: float) -> tuple:
    return (
        f"T{ticker_id}",
        "STOCK",
        date(2012, 1, 1) + timedelta(day_offset),
        *[close] * 5,
        100.0,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).toDF("word")
    lookup_df = spark.range(0, 20_000, 20).toDF("word")
    filtered_df = skew.bloom_filter_by_keys(df, lookup_df, ["word"])
    assert (
        filtered_df.filter("word % 20 = 0").count() == 1000
        and filtered_df.count() < 1010
    )


@pytest.mark.parametrize(
    ("n_words", "share"),
    [(1 << 19, 0.3), (2, 1)],
    ids=["roomy filter", "crowded filter"],
)
def test_corrections_in_every_month_shuffle_only_nearby_bars(
    spark, tmp_path, monkeypatch, n_words, share
):
    bars = [
        bar(ticker_id, day, 10.0 + (day * 7 + ticker_id) % 5)
        for ticker_id in range(24)
        for day in range(360)
    ]
    updates = [
        (ticker_id, datetime(2014, 1, 2), False, *bar(ticker_id, 15 * ticker_id, 20.0))
        for ticker_id in range(24)
    ]
    store = PriceStore(spark, str(tmp_path))
    store.load_history(constant_table(spark, bars, schemas.BARS_SCHEMA))
    store.build_monthly_statistics()

    shuffled_row_counts = []
    original_salted_join = skew.salted_join

    def counting_salted_join(df, *args):
        shuffled_row_counts.append(df.count())
        return original_salted_join(df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(skew, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "FILTER_WORDS", n_words, raising=False)
        patch.setattr(skew, "salted_join", counting_salted_join)
        store.apply(constant_table(spark, updates, schemas.BAR_UPDATES_SCHEMA))
    assert max(shuffled_row_counts) <= share * len(bars)
    assert_same_rows(
        store.monthly_statistics(),
        monthly_statistics(minimal_log_returns(store.bars())),
    )
    assert_same_rows(store._counts.read(), valid_bar_counts(store.bars(), store.rules))
