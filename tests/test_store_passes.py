"""Tests that the price store computes bar counts once and reuses them. Bars and updates are synthetic."""

from collections import Counter
from datetime import date, timedelta
from math import nan

import pytest

from marketlens import schemas
from marketlens.dataflow.scratch import stage
from marketlens.operators.returns import (
    DEFAULT_RULES,
    minimal_log_returns,
    log_returns,
    monthly_statistics,
)
from marketlens.operators.updates import history_sizes, valid_bar_counts
from marketlens.plans import price_store
from marketlens.sources.tables import constant_table
from tests.small_market import make_bar, update
from tests.support import assert_same_rows, with_read_counter

START_DATE = date(2012, 1, 1)
VALID_BARS = [
    *[
        make_bar(ticker, START_DATE + timedelta(day), 10.0 + day % 7)
        for ticker in ["A", "B", None]
        for day in range(63)
    ]
    * 4,
    make_bar("A", START_DATE, nan),
    make_bar("SHORT", START_DATE, 0.0),
]
INVALID_BARS = [
    make_bar("A", None, 1.0),
    make_bar("A", date(2009, 5, 1), 1.0),
    make_bar("A", START_DATE, None),
    make_bar("IDLE", START_DATE, 1.0, None),
]
BARS = [*VALID_BARS, *INVALID_BARS]
UPDATES = [
    *[update(1, 0, make_bar("A", date(2012, 3, 20), 12.0))] * 2,
    update(2, 1, make_bar("B", date(2012, 2, 1), None), is_delete=True),
    update(3, 2, make_bar("NEW", START_DATE, None)),
    update(4, 3, make_bar("A", None, 3.0)),
]


@pytest.fixture
def store(spark, tmp_path):
    store = price_store.PriceStore(spark, str(tmp_path))
    store.load_history(constant_table(spark, BARS, schemas.BARS_SCHEMA))
    return store


def count_bar_scans(spark, store, build_fn) -> float:
    bars = store.bars()
    n_rows_read = spark.sparkContext.accumulator(0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "bars", lambda: with_read_counter(bars, n_rows_read))
        build_fn()
    return n_rows_read.value / len(BARS)


@pytest.mark.parametrize(
    ("valid", "invalid"),
    [(VALID_BARS, INVALID_BARS), ([], [])],
    ids=["odd bars", "no bars"],
)
def test_bar_counts_provide_monthly_valid_counts_and_instrument_totals(
    spark, valid, invalid
):
    bars = constant_table(spark, [*valid, *invalid], schemas.BARS_SCHEMA)
    monthly_counts = Counter(
        (ticker, source, day.replace(day=1)) for ticker, source, day, *_ in valid
    )
    assert_same_rows(
        valid_bar_counts(bars, DEFAULT_RULES),
        [(*key, n) for key, n in monthly_counts.items()],
    )
    sizes = history_sizes(valid_bar_counts(bars, DEFAULT_RULES, with_invalid=True))
    assert_same_rows(sizes, bars.groupBy(*schemas.INSTRUMENT_KEY).count())


def test_monthly_statistics_are_built_and_updated_in_two_scans_each(
    spark, store, monkeypatch
):
    assert count_bar_scans(spark, store, store.build_monthly_statistics) == 2

    n_updates_read, n_revised_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    staged = {}

    def counting_stage(df, purpose):
        staged[purpose] = stage(df, purpose)
        return (
            with_read_counter(staged[purpose], n_revised_read)
            if purpose == "revised-bars"
            else staged[purpose]
        )

    monkeypatch.setattr(price_store, "stage", counting_stage)
    store.apply(
        with_read_counter(
            constant_table(spark, UPDATES, schemas.BAR_UPDATES_SCHEMA), n_updates_read
        )
    )
    assert (n_updates_read.value, n_revised_read.value) == (
        2 * len(UPDATES),
        2 * staged["revised-bars"].count(),
    )
    assert_same_rows(
        store.monthly_statistics(),
        monthly_statistics(minimal_log_returns(store.bars())),
    )
    assert_same_rows(store._counts.read(), valid_bar_counts(store.bars(), store.rules))


def test_returns_are_built_in_two_scans_and_stay_correct_after_replayed_updates(
    spark, store
):
    assert count_bar_scans(spark, store, store.build_returns) == 2
    assert_same_rows(store.returns(), log_returns(store.bars()))
    for updates in [UPDATES, UPDATES, []]:
        store.apply(constant_table(spark, updates, schemas.BAR_UPDATES_SCHEMA))
    assert_same_rows(store.returns(), log_returns(store.bars()))
    assert {row.ticker for row in store.returns().collect()} == {"A", None}
