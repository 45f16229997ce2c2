"""Verify on synthetic bars that a replay shares scans across cutoff dates and each date uses only earlier data."""

from datetime import date, timedelta
from math import nan

import pytest

from marketlens import schemas
from marketlens.dataflow import skew
from marketlens.dataflow.scratch import stage
from marketlens.operators import replay, returns
from marketlens.operators.features import Universe
from marketlens.sources.tables import constant_table
from tests.small_market import make_bar
from tests.support import assert_same_rows, with_read_counter, run_concurrently


def history(
    ticker: str | None, start: date, n_days: int, source: str = "STOCK"
) -> list[tuple]:
    return [
        make_bar(ticker, start + timedelta(day), 10.0 + day * n_days % 7, source=source)
        for day in range(n_days)
    ]


BARS = [
    *history("OLD", date(2011, 1, 1), 900),
    *history("OLD", date(2011, 2, 1), 600, source="ETF"),
    *history("JUST_ENOUGH", date(2012, 1, 1) - timedelta(252), 300),
    *history("ONE_SHORT", date(2012, 1, 1) - timedelta(251), 304),
    *history("TWICE", date(2011, 6, 1), 130) * 2,
    *history(None, date(2011, 1, 1), 400),
    *[make_bar("NO_RETURNS_YET", date(2011, 3, 1), 0.0)] * 252,
    *history("NO_RETURNS_YET", date(2012, 3, 1), 40),
    *history("OWN_MONTHS", date(2010, 3, 1), 40),
    *history("OWN_MONTHS", date(2012, 2, 1), 250),
    make_bar("ONE_SHORT", None, 5.0),
    make_bar("ONE_SHORT", date(2009, 5, 1), 5.0),
    make_bar("ONE_SHORT", date(2011, 2, 1), None),
    make_bar("ONE_SHORT", date(2011, 2, 2), 5.0, None),
    make_bar("OLD", date(2011, 5, 5), nan),
]


def test_multiple_cutoff_dates_share_scans_of_bars_and_returns(spark, monkeypatch):
    bars_read, returns_read = (spark.sparkContext.accumulator(0) for _ in range(2))
    monkeypatch.setattr(
        returns,
        "stage",
        lambda df, purpose: with_read_counter(stage(df, purpose), returns_read),
    )
    bars = constant_table(spark, BARS, schemas.BARS_SCHEMA)
    entries = constant_table(
        spark, [(1, "twice", date(2011, 7, 1))], schemas.HOLDING_ENTRIES_SCHEMA
    )
    replay.replay_purchases(
        with_read_counter(bars, bars_read),
        entries,
        [date(2012, 1, 1), date(2013, 1, 1)],
    )
    assert (bars_read.value, returns_read.value) == (
        2 * len(BARS),
        returns.minimal_log_returns(bars).count(),
    )


@pytest.mark.parametrize("rows", [BARS, []], ids=["odd bars", "no bars"])
def test_snapshots_match_independently_built_universes(spark, rows):
    bars = constant_table(spark, rows, schemas.BARS_SCHEMA)
    cutoffs = [
        date(2012, 1, 1),
        date(2013, 2, 10),
        date(2012, 1, 15),
        date(2010, 1, 1),
        date(2012, 1, 1),
    ]
    snapshots = replay._build_universe_snapshots(bars, cutoffs)
    return_history = returns.ReturnHistory(bars)
    for cutoff, expected in run_concurrently(
        lambda cutoff: Universe.from_returns(return_history.before(cutoff)),
        set(cutoffs),
    ).items():
        assert snapshots[cutoff].space == expected.result().space
        assert_same_rows(snapshots[cutoff].vectors(), expected.result().vectors())


@pytest.mark.parametrize(
    ("n_heavy", "n_passes"), [(200, 3), (900, 4)], ids=["worth a copy", "most rows"]
)
def test_hot_key_rows_are_materialised_when_cheaper_than_rescanning(
    spark, monkeypatch, n_heavy, n_passes
):
    rows = [("long", n % 3) for n in range(n_heavy)] + [
        (str(n % 20), n) for n in range(n_heavy, 1000)
    ]
    df = constant_table(spark, [*rows, (None, 1), (None, 2)], "key string, value int")
    expected_df = skew.with_previous(df, ["key"], ["value"], "value")
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 50)
    assert_same_rows(
        skew.with_previous(
            with_read_counter(df, rows_read), ["key"], ["value"], "value"
        ),
        expected_df,
    )
    assert rows_read.value == n_passes * df.count()
