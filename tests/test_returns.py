"""Test cleaning and monthly statistics on price histories small enough to verify by hand."""

from datetime import date, timedelta
from math import log, nan

import pytest

from marketlens import schemas
from marketlens.operators.returns import (
    CleaningRules,
    deduplicate_daily_bars,
    log_returns,
    monthly_statistics,
)
from marketlens.sources.tables import constant_table
from tests.small_market import make_bar
from tests.support import assert_same_rows, rows_of

RULES = CleaningRules(min_days=3)
UP, DOWN = log(1.1), log(0.9)


def history(
    ticker: str,
    *closes: float | None,
    start: date = RULES.min_date,
    source: str = "STOCK"
) -> list[tuple]:
    return [
        make_bar(ticker, start + timedelta(2 * i), close, source=source)
        for i, close in enumerate(closes)
    ]


CASES = {
    "just_enough_history": (history("just_enough_history", 100, 110, 99), [UP, DOWN]),
    "too_short_once_cleaned": (history("too_short_once_cleaned", 100, None, 99), []),
    "before_the_floor": (
        history("before_the_floor", 50, 100, 110, 99, start=date(2009, 12, 30)),
        [UP, DOWN],
    ),
    "halted_day": (
        [
            *history("halted_day", 100, 110, 99),
            make_bar("halted_day", date(2010, 1, 2), 500, 0),
        ],
        [UP, DOWN],
    ),
    "zero_close": (history("zero_close", 100, 0, 100, 110), [UP]),
    "two_negative_closes": (history("two_negative_closes", -100, -110, 99), []),
    "nan_close": (history("nan_close", 100, nan, 110), [nan, nan]),
    "one_day": (
        [make_bar("one_day", date(2010, 1, 4), close) for close in [121, 100, 110]],
        [UP, UP],
    ),
    "both_sources": (
        history("both_sources", 100, 110, 99)
        + history("both_sources", 7, 8, source="ETF"),
        [UP, DOWN],
    ),
    "two_months": (
        history("two_months", 100, 110, 99, 123.75, start=date(2010, 1, 27)),
        [UP, DOWN, log(1.25)],
    ),
}


@pytest.fixture(scope="module")
def returns(spark):
    bars = constant_table(
        spark,
        [row for rows, _ in CASES.values() for row in reversed(rows)],
        schemas.BARS_SCHEMA,
    )
    return log_returns(bars, RULES).collect()


@pytest.mark.parametrize("case", CASES)
def test_log_returns_match_expected_values(returns, case):
    actual = [row.log_return for row in sorted(returns) if row.ticker == case]
    assert actual == pytest.approx(CASES[case][1], nan_ok=True)


def test_undefined_monthly_statistics_default_to_zero(spark, returns):
    selected_rows = [
        row for row in returns if row.ticker in ("two_months", "nan_close")
    ]
    assert_same_rows(
        monthly_statistics(
            constant_table(spark, selected_rows, schemas.RETURNS_SCHEMA)
        ),
        [
            ("two_months", "STOCK", "2010-01", -0.005025, 0.141896),
            ("two_months", "STOCK", "2010-02", 0.223144, 0.0),
            ("nan_close", "STOCK", "2010-01", 0.0, 0.0),
        ],
    )


def test_deduplication_keeps_bar_with_highest_valid_volume(spark):
    day = date(2012, 1, 3)
    versions = [
        make_bar("A", day, 1, 5),
        make_bar("A", day, 2, 5),
        make_bar("A", day, 9, nan),
        make_bar("A", day, 9, None),
    ]
    versions += [
        make_bar("B", day, 3, nan),
        make_bar("B", day, 4, None),
        make_bar("C", None, 1),
    ]
    deduplicated_df = deduplicate_daily_bars(
        constant_table(spark, versions, schemas.BARS_SCHEMA)
    )
    assert sorted(
        rows_of(deduplicated_df.select("ticker", "close_price", "n_versions"))
    ) == [("A", 2, 4), ("B", 3, 2)]
