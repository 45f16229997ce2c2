"""Tests for backtest metrics and return series replication, using synthetic returns."""

import numpy as np
import pytest

from marketlens.operators import backtest
from marketlens.sources.tables import constant_table
from tests.support import assert_same_rows

N_PORTFOLIOS, N_DAYS = 300, 12
INSTRUMENTS = [
    (f"{source}{i}", source) for source in ["STOCK", "ETF"] for i in range(5)
]


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_each_series_is_sent_once_per_block(spark, monkeypatch, n_blocks):
    rng = np.random.default_rng(3)
    values = np.where(
        rng.random((10, N_DAYS)) < 0.8, rng.normal(size=(10, N_DAYS)), np.nan
    )
    days = (np.datetime64("2013-01-01") + np.arange(N_DAYS)).tolist()
    returns = [
        (*key, *entry)
        for key, series in zip(INSTRUMENTS, values.tolist())
        for entry in zip(days, series)
    ]
    holdings = [(-1, *INSTRUMENTS[0])]
    expected = [(-2, "ETF0", 1, 0, None), (0, "UNPRICED", 6, 0, None)]
    for portfolio_id in range(N_PORTFOLIOS):
        stock_indices = rng.choice(5, 2, replace=False)
        holdings += [(portfolio_id, *INSTRUMENTS[i]) for i in stock_indices]
        portfolio_returns = (
            np.ma.masked_invalid(values[stock_indices]).mean(axis=0).filled(np.nan)
        )
        for rank, etf_returns in enumerate(values[5:], 1):
            overlap_mask = ~np.isnan(portfolio_returns + etf_returns)
            correlation = float(
                np.corrcoef(portfolio_returns[overlap_mask], etf_returns[overlap_mask])[
                    0, 1
                ]
            )
            expected.append(
                (
                    portfolio_id,
                    f"ETF{rank - 1}",
                    rank,
                    int(overlap_mask.sum()),
                    correlation,
                )
            )

    n_series_sent = spark.sparkContext.accumulator(0)
    compare_block = backtest._compare_block

    def compare_block_spy(n_days, batches):
        batches = list(batches)
        n_series_sent.add(sum(len(batch["series"].drop_null()) for batch in batches))
        return compare_block(n_days, batches)

    monkeypatch.setattr(backtest, "_compare_block", compare_block_spy)
    monkeypatch.setattr(
        backtest, "MAX_BLOCK_SIZE", (N_PORTFOLIOS + 1) * N_DAYS // n_blocks
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    actual = backtest.backtest(
        constant_table(
            session,
            [row[:3] for row in expected],
            "portfolio_id long, etf_ticker string, etf_rank int",
        ),
        constant_table(
            session, holdings, "portfolio_id long, ticker string, source string"
        ),
        constant_table(
            session,
            returns,
            "ticker string, source string, trade_date date, log_return double",
        ),
    )
    assert_same_rows(actual, expected)
    assert n_series_sent.value == n_blocks * len(INSTRUMENTS)
