"""Backtest recommendations by correlating each ETF's subsequent returns with the portfolio's."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow import skew
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import row_blocks, to_arrow, to_numpy
from marketlens.functions.columns import array_literal, is_finite
from marketlens.functions.geometry import squared_norms
from marketlens.schemas import ETF, INSTRUMENT_KEY

CONSTANT_TOLERANCE = 1e-14  # Relative to a series' mean; allows for rounding error when averaging equal values.

# Block size is the number of portfolios times the number of days. Each portfolio-day uses 16 bytes of task memory.
MIN_BLOCK_SIZE = 1 << 19
MAX_BLOCK_SIZE = 1 << 23

ROSTER, HOLDING, OFFER = range(
    3
)  # Row types in required processing order: portfolio IDs, holdings, recommendations.


def backtest(
    recommendations: DataFrame, held: DataFrame, later_returns: DataFrame
) -> DataFrame:
    """Correlate each recommended ETF's daily returns with the mean daily return of the portfolio's holdings.

    Each return series is a single array over the days in ``later_returns``, which avoids joining at
    daily granularity. Portfolios are hash-partitioned into blocks, and a series is shuffled to a block
    at most once as a holding and once as a recommendation. Each task keeps per-portfolio sums in memory
    and streams through the series.
    """
    series, n_days = _build_daily_series(later_returns)
    recommended = materialize(
        recommendations.select("portfolio_id", "etf_ticker", "etf_rank")
    )
    total_size = recommended.select("portfolio_id").distinct().count() * n_days
    n_cores = recommended.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1, min(n_cores, total_size // MIN_BLOCK_SIZE), ceil(total_size / MAX_BLOCK_SIZE)
    )
    block = (
        F.pmod(F.xxhash64(F.col("portfolio_id").cast("string")), n_blocks)
        .cast("int")
        .alias("block")
    )

    holdings = held.select(
        "portfolio_id", *INSTRUMENT_KEY, F.lit(HOLDING).alias("kind")
    )
    refs = holdings.union(
        recommended.select("portfolio_id", "etf_ticker", F.lit(ETF), F.lit(OFFER))
    )
    refs = refs.groupBy(block, "kind", *INSTRUMENT_KEY).agg(
        F.collect_list("portfolio_id").alias("portfolios")
    )
    portfolios = recommended.groupBy(block).agg(
        F.lit(ROSTER).alias("kind"), F.collect_set("portfolio_id").alias("portfolios")
    )
    rows = refs.join(series.hint("merge"), INSTRUMENT_KEY).unionByName(
        portfolios, allowMissingColumns=True
    )
    id_type = rows.schema["portfolios"].dataType.elementType.simpleString()
    schema = (
        f"portfolio_id {id_type}, etf_ticker string, n_days double, correlation double"
    )
    blocks = rows.repartitionById(n_blocks, "block").sortWithinPartitions("kind")
    correlations = blocks.mapInArrow(partial(_compare_block, n_days), schema)
    return recommended.join(
        correlations, ["portfolio_id", "etf_ticker"], "left"
    ).select(
        *recommended.columns,
        F.coalesce(F.col("n_days").cast("bigint"), F.lit(0)).alias("n_days"),
        "correlation",
    )


def _build_daily_series(returns: DataFrame) -> tuple[DataFrame, int]:
    """Return each instrument's array of daily returns (null for missing days) and the number of days.

    The distinct days are collected to the driver; their number is bounded by the date range.
    """

    def sum_daily_returns(df: DataFrame) -> DataFrame:
        return df.groupBy(*INSTRUMENT_KEY, "day").agg(
            F.sum("log_return").alias("log_return")
        )

    valid = returns.filter(is_finite("log_return")).withColumn(
        "day", F.unix_date("trade_date")
    )
    split = skew.split_skewed_groups_with_counts(
        valid.select(*INSTRUMENT_KEY, "day", "log_return"),
        INSTRUMENT_KEY,
        skew.HEAVY_GROUP_ROWS,
    )
    rows = (
        split.light
        if split.heavy is None
        else split.light.unionByName(sum_daily_returns(split.heavy))
    )
    by_day = materialize(
        sum_daily_returns(skew.repartition_by_keys(rows, INSTRUMENT_KEY, split.n_light))
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "log_return"))).alias(
                "by_day"
            )
        )
    )
    days = sorted(
        row.day
        for row in by_day.select(F.explode(F.map_keys("by_day")).alias("day"))
        .distinct()
        .collect()
    )
    series = F.transform(array_literal(days, "int"), lambda day: F.col("by_day")[day])
    return by_day.select(*INSTRUMENT_KEY, series.alias("series")), len(days)


def _compare_block(
    n_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one block's correlations. The last row of ``sums`` is a sink for portfolios without recommendations."""
    portfolio_ids = sums = None
    for batch in batches:
        id_rows, holdings, recommended = (
            batch.filter(pc.equal(batch["kind"], kind))
            for kind in [ROSTER, HOLDING, OFFER]
        )
        if portfolio_ids is None:
            portfolio_ids = pc.list_flatten(id_rows["portfolios"])
            sums = np.zeros((len(portfolio_ids) + 1, 2 * n_days))
        for _, portfolio_indices, series in _iter_portfolio_series(
            holdings, portfolio_ids
        ):
            np.add.at(sums, portfolio_indices, series)
        for row_indices, portfolio_indices, series in _iter_portfolio_series(
            recommended, portfolio_ids
        ):
            metrics = map(
                to_arrow, _overlap_and_correlation(sums[portfolio_indices], series).T
            )
            columns = [
                portfolio_ids.take(portfolio_indices),
                recommended["ticker"].take(row_indices),
                *metrics,
            ]
            yield pa.record_batch(
                columns, ["portfolio_id", "etf_ticker", "n_days", "correlation"]
            )


def _iter_portfolio_series(
    batch: pa.RecordBatch, portfolio_ids: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of portfolio-series pairs as (batch row indices, indices into ``portfolio_ids``, series).

    Each series is its zero-filled daily returns followed by a validity mask, so that series can be summed.
    """
    row_indices = to_numpy(pc.list_parent_indices(batch["portfolios"]))
    values = to_numpy(batch["series"])
    portfolio_indices = to_numpy(
        pc.index_in(pc.list_flatten(batch["portfolios"]), portfolio_ids).fill_null(
            len(portfolio_ids)
        )
    )
    for chunk in row_blocks(len(row_indices), 2 * values.shape[1]):
        returns = values[row_indices[chunk]]
        is_valid = ~np.isnan(returns)
        yield row_indices[chunk], portfolio_indices[chunk], np.hstack(
            [np.where(is_valid, returns, 0.0), is_valid]
        )


def _overlap_and_correlation(*series_pair: np.ndarray) -> np.ndarray:
    """Return each row's number of overlapping days and Pearson correlation (NaN if either series is constant)."""
    sums_and_counts = [np.hsplit(series, 2) for series in series_pair]
    overlap_mask = np.logical_and(*[counts > 0 for _, counts in sums_and_counts])
    left, right = (
        _standardise(sums / np.maximum(counts, 1), overlap_mask)
        for sums, counts in sums_and_counts
    )
    return np.column_stack(
        [overlap_mask.sum(axis=1), np.clip(np.einsum("ij,ij->i", left, right), -1, 1)]
    )


def _standardise(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre the values selected by ``mask``, zero the rest, and scale each row to unit norm."""
    means = values.sum(axis=1, where=mask) / np.maximum(mask.sum(axis=1), 1)
    centred = (values - means[:, None]) * mask
    has_variance = np.abs(centred).max(axis=1) > CONSTANT_TOLERANCE * np.abs(means)
    return (
        centred
        / np.where(has_variance, np.sqrt(squared_norms(centred)), np.nan)[:, None]
    )
