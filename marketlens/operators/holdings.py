"""Match user-entered symbols to stored instruments.

Input symbols are only upper-cased. Stored tickers are used as is, and a ticker
that is both a stock and an ETF matches both instruments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join


def normalize_symbols(holdings: DataFrame) -> DataFrame:
    """Drop rows with a null ``symbol`` and replace that column with an upper-cased ``ticker``."""
    return (
        holdings.dropna(subset="symbol")
        .withColumn("ticker", F.upper("symbol"))
        .drop("symbol")
    )


def portfolio_holdings(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Join holdings to instruments and materialize one row per portfolio and held instrument."""
    return materialize(
        lookup_join(normalize_symbols(holdings).distinct(), instruments, ["ticker"])
    )


def held_instruments(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the instruments that at least one portfolio holds."""
    return instruments.join(
        normalize_symbols(holdings).select("ticker").distinct(), "ticker", "left_semi"
    )


def resolve_symbols(holdings: DataFrame, bars: DataFrame, bits: DataFrame) -> DataFrame:
    """Report how many indexed instruments each portfolio's symbols match, or which pipeline stage dropped them."""
    ticker_counts = (
        bars.select("ticker")
        .unionByName(bits.select("ticker", "is_indexed"), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            F.count_if("is_indexed").alias("n_instruments"),
            F.count("is_indexed").alias("n_cleaned"),
        )
    )
    entries = (
        normalize_symbols(holdings)
        .groupBy("portfolio_id", "ticker")
        .agg(F.count("*").alias("n_entries"))
    )
    status = (
        F.when(F.col("n_instruments") > 0, "matched")
        .when(F.col("n_cleaned") > 0, "no_bits")
        .when(F.col("n_cleaned") == 0, "cleaned_out")
        .otherwise("unknown")
    )
    return lookup_join(entries, materialize(ticker_counts), ["ticker"], "left").select(
        "portfolio_id",
        F.col("ticker").alias("symbol"),
        "n_entries",
        F.coalesce("n_instruments", F.lit(0)).alias("n_instruments"),
        status.alias("status"),
    )
