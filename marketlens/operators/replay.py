"""Backtest the recommender at historical cutoff dates against investors' subsequent purchases."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join, with_row_index, top_n_per_group
from marketlens.functions.columns import is_etf
from marketlens.operators.features import Universe
from marketlens.operators.holdings import normalize_symbols
from marketlens.operators.recommend import recommend
from marketlens.operators.returns import ReturnHistory
from marketlens.operators.similarity import SimilarityIndex

LIST_LENGTHS = (1, 5, 10)
PURCHASE_KEY = ["portfolio_id", "ticker"]


def replay_purchases(
    bars: DataFrame,
    entries: DataFrame,
    cutoffs: Sequence[date],
    k_values: Sequence[int] = LIST_LENGTHS,
) -> DataFrame:
    """Compute hit rate, recall and MRR at k for each cutoff date, k and method (``similar`` or ``popular``).

    Recommendations use only the bars and (portfolio_id, symbol, entry_date) entries before the cutoff.
    A purchase is an ETF that was indexed at the cutoff and first added to the portfolio during the rest
    of that calendar year. Every portfolio with a holding and a purchase is evaluated, even if it
    received no recommendations.
    """
    universes = _build_universe_snapshots(bars, cutoffs)
    first_entries = materialize(
        normalize_symbols(entries)
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("entry_date").alias("since"))
    )
    return reduce(
        DataFrame.union,
        (
            _replay_cutoff(universes[cutoff], first_entries, cutoff, k_values)
            for cutoff in cutoffs
        ),
    )


def _build_universe_snapshots(
    bars: DataFrame, cutoffs: Sequence[date]
) -> dict[date, Universe]:
    """Build a point-in-time universe for each cutoff date.

    The latest snapshot contains every month and instrument that the earlier ones need. Statistics for a
    complete month do not change at later cutoffs, so only mid-month cutoffs rescan the returns.
    """
    history = ReturnHistory(bars, days=cutoffs)
    *earlier_cutoffs, latest_cutoff = sorted(set(cutoffs))
    universes = {latest_cutoff: Universe.from_returns(history.before(latest_cutoff))}
    for cutoff in earlier_cutoffs:
        if cutoff.day == 1:
            universes[cutoff] = universes[latest_cutoff].before_month(
                cutoff, history.eligible_before(cutoff)
            )
        else:
            universes[cutoff] = Universe.from_returns(history.before(cutoff))
    return universes


def _replay_cutoff(
    universe: Universe, first_entries: DataFrame, cutoff: date, k_values: Sequence[int]
) -> DataFrame:
    """Compute the ranking metrics for one cutoff date.

    The small result is materialized so its plan, shuffles and broadcasts can be released before the next cutoff.
    """
    index = SimilarityIndex.build(universe.behaviour_bits())
    held_df = materialize(
        lookup_join(
            first_entries.filter(F.col("since") < cutoff), index.instruments, ["ticker"]
        )
    )
    popularity = _rank_etfs_by_popularity(held_df, index.instruments)
    holdout_entries = first_entries.filter(
        F.col("since").between(cutoff, date(cutoff.year, 12, 31))
    )
    purchases = materialize(lookup_join(holdout_entries, popularity, ["ticker"]))

    recommended = recommend(held_df, index, max(k_values)).withColumnsRenamed(
        {"etf_ticker": "ticker", "etf_rank": "rank"}
    )
    hits_by_method = {
        "similar": recommended.join(purchases, PURCHASE_KEY, "left_semi"),
        "popular": _rank_purchases_by_popularity(
            purchases,
            lookup_join(held_df.filter(is_etf()), popularity, ["ticker"]),
            max(k_values),
        ),
    }
    eval_df = purchases.groupBy("portfolio_id").agg(F.count("*").alias("n_purchases"))
    eval_df = eval_df.join(held_df.select("portfolio_id").distinct(), "portfolio_id")
    for method, hits in hits_by_method.items():
        hit_ranks = hits.groupBy("portfolio_id").agg(
            F.collect_list("rank").alias(method)
        )
        eval_df = eval_df.join(hit_ranks, "portfolio_id", "left")
    metrics = [
        _ranking_metrics(cutoff, method, k)
        for method in hits_by_method
        for k in k_values
    ]
    return materialize(
        eval_df.agg(F.array(*metrics).alias("rows")).select(F.inline("rows"))
    )


def _rank_etfs_by_popularity(held_df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Assign each indexed ETF a zero-based rank (``place``) by descending holder count, breaking ties by ticker."""
    holder_counts = held_df.filter(is_etf()).groupBy("ticker").count()
    etfs = (
        instruments.filter(is_etf())
        .select("ticker")
        .join(holder_counts, "ticker", "left")
    )
    return with_row_index(etfs, [F.desc_nulls_last("count"), "ticker"], "place").drop(
        "count"
    )


def _rank_purchases_by_popularity(
    purchases: DataFrame, held_etfs: DataFrame, max_k: int
) -> DataFrame:
    """Rank each portfolio's top ``max_k`` purchases by popularity among the ETFs it does not already hold.

    Subtracting the number of higher-ranked held ETFs from the global rank avoids building a list per portfolio.
    """
    top_purchases = materialize(
        top_n_per_group(purchases, ["portfolio_id"], ["place"], max_k)[
            "portfolio_id", "place"
        ]
    )
    held_ranks = held_etfs.select("portfolio_id", F.col("place").alias("held_place"))
    higher_ranked = lookup_join(held_ranks, top_purchases, ["portfolio_id"]).filter(
        "held_place < place"
    )
    ranked = top_purchases.join(
        higher_ranked.groupBy(*top_purchases.columns).count(),
        top_purchases.columns,
        "left",
    )
    return ranked.select(
        "portfolio_id",
        (F.col("place") + 1 - F.coalesce("count", F.lit(0))).alias("rank"),
    )


def _ranking_metrics(cutoff: date, method: str, k: int) -> Column:
    hit_ranks = F.filter(F.coalesce(method, F.array()), lambda rank: rank <= k)
    return F.struct(
        F.lit(cutoff).alias("cut_date"),
        F.lit(method).alias("method"),
        F.lit(k).alias("list_length"),
        F.count("*").alias("n_judged"),
        F.avg((F.size(hit_ranks) > 0).cast("double")).alias("hit_rate"),
        F.avg(F.size(hit_ranks) / F.col("n_purchases")).alias("mean_recall"),
        F.avg(F.coalesce(1 / F.array_min(hit_ranks), F.lit(0.0))).alias(
            "mean_reciprocal_rank"
        ),
    )
