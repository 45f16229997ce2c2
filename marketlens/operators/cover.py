"""Use greedy set cover to select a few ETFs that together match a portfolio's holdings."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.bits import count_union_bits, jaccard_distance, shared_bits
from marketlens.operators.recommend import THRESHOLD, to_search_members
from marketlens.operators.similarity import SimilarityIndex
from marketlens.search.cells import CellIndex
from marketlens.search.ranking import Scoring, top_targets

PICK_COLUMNS = ["pick_number", "etf_ticker", "n_covered", "worst_distance", "n_left"]
MAX_COVERAGE_SCORING = Scoring("max", most_matches_first=True)


def greedy_etf_cover(
    held: DataFrame, index: SimilarityIndex, threshold: float = THRESHOLD
) -> DataFrame:
    """For each portfolio, repeatedly pick the ETF that matches the most uncovered holdings, until none matches.

    Ties are broken by the smallest maximum distance among those matches, then by ticker. Each iteration
    runs one search over the uncovered holdings of all portfolios and picks at most one ETF per portfolio.
    """
    members = to_search_members(held, top_n=1, threshold=threshold)
    all_picks = []
    for pick_number in count(1):
        picks, members = _pick_by_search(members, index.etfs)
        all_picks.append(picks.withColumn("pick_number", F.lit(pick_number)))
        if members.dropna(subset="vector").isEmpty():
            return reduce(DataFrame.union, all_picks).select(
                F.col("query").alias("portfolio_id"), *PICK_COLUMNS
            )


def _pick_by_search(
    members: DataFrame, etf_index: CellIndex
) -> tuple[DataFrame, DataFrame]:
    """Return each portfolio's next pick and the remaining members of the portfolios that got one.

    A covered ETF holding is retained with a null vector so that it stays excluded from later picks.
    """
    best = materialize(
        top_targets(members, etf_index, MAX_COVERAGE_SCORING).select("query", "name")
    )
    selected_etfs = lookup_join(
        best,
        etf_index.targets.select("name", F.col("vector").alias("etf_vector")),
        ["name"],
    )
    distance = jaccard_distance(
        shared_bits("vector", "etf_vector"), count_union_bits("vector", "etf_vector")
    )
    scored = materialize(
        lookup_join(members, selected_etfs, ["query"]).withColumn("distance", distance)
    )

    is_covered = F.col("distance") < F.col("threshold")
    picks = scored.groupBy("query", F.col("name").alias("etf_ticker")).agg(
        F.count_if(is_covered).alias("n_covered"),
        F.max(F.when(is_covered, F.col("distance"))).alias("worst_distance"),
        F.count_if(~is_covered).alias("n_left"),
    )
    remaining = scored.withColumn(
        "vector", F.when(~is_covered, F.col("vector"))
    ).select(members.columns)
    return picks, remaining.dropna(how="all", subset=["vector", "excluded"])
