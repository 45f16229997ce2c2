"""Recommend ETFs by collaborative filtering on portfolio holdings. Price data is not used."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.factorisation import ImplicitFactorisation
from marketlens.dataflow.reductions import sum_over_batches
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import numpy_udf
from marketlens.functions.columns import array_literal, is_etf
from marketlens.functions.geometry import squared_norms, unit_vectors
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.recommend import TOP_N
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.cells import build_index
from marketlens.search.metrics import Cosine
from marketlens.search.ranking import Scoring, top_targets

# Portfolios have few holdings, so the model is low-rank and strongly regularised.
MODEL = ImplicitFactorisation(rank=12, confidence=40.0, ridge=5.0, n_sweeps=6, seed=42)


def recommend_from_co_holdings(
    holdings: DataFrame, listings: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Recommend the ``top_n`` listed ETFs that a portfolio doesn't hold, based on similar portfolios.

    ``affinity`` lies between -1 and 1 and is comparable within a portfolio. A portfolio without a
    listed symbol (cold start) falls back to the mean embedding, with ``is_personal`` false. If no
    portfolio has a listed symbol, there is no training data and the result is empty.
    """
    held = portfolio_holdings(holdings, listings.select(*INSTRUMENT_KEY, "sector"))
    if held.isEmpty():
        empty_df = held.select("portfolio_id", F.col("ticker").alias("etf_ticker"))
        return empty_df.withColumns(
            {"etf_rank": F.lit(1), "affinity": F.lit(0.0), "is_personal": F.lit(False)}
        )

    user_factors, item_factors = MODEL.fit(
        _build_interactions(held), "portfolio_id", "name"
    )
    portfolio_embeddings = _build_portfolio_embeddings(
        holdings.select("portfolio_id").distinct(), user_factors
    )
    held_etfs = held.filter(is_etf()).select(
        "portfolio_id",
        F.lit(True).alias("is_personal"),
        F.col("ticker").alias("excluded"),
    )
    members = portfolio_embeddings.unionByName(
        held_etfs, allowMissingColumns=True
    ).select(
        F.struct("portfolio_id", "is_personal").alias("query"),
        "vector",
        "excluded",
        F.lit(top_n).alias("top_n"),
    )
    etf_index = build_index(_build_etf_embeddings(listings, item_factors), Cosine())
    return top_targets(members, etf_index, Scoring("min", places=6)).select(
        "query.portfolio_id",
        F.col("name").alias("etf_ticker"),
        F.col("rank").alias("etf_rank"),
        F.round(1 - F.col("score"), 6).alias("affinity"),
        "query.is_personal",
    )


def _build_interactions(held: DataFrame) -> DataFrame:
    """Count portfolio-item interactions. Items are tickers and sectors; sectors link rarely held tickers."""
    item_names = F.array_compact(F.array(_item_name("ticker"), _item_name("sector")))
    return materialize(
        held.withColumn("name", F.explode(item_names))
        .groupBy("portfolio_id", "name")
        .count()
    )


def _item_name(column: str) -> Column:
    return F.concat(F.lit(f"{column}:"), column)


def _build_portfolio_embeddings(users: DataFrame, user_factors: DataFrame) -> DataFrame:
    factor_sum = sum_over_batches(
        user_factors.select("vector"),
        lambda factors: factors.sum(axis=0),
        (MODEL.rank,),
    )
    embedding = F.array_append(
        F.coalesce("vector", array_literal(factor_sum, "double")), 0.0
    )
    return materialize(
        users.join(user_factors, "portfolio_id", "left").select(
            "portfolio_id",
            F.col("vector").isNotNull().alias("is_personal"),
            numpy_udf(unit_vectors, "array<double>")(embedding).alias("vector"),
        )
    )


def _build_etf_embeddings(listings: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add a dimension that equalises ETF factor norms, reducing maximum inner product search to cosine search."""
    zero_vector = array_literal(np.zeros(MODEL.rank), "double")
    factors = materialize(
        listings.filter(is_etf())
        .select("ticker", _item_name("ticker").alias("name"))
        .join(item_factors, "name", "left")
        .select(
            F.col("ticker").alias("name"),
            F.coalesce("vector", zero_vector).alias("vector"),
        )
    )
    max_sq_norm = factors.agg(
        F.max(numpy_udf(squared_norms, "double")("vector"))
    ).first()[0]

    def augment_vectors(points: np.ndarray) -> np.ndarray:
        return unit_vectors(
            np.column_stack(
                [points, np.sqrt(np.maximum(max_sq_norm - squared_norms(points), 0))]
            )
        )

    return materialize(
        factors.withColumn(
            "vector", numpy_udf(augment_vectors, "array<double>")("vector")
        )
    )
