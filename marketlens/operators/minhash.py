"""Compute MinHash signatures of the indexed bit sets and measure their recall of similar pairs."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import group_blocks, to_numpy
from marketlens.functions.columns import is_etf, is_stock, total
from marketlens.search.metrics import MinHashJaccard
from marketlens.search.pairs import single_vector_queries
from marketlens.search.tiles import Tile, join_tiles

HASH_TABLES = 10
SEED = 42


def with_signature(
    instruments: DataFrame, n_tables: int = HASH_TABLES, seed: int = SEED
) -> DataFrame:
    """Add a ``signature`` column with the minimum hash of the set bit positions for each hash table."""
    if instruments.isEmpty():
        return instruments.withColumn("signature", F.array().cast("array<bigint>"))
    features = instruments.withColumn(
        "flags", array_to_vector(F.split("bit_string", "").cast("array<double>"))
    )
    lsh = MinHashLSH(
        inputCol="flags", outputCol="hashes", numHashTables=n_tables, seed=seed
    )
    signature = F.concat(
        *[vector_to_array(F.col("hashes")[table]) for table in range(n_tables)]
    )
    hashed = lsh.fit(features).transform(features)
    return hashed.select(
        *instruments.columns, signature.cast("array<bigint>").alias("signature")
    )


def with_signed_vector(
    instruments: DataFrame, n_tables: int = HASH_TABLES
) -> DataFrame:
    """Append the signature to each ``vector``, in the layout that ``MinHashJaccard`` expects."""
    hashed = with_signature(instruments, n_tables)
    return materialize(
        hashed.withColumn("vector", F.concat("vector", "signature")).drop("signature")
    )


def minhash_recall(
    instruments: DataFrame, threshold: float, n_tables: int = HASH_TABLES
) -> DataFrame:
    """Report stock-ETF candidate pair counts, true match counts and recall for 1 to ``n_tables`` hash tables.

    Instruments with identical bits are deduplicated into one weighted set, and each tile returns only counts.
    """
    bit_sets = materialize(
        with_signed_vector(instruments, n_tables)
        .groupBy("source", "vector")
        .agg(F.min("ticker").alias("name"), F.count("*").alias("weight"))
    )
    stocks = single_vector_queries(
        bit_sets.filter(is_stock()).withColumnRenamed("name", "query"), threshold
    )
    pair_counts = join_tiles(
        stocks.withColumn("visits", F.array(F.struct(F.lit(0).alias("shelf")))),
        bit_sets.filter(is_etf()).withColumn("shelf", F.lit(0)),
        partial(_count_pairs, MinHashJaccard(n_tables), threshold),
        "tables_missed int, n_pairs bigint, n_true bigint",
    )
    rows = [
        F.struct(
            F.lit(table_count).alias("n_tables"),
            total("n_pairs").alias("n_pairs"),
            total("n_true").alias("n_true"),
            total(F.when(F.col("tables_missed") < table_count, F.col("n_pairs"))).alias(
                "n_candidates"
            ),
            total(F.when(F.col("tables_missed") < table_count, F.col("n_true"))).alias(
                "n_found"
            ),
        )
        for table_count in range(1, n_tables + 1)
    ]
    report = pair_counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return report.withColumn("recall", F.try_divide("n_found", "n_true"))


def _count_pairs(
    metric: MinHashJaccard, threshold: float, tile: Tile
) -> Iterator[dict]:
    stocks, etfs = tile.queries, tile.targets
    etf_vectors = to_numpy(etfs["vector"])
    etf_weights = to_numpy(etfs["weight"]).astype(float)
    stock_weights = to_numpy(stocks["weight"]).astype(float)
    counts = np.zeros((2, metric.n_tables + 1), np.int64)
    for rows, vectors in group_blocks(stocks["vectors"], len(etfs)):
        is_match = metric.true_distances(vectors, etf_vectors) < threshold
        bins = is_match * counts.shape[1] + metric.tables_missed(vectors, etf_vectors)
        weights = np.outer(stock_weights[rows], etf_weights)
        counts += (
            np.bincount(bins.ravel(), weights.ravel(), counts.size)
            .astype(np.int64)
            .reshape(counts.shape)
        )
    yield {
        "tables_missed": np.arange(counts.shape[1]),
        "n_pairs": counts.sum(axis=0),
        "n_true": counts[1],
    }
