"""Parity tests between the library's custom implementations and their MLlib equivalents."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Binarizer, MinHashLSH, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.functions.columns import is_etf
from marketlens.operators.clusters import sweep_clusters
from marketlens.operators.neighbours import find_holding_neighbours
from marketlens.operators.similarity import Search, SimilarityIndex
from marketlens.queries.inputs import build_universe
from marketlens.schemas import INSTRUMENT_KEY
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def universe(spark, sample_tables_dir):
    return build_universe(spark, sample_tables_dir)


@pytest.fixture(scope="module")
def scaled(universe):
    assembled = VectorAssembler(
        inputCols=universe.space.names, outputCol="raw"
    ).transform(universe.wide_features())
    raw = materialize(assembled.select(*INSTRUMENT_KEY, "raw"))
    features = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(raw)
        .transform(raw)
    )
    return materialize(
        Binarizer(inputCol="features", outputCol="bits").transform(features)
    )


def test_scaling_matches_mllib(universe, scaled):
    actual = sorted(rows_of(universe.vectors()))
    expected = sorted(
        rows_of(scaled.select(*INSTRUMENT_KEY, vector_to_array(F.col("features"))))
    )
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], atol=1e-12
    )


def test_minhash_search_matches_mllib(universe, scaled):
    nonzero = scaled.filter(F.array_contains(vector_to_array(F.col("bits")), 1.0))
    model = MinHashLSH(
        inputCol="bits", outputCol="hashes", numHashTables=10, seed=42
    ).fit(nonzero)
    pairs = model.approxSimilarityJoin(nonzero, nonzero.filter(is_etf()), 0.6).filter(
        "datasetA.ticker <> datasetB.ticker"
    )
    index = SimilarityIndex.build(universe.behaviour_bits(), Search.MINHASH)
    assert_same_rows(
        find_holding_neighbours(
            scaled.select(F.col("ticker").alias("symbol")), index, 0.6
        ).drop("n_shared", "n_either"),
        pairs.filter("datasetA.ticker = upper(datasetA.ticker)").select(
            "datasetA.ticker",
            "datasetA.source",
            F.col("datasetB.ticker").alias("etf_ticker"),
            "distCol",
        ),
    )


def test_kmeans_silhouette_and_cost_are_comparable_to_mllib(universe, scaled):
    sweep = sweep_clusters(universe.vectors(), [10])
    predictions = sweep.clustered().withColumn(
        "features", array_to_vector(F.col("vector"))
    )
    assert sweep.silhouettes == pytest.approx(
        [ClusteringEvaluator(predictionCol="cluster").evaluate(predictions)]
    )

    cost = sweep.best.members.spreads @ sweep.best.members.counts
    assert (
        cost
        <= 1.05 * KMeans(k=10, seed=42, maxIter=30).fit(scaled).summary.trainingCost
    )
