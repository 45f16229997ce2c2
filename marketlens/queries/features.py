"""Queries that derive feature vectors, bit sets and MinHash signatures from returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import new_work_folder
from marketlens.operators import features, returns
from marketlens.operators.minhash import with_signature
from marketlens.operators.principal_components import principal_components
from marketlens.queries.inputs import (
    build_indexed_instruments,
    compute_returns,
    build_universe,
)
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.sources.outputs import save_parquet


def monthly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean return and volatility per instrument and month."""
    return returns.monthly_statistics(compute_returns(spark, tables_dir))


def feature_matrix(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return long-format features with missing months imputed as 0, and write the wide format to Parquet."""
    universe = build_universe(spark, tables_dir)
    save_parquet(
        universe.wide_features(),
        f"{output_dir or new_work_folder(spark, 'output')}/wide_feature_matrix",
    )
    return universe.long_features()


def wide_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per instrument, with monthly mean columns followed by monthly volatility columns."""
    return build_universe(spark, tables_dir).wide_features()


def feature_scaling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and imputed value count across instruments."""
    return features.scaling_statistics(build_universe(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise features to z-scores so that no month or statistic dominates distances."""
    vectors = build_universe(spark, tables_dir).vectors()
    return vectors.select(
        *INSTRUMENT_KEY, F.posexplode("vector").alias("feature_index", "z_score")
    )


def behaviour_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binarise each instrument's features, setting a bit where the value exceeds the feature mean."""
    return build_universe(spark, tables_dir).behaviour_bits()


def minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ten MinHash values for each non-empty bit set."""
    signatures = with_signature(build_indexed_instruments(spark, tables_dir))
    return signatures.select(
        *INSTRUMENT_KEY, F.posexplode("signature").alias("hash_table", "hash_value")
    )


def filled_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the share of each instrument's set bits that come from imputed months (those with no returns)."""
    return features.filled_month_report(build_universe(spark, tables_dir))


def feature_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each instrument's feature vector onto the top ten principal components."""
    return principal_components(build_universe(spark, tables_dir))
