"""Save and load similarity indexes and fitted cluster models.

Bit strings and feature vectors are only valid for the feature space (months and scaling) that produced
them, so the feature space is always saved in the same write as the index or the cluster centroids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.dataflow.scratch import materialize
from marketlens.functions.columns import is_etf
from marketlens.operators.clusters import ClusterModel, sweep_clusters
from marketlens.operators.features import FEATURE_SCHEMA, FeatureSpace, Universe
from marketlens.operators.minhash import with_signature
from marketlens.operators.requests import is_rejected, recommend_for_requests
from marketlens.operators.similarity import Search, SimilarityIndex, indexed_instruments
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.cells import CellIndex, build_index
from marketlens.search.directory import DIRECTORY_SCHEMA, Directory
from marketlens.sources import filesystem
from marketlens.sources.outputs import (
    load_bundle_part,
    load_parquet,
    save_bundle,
    save_parquet,
)
from marketlens.sources.tables import constant_table

SET_FIELDS = "vector array<bigint>, signature array<bigint>"
INSTRUMENTS_SCHEMA = (
    f"ticker string, source string, cluster int, bit_string string, {SET_FIELDS}"
)
ETFS_SCHEMA = f"name string, tag string, scope int, cell int, shelf int, {SET_FIELDS}"
MEANS_SCHEMA = "cluster int, mean_vector array<double>"
INDEX_FOLDER = "similarity_index"
REJECTED_FOLDER = "rejected_requests"


def build_saved_index(spark: SparkSession, returns_dir: str, index_dir: str) -> None:
    """Build the index and cluster assignments from the returns in ``returns_dir``, overwriting ``index_dir``."""
    universe = Universe.from_returns(
        load_parquet(spark, returns_dir, schemas.RETURNS_SCHEMA)
    )
    save_index(universe, index_dir, sweep_clusters(universe.vectors()).clustered())


def save_index(
    universe: Universe, folder: str, clusters: DataFrame | None = None
) -> None:
    """Save the index data for all search modes in a single write. ``clusters`` is not required for searching."""
    bits = universe.behaviour_bits().select(*INSTRUMENT_KEY, "bit_string")
    signatures = materialize(
        with_signature(indexed_instruments(bits)).drop("bit_string")
    )
    etf_index = build_index(
        signatures.filter(is_etf()).withColumnRenamed("ticker", "name"),
        Search.EXACT.metric,
    )
    instruments = bits.join(signatures, INSTRUMENT_KEY, "left")
    if clusters is not None:
        instruments = instruments.join(
            clusters.select(*INSTRUMENT_KEY, "cluster"), INSTRUMENT_KEY
        )
    models = {"features": universe.space, "directory": etf_index.directory}
    models = {
        name: model.to_frame(bits.sparkSession).coalesce(1)
        for name, model in models.items()
    }
    save_bundle(
        {"instruments": instruments, "etfs": etf_index.targets, **models}, folder
    )


def load_index(
    spark: SparkSession, folder: str, search: Search = Search.EXACT
) -> SimilarityIndex:
    """Lazily load a saved index. Only its ``Directory`` is read eagerly; nothing is refitted or copied."""
    search = Search(search)
    if filesystem.exists(spark, f"{folder}/part=bits"):
        raise FileNotFoundError(
            f"{folder} holds only bit strings; save the index again."
        )
    vector = (
        F.concat("vector", "signature") if search is Search.MINHASH else F.col("vector")
    )
    instruments, etfs = (
        load_bundle_part(spark, folder, name, schema)
        .withColumn("vector", vector)
        .drop("signature", "cluster")
        for name, schema in [("instruments", INSTRUMENTS_SCHEMA), ("etfs", ETFS_SCHEMA)]
    )
    directory = Directory.from_frame(
        search.metric, load_bundle_part(spark, folder, "directory", DIRECTORY_SCHEMA)
    )
    return SimilarityIndex(
        instruments.dropna(subset="vector"), CellIndex(etfs, directory, search.depth)
    )


def index_contents(spark: SparkSession, folder: str) -> DataFrame:
    """List each instrument in a saved index with its cluster, bit string, MinHash values and feature month range."""
    months = load_feature_space(spark, folder).months
    return load_bundle_part(spark, folder, "instruments", INSTRUMENTS_SCHEMA).select(
        *[*INSTRUMENT_KEY, "cluster", "bit_string"],
        F.array_join(F.col("signature").cast("array<string>"), ",").alias(
            "hash_values"
        ),
        F.lit(min(months, default=None)).cast("string").alias("first_month"),
        F.lit(max(months, default=None)).cast("string").alias("last_month"),
    )


def save_cluster_model(spark: SparkSession, model: ClusterModel, folder: str) -> None:
    parts = {
        "means": constant_table(spark, model.means.items(), MEANS_SCHEMA),
        "features": model.space.to_frame(spark),
    }
    save_bundle({name: df.coalesce(1) for name, df in parts.items()}, folder)


def load_cluster_model(spark: SparkSession, folder: str) -> ClusterModel:
    centroids = load_bundle_part(spark, folder, "means", MEANS_SCHEMA).collect()
    return ClusterModel(
        load_feature_space(spark, folder),
        {row.cluster: row.mean_vector for row in centroids},
    )


def load_feature_space(spark: SparkSession, folder: str) -> FeatureSpace:
    """Load the feature space (months and scaling) of a saved index or cluster model."""
    return FeatureSpace.from_frame(
        load_bundle_part(spark, folder, "features", FEATURE_SCHEMA)
    )


def recommend_from_saved_index(
    requests: DataFrame, index_dir: str, output_dir: str
) -> DataFrame:
    """Recommend ETFs for a batch of requests without reading bars. Quarantine rejected requests in ``output_dir``."""
    save_parquet(
        requests.filter(is_rejected()).dropDuplicates(["request_id"]),
        f"{output_dir}/{REJECTED_FOLDER}",
    )
    return recommend_for_requests(
        requests, load_index(requests.sparkSession, index_dir)
    )
