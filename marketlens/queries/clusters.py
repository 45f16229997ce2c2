"""Clustering queries over instrument feature vectors. Clusters are consistent across queries for the same input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize, new_work_folder
from marketlens.operators import clusters, neighbours, sectors
from marketlens.operators.clusters import ClusterModel, ClusterSweep, sweep_clusters
from marketlens.operators.returns import minimal_log_returns
from marketlens.operators.updates import new_instrument_bars
from marketlens.plans.recommend_etfs import save_clusters
from marketlens.plans.reports import publish_reports
from marketlens.plans.saved_models import load_cluster_model, save_cluster_model
from marketlens.queries.inputs import load_stored_bars, build_universe
from marketlens.sources.tables import read_table


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return k-means assignments and silhouette scores for k from 5 to 25, flagging the best k."""
    assignments = _sweep(spark, tables_dir).all_assignments()
    return assignments.select(
        "k", "ticker", "source", "cluster", "silhouette", "is_best"
    )


def ticker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cluster assignments for the best k to CSV and read them back."""
    sweep = _sweep(spark, tables_dir)
    return save_clusters(sweep, new_work_folder(spark, "output")).withColumn(
        "k", F.lit(len(sweep.best.centres))
    )


def cluster_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stocks and ETFs in each cluster."""
    return clusters.cluster_composition(_sweep(spark, tables_dir).clustered())


def cluster_monthly_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each cluster's monthly return and volatility in unscaled units."""
    universe = build_universe(spark, tables_dir)
    return clusters.cluster_monthly_profiles(
        universe, sweep_clusters(universe.vectors()).best.centres
    )


def cluster_sector_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent sector and the purity of each cluster."""
    members = sectors.with_sector(
        _sweep(spark, tables_dir).clustered(), read_table(spark, tables_dir, "listings")
    )
    return sectors.most_frequent_sector(members, "cluster")


def cluster_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each held instrument's ten nearest neighbours within its cluster."""
    holdings = read_table(spark, tables_dir, "holdings")
    return neighbours.cluster_mates(holdings, _sweep(spark, tables_dir).clustered())


def place_new_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign bit sets and clusters to instruments made eligible by updates, using a saved model without refitting."""
    universe = build_universe(spark, tables_dir)
    model_dir = new_work_folder(spark, "cluster-model")
    model = ClusterModel.from_fit(
        universe.space, sweep_clusters(universe.vectors()).best
    )
    save_cluster_model(spark, model, model_dir)

    updates = read_table(spark, tables_dir, "bar_updates")
    bars = new_instrument_bars(
        load_stored_bars(spark, tables_dir), updates, known=universe.histories
    )
    return load_cluster_model(spark, model_dir).place(minimal_log_returns(bars))


def sector_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute silhouette scores for the listed sectors as a baseline for the fitted clusters."""
    return sectors.sector_silhouette(
        build_universe(spark, tables_dir), read_table(spark, tables_dir, "listings")
    )


def sector_seeded_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each instrument a behavioural sector label using k-means initialised from the listed sectors."""
    listings = read_table(spark, tables_dir, "listings")
    return sectors.sector_seeded_kmeans(build_universe(spark, tables_dir), listings)


def predict_missing_sectors(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each instrument's sector from its features and publish an accuracy report on held-out labels."""
    listings = read_table(spark, tables_dir, "listings")
    predictions = materialize(
        sectors.predict_sectors(build_universe(spark, tables_dir), listings)
    )
    publish_reports(
        output_dir or new_work_folder(spark, "output"),
        sector_accuracy=sectors.prediction_accuracy(predictions),
    )
    return predictions


def _sweep(spark: SparkSession, tables_dir: str) -> ClusterSweep:
    return sweep_clusters(build_universe(spark, tables_dir).vectors())
