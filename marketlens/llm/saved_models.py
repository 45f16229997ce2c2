"""Persist fitted models so that later sessions can apply them to other corpora without refitting.

A freshly fitted model depends on its Spark session and on intermediate results, which expire. A
saved model is a directory of Parquet tables and depends on neither. The manifest is written last, so a
partially written model is never loaded.
"""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.arrays import to_numpy
from marketlens.llm.boosted_trees import BoostedTrees, Tree
from marketlens.llm.language_id import FrequencyTable, LanguageIdentifier
from marketlens.llm.language_model import (
    ParentRestaurant,
    PitmanYorModel,
    PitmanYorPrior,
    SeatingSample,
)
from marketlens.llm.quality import FEATURE_BITS, QualityClassifier
from marketlens.llm.url_filter import UrlClassifier
from marketlens.sources import filesystem
from marketlens.sources.outputs import load_parquet
from marketlens.sources.tables import constant_table

MANIFEST_SCHEMA = "kind string, settings string"

Model = LanguageIdentifier | QualityClassifier | UrlClassifier | PitmanYorModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new directory. Raise ``FileExistsError`` without writing if ``path`` exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists; save each model to a new folder.")
    settings, tables = _serialize_model(spark, model)
    tables["manifest"] = constant_table(
        spark, [(type(model).__name__, json.dumps(settings))], MANIFEST_SCHEMA
    )
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``, with identical results. Tables that grow with the corpus stay on disk."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(filesystem.escape_glob(f"{path}/{name}"))

    manifest = load_parquet(spark, f"{path}/manifest", MANIFEST_SCHEMA).first()
    settings = json.loads(manifest.settings)
    broadcast = spark.sparkContext.broadcast
    match manifest.kind:
        case "LanguageIdentifier":
            entries = read_table("frequencies").toArrow().sort_by("keys")
            return LanguageIdentifier(
                frequencies=broadcast(tuple(map(to_numpy, entries.columns))), **settings
            )
        case "QualityClassifier":
            features, *values = map(to_numpy, read_table("weights").toArrow().columns)
            weights = np.zeros((2, 1 << FEATURE_BITS), np.float32)
            weights[:, features] = values
            return QualityClassifier(broadcast(weights), **settings)
        case "UrlClassifier":
            trees = BoostedTrees(
                [Tree(**tree) for tree in settings["trees"]], settings["depth"]
            )
            return UrlClassifier(
                {kind: read_table(kind) for kind in settings["suffixes"]},
                settings["overall_rate"],
                trees,
            )
        case "PitmanYorModel":
            samples = [
                SeatingSample(
                    read_table(f"contexts_{i}"),
                    read_table(f"parent_{i}"),
                    ParentRestaurant(PitmanYorPrior(*prior), *totals),
                )
                for i, (prior, *totals) in enumerate(settings["parents"])
            ]
            sizes = settings["n_blocks"], settings["n_tokens"]
            return PitmanYorModel(
                *sizes,
                PitmanYorPrior(*settings["prior"]),
                read_table("words"),
                read_table("pairs"),
                samples,
            )
    raise ValueError(f"{path} holds a model of the unknown kind {manifest.kind}.")


def _serialize_model(
    spark: SparkSession, model: Model
) -> tuple[dict, dict[str, DataFrame]]:
    """Split a model into JSON-serializable settings and DataFrames, omitting training-only state."""
    match model:
        case LanguageIdentifier():
            entries = pa.table(FrequencyTable(*model.frequencies.value)._asdict())
            settings = {"languages": model.languages, "max_order": model.max_order}
            return settings, {"frequencies": spark.createDataFrame(entries)}
        case QualityClassifier():
            nonzero = np.flatnonzero(model.model.value.any(axis=0))
            weights = pa.table(
                [nonzero, *model.model.value[:, nonzero]],
                ["feature", "scaled_weight", "squared_ratio"],
            )
            return {"slope": model.slope, "intercept": model.intercept}, {
                "weights": spark.createDataFrame(weights)
            }
        case UrlClassifier():
            settings = {
                "suffixes": list(model.block_rates),
                "overall_rate": model.overall_rate,
            }
            return settings | asdict(model.trees), dict(model.block_rates)
        case PitmanYorModel():
            tables = {"words": model.blocks, "pairs": model.tiles}
            for i, sample in enumerate(model.samples):
                tables[f"contexts_{i}"] = sample.tiles["address", "pair_tables"]
                tables[f"parent_{i}"] = sample.blocks[
                    "address", "as_context", "as_dish"
                ]
            settings = {
                "n_blocks": model.n_blocks,
                "n_tokens": model.n_tokens,
                "prior": model.prior,
            }
            return (
                settings | {"parents": [sample.parent for sample in model.samples]},
                tables,
            )
    raise TypeError(f"Cannot save a {type(model).__name__}.")
