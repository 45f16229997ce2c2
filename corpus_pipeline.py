"""Build a training data mix from raw documents.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage and writes its result as Parquet to the shared
directory set in ``spark.checkpoint.dir``, so losing an executor recomputes at most one stage.

Every stage processes texts without truncation, returns empty output for empty input, and passes unused
columns through unchanged, regardless of their names. The only exception is ``epoch``, set by the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlens.dataflow.scratch import stage
from marketlens.llm.decontamination import drop_contaminated
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.queries import (
    MIX,
    train_language_identifier,
    train_quality_classifier,
    read_table,
)
from marketlens.llm.words import use_text_batches
from marketlens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as a known language with a probability of at least 0.5.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` or ``doc_id``
    are excluded from training but still scored; with no training rows, all documents are dropped.
    Duplicate rows are kept or dropped together. Ties between languages are dropped unless there are
    only two languages.
    """
    use_text_batches(spark)
    return train_language_identifier(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being labelled good is below 0.3.

    If no document is labelled, all are kept. Null and empty texts are scored as having no features, and
    rows with a null ``doc_id`` are unlabelled. Identical texts get the same score, so duplicate rows are
    kept or dropped together.
    """
    use_text_batches(spark)
    return train_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Identical rows are reduced to one. Null and empty texts, and rows with a null id, never match as
    near duplicates.
    """
    use_text_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept, and an empty benchmark drops nothing. Each row is checked on its
    own text, even if its id is null or duplicated.
    """
    use_text_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share of words.

    ``epoch`` numbers the copies of a document. Null sources and ids are treated as ordinary values, while
    null and empty texts are dropped. Duplicate rows are sampled equally often. Ties are broken by a hash
    of the id, so the result is deterministic.
    """
    use_text_batches(spark)
    return mix_sources(docs, **MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table. Extra columns pass through; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables_dir",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables_dir).write.parquet(
        arguments.output_dir
    )
