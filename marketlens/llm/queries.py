"""Predefined queries. Each takes a SparkSession and the input table directory, and reads its tables in full."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chat_format import format_conversations, masked_text, parse_turns
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.language_id import LanguageIdentifier
from marketlens.llm.language_model import PitmanYorModel
from marketlens.llm.mixing import cyclic_weights, plan_mix
from marketlens.llm.near_duplicates import find_near_duplicates
from marketlens.llm.quality import QualityClassifier
from marketlens.llm.token_counts import count_tokens, read_pieces
from marketlens.llm.top_k import quantize, top_inner_products
from marketlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlClassifier,
    apply_rules,
    classify_urls,
)
from marketlens.llm.words import use_text_batches

URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
]
MIX = {"weigh": cyclic_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2}
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configure batch sizes for full document texts and read the ``documents`` table."""
    use_text_batches(spark)
    return read_table(spark, tables_dir, "documents")


def is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    return LanguageIdentifier.fit(docs.filter(~is_held_out()))


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for every 100th embedding, quantized to steps of 1/1024."""
    vectors = read_table(spark, tables_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 1024)
    )
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages that match a rule train the classifier for the rest."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, UrlClassifier.fit(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_texts(spark, tables_dir)
    return (
        train_language_identifier(docs)
        .transform(docs)
        .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth of the labels."""
    docs = read_texts(spark, tables_dir)
    scored = train_quality_classifier(
        docs, read_table(spark, tables_dir, "labels")
    ).transform(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    contamination = find_contamination(
        read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        *["doc_id", "n_words", "n_hit"],
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"), **MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece vocabulary, loaded from ``TOKENIZER_DIR`` by default."""
    pieces = read_pieces(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    token_counts = count_tokens(read_texts(spark, tables_dir), pieces)
    return token_counts.select("doc_id", "n_tokens", "n_pre_tokens", "log_probability")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(read_texts(spark, tables_dir)).drop("key")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out one seventh from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(n_folds=7, fold=2)
    model = PitmanYorModel.fit(docs.filter(~held_out))
    scores = model.score(docs, learned=~held_out)
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")}
    )
    return scores[
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests and counts by parsing the formatted text and loss mask.

    A digest can't be computed part by part, so even a very long conversation is collected into one row here.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        )

    parts = format_conversations(turns).withColumn("turns", parse_turns(F.col("text")))
    parts = parts.withColumns(
        {
            "said": F.array_join(F.transform("turns", serialize_turn), ""),
            "masked": masked_text(F.col("text"), F.col("loss_spans")),
        }
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_parts("said"), 256).alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        F.sha2(concat_parts("masked"), 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
