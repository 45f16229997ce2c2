"""Language identification with word-to-n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary
words back off to character n-grams, using the highest order with at least one known n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import lookup_join, unbounded_window
from marketlens.functions.arrays import to_numpy
from marketlens.functions.ragged import segment_ids, concat_ranges, start_offsets
from marketlens.llm.keys import ngram_hashes, mix_hash64, sum_by_key
from marketlens.llm.words import (
    TokenizedTexts,
    code_points,
    encode_words,
    hash_words,
    split_words,
    text_slices,
    text_udf,
    sanitize_utf8,
)

UNDETERMINED = "und"
WHOLE_WORD = 0  # Sentinel n-gram order for whole-word features.
UNSEEN_LOG_FREQUENCY = -7.0
WORD_SLICE_BYTES = (
    256 << 10
)  # Kept small because each character of a distinct word produces several n-grams.


class FrequencyTable(NamedTuple):
    """One entry per feature and language, sorted by ``keys``. Gain is log frequency minus ``UNSEEN_LOG_FREQUENCY``."""

    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A HeLI language classifier. ``languages`` is sorted by descending training word count, then by name."""

    languages: list[str]
    frequencies: Broadcast
    max_order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_order: int = 5, max_entries: int = 2_000_000
    ) -> "LanguageIdentifier":
        """Count the words and n-grams of every ``text`` with a non-null ``lang``. Rows are not deduplicated.

        The model is broadcast, so it is capped at ``max_entries`` entries of 16 bytes each, keeping the
        most frequent features per language and order. Pruned words are still scored through backoff.
        """
        labelled = docs.filter(F.col("lang").isNotNull()).select(
            "lang", sanitize_utf8("text").alias("text")
        )
        word_counts = labelled.mapInArrow(
            _count_words, "lang string, text string, n long"
        )
        word_counts = word_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
        features = word_counts.mapInArrow(
            partial(_count_features, max_order),
            "lang string, order int, key long, n long",
        )
        features = stage(
            features.groupBy("lang", "order", "key").agg(F.sum("n").alias("n")),
            "language-counts",
        )

        totals = (
            features.filter(F.col("order") == WHOLE_WORD)
            .groupBy("lang")
            .agg(F.sum("n").alias("n"))
            .collect()
        )
        languages = [
            row.lang for row in sorted(totals, key=lambda row: (-row.n, row.lang))
        ]
        top_features = _select_top_features(
            features, max_entries // max(1, len(languages) * (max_order + 1))
        )
        table = top_features.toArrow().sort_by("key")
        lang_ids = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
        frequencies = tuple(map(to_numpy, [table["key"], lang_ids, table["gain"]]))
        return cls(
            languages, docs.sparkSession.sparkContext.broadcast(frequencies), max_order
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` (confidence from 0 to 1) for the full text.

        Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
        the model is empty. Ties resolve to the earliest entry in ``languages``. A text with letters
        but no known features counts as a tie, with score 0.
        """
        languages = self.languages
        frequencies = self.frequencies
        max_order = self.max_order

        def predict_batch(texts: pa.Array) -> dict:
            return _predict_languages(
                texts, languages, FrequencyTable(*frequencies.value), max_order
            )

        return text_udf(predict_batch, "lang_pred string, score double")(text)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names."""
        prediction = self.predict("text")
        return docs.withColumns(
            {name: prediction[name] for name in ["lang_pred", "score"]}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows predicted as a ``wanted`` language (default: any trained) with at least ``min_score``."""
        prediction = self.predict("text")
        is_target_language = prediction["lang_pred"].isin(
            self.languages if wanted is None else wanted
        )
        return docs.filter(is_target_language & (prediction["score"] >= min_score))


def _select_top_features(features: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` features per language and order, taking cutoffs from a small histogram of counts."""
    keys = ["lang", "order"]
    by_count_desc = Window.partitionBy(*keys).orderBy(F.desc("n"))
    histogram = features.groupBy(*keys, "n").agg(F.count("*").alias("n_features"))
    histogram = histogram.withColumns(
        {
            "n_kept": F.sum("n_features").over(by_count_desc),
            "total": F.sum(F.col("n") * F.col("n_features")).over(
                unbounded_window(by_count_desc)
            ),
        }
    )
    cutoffs = (
        histogram.filter(F.col("n_kept") <= limit)
        .groupBy(*keys, "total")
        .agg(F.min("n").alias("least"))
    )
    top_features = lookup_join(features, stage(cutoffs, "language-cuts"), keys).filter(
        F.col("n") >= F.col("least")
    )
    gain = (F.log10(F.col("n") / F.col("total")) - UNSEEN_LOG_FREQUENCY).cast("float")
    return top_features.select("key", "lang", gain.alias("gain")).filter(
        F.col("gain") > 0
    )


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of letters and combining marks. Unicode rules run only on distinct coarse tokens."""
    coarse = split_words(texts, r"[A-Za-z\x80-\xFF]")
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(coarse.vocabulary), r"^\pM+|[^\pL\pM]\pM*", " "
    )
    fine = split_words(normalized)
    n_parts = fine.sizes[coarse.ids]
    ids = fine.ids[concat_ranges(start_offsets(fine.sizes)[coarse.ids], n_parts)]
    return TokenizedTexts(
        fine.vocabulary,
        ids,
        np.bincount(segment_ids(coarse.sizes), n_parts, len(texts)).astype(np.int64),
    )


def _character_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and word index of each character n-gram. Words are space-padded when ``order`` > 1."""
    characters, lengths = code_points(
        pc.binary_join_element_wise("", words, "", " ") if order > 1 else words
    )
    *_, hashes = ngram_hashes(mix_hash64(characters), lengths, order)
    is_full_ngram = concat_ranges(0, lengths) >= order - 1
    return hashes[is_full_ngram].view(np.int64), segment_ids(lengths)[is_full_ngram]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = _tokenize_letters(batch["text"])
        labels = encode_words(batch["lang"], np.ones(len(batch)))
        keys = np.repeat(labels.ids.astype(np.int64) << 32, words.sizes) | words.ids
        keys, counts = np.unique(keys, return_counts=True)
        lang_ids, word_ids = np.divmod(keys, 1 << 32)
        columns = {
            "lang": labels.vocabulary.take(lang_ids),
            "text": words.vocabulary.take(word_ids),
            "n": counts,
        }
        yield pa.record_batch(columns)


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, WORD_SLICE_BYTES):
        for language in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            for order in range(max_order + 1):
                keys, word_ids = _extract_features(
                    lang_batch["text"].cast(pa.string()), order
                )
                keys, counts = sum_by_key(keys, to_numpy(lang_batch["n"])[word_ids])
                labels = {
                    "lang": pa.repeat(language, len(keys)),
                    "order": np.full(len(keys), order, np.int32),
                }
                yield pa.record_batch(labels | {"key": keys, "n": counts})


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    if order == WHOLE_WORD:
        return hash_words(words).view(np.int64), np.arange(len(words))
    return _character_ngrams(words, order)


def _word_gains(
    words: pa.Array, frequencies: FrequencyTable, n_languages: int, max_order: int
) -> np.ndarray:
    """Return per-language gains for each word, averaged over known features at the first backoff level with any."""
    gains = np.zeros((len(words), n_languages))
    unscored = np.arange(len(words))
    for order in [WHOLE_WORD, *range(max_order, 0, -1)]:
        keys, word_ids = _extract_features(words.take(unscored), order)
        keys, inverse = np.unique(keys, return_inverse=True)
        starts, ends = (
            np.searchsorted(frequencies.keys, keys, side)[inverse]
            for side in ["left", "right"]
        )
        entries = concat_ranges(starts, ends - starts)
        flat_indices = (
            np.repeat(word_ids, ends - starts) * n_languages
            + frequencies.languages[entries]
        )
        sums = np.bincount(
            flat_indices, frequencies.gains[entries], len(unscored) * n_languages
        )
        n_known = np.bincount(word_ids[ends > starts], minlength=len(unscored))
        gains[unscored] = (
            sums.reshape(len(unscored), n_languages) / np.maximum(n_known, 1)[:, None]
        )
        unscored = unscored[n_known == 0]
    return gains


def _predict_languages(
    texts: pa.Array, languages: list[str], frequencies: FrequencyTable, max_order: int
) -> dict:
    languages = languages or [UNDETERMINED]
    words = _tokenize_letters(texts)
    gains = _word_gains(words.vocabulary, frequencies, len(languages), max_order)
    text_ids = segment_ids(words.sizes)
    log_scores = np.column_stack(
        [np.bincount(text_ids, column[words.ids], len(texts)) for column in gains.T]
    )
    max_scores = log_scores.max(axis=1, keepdims=True)
    # Words are not independent, so scale by the square root of the word count to limit overconfidence.
    odds = 10.0 ** (
        (log_scores - max_scores) / np.sqrt(np.maximum(words.sizes, 1))[:, None]
    )
    lang_ids = np.where(words.sizes > 0, log_scores.argmax(axis=1), len(languages))
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_ids),
        "score": np.where(max_scores[:, 0] > 0, 1 / odds.sum(axis=1), 0.0),
    }
