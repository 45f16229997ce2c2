"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators of its word n-grams and word-shape n-grams. Each indicator
is scaled by its log-count ratio between the classes, and the vector is L2-normalized. A linear
hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008), and its margin is calibrated
to a probability with a sigmoid fitted on cross-validated margins (Platt, 1999).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.arrays import to_list_array, to_numpy
from marketlens.functions.ragged import is_run_start, segment_ids, concat_ranges
from marketlens.llm.keys import distinct, ngram_hashes, mix_hash64
from marketlens.llm.words import hash_words, split_words, text_udf

FEATURE_BITS = 20
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 3, 6)
SHAPES = [(r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0")]
ECHO_SHAPE = 1  # Sentinel shape for a word that repeats the previous word.

THRESHOLD = 0.3
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 30
TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated NBSVM. ``model`` holds two floats per hashed feature: ``weight * ratio`` and ``ratio ** 2``."""

    model: Broadcast
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        cost: float = 1.0,
        max_rows: int = 10_000,
        max_indicators: int = 8_000_000,
    ) -> "QualityClassifier":
        """Train on the (doc_id, text) rows of ``docs`` and the (doc_id, quality) rows of ``labels``.

        The training sample is the labelled documents with the lowest ID hashes, limited to ``max_rows``
        rows and ``max_indicators`` n-grams in total. It does not depend on the partitioning. Labels other
        than 0 and 1 are ignored, rows are deduplicated, and conflicting labels resolve to the minimum.
        With no examples every score is 0.5; with only one class, every score is the smoothed class prior.
        """
        sample = _sample_training_rows(docs, labels, max_rows, max_indicators)
        # Fit one model per held-out fold, plus a final model on the full sample.
        replicated = sample.withColumn(
            "left_out", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_FOLDS)))
        )
        fits = replicated.repartitionById(CALIBRATION_FOLDS + 1, "left_out").groupBy(
            "left_out"
        )
        schema = "left_out int, model binary, bias double, margins array<double>, labels array<boolean>"
        fits = sorted(
            fits.applyInArrow(
                lambda examples: _fit_fold(examples, cost), schema
            ).collect()
        )

        slope, intercept = fit_sigmoid(
            np.array([margin for fit in fits for margin in fit.margins]),
            np.array([label for fit in fits for label in fit.labels], bool),
        )
        model, bias = (
            (fits[-1].model, fits[-1].bias) if fits else (bytes(8 << FEATURE_BITS), 0.0)
        )
        model = np.frombuffer(model, np.float32).reshape(2, -1)
        return cls(
            docs.sparkSession.sparkContext.broadcast(model),
            slope,
            intercept + slope * bias,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null and empty texts get the intercept-only score."""
        model = self.model
        margin = text_udf(
            lambda texts: {"margin": _compute_margins(texts, *model.value)},
            "margin double",
        )(text)["margin"]
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))

    def transform(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
        scored = docs.withColumn("score", self.score("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self.score("text") >= threshold)


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0, with Laplace smoothing.

    Features present in fewer than two rows get 0, since they could only contribute to overfitting.
    """
    counts = np.ones((2, n_features))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return np.where(
        counts.sum(axis=0) >= 4, np.log(likelihoods[1] / likelihoods[0]), 0.0
    )


def dual_coordinate_descent(
    rows: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times total hinge loss."""
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    signs = np.where(labels, 1.0, -1.0)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            row = rows[i].astype(np.intp)
            values = _unit_length(ratios[row])
            gradient = signs[i] * (values @ weights[row] + bias) - 1
            step = (
                min(max(duals[i] - gradient / (values @ values + 1), 0.0), cost)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[row] += step * signs[i] * values
                bias += step * signs[i]
                max_step = max(max_step, abs(step))
        if max_step <= tolerance * min(cost, 1.0):
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the non-negative slope and the intercept of the log odds of label 1."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    prior = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian: the Newton steps are smaller but never overshoot.
    update_matrix = np.linalg.solve(inputs.T @ inputs / 4 + 1e-6 * np.eye(2), inputs.T)
    coefficients = prior
    for _ in range(2000):
        coefficients = coefficients - update_matrix @ (
            (1 + np.tanh(inputs @ coefficients / 2)) / 2 - targets
        )
    slope, intercept = coefficients if coefficients[0] > 0 else prior
    return float(slope), float(intercept)


def _unit_length(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1.0)


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_indicators: int
) -> DataFrame:
    """Return (place, quality, indicators) rows. IDs are sampled first, so only sampled texts are tokenized."""
    hash_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    ).filter(F.col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*hash_order)
        .limit(max_rows)
    )
    texts = lookup_join(
        docs.select("doc_id", "text"),
        stage(sampled_labels, "quality-labels"),
        ["doc_id"],
    )

    def extract_features(texts: pa.Array) -> dict:
        text_indices, features = _extract_indicators(texts)
        return {
            "indicators": to_list_array(
                np.bincount(text_indices, minlength=len(texts)),
                features.astype(np.int32),
            )
        }

    indicators = text_udf(extract_features, "indicators array<int>")(F.col("text"))[
        "indicators"
    ]
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    examples = stage(
        texts.select("doc_id", "quality", indicators.alias("indicators")),
        "quality-sample",
    )
    window = Window.orderBy(
        *hash_order
    )  # Unpartitioned, but covers at most max_rows narrow rows.
    ranked = examples.select("doc_id", F.size("indicators").alias("size")).select(
        "doc_id",
        F.row_number().over(window).alias("place"),
        F.sum("size").over(window).alias("n_indicators"),
    )
    within_limit = ranked.filter(F.col("n_indicators") <= max_indicators)
    return examples.join(F.broadcast(within_limit), "doc_id").select(
        "place", "quality", "indicators"
    )


def _fit_fold(examples: pa.Table, cost: float) -> pa.Table:
    fold = examples["left_out"][0].as_py()
    order = np.argsort(to_numpy(examples["place"]))
    rows = [examples["indicators"][i].values.to_numpy() for i in order]
    labels = to_numpy(examples["quality"])[order] == 1
    is_held_out = np.arange(len(rows)) % CALIBRATION_FOLDS == fold
    train_rows = [row for row, held_out in zip(rows, is_held_out) if not held_out]

    ratios = log_count_ratios(train_rows, labels[~is_held_out], 1 << FEATURE_BITS)
    weights, bias = dual_coordinate_descent(
        train_rows, labels[~is_held_out], ratios, cost
    )
    margins = [
        _unit_length(ratios[rows[i]]) @ weights[rows[i]] + bias
        for i in np.flatnonzero(is_held_out)
    ]
    model = (
        np.array([weights * ratios, ratios**2], np.float32).tobytes()
        if fold == CALIBRATION_FOLDS
        else b""
    )
    return pa.table(
        {
            "left_out": pa.array([fold], pa.int32()),
            "model": [model],
            "bias": [float(bias)],
            "margins": pa.array([margins], pa.list_(pa.float64())),
            "labels": pa.array([labels[is_held_out]], pa.list_(pa.bool_())),
        }
    )


def _extract_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two parallel arrays."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in SHAPES:
        encoded = pc.dictionary_encode(shapes)
        shapes = pc.replace_substring_regex(
            encoded.dictionary, pattern, replacement
        ).take(encoded.indices)
    word_hashes = hash_words(pc.utf8_lower(words.vocabulary))[words.ids]
    shapes = mix_hash64(hash_words(shapes))[words.ids]
    shapes[~is_run_start(word_hashes) & (concat_ranges(0, words.sizes) > 0)] = (
        ECHO_SHAPE
    )

    key_prefixes = segment_ids(words.sizes) << FEATURE_BITS
    keys = [
        distinct(key_prefixes | (hashes >> (64 - FEATURE_BITS)).view(np.int64))
        for tokens, orders in [(word_hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)]
        for order, hashes in enumerate(
            ngram_hashes(tokens, words.sizes, max(orders)), 1
        )
        if order in orders
    ]
    keys = distinct(np.concatenate(keys))
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _compute_margins(
    texts: pa.Array, scaled_weights: np.ndarray, squared_ratios: np.ndarray
) -> np.ndarray:
    text_indices, features = _extract_indicators(texts)
    sum_per_text = partial(np.bincount, text_indices, minlength=len(texts))
    norms = np.sqrt(sum_per_text(squared_ratios[features]))
    return sum_per_text(scaled_weights[features]) / np.where(norms > 0, norms, 1.0)
