import random
import time
from collections import Counter
from functools import cache, partial
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import language_model, parcels, queries
from marketlens.llm.language_model import PitmanYorModel, PitmanYorPrior
from marketlens.llm.seating import SeatingSampler, Seating
from tests.llm.corpus import (
    index_by_id,
    documents,
    assign_fold,
    read_rows,
    with_clashing_columns,
    words_of,
)

END_TOKEN = None


def tokenize(text: str | None) -> list:
    return [*words_of(text), END_TOKEN]


def assert_counts_and_base(scored: dict, train_texts: list, texts: list[tuple]) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    tokens_by_doc = {}
    for doc_id, text in texts:
        tokens_by_doc.setdefault(doc_id, []).extend(tokenize(text))
    assert scored.keys() == tokens_by_doc.keys()
    denominator = counts.total() + len(counts) + 1
    for doc_id, tokens in tokens_by_doc.items():
        row = scored[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 1) / denominator) for token in tokens), rel=1e-8
        )
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score <= 0
        )


def random_walk_text(n_words: int, seed) -> str:
    """Generate text from a random walk over a cyclic 20-word vocabulary, usually stepping to the next word."""
    steps = random.Random(seed).choices([1, 2, 7], [8, 1, 1], k=n_words)
    return " ".join(f"w{position % 20}" for position in np.cumsum(steps))


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_tables_dir
):
    scored = index_by_id(queries.language_model_scores(spark, sample_tables_dir))
    texts = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_tables_dir, "documents")
    ]
    train_texts = [text for doc_id, text in texts if assign_fold(doc_id, 7) != 2]
    assert_counts_and_base(scored, train_texts, texts)
    assert {row.train_tokens for row in scored.values()} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 7) == 2) for doc_id, row in scored.items()
    )
    held_out = [row for row in scored.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_match_reference_with_multiple_tiles_lanes_and_shuffle_stages(
    spark, monkeypatch
):
    for module, limits in [
        (language_model, {"TILE_BYTES": 500, "LANE_TOKENS": 50_000}),
        (parcels, {"FAN_OUT": 4}),
    ]:
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
    train_texts = [random_walk_text(60, seed) for seed in range(25)] + [
        None,
        "",
        "Ä x W1",
        "w3 " * 600,
    ]
    model = PitmanYorModel.fit(
        with_clashing_columns(documents(spark, list(enumerate(train_texts)))),
        n_samples=2,
    )
    shuffled_text = " ".join(
        random.Random(0).sample(random_walk_text(200, "new").split(), 200)
    )
    texts = [
        (1, random_walk_text(200, "new")),
        (2, shuffled_text),
        (3, None),
        (4, ""),
        (5, "never seen w1"),
        (5, "never seen w1"),
    ]
    texts += [(-6, "w3 " * 200_000), (None, "w1 W2")]
    scored = index_by_id(model.score(with_clashing_columns(documents(spark, texts))))
    assert model.n_blocks > 2
    assert_counts_and_base(scored, train_texts, texts)
    assert (
        scored[1].perplexity < 3
        and scored[2].perplexity > 20
        and scored[3][1:] == scored[4][1:]
    )

    predictors = [
        build_reference_predictor(model, sample, train_texts)
        for sample in model.samples
    ]
    vocabulary = {token for text in train_texts for token in tokenize(text)} | {
        "unknown"
    }
    for predict in predictors:
        assert [
            sum(predict(u, w) for w in vocabulary) for u in vocabulary
        ] == pytest.approx([1] * len(vocabulary))
    expected = Counter()
    for doc_id, text in texts:
        for bigram, n in Counter(
            zip([END_TOKEN, *words_of(text)], tokenize(text))
        ).items():
            expected[doc_id] += n * log10(
                np.mean([predict(*bigram) for predict in predictors])
            )
    assert {doc_id: row.score for doc_id, row in scored.items()} == pytest.approx(
        dict(expected)
    )


def build_reference_predictor(model: PitmanYorModel, sample, train_texts: list):
    """Build one sample's predictive distribution from raw counts and stored tables, without the model's scoring code."""

    def collect_unpacked(df, column_name: str) -> dict:
        return {row.address: parcels.unpack(row[column_name]) for row in df.collect()}

    words = {
        b: [word[:-1] or END_TOKEN for word in vocab.tolist()]
        for b, (vocab, _) in collect_unpacked(model.blocks, "words").items()
    }
    bigram_counts = Counter(
        bigram
        for text in train_texts
        for bigram in zip([END_TOKEN, *words_of(text)], tokenize(text))
    )
    table_counts = Counter()
    seatings = collect_unpacked(sample.tiles, "seating")
    for tile, (context_deltas, word_ids, counts) in collect_unpacked(
        model.tiles, "pairs"
    ).items():
        (row, column), n_tables = divmod(tile, model.n_blocks), iter(seatings[tile][0])
        assert (
            Seating(*seatings[tile]).customers().tolist() == counts[counts > 1].tolist()
        )
        for context_id, word_id, count in zip(
            np.cumsum(context_deltas), word_ids, counts
        ):
            table_counts[words[row][context_id], words[column][word_id]] = (
                next(n_tables) if count > 1 else 1
            )
    word_stats = collect_unpacked(sample.blocks, "as_dish")
    parent_tables = Counter(
        {
            word: n
            for block in words
            for word, n in zip(words[block], word_stats[block][1])
        }
    )
    assert table_counts.keys() == bigram_counts.keys() and table_counts.total() > len(
        table_counts
    )

    def pitman_yor_probability(
        prior: PitmanYorPrior, c: int, t: int, total_c: int, total_t: int, base: float
    ) -> float:
        return (
            c - prior.discount * t + (prior.strength + prior.discount * total_t) * base
        ) / (prior.strength + total_c)

    def predict(context, word) -> float:
        parent_customers = sum(
            n for bigram, n in table_counts.items() if bigram[1] == word
        )
        totals = table_counts.total(), parent_tables.total()
        base = pitman_yor_probability(
            sample.parent.prior,
            parent_customers,
            parent_tables[word],
            *totals,
            1 / (len(parent_tables) + 1),
        )
        totals = [
            sum(n for bigram, n in counts.items() if bigram[0] == context)
            for counts in [bigram_counts, table_counts]
        ]
        return pitman_yor_probability(
            model.prior,
            bigram_counts[context, word],
            table_counts[context, word],
            *totals,
            base,
        )

    return predict


def test_scores_are_independent_of_partitioning(spark):
    rows = [(seed, random_walk_text(30, seed)) for seed in range(12)]
    dfs = [documents(spark, rows, n) for n in [1, 4]]
    single_partition, multi_partition = (
        index_by_id(PitmanYorModel.fit(docs, burn_in=0, n_samples=1).score(docs))
        for docs in dfs
    )
    assert single_partition == multi_partition


def test_training_text_is_tokenized_once_for_fitting_and_once_for_scoring(
    spark, monkeypatch
):
    n_tokenized = spark.sparkContext.accumulator(0)
    docs = documents(
        spark, [(seed, random_walk_text(30, str(seed))) for seed in [*range(9), None]]
    )
    is_train = F.col("doc_id") < 7
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_and_apply(batches):
            batches = list(batches)
            n_tokenized.add(
                sum(len(batch) for batch in batches if "text" in batch.schema.names)
            )
            return func(iter(batches))

        return map_in_arrow(df, count_and_apply, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    model = PitmanYorModel.fit(docs.filter(is_train), burn_in=0, n_samples=1)
    assert n_tokenized.value == 7
    scored = index_by_id(model.score(docs, is_train))
    assert n_tokenized.value == 2 * 10
    assert scored == index_by_id(model.score(docs))
    assert (
        model._tile_loads(docs, is_train).tolist()
        == model._tile_loads(docs, None).tolist()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aZ@[ \t\n\x0b\x0c\r\x08\x0e\x1c\x00\x85\xa0Ä語", max_size=12),
        min_size=1,
    )
)
def test_tokens_match_regex_words_plus_end_token(texts):
    chunk = language_model._TokenChunk(
        pa.array(["sliced off", *texts], pa.string())[1:], 3
    )
    tokens = [
        word[:-1] or END_TOKEN for word in chunk.words.take(chunk.dishes).tolist()
    ]
    assert tokens == [token for text in texts for token in tokenize(text)]
    assert chunk.sizes.tolist() == [len(tokenize(text)) for text in texts]
    assert len(chunk.words) == len(set(tokens))


def test_handles_empty_input(spark):
    model = PitmanYorModel.fit(documents(spark, []), burn_in=0, n_samples=1)
    assert model.score(documents(spark, [(1, "a b")])).first() == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("step", ["counting", "scoring"])
def test_additional_batch_is_much_cheaper_than_vocabulary_scan(step):
    words = pa.array([f"w{i} " for i in range(200_000)])
    ones = np.ones(1, np.int64)
    counts = np.ones(len(words), np.int64)
    prior = PitmanYorPrior(0.8, 10.0)
    process_batches, parts = language_model._merge_pairs, [[words, counts]] * 2
    if step == "scoring":
        parent = language_model.ParentRestaurant(prior, *[len(words)] * 3)
        process_batches = partial(
            language_model._score_lane, prior, [parent], len(words), 1
        )
        parts += [[ones, ones, ones], [counts], [counts, counts], [ones[:0]]]

    def measure_cpu_seconds(n_batches: int) -> float:
        start = time.thread_time()
        list(process_batches(0, parts, [[words[:1], words[1:2], ones]] * n_batches))
        return time.thread_time() - start

    assert min(map(measure_cpu_seconds, [40, 40])) < 10 * min(
        map(measure_cpu_seconds, [1, 1])
    )


def test_sweeps_sample_table_counts_from_exact_distribution():
    discount, new_table_weight = 0.75, 1.3

    @cache
    def stirling(n: int, t: int) -> float:
        if not n or not t:
            return float(n == t)
        return stirling(n - 1, t - 1) + (n - 1 - t * discount) * stirling(n - 1, t)

    sampler = SeatingSampler(
        discount, lambda _: new_table_weight, np.random.default_rng(0)
    )
    seating = Seating.one_table_each(np.full(20_000, 6))
    for _ in range(10):
        seating = sampler.sweep(seating)
    expected = np.array([stirling(6, t) * new_table_weight**t for t in range(7)])
    assert np.bincount(seating.n_tables) / 20_000 == pytest.approx(
        expected / expected.sum(), abs=0.01
    )


def test_resize_matches_target_customer_counts():
    sampler = SeatingSampler(0.5, lambda _: 2.0, np.random.default_rng(0))
    seating = sampler.resize(
        Seating.one_table_each(np.array([5, 1, 200_000])), np.array([1, 150_000, 7])
    )
    assert seating.customers().tolist() == [1, 150_000, 7] and (seating.sizes > 0).all()


def test_resampled_fraction_is_independent_of_customer_count():
    """Every resampled customer opens a new table, so table counts measure how many were sampled at least once."""
    customer_counts = np.array([80_000, 2_000_000])
    samplers = [
        SeatingSampler(0.0, lambda _: 1e12, np.random.default_rng(seed))
        for seed in range(5)
    ]
    seatings = [
        sampler.sweep(Seating.one_table_each(customer_counts)) for sampler in samplers
    ]
    assert all(
        seating.customers().tolist() == customer_counts.tolist() for seating in seatings
    )
    resampled_fractions = (
        np.mean([seating.n_tables for seating in seatings], axis=0) / customer_counts
    )
    assert resampled_fractions == pytest.approx([1 - (7 / 8) ** 8] * 2, abs=0.1)
