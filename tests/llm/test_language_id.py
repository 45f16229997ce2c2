from collections import Counter
from math import log10, sqrt

import pytest
import regex
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    index_by_id,
    documents,
    assign_fold,
    random_text,
    read_rows,
    with_clashing_columns,
)

ALPHABETS = {"north": "abcdefgh", "south": "defghijké", "east": "абвгде"}
TRAINING = [
    (i, random_text(60 + i, i, ALPHABETS[lang]), lang)
    for i, lang in enumerate([*ALPHABETS] * 4)
]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force(text: str) -> tuple[str, float]:
    counts = {(lang, order): Counter() for lang in ALPHABETS for order in range(6)}
    for _, training_text, lang in TRAINING:
        for order in range(6):
            counts[lang, order].update(
                f for word in training_text.split() for f in features(word, order)
            )
    words = regex.findall(r"\p{L}+", text.lower())
    scores = Counter()
    for word in words:
        for order in [0, 5, 4, 3, 2, 1]:
            if in_vocab := [
                f
                for f in features(word, order)
                if any(counts[lang, order][f] for lang in ALPHABETS)
            ]:
                for lang in ALPHABETS:
                    freqs = counts[lang, order]
                    scores[lang] += sum(
                        log10(freqs[f] / freqs.total()) if freqs[f] else -7
                        for f in in_vocab
                    ) / len(in_vocab)
                break
    (lang, best_score), *_ = scores.most_common()
    return lang, 1 / sum(
        10 ** ((score - best_score) / sqrt(len(words))) for score in scores.values()
    )


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (90, None, "north"),
        (91, "", "north"),
        (92, random_text(50, 0), None),
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(documents(spark, TRAINING + invalid_rows))
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables_dir):
    predicted = index_by_id(queries.document_languages(spark, sample_tables_dir))
    docs = read_rows(sample_tables_dir, "documents")
    held_out = [doc for doc in docs if assign_fold(doc["doc_id"], 5) == 0]
    assert len(predicted) == len(docs)
    assert {i for i, row in predicted.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        predicted[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) > 0.95 * len(held_out)


def test_word_and_backoff_scores_match_brute_force(spark, identifier):
    texts = [random_text(1 + i % 3, f"new {i}", "cdefghiz") for i in range(30)] + [
        TRAINING[1][1][:20].upper() + "—ГДЕ, 1"
    ]
    predicted = index_by_id(
        identifier.transform(documents(spark, list(enumerate(texts))))
    )
    for i, text in enumerate(texts):
        lang, score = brute_force(text)
        assert (predicted[i].lang_pred, predicted[i].score) == (
            lang,
            pytest.approx(score, abs=1e-4),
        )


def test_handles_edge_case_texts(spark, identifier):
    mixed_lang_text = (
        random_text(100_000, 1, ALPHABETS["north"])
        + " "
        + random_text(300_000, 2, ALPHABETS["east"])
    )
    texts = [None, "", "12 ... ́ — 😀", "語語", mixed_lang_text, "abc", "abc"]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))))
    predicted = index_by_id(identifier.transform(docs))
    assert [(predicted[i].lang_pred, predicted[i].score) for i in range(4)] == [
        *[("und", 0.0)] * 3,
        ("east", 0.0),
    ]
    assert [predicted[i].lang_pred for i in [4, 5, 6]] == ["east", "north", "north"]
    filtered_docs = identifier.keep_identified(docs, wanted=["north"])
    assert filtered_docs.columns == docs.columns and sorted(
        index_by_id(filtered_docs)
    ) == [5, 6]


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, identifier):
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("616263FF")).cast("string").alias("text")
    )  # Deliberately invalid UTF-8.
    assert identifier.transform(corrupt_df).select("lang_pred").first()[0] == "north"


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert {
        row[-2:] for row in LanguageIdentifier.fit(docs).transform(docs).collect()
    } == {("a", 0.5)}


def test_model_respects_max_entries_and_preserves_backoff(spark):
    docs = documents(spark, TRAINING)
    pruned_model = LanguageIdentifier.fit(docs, max_entries=200)
    assert 0 < len(pruned_model.frequencies.value[0]) <= 200
    assert pruned_model.transform(docs).filter("lang != lang_pred").isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = LanguageIdentifier.fit(documents(spark, []))
    assert untrained_model.transform(documents(spark, [(1, "abc")])).first()[-2:] == (
        "und",
        0.0,
    )
    assert untrained_model.transform(documents(spark, [])).isEmpty()
