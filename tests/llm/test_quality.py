import numpy as np
import pytest

from marketlens.llm import quality, queries
from marketlens.llm.quality import (
    QualityClassifier,
    dual_coordinate_descent,
    fit_sigmoid,
    log_count_ratios,
)
from marketlens.sources.tables import constant_table
from tests.llm.corpus import (
    index_by_id,
    documents,
    assign_fold,
    random_text,
    read_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def corrupted_text(n_words: int, seed) -> str:
    """Generate low-quality text by inserting noise characters between random words."""
    return random_text(n_words, seed).replace(" ", "### ")


TRAINING = [
    (i, corrupted_text(40, i) if i % 4 == 0 else random_text(40, i)) for i in range(80)
]
TRAINING_LABELS = [(i, int(i % 4 > 0)) for i in range(80)]


def test_predicts_held_out_labels(spark, sample_tables_dir):
    scored = index_by_id(queries.document_quality(spark, sample_tables_dir))
    assert len(scored) == len(read_rows(sample_tables_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    assert all(row.held_out == (assign_fold(i, 5) == 0) for i, row in scored.items())
    held_out = [
        row
        for row in read_rows(sample_tables_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label, min_recall in [(0, 0.8), (1, 0.97)]:
        assert (
            np.mean(
                [
                    scored[r["doc_id"]].predicted == label
                    for r in held_out
                    if r["quality"] == label
                ]
            )
            >= min_recall
        )


def test_scores_are_unaffected_by_duplicates_invalid_rows_and_partitioning(spark):
    clean_model = QualityClassifier.fit(
        documents(spark, TRAINING, 1),
        constant_table(spark, TRAINING_LABELS, LABELS_SCHEMA),
        max_rows=60,
    )
    dirty_docs = with_clashing_columns(
        documents(spark, [*TRAINING, *TRAINING[:9], (None, "x"), (90, "y")], 5)
    )
    dirty_labels = [
        *TRAINING_LABELS,
        *TRAINING_LABELS[:9],
        (0, 1),
        (None, 1),
        (90, None),
        (90, 7),
        (91, 0),
    ]
    dirty_model = QualityClassifier.fit(
        dirty_docs,
        with_clashing_columns(constant_table(spark, dirty_labels, LABELS_SCHEMA)),
        max_rows=60,
    )

    texts = [
        None,
        "",
        random_text(300_000, "long"),
        corrupted_text(50, "new"),
        random_text(50, "new"),
        random_text(50, "new"),
    ]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))))
    scores, dirty_scores = (
        index_by_id(model.transform(docs).drop("text"))
        for model in [clean_model, dirty_model]
    )
    assert scores == dirty_scores
    assert (
        0 < scores[0].score == scores[1].score < 1
        and scores[4].score == scores[5].score
    )
    assert [scores[i].predicted for i in [2, 3, 4]] == [1, 0, 1]
    filtered_docs = clean_model.keep_good(docs.filter("doc_id > 2"))
    assert filtered_docs.columns == docs.columns and sorted(
        index_by_id(filtered_docs)
    ) == [4, 5]


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.8)]
)
def test_scores_fall_back_to_prior_with_no_labels_or_single_class(
    spark, marks, expected
):
    docs = documents(spark, [*TRAINING[:3], (3, None)])
    model = QualityClassifier.fit(docs, constant_table(spark, marks, LABELS_SCHEMA))
    assert [row.score for row in model.transform(docs).collect()] == pytest.approx(
        [expected] * 4
    )
    assert model.transform(docs.limit(0)).isEmpty()


def test_log_count_ratios_match_known_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = log_count_ratios(rows, np.array([True, True, False]), 3)
    assert ratios == pytest.approx(
        [np.log((3 / 6) / (1 / 5)), np.log((2 / 6) / (2 / 5)), 0]
    )


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 6)) < 0.6
    ratios = rng.normal(size=6)
    feature_mask[:, 0] = True
    labels = feature_mask[:, 1] ^ (rng.random(40) < 0.2)
    features = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True)
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(
                0, 1 - np.where(labels, 1, -1) * (features @ weights[:-1] + weights[-1])
            ).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            list(map(np.flatnonzero, feature_mask)), labels, ratios, 1.0, 1e-9
        )
    )
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(size=(500, 7)) / 100
    )


def test_fit_sigmoid_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(-(2 * margins + 1)))
    assert fit_sigmoid(margins, labels) == pytest.approx((2, 1), abs=0.15)
