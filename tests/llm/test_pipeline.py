import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.sources.tables import constant_table
from tests.llm.corpus import documents, random_text, with_clashing_columns

LETTERS = "abcdefghijkl"
BENCHMARK_TEXT = random_text(15, "benchmark", LETTERS)
CLEAN = {i: random_text(60, i, LETTERS) for i in range(60)} | {
    60: random_text(50_000, "long", LETTERS)
}
UNREADABLE = {100: None, 101: "", 102: "12 34 ..."}
LOW_QUALITY = {
    i: random_text(60, i, LETTERS).replace(" ", "$$$ ") for i in range(200, 220)
}  # Deliberately corrupted.
DUPLICATES = {300: CLEAN[0], 301: CLEAN[1] + " abc"}
CONTAMINATED = {400: f"{random_text(50, 'leak', LETTERS)} {BENCHMARK_TEXT}"}


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on documents and returns each stage's input and the final output."""

    def run_pipeline(docs):
        labels = [(i, int(i in CLEAN)) for i in [*range(50), *range(200, 215)]]
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        constant_table(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        constant_table(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        stage_inputs = []

        def capture_input(apply_stage):
            return lambda spark, docs, data_dir: stage_inputs.append(
                docs
            ) or apply_stage(spark, docs, data_dir)

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(f)) for name, f in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_each_stage_removes_only_expected_documents(spark, run_on):
    texts = CLEAN | UNREADABLE | LOW_QUALITY | DUPLICATES | CONTAMINATED
    rows = [
        (i, text, "xx" if i % 9 else None, [None, "a", "b"][i % 3])
        for i, text in texts.items()
    ]
    docs = with_clashing_columns(documents(spark, [*rows, rows[5]]))
    stage_inputs, mix = run_on(docs)

    remaining_ids = set(texts)
    for stage_input, removed in zip(
        stage_inputs[1:],
        [UNREADABLE, LOW_QUALITY, DUPLICATES, CONTAMINATED],
        strict=True,
    ):
        remaining_ids -= removed.keys()
        assert stage_input.columns == docs.columns
        assert {
            row.doc_id for row in stage_input.select("doc_id").collect()
        } == remaining_ids
    assert stage_inputs[-1].count() == len(CLEAN)

    sampled = (
        mix.groupBy("doc_id", "text", "key")
        .agg(F.sort_array(F.collect_list("epoch")))
        .collect()
    )
    assert all(
        CLEAN[i] == text and key == "extra" and epochs in ([1], [1, 2])
        for i, text, key, epochs in sampled
    )
    assert mix.filter("source IS NOT NULL").count() == 2 * 40


def test_all_stages_handle_empty_input(spark, run_on):
    stage_inputs, mix = run_on(documents(spark, []))
    assert len(stage_inputs) == 5 and mix.isEmpty()
