"""Test every built-in query on tables where all columns except the ID are null."""

from hashlib import sha256
from math import log10

import pytest

from marketlens.llm import queries
from marketlens.sources.tables import constant_table
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows, rows_of, run_concurrently

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}
IDS = [2, 3]  # Neither ID falls in a held-out fold.

# Expected values of the leading columns after the ID in each output row, by query.
EXPECTED = {
    "url_verdicts": ("", "", None, "allow", 0.5),
    "document_languages": (False, "und", 0.0),
    "document_quality": (False, 0.5, 1),
    "benchmark_contamination": (0, 0, 0, sha256().hexdigest(), False),
    "source_mix": (0, 0, 0.0, 0),
    "document_token_counts": (0, 0, 0.0),
    "language_model_scores": (False, 1, 1, 2, log10(3 / 4)),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("null-tables"))
    for name, schema in TABLE_SCHEMAS.items():
        ids = [0, 100] if name == "embeddings" else IDS
        constant_table(spark, [(row_id,) for row_id in ids], schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    query_names = [*EXPECTED, "near_duplicate_groups", "nearest_embeddings"]
    return run_concurrently(
        lambda name: rows_of(getattr(queries, name)(spark, data_dir)), query_names
    )


@pytest.mark.parametrize(("name", "values"), EXPECTED.items(), ids=EXPECTED)
def test_null_rows_return_expected_defaults(results, name, values):
    assert_same_rows(
        [row[: 1 + len(values)] for row in results[name].result()],
        [(i, *values) for i in IDS],
    )


def test_null_texts_are_not_duplicates(results):
    assert_same_rows(
        results["near_duplicate_groups"].result(), [(i, 0, i, True) for i in IDS]
    )


def test_null_embeddings_are_excluded(results):
    assert results["nearest_embeddings"].result() == []
