from math import floor, inf, nan

import numpy as np
import pyarrow as pa

from marketlens.llm import queries, top_k
from marketlens.llm.top_k import BlockSearch, build_tree, quantize, top_inner_products
from marketlens.sources.tables import constant_table
from tests.llm.corpus import read_rows, with_clashing_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_query_matches_brute_force(spark, sample_tables_dir):
    rows = read_rows(sample_tables_dir, "embeddings")
    vectors = {
        row["vec_id"]: [floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    result = queries.nearest_embeddings(spark, sample_tables_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert_same_rows(
        result, brute_force(vectors, [i for i in vectors if i % 100 == 0], 10)
    )


def test_handles_ties_and_skew_across_shards_and_blocks(spark, monkeypatch):
    for name, value in {
        "SHARD_VALUES": 150,
        "BLOCK_VALUES": 400,
        "LEAF_POINTS": 4,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(0)
    vectors = {
        i: [2, 2, 1] if i % 3 == 0 else rng.integers(-2, 3, 3).tolist()
        for i in range(-300, 300)
    }
    df = constant_table(spark, vectors.items(), VECTORS_SCHEMA)
    expected = brute_force(vectors, [i for i in vectors if i % 7 == 0], 10)
    assert_same_rows(top_inner_products(df, df.filter("vec_id % 7 = 0")), expected)


def test_handles_edge_case_vectors_and_duplicate_ids(spark):
    valid_vectors = {
        1: [1, 2, 3],
        2: [],
        3: [-5],
        4: [2_000_000_001, 1],
        5: [2_000_000_001, 2],
        6: [1] * 5000,
    }
    excluded_rows = [
        (1, [1, 2, 3]),
        (3, [7]),
        (7, None),
        (8, [1, None]),
        (None, [9]),
        (9, [2**62]),
    ]
    df = with_clashing_columns(
        constant_table(spark, [*valid_vectors.items(), *excluded_rows], VECTORS_SCHEMA)
    )
    assert_same_rows(
        top_inner_products(df, df), brute_force(valid_vectors, valid_vectors, 10)
    )


def test_empty_input_returns_no_rows(spark):
    df = constant_table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, df.limit(0)).isEmpty()


def test_only_finite_embeddings_are_quantized(spark):
    rows = [([0.5, -0.0001],), ([nan],), ([1.0, -inf],), ([None, 1.0],), (None,)]
    df = constant_table(spark, rows, "embedding array<float>")
    assert [row[0] for row in df.select(quantize("embedding", 1024)).collect()] == [
        [512, -1],
        *[None] * 4,
    ]
    overflow_df = constant_table(spark, [([3e38],)], "embedding array<float>")
    assert overflow_df.select(quantize("embedding", 1024)).first()[0] == [2**63 - 1]


def test_bounds_prune_search_and_score_thresholds_prune_further():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(40, 8))[rng.integers(40, size=8000)] * 1000
        + rng.normal(size=(8000, 8)) * 30
    )
    points = points.astype(np.int64)
    tree = build_tree(
        pa.table(
            {"shard": [0] * 8000, "vec_id": range(8000), "vector": points.tolist()}
        )
    )

    def count_inner_products(min_scores: list) -> int:
        thresholds = {
            "score": pa.array(min_scores, pa.int64()),
            "vec_id": pa.nulls(50, pa.int64()),
        }
        search = BlockSearch(
            pa.table(
                {"query_id": range(50), "vector": points[:50].tolist()} | thresholds
            ),
            10,
        )
        search.run(tree)
        return search.n_products

    kth_scores = np.sort(points[:50] @ points.T)[:, -11].tolist()
    assert (
        count_inner_products(kth_scores)
        < count_inner_products([None] * 50)
        < 0.5 * 50 * 8000
    )
