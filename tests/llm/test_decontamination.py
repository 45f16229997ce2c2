import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import decontamination, queries
from marketlens.llm.decontamination import drop_contaminated, find_contamination
from marketlens.llm.words import split_words
from marketlens.sources.tables import constant_table
from tests.llm.corpus import (
    index_by_id,
    documents,
    get_physical_plan,
    random_text,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(
    docs: list[tuple], items: list[tuple]
) -> dict[int, tuple[int, set, set]]:
    """Return the word count, matched word positions and matching benchmark item IDs for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := words_of(text, WORD_PATTERN):
            for start in range(max(1, len(words) - 9)):
                ngram_index[tuple(words[start : start + 10])].add(item_id)
    results = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = words_of(text, WORD_PATTERN)
        hits = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        results[doc_id] = len(words), hits, item_ids
    return results


def assert_contamination_matches(result, expected: dict) -> None:
    rows = index_by_id(result)
    hit_positions = {
        i: {pos for span in row.hit_spans for pos in range(*span)}
        for i, row in rows.items()
    }
    assert {
        i: (row.n_words, hit_positions[i], set(row.item_ids)) for i, row in rows.items()
    } == expected
    assert all(row.n_hit == len(hit_positions[i]) for i, row in rows.items())


def test_contamination_query_matches_brute_force(spark, sample_tables_dir):
    docs, items = (
        [tuple(r.values())[:2] for r in read_rows(sample_tables_dir, t)]
        for t in ["documents", "benchmark"]
    )
    expected = [
        (
            i,
            n,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for i, (n, hits, ids) in brute_force(docs, items).items()
    ]
    result = queries.benchmark_contamination(spark, sample_tables_dir)
    assert (
        any(row[-1] for row in expected)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_detects_overlapping_ngrams_of_every_length(spark, shard_bytes):
    rng = random.Random(0)
    items = [
        (i, " ".join(rng.choices("abcdefgh" if i < 5 else "ab", k=i)))
        for i in range(1, 25)
    ]
    docs = [
        (i, " ".join(rng.choices("ab" if i % 2 else "abcdefgh", k=rng.randint(0, 700))))
        for i in range(40)
    ]
    result = find_contamination(
        documents(spark, docs),
        constant_table(spark, items, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert_contamination_matches(result, brute_force(docs, items))


def test_handles_edge_case_rows(spark):
    passage = random_text(12, "item").split()
    items = [(1, " ".join(passage)), (10, " ".join(passage)), (2, "É x"), (2, "É x")]
    items += [(3, None), (4, "?!"), (None, "q1")]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(passage[:6])),
        (4, " ".join(passage[6:])),
        (5, "_".join(passage[1:11]).upper()),
        (6, "é x"),
        (7, "É-X, q1"),
        (8, f"{random_text(500_000, 'long')} {' '.join(passage)}"),
        (None, " ".join(passage[:9])),
    ]
    docs_df = with_clashing_columns(
        constant_table(spark, [*docs, docs[4]], "doc_id long, text string").coalesce(1)
    )
    benchmark_df = with_clashing_columns(constant_table(spark, items, ITEMS_SCHEMA))
    assert_contamination_matches(
        find_contamination(docs_df, benchmark_df), brute_force(docs, items)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and set(index_by_id(clean_df)) == {
        1,
        2,
        3,
        4,
        6,
        None,
    }


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = constant_table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert_contamination_matches(
        find_contamination(docs, items.limit(0)), {1: (2, set(), set())}
    )
    assert find_contamination(docs.limit(0), items).isEmpty()


def test_shift_table_skips_most_positions_in_clean_text():
    patterns = decontamination._compile_patterns(
        split_words(pa.array([random_text(200, 0)])), np.array([True]), 10
    )
    token_ids = np.random.default_rng(0).integers(200, size=100_000)
    assert len(
        decontamination._find_candidate_ends(token_ids, 10, patterns.shifts)
    ) < 0.02 * len(token_ids)
