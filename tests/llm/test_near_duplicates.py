import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.dataflow import skew
from marketlens.llm import near_duplicates, queries
from marketlens.llm.circulant_minhash import CirculantMinHash
from marketlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force(docs: list[tuple]) -> list[tuple]:
    shingle_sets, inverted_index, components = {}, defaultdict(list), {}
    for doc_id, text in docs:
        words = words_of(text)
        shingles = shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        connected = {
            components[other_id]
            for other_id, n in overlaps.items()
            if 100 * n >= 75 * (len(shingles) + len(shingle_sets[other_id]) - n)
        }
        components[doc_id] = min([doc_id, *connected])
        components |= {
            other_id: components[doc_id]
            for other_id, component_id in components.items()
            if component_id in connected
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def assign_random_ids(texts: list) -> list[tuple]:
    return list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))


def test_query_matches_brute_force(spark, sample_tables_dir):
    expected = brute_force(
        [
            (row["doc_id"], row["text"])
            for row in read_rows(sample_tables_dir, "documents")
        ]
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_tables_dir), expected)


def test_handles_chains_clusters_without_hub_and_edge_cases_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_VALUES", 3000)
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 30)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    chain_words = random_text(900, "road").split()
    threshold_words = random_text(8, "edge").split()
    long_text = random_text(200_000, "long")
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 10)]
    texts += [
        apply_random_edits(random_text(100, "absent original"), 2, seed)
        for seed in range(120)
    ]
    texts += [
        f"{random_text(60, 'passage')} {random_text(1 + seed % 30, seed)}"
        for seed in range(120)
    ]
    texts += [
        *(" ".join(threshold_words[:n]) for n in [6, 7, 8]),
        long_text,
        apply_random_edits(long_text, 500, 0),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "x " * 5,
        "x " * 9,
        "x " * 4,
    ]
    docs = assign_random_ids(texts)
    assert_same_rows(
        find_near_duplicates(with_clashing_columns(documents(spark, docs))).drop("key"),
        brute_force(docs),
    )


def test_large_groups_and_shared_passages_skip_pairwise_comparison(spark, monkeypatch):
    compare_blocks = near_duplicates._links_between_blocks
    candidate_counts = []

    def spy_compare_blocks(members, *args):
        candidate_counts.append(members.select("node").distinct().count())
        return compare_blocks(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_between_blocks", spy_compare_blocks)
    original = random_text(150, "original")
    texts = [original] * 400 + [
        apply_random_edits(original, 3, seed) for seed in range(400)
    ]
    texts += [
        f"{random_text(60, 'passage')} {random_text(25, seed)}" for seed in range(400)
    ]
    assert (
        find_near_duplicates(documents(spark, assign_random_ids(texts)))
        .filter("kept")
        .count()
        == 401
    )
    assert candidate_counts == [0]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = random_text(50, 1)
    other_text = random_text(50, 2)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, other_text),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "key"),
        [(*row, "extra") for row in [rows[0], *rows[3:]]],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(n_bands=4, band_rows=3, position_bits=6)
    initial_perm, circulant_perm = minhash.permutations()
    positions = np.array([3, 17, 40, 63], np.uint64)
    expected = [
        np.roll(circulant_perm[-64:], shift)[initial_perm[positions]].min()
        for shift in range(1, 13)
    ]
    assert (
        minhash.signature(positions << 58, initial_perm, circulant_perm).tolist()
        == expected
    )


def test_collision_rate_matches_jaccard_similarity_at_threshold():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    permutations = minhash.permutations()
    unions = rng.integers(2**64, size=(500, 80), dtype=np.uint64)
    left, right = (
        np.array(
            [minhash.signature(shingles, *permutations) for shingles in shingle_sets]
        )
        for shingle_sets in [unions[:, :70], unions[:, 10:]]
    )
    assert (left == right).mean() == pytest.approx(0.75, abs=0.01)
    assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()
