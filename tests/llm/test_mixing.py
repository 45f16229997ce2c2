import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import mixing, queries
from marketlens.llm.mixing import mix_sources, named_weights, plan_mix, pivotal_sample
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    read_rows,
    with_clashing_columns,
    words_of,
)


def brute_force_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sizes.total()
    while over_cap := [
        s
        for s, weight in weights.items()
        if remaining_budget * weight / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_is_standard_mix(plan: dict, docs: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    assert len(plan) == len(docs)
    for doc_id, text, _, source in docs:
        row = plan[doc_id]
        assert (
            row.size == len(words_of(text))
            and row.taken == row.copies * row.size
            and row.copies <= 2
        )
        sizes[source] += row.size
        rows_by_source[source].append(row)
    for source, target in brute_force_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 0.01
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


def test_query_meets_source_targets(spark, sample_tables_dir):
    docs = [
        tuple(row.values())[:4] for row in read_rows(sample_tables_dir, "documents")
    ]
    assert_is_standard_mix(
        index_by_id(queries.source_mix(spark, sample_tables_dir)), docs
    )


def test_mix_is_independent_of_partitioning_with_deep_tree_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    sources = ["hot"] * 5 + [None, "", "Z", "é", "😀", "￿"]
    docs = [(i, random_text(1 + i % 17, i), None, sources[i % 11]) for i in range(400)]
    docs += [
        (400, None, None, "void"),
        (401, " \n", None, "hot"),
        (None, "a", None, "Z"),
        (402, "a " * 300, None, "x"),
    ]
    single_partition, multi_partition = (
        index_by_id(
            plan_mix(with_clashing_columns(documents(spark, docs, n)), **queries.MIX)
        )
        for n in [1, 5]
    )
    assert single_partition == multi_partition
    assert_is_standard_mix(single_partition, docs)


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    capacities = [100, 700, 300, 0, 50]
    masses = [30, 210, 270, 0, 50]
    rng = random.Random(0)
    outcomes = np.array(
        [
            pivotal_sample(masses, capacities, [rng.random() for _ in masses])
            for _ in range(20_000)
        ]
    )
    assert (outcomes.sum(axis=1) == sum(masses)).all()
    assert (((outcomes > 0) & (outcomes < capacities)).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(masses, rel=0.04)


def test_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    long_text = "word " * 200_000
    rows = [
        (1, long_text, "en", None),
        (1, long_text, "en", None),
        (2, "b", "en", "other"),
        (3, None, "en", None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mixed = mix_sources(
        docs, named_weights({None: 1.0}), budget=5, max_epochs=3
    ).collect()
    assert sorted((row.doc_id, row.epoch) for row in mixed) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
        (1, 3),
    ]
    assert all(
        row.text == long_text and row.copies == row.key == "extra" for row in mixed
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), **queries.MIX).isEmpty()
