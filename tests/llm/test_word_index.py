import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import word_index
from marketlens.llm.keys import sort_by_key
from marketlens.llm.word_index import WordIndex

WORDS = st.text("a\x00é😀 ", max_size=20)
NUMBERS = st.integers(0, 5) | st.integers(2**31 - 2, 2**32) | st.integers(0, 2**63 - 1)


def assert_positions(vocabulary: list[str], lookups: list[str]) -> None:
    vocabulary_array, lookup_array = (
        pa.array(["sliced off", *words], pa.string())[1:]
        for words in [vocabulary, lookups]
    )
    expected = [
        vocabulary.index(word) if word in vocabulary else len(vocabulary)
        for word in lookups
    ]
    assert WordIndex(vocabulary_array).places(lookup_array).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(WORDS, unique=True), st.lists(WORDS))
def test_lookup_returns_position_or_vocabulary_size_for_unknown_words(
    vocabulary, lookups
):
    assert_positions(vocabulary, lookups)
    assert_positions(vocabulary, [*reversed(vocabulary), *lookups, *vocabulary])


def test_lookup_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_index,
        "_fingerprints",
        lambda words: np.array([len(word) for word in words.tolist()]),
    )
    assert_positions(
        ["one", "two", "three", "six"],
        ["six", "ten", "two", "four", "one", "three", "seven", "two"],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS)))
def test_sort_by_key_orders_pairs_with_and_without_bit_packing(pairs):
    assert list(
        zip(*sort_by_key(*np.array(pairs, np.int64).reshape(-1, 2).T))
    ) == sorted(pairs)


def test_hash_depends_on_every_byte_and_its_position():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(word_index._fingerprints(pa.array(words)))) == len(words)
