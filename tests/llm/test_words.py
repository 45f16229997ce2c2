import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.decontamination import WORD_BYTE
from marketlens.llm.parcels import pack, unpack
from marketlens.llm.words import NOT_SPACE, lower_case_words, text_slices
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x00.Ä 語😀", max_size=12), min_size=1, max_size=6
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS, st.sampled_from([NOT_SPACE, WORD_BYTE]))
def test_tokenization_matches_regex(texts, byte_pattern):
    words = lower_case_words(
        pa.array(["sliced off", *texts], pa.string())[1:], byte_pattern
    )
    expected = [words_of(text, f"{byte_pattern}+") for text in texts]
    assert words.sizes.tolist() == [len(tokens) for tokens in expected]
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


@hypothesis_settings
@given(TEXTS, st.integers(1, 20))
def test_slicing_preserves_whole_texts(texts, size):
    slices = text_slices(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


@hypothesis_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-130, 260)),
    st.lists(st.text("a\x00é😀")),
)
def test_pack_unpack_round_trip(numbers, words):
    words = [f"{word} " for word in words]
    columns = unpack(pack(np.array(numbers, np.int64), pa.array(words, pa.string())))
    assert [values.tolist() for values in columns] == [numbers, words]
