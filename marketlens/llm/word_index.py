"""Hash index for repeated batch lookups against a large vocabulary within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.functions.arrays import to_numpy
from marketlens.functions.ragged import is_run_start, concat_ranges, start_offsets
from marketlens.llm.keys import GOLDEN, find_in_sorted, mix_hash64, sort_by_key
from marketlens.llm.words import text_bytes

HASH_BITS = 40  # Leaves room to pack the word's index into the same integer, which is fastest to sort.


class WordIndex:
    """An index of distinct ``words``, hashed once. Arrow's ``index_in`` would rehash them for every batch."""

    def __init__(self, words: pa.StringArray):
        self._words = words
        self._hashes, self._order = sort_by_key(
            _fingerprints(words), np.arange(len(words))
        )
        self._shadowed = self._order[~is_run_start(self._hashes)]

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's vocabulary index, or the vocabulary size for out-of-vocabulary words.

        The hash lookup only finds the first word with that hash. Collisions are resolved by string comparison.
        """
        encoded = pc.dictionary_encode(words)
        unique_words = encoded.dictionary
        oov_index = len(self._words)
        hashes, order = sort_by_key(
            _fingerprints(unique_words), np.arange(len(unique_words))
        )
        hash_positions = find_in_sorted(self._hashes, hashes)
        indices = np.full(len(unique_words), oov_index)
        indices[order[hash_positions >= 0]] = self._order[
            hash_positions[hash_positions >= 0]
        ]

        candidates = self._words.take(pa.array(indices, mask=indices == oov_index))
        collisions = to_numpy(
            pc.indices_nonzero(pc.not_equal(unique_words, candidates))
        )
        shadowed_positions = pc.index_in(
            unique_words.take(collisions), self._words.take(self._shadowed)
        ).fill_null(-1)
        indices[collisions] = np.append(self._shadowed, oov_index)[
            to_numpy(shadowed_positions)
        ]
        return indices[to_numpy(encoded.indices)]


def _fingerprints(words: pa.StringArray) -> np.ndarray:
    """Hash each full word in 8-byte chunks, vectorized to avoid a Python call per word."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    n_chunks = (lengths >> 3) + 1
    first_chunks = start_offsets(n_chunks)
    positions = concat_ranges(0, n_chunks)
    sliding_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    chunks = sliding_windows[np.repeat(offsets[:-1], n_chunks) + 8 * positions]
    chunks[first_chunks + n_chunks - 1] &= ((1 << 8 * (lengths & 7)) - 1).view(
        np.uint64
    )
    hashes = np.add.reduceat(
        mix_hash64(chunks + positions.view(np.uint64) * GOLDEN), first_chunks
    )
    return (hashes >> 64 - HASH_BITS).view(np.int64)
