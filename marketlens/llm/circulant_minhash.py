"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs a permutation per coordinate. C-MinHash needs only two: the first permutes the
shingle positions once, and coordinate k is the minimum of the second, shifted circularly by k.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession

from marketlens.functions.arrays import to_arrow, to_list_array
from marketlens.functions.ragged import start_offsets
from marketlens.llm.keys import distinct, ngram_hashes, mix_hash64
from marketlens.llm.words import hash_words, lower_case_words, text_udf

GATHERED_SHINGLES = 512  # Shingles per batch, sized so their rows of the shifted permutation fit in the CPU cache.


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash with LSH banding. The defaults miss one in four million pairs at Jaccard similarity 0.75."""

    shingle_words: int = 5
    n_bands: int = 56
    band_rows: int = 5
    position_bits: int = 20
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate both permutations. The second is padded circularly so each position's shifts are contiguous."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(1 << self.position_bits).astype(np.int32) for _ in range(2)
        )
        return initial_perm, np.concatenate(
            [circulant_perm[-self.n_bands * self.band_rows :], circulant_perm]
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = lower_case_words(texts)
        *_, hashes = ngram_hashes(
            hash_words(words.vocabulary)[words.ids], words.sizes, self.shingle_words
        )
        for start, size in zip(
            start_offsets(words.sizes).tolist(), words.sizes.tolist()
        ):
            yield distinct(
                hashes[start : start + size][min(size, self.shingle_words) - 1 :]
            )

    def signature(
        self, shingles: np.ndarray, initial_perm: np.ndarray, circulant_perm: np.ndarray
    ) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Coordinate k (one-based) is the minimum of ``circulant_perm`` at k places before each shingle's
        position under ``initial_perm``.
        """
        shifted = np.lib.stride_tricks.sliding_window_view(
            circulant_perm, self.n_bands * self.band_rows
        )
        positions = initial_perm[shingles >> (64 - self.position_bits)]
        min_hashes = np.full(shifted.shape[1], len(initial_perm), np.int32)
        for start in range(0, len(positions), GATHERED_SHINGLES):
            np.minimum(
                min_hashes,
                shifted[positions[start : start + GATHERED_SHINGLES]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes[::-1]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH keys by hashing every band's index and coordinates."""
        keys = mix_hash64(np.arange(self.n_bands))
        for row in range(self.band_rows):
            keys = mix_hash64(
                keys + signatures[:, row :: self.band_rows].astype(np.uint64)
            )
        return keys.view(np.int64)

    def fingerprint_udf(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Build a UDF returning the ``size``, 128-bit ``digest`` and LSH keys (``bands``) of a text's shingle set."""
        permutations = spark.sparkContext.broadcast(self.permutations())

        def compute_fingerprints(texts: pa.Array) -> dict:
            shingle_sets = list(self.shingle_sets(texts))
            signatures = np.array(
                [
                    self.signature(shingles, *permutations.value)
                    for shingles in shingle_sets
                ]
            )
            return {
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": to_arrow(self.band_keys(signatures)),
            }

        return text_udf(
            compute_fingerprints, "size long, digest binary, bands array<long>"
        )

    def shingles(self, text: Column | str) -> Column:
        """Return a text's full shingle set as an array column."""

        def compute_shingles(texts: pa.Array) -> dict:
            shingle_sets = list(self.shingle_sets(texts))
            return {
                "shingles": to_list_array(
                    [len(shingles) for shingles in shingle_sets],
                    np.concatenate(shingle_sets).view(np.int64),
                )
            }

        return text_udf(compute_shingles, "shingles array<long>")(text)["shingles"]
