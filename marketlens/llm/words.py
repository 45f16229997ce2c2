"""Tokenize batches of texts within a task, without creating a Python object per word."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.arrays import to_numpy
from marketlens.functions.ragged import is_run_start, start_offsets

SLICE_BYTES = (
    2 << 20
)  # Bytes of text a task processes at a time. A single longer text is not split.

NOT_SPACE = r"[^\x20\x09-\x0D]"

TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_text_batches(spark: SparkSession) -> None:
    """Configure the session's batch sizes for full texts. The settings are not restored, as evaluation is lazy.

    Spark's defaults suit narrow rows. With them, every task holds over 100 MB of buffers
    off-heap and in its Python worker, and the executor never releases that memory.
    """
    for name, value in TEXT_BATCH_SETTINGS.items():
        spark.conf.set(name, value)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. ``ids`` index into ``vocabulary``; text i has ``sizes[i]`` words."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array, byte_pattern: str = NOT_SPACE) -> TokenizedTexts:
    """Split texts into maximal runs of the character class ``byte_pattern``, which must match all non-ASCII bytes."""
    data, offsets = text_bytes(texts)
    match_byte = re.compile(byte_pattern.encode()).fullmatch
    lookup_table = bytes(match_byte(bytes([byte])) is not None for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    is_start = is_run_start(is_word_byte)
    is_start[offsets[offsets < len(data)]] = True
    is_start &= is_word_byte
    sizes = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    return encode_words(
        bytes_to_strings(data[is_word_byte], np.flatnonzero(is_start[is_word_byte])),
        sizes,
    )


def lower_case_words(texts: pa.Array, byte_pattern: str = NOT_SPACE) -> TokenizedTexts:
    """Lower-case ASCII letters only, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts), byte_pattern)


def encode_words(words: pa.StringArray, sizes: np.ndarray) -> TokenizedTexts:
    encoded = pc.dictionary_encode(words)
    return TokenizedTexts(encoded.dictionary, to_numpy(encoded.indices), sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the texts' start offsets plus the end offset. Null is treated as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """Build a string array by splitting ``data`` at the given start offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all words, and each word's length."""
    utf32_bytes = text_bytes(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4").astype(np.int64), to_numpy(
        pc.utf8_length(words)
    ).astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = to_numpy(pc.binary_length(batch["text"]).fill_null(0)).astype(
            np.int64
        )
        split_points = [
            *np.flatnonzero(is_run_start(start_offsets(lengths) // target_bytes)),
            len(batch),
        ]
        yield from (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pa.default_memory_pool().release_unused()  # NumPy can't reuse memory retained by Arrow's pool.


def text_udf(
    func: Callable[[pa.Array], dict], schema: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` as an Arrow UDF that maps a text column to a struct with the given ``schema``.

    ``func`` receives one slice at a time, with nulls as empty strings and invalid UTF-8 as replacement characters.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            chunk["text"].cast(pa.string())
            for chunk in text_slices([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [pa.record_batch(func(chunk)).to_struct_array() for chunk in chunks]
        )

    udf = F.arrow_udf(process_batch, schema)
    return lambda text: udf(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))
