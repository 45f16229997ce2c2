"""Detect benchmark contamination in documents with multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark vocabulary, and the patterns are its sliding windows of words. A shift
table gives the distance a cursor can skip after reading a block of words. When the shift is zero,
the block's hash selects a bucket of candidate windows, which are verified by exact comparison.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import to_list_array, to_numpy
from marketlens.functions.columns import total
from marketlens.functions.ragged import segment_ids, concat_ranges, start_offsets
from marketlens.llm.keys import GOLDEN, distinct
from marketlens.llm.rows import document_key, join_decisions
from marketlens.llm.words import (
    TokenizedTexts,
    lower_case_words,
    text_udf,
    sanitize_utf8,
)

WORD_BYTE = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20  # A shard's pattern tables take about ten times this much memory.
MAX_SHIFT = 255
LANE_WORDS = 256


class PatternTable(NamedTuple):
    """Distinct windows of one length, one per row, sorted by ``buckets``. Each maps to ``n_items`` of ``items``."""

    windows: np.ndarray
    shifts: np.ndarray
    buckets: np.ndarray
    first_item: np.ndarray
    n_items: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find where each document shares ``window_words`` consecutive words with a benchmark item.

    Searches the full text of ``docs`` (doc_id, text) for passages from ``benchmark`` (item_id, text).
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), ``hit_spans``
    (zero-based, end-exclusive word ranges), the sorted ``item_ids`` and ``key``, which distinguishes
    different texts with the same id. Rows are deduplicated, and other columns are ignored.

    A-Z are lowercased, and non-alphanumeric ASCII characters delimit words. An item shorter than
    ``window_words`` is a single window. Null and empty texts never match, and an empty benchmark
    produces no matches. An item with a null id can match, but is omitted from ``item_ids``.

    The benchmark is broadcast in size-bounded shards, and the documents are scanned once per shard.
    """
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    first, *rest = [
        _search_shard(docs, shard, window_words, id_type)
        for shard in _iter_shards(items, shard_bytes)
    ]
    results = reduce(
        DataFrame.union,
        (shard_df.filter(F.size("hits") > 0) for shard_df in rest),
        first,
    )
    agg_exprs = [
        F.array_sort(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set(name))))
        ).alias(name)
        for name in ["hits", "item_ids"]
    ]
    results = results.groupBy("key", "n_words").agg(*agg_exprs)
    spans = _positions_to_spans(F.col("hits")).alias("hit_spans")
    return results.select(
        "key.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        spans,
        "item_ids",
        "key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    return join_decisions(docs, document_key(), contaminated.select("key"), "left_anti")


def _positions_to_spans(positions: Column) -> Column:
    def is_span_boundary(step: int):
        return lambda position, i: ~F.get(positions, i + step).eqNullSafe(
            position + step
        )

    firsts = F.filter(positions, is_span_boundary(-1))
    lasts = F.filter(positions, is_span_boundary(1))
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _iter_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition items into one or more tables, each within ``shard_bytes`` excluding its longest item."""
    item_bytes = F.octet_length("text") + 8
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), n_shards)
        shard_sizes = items.groupBy(shard_id).agg(
            (total(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return (items.filter(shard_id == i).toArrow() for i in range(n_shards))
        n_shards = ceil(n_shards * max_size / shard_bytes)


def _search_shard(
    docs: DataFrame, items: pa.Table, window_words: int, id_type: str
) -> DataFrame:
    words = lower_case_words(items["text"].combine_chunks(), WORD_BYTE)
    lengths = np.minimum(words.sizes, window_words)
    # Build one table per window length, because the shortest pattern in a table caps every shift.
    tables = [
        tuple(_compile_patterns(words, lengths == length, length))
        for length in np.unique(lengths[lengths > 0])
    ]
    shard_bc = docs.sparkSession.sparkContext.broadcast(
        (words.vocabulary, items["item_id"].combine_chunks(), tables)
    )
    schema = f"n_words long, hits array<int>, item_ids array<{id_type}>"
    matches = text_udf(lambda texts: _search_texts(texts, *shard_bc.value), schema)(
        "text"
    )
    # Expand the struct with a generator to block predicate pushdown, which would evaluate the UDF again.
    return docs.select(document_key().alias("key"), F.inline_outer(F.array(matches)))


def _words_per_block(length: int) -> int:
    return min(3, 1 + length // 3)


def _block_hashes(
    word_ids: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size):
        hashes = (hashes + word_ids[ends - offset].astype(np.uint64)) * GOLDEN
    return (hashes >> 32).view(np.int64) % n_slots


def _bucket_keys(
    word_ids: np.ndarray, ends: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    """Key each window by suffix hash, then by prefix hash to split up the buckets of common suffixes."""
    block_size = _words_per_block(length)
    suffix, prefix = (
        _block_hashes(word_ids, pos, block_size, n_slots)
        for pos in [ends, ends - length + block_size]
    )
    return suffix * n_slots + prefix


def _compile_patterns(
    words: TokenizedTexts, item_mask: np.ndarray, length: int
) -> PatternTable:
    n_windows = np.where(item_mask, words.sizes - length + 1, 0)
    starts = concat_ranges(start_offsets(words.sizes), n_windows)
    all_windows = np.lib.stride_tricks.sliding_window_view(words.ids, length)[starts]
    windows, first_indices, window_ids, n_items = np.unique(
        all_windows, True, True, True, axis=0
    )
    items = segment_ids(n_windows)[np.argsort(window_ids, kind="stable")].astype(
        np.int32
    )
    ends = starts[first_indices] + length - 1
    block_size = _words_per_block(length)

    max_shift = min(length - block_size + 1, MAX_SHIFT)
    shifts = np.full(8 * words.sizes[item_mask].sum() + 1024, max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        shifts[_block_hashes(words.ids, ends - shift, block_size, len(shifts))] = shift
    buckets = _bucket_keys(words.ids, ends, length, len(shifts))
    order = np.argsort(buckets)
    return PatternTable(
        windows[order],
        shifts,
        buckets[order],
        start_offsets(n_items)[order],
        n_items[order],
        items,
    )


def _find_candidate_ends(
    word_ids: np.ndarray, length: int, shifts: np.ndarray
) -> np.ndarray:
    """Return candidate window end positions. The scan is vectorized over fixed-size lanes, one cursor each."""
    cursors = np.arange(length - 1, len(word_ids), LANE_WORDS)
    limits = np.minimum(cursors + LANE_WORDS, len(word_ids))
    candidates = [cursors[:0]]
    while len(cursors):
        cursor_shifts = shifts[
            _block_hashes(word_ids, cursors, _words_per_block(length), len(shifts))
        ]
        candidates.append(cursors[cursor_shifts == 0])
        cursors = cursors + np.maximum(cursor_shifts, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
    return np.concatenate(candidates)


def _verify_candidates(
    word_ids: np.ndarray, ends: np.ndarray, patterns: PatternTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each candidate with the windows in its bucket, yielding the end positions and window ids of matches."""
    length = patterns.windows.shape[1]
    keys = _bucket_keys(word_ids, ends, length, len(patterns.shifts))
    window_ids, bucket_ends = (
        np.searchsorted(patterns.buckets, keys, side) for side in ["left", "right"]
    )
    while (is_active := window_ids < bucket_ends).any():
        ends = ends[is_active]
        window_ids = window_ids[is_active]
        bucket_ends = bucket_ends[is_active]
        candidates = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
            ends - length + 1
        ]
        is_match = (candidates == patterns.windows[window_ids]).all(axis=1)
        yield ends[is_match], window_ids[is_match]
        window_ids = window_ids + 1


def _search_texts(
    texts: pa.Array, vocabulary: pa.Array, item_ids: pa.Array, tables: list[tuple]
) -> dict:
    words = lower_case_words(texts, WORD_BYTE)
    word_ids = to_numpy(
        pc.index_in(words.vocabulary, vocabulary).fill_null(len(vocabulary))
    )[words.ids]
    text_ids = segment_ids(words.sizes)
    starts = start_offsets(words.sizes)
    is_hit = np.zeros(len(word_ids), bool)
    text_item_keys = [np.empty(0, np.int64)]
    for table in map(PatternTable._make, tables):
        length = table.windows.shape[1]
        ends = _find_candidate_ends(word_ids, length, table.shifts)
        for hit_ends, windows in _verify_candidates(
            word_ids, ends[text_ids[ends] == text_ids[ends - length + 1]], table
        ):
            for offset in range(length):
                is_hit[hit_ends - offset] = True
            text_idx, window_idx = np.divmod(
                distinct(text_ids[hit_ends] << 32 | windows), 1 << 32
            )
            items = table.items[
                concat_ranges(table.first_item[window_idx], table.n_items[window_idx])
            ]
            text_item_keys.append(
                np.repeat(text_idx, table.n_items[window_idx]) << 32 | items
            )

    hits = np.flatnonzero(is_hit)
    positions = (hits - starts[text_ids[hits]]).astype(np.int32)
    text_idx, item_idx = np.divmod(distinct(np.concatenate(text_item_keys)), 1 << 32)
    return {
        "n_words": words.sizes,
        "hits": to_list_array(
            np.bincount(text_ids[hits], minlength=len(texts)), positions
        ),
        "item_ids": to_list_array(
            np.bincount(text_idx, minlength=len(texts)), item_ids.take(item_idx)
        ),
    }
