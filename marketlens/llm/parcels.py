"""Shuffle many small records as compressed columnar blocks, one block per (address, payload) row.

An address is the ID of a logical destination partition. One Spark row per token would take about
30 bytes on disk, compared with about 5 bytes per token in a block.
"""

import marshal
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ragged import is_run_start
from marketlens.llm.words import bytes_to_strings

PARCELS = "address long, payload binary"
WORD_END = " "
FAN_OUT = 256  # Maximum blocks per batch. Routing to more addresses takes additional shuffle rounds.
BATCH_RECORDS = 500_000

Values = (
    np.ndarray | pa.StringArray
)  # Integers, or words that contain ``WORD_END`` exactly once, at the end.
Records = list[Values]


def pack(*columns: Values) -> bytes:
    return marshal.dumps(
        [
            (width, zstandard.compress(data, 1))
            for width, data in map(_to_bytes, columns)
        ]
    )


def unpack(payload: bytes) -> Records:
    return [
        _from_bytes(width, zstandard.decompress(data))
        for width, data in marshal.loads(payload)
    ]


def route_records(
    addresses: np.ndarray, n_addresses: int, *columns: Values | pa.DictionaryArray
) -> pa.RecordBatch:
    """Pack records into ``PARCELS`` rows that ``shuffle_and_apply`` routes to their addresses.

    Dictionary-encoded words are decoded only after sorting to avoid an extra copy.
    """
    return _partition_records(addresses, columns, _shuffle_spans(n_addresses)[0])


def shuffle_and_apply(
    n_addresses: int,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    *side_inputs: DataFrame,
    records=None,
) -> DataFrame:
    """Call ``func(address, side_columns, record_batches)`` once per address and return its output as a DataFrame.

    Each side input must have exactly one packed payload per address. ``records`` holds the output of
    ``route_records``, which is unpacked in bounded batches regardless of how many records an address receives.
    """
    spark = (records or side_inputs[0]).sparkSession
    tables = [spark.range(n_addresses).withColumn("payload", F.lit(b"")), *side_inputs]
    if records is not None:
        for span in _shuffle_spans(n_addresses)[1:]:
            rebalanced = records.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            records = rebalanced.mapInArrow(partial(_reroute_records, span), PARCELS)
        tables.append(records)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for address, payloads in _group_by_address(batches):
            side_columns = [
                unpack(payload) for payload in islice(payloads, 1, 1 + n_side_inputs)
            ]
            yield from func(
                address,
                side_columns,
                (columns[1:] for columns in _record_batches(payloads)),
            )

    n_side_inputs = len(side_inputs)
    tagged = (
        table.toDF("address", "payload").withColumn("kind", F.lit(kind))
        for kind, table in enumerate(tables)
    )
    n_partitions = min(n_addresses, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shuffled = reduce(DataFrame.union, tagged).repartitionById(
        n_partitions, (F.col("address") % n_partitions).cast("int")
    )
    return shuffled.sortWithinPartitions("address", "kind").mapInArrow(
        process_partition, schema
    )


def _to_bytes(values: Values) -> tuple[int, bytes]:
    """Serialize a column to (byte width, data), using width 0 for strings.

    Integers use the narrowest type that fits and a byte-stream-split layout, which compresses best.
    """
    if isinstance(values, pa.Array):
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
        return 0, bytes((data or b"")[offsets[0] : offsets[-1]])
    width = np.min_scalar_type(
        min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    ).itemsize
    return (
        width,
        values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes(),
    )


def _from_bytes(width: int, raw: bytes) -> Values:
    data = np.frombuffer(raw, np.uint8)
    if not width:
        return bytes_to_strings(
            data, np.append(0, np.flatnonzero(data == ord(WORD_END)) + 1)[:-1]
        )
    return (
        np.column_stack(list(data.reshape(width, -1)))
        .view(f"<i{width}")
        .ravel()
        .astype(np.int64)
    )


def _shuffle_spans(n_addresses: int) -> list[int]:
    """Return the number of addresses per block for each shuffle round, ending with 1."""
    spans = [1]
    while spans[0] * FAN_OUT < n_addresses:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _reorder(values: Values | pa.DictionaryArray, order: np.ndarray) -> Values:
    ordered = values.take(order)
    return (
        ordered.dictionary_decode()
        if isinstance(ordered, pa.DictionaryArray)
        else ordered
    )


def _partition_records(
    addresses: np.ndarray, columns: Iterable[Values | pa.DictionaryArray], span: int
) -> pa.RecordBatch:
    """Partition records into blocks that each cover ``span`` consecutive addresses.

    Block IDs within a batch differ by less than ``FAN_OUT``, so their low bits identify them uniquely.
    """
    block_ids = (addresses // span).astype(np.min_scalar_type(FAN_OUT - 1))
    order = np.argsort(block_ids, kind="stable")
    address_offsets = (
        addresses[order] % span if span > 1 else np.zeros(len(order), np.int8)
    )
    columns = [address_offsets, *(_reorder(values, order) for values in columns)]
    starts = np.flatnonzero(is_run_start(block_ids[order]))
    payloads = [
        pack(*(values[start:end] for values in columns))
        for start, end in zip(starts, [*starts[1:], len(order)])
    ]
    base_addresses = addresses[order[starts]] // span * span
    return pa.record_batch(
        {"address": base_addresses, "payload": pa.array(payloads, pa.binary())}
    )


def _reroute_records(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for base_address, payloads in _group_by_address(batches):
        for address_offsets, *columns in _record_batches(payloads):
            yield _partition_records(base_address + address_offsets, columns, span)


def _group_by_address(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["address"].to_pylist(), batch["payload"])
    )
    return (
        (address, (row[1].as_py() for row in group))
        for address, group in groupby(rows, itemgetter(0))
    )


def _record_batches(payloads: Iterator[bytes]) -> Iterator[Records]:
    def concat_blocks(blocks: list[Records]) -> Records:
        return [
            (pa.concat_arrays if isinstance(chunks[0], pa.Array) else np.concatenate)(
                chunks
            )
            for chunks in zip(*blocks)
        ]

    buffer, n_buffered = [], 0
    for columns in map(unpack, payloads):
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered >= BATCH_RECORDS:
            batch = concat_blocks(buffer)
            buffer = []
            n_buffered = 0
            pa.default_memory_pool().release_unused()
            yield batch
    if buffer:
        yield concat_blocks(buffer)
