"""A hierarchical Pitman-Yor bigram language model trained on a full corpus (Teh, 2006).

In Chinese restaurant process terms, each context word is a restaurant, the tokens that follow it are
its customers, and their word types are dishes. Each table is in turn a customer of a shared parent
restaurant with a uniform base distribution. Seating arrangements are drawn by Gibbs sampling, and a
token's probability is averaged over several samples.

No word or bigram is pruned or collected to the driver. Words are hash-partitioned into n blocks and
bigrams into n x n tiles, one per pair of blocks, so even the most frequent word is spread over n tasks.
A tile only needs the counts of its two blocks. Since n and the vocabulary both grow roughly with the
square root of the corpus size, block and tile sizes stay about constant. Tiles are sampled in parallel
and synchronize their table counts after each sweep (Newman et al., "Distributed algorithms for topic
models", 2009).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.functions.arrays import to_numpy
from marketlens.functions.columns import total
from marketlens.functions.ragged import is_run_start, segment_ids, start_offsets
from marketlens.llm.keys import (
    find_in_sorted,
    mix_hash64,
    sort_by_key,
    sum_by_key,
    sum_by_sorted_key,
)
from marketlens.llm.parcels import (
    PARCELS,
    WORD_END,
    Records,
    route_records,
    shuffle_and_apply,
    pack,
    unpack,
)
from marketlens.llm.seating import SeatingSampler, Seating
from marketlens.llm.word_index import WordIndex
from marketlens.llm.words import (
    bytes_to_strings,
    hash_words,
    text_bytes,
    text_slices,
    use_text_batches,
)

TILE_BYTES = 16 << 20  # Target bytes of training text per tile.
LANE_TOKENS = 8_000_000  # Tiles with more tokens to score are replicated into lanes, salted by document id.
CHUNK_BYTES = 4 << 20
COST_UNIT = (
    1 << 32
)  # Log probabilities are summed in fixed point, so the result is independent of summation order.
NULL_ID = -(1 << 63)
PLAIN_BYTES = bytes.maketrans(
    b"\t\n\v\f\r ", 6 * WORD_END.encode()
).lower()  # Whitespace to WORD_END, A-Z to a-z.

SUMS = ["n_tokens", "n_known", "base_cost", "cost"]
TILES = "address long, pairs binary"
TILE_LOADS = "tile long, n long"
TILE_SEATS = "address long, seating binary, pair_tables binary, reports array<struct<address long, payload binary>>"
BLOCKS = "address long, words binary, n_words long, n_tokens long"
BLOCK_SEATS = "address long, seating binary, as_context binary, as_dish binary, n_customers long, n_tables long"


class PitmanYorPrior(NamedTuple):
    """Pitman-Yor hyperparameters: ``discount`` in [0, 1) and ``strength`` > 0."""

    discount: float
    strength: float

    def opening(self, n_tables):
        return self.strength + self.discount * n_tables

    def predict(self, customers, tables, n_customers, n_tables, base_prob):
        """Return a dish's predictive probability, given its customer and table counts and the restaurant totals."""
        return (
            customers - self.discount * tables + self.opening(n_tables) * base_prob
        ) / (self.strength + n_customers)


class ParentRestaurant(NamedTuple):
    """Totals for the shared unigram restaurant. Its base is uniform over the vocabulary plus one unknown word."""

    prior: PitmanYorPrior
    n_words: int
    n_customers: int
    n_tables: int

    def predict(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return self.prior.predict(
            customers, tables, self.n_customers, self.n_tables, 1 / (self.n_words + 1)
        )


class SeatingSample(NamedTuple):
    """One Gibbs sample of all restaurants: a ``TILE_SEATS`` row per tile and a ``BLOCK_SEATS`` row per block."""

    tiles: DataFrame
    blocks: DataFrame
    parent: ParentRestaurant


@dataclass(frozen=True)
class PitmanYorModel:
    n_blocks: int
    n_tokens: int
    prior: PitmanYorPrior
    blocks: DataFrame
    tiles: DataFrame
    samples: list[SeatingSample]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prior: PitmanYorPrior = PitmanYorPrior(0.8, 10.0),
        parent_prior: PitmanYorPrior = PitmanYorPrior(0.6, 10.0),
        burn_in: int = 1,
        n_samples: int = 3,
        seed: int = 0,
    ) -> "PitmanYorModel":
        """Train on the full ``text`` of every row, keeping one sample per Gibbs sweep after ``burn_in``.

        Texts are split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended.
        Rows are not deduplicated. The result depends on ``seed`` but not on the partitioning.
        """
        use_text_batches(docs.sparkSession)
        texts = docs.select("text")
        n_bytes = texts.agg(total(F.octet_length("text"))).first()[0]
        n = max(2, ceil(sqrt(n_bytes / TILE_BYTES)))
        blocks, tiles = _count_words_and_pairs(texts, n)
        n_words, n_tokens = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()

        model = cls(n, n_tokens, prior, blocks, tiles, [])
        sample = model._next_sample(
            None, ParentRestaurant(parent_prior, n_words, 0, 0), [seed, 0]
        )
        for sweep in range(1, burn_in + n_samples + 1):
            sample = model._next_sample(sample, sample.parent, [seed, sweep])
            if sweep > burn_in:
                model.samples.append(sample)
        return model

    def score(self, docs: DataFrame, learned: Column | None = None) -> DataFrame:
        """Score the full text of each (doc_id, text) row. Other columns are ignored; empty input returns no rows.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (log10 probability under an add-one
        smoothed unigram model), ``score`` (log10 probability under this model) and ``perplexity``. A null
        or empty text is a single end-of-text token. Rows with the same id, including null, are aggregated
        as one document. Identical texts get identical scores. A model trained on no data contains only
        the unknown word, so all its scores are 0.

        If ``docs`` includes the training texts, ``learned`` can flag them to avoid recounting their
        tokens for load balancing. It never affects the scores.
        """
        n, spark = self.n_blocks, docs.sparkSession
        texts = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
            "text",
        )
        n_lanes = self._tile_loads(docs, learned) // LANE_TOKENS + 1
        lanes = spark.createDataFrame(
            pa.table(
                {"address": segment_ids(n_lanes), "lane": np.arange(n_lanes.sum())}
            )
        )

        parts = [*_replicate_to_tiles(self.blocks, n, "words", "words"), self.tiles]
        for sample in self.samples:
            parts += [
                *_replicate_to_tiles(sample.blocks, n, "as_context", "as_dish"),
                sample.tiles["address", "pair_tables"],
            ]
        parts = [
            part.toDF("address", "payload").join(lanes, "address")["lane", "payload"]
            for part in parts
        ]
        tokens = texts.mapInArrow(
            partial(_emit_tokens, n, spark.sparkContext.broadcast(n_lanes)), PARCELS
        )
        n_groups = ceil(n_lanes.sum() / 4)
        score_fn = partial(
            _score_lane,
            self.prior,
            [sample.parent for sample in self.samples],
            self.n_tokens,
            n_groups,
        )
        lane_sums = shuffle_and_apply(
            int(n_lanes.sum()), score_fn, PARCELS, *parts, records=tokens
        )

        sums = shuffle_and_apply(
            n_groups,
            _sum_partial_scores,
            ", ".join(f"{name} long" for name in ["doc_id", *SUMS]),
            records=lane_sums,
        )
        sums = sums.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in SUMS))
        return sums.select(
            F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"),
            *["n_tokens", "n_known"],
            (-F.col("base_cost") / COST_UNIT).alias("base_score"),
            (-F.col("cost") / COST_UNIT).alias("score"),
            F.pow(10, F.col("cost") / COST_UNIT / F.col("n_tokens")).alias(
                "perplexity"
            ),
        )

    def _tile_loads(self, docs: DataFrame, learned: Column | None) -> np.ndarray:
        """Return the number of tokens each tile has to score."""
        new_docs = docs if learned is None else docs.filter(~learned.eqNullSafe(True))
        loads = new_docs.select("text").mapInArrow(
            partial(_count_tile_tokens, self.n_blocks), TILE_LOADS
        )
        if learned is not None:
            loads = loads.union(
                self.tiles.mapInArrow(_count_training_tokens, TILE_LOADS)
            )
        loads = loads.groupBy("tile").sum("n").toArrow()
        return np.bincount(*map(to_numpy, loads.columns), self.n_blocks**2).astype(
            np.int64
        )

    def _next_sample(
        self, prev: SeatingSample | None, parent: ParentRestaurant, seed: list[int]
    ) -> SeatingSample:
        """Resample the context restaurants, then their parent. The initial sample has one table per dish."""
        n = self.n_blocks
        tile_parts = [self.tiles]
        block_parts = [self.blocks["address", "words"]]
        if prev:
            tile_parts += [
                prev.tiles["address", "seating"],
                *_replicate_to_tiles(prev.blocks, n, "as_context", "as_dish"),
            ]
            block_parts += [prev.blocks["address", "seating"]]
        tiles = shuffle_and_apply(
            n * n,
            partial(_sweep_tile, n, self.prior, parent, seed),
            TILE_SEATS,
            *tile_parts,
        )
        tiles = stage(tiles, "context-seating")
        reports = tiles.select(F.inline("reports"))
        blocks = shuffle_and_apply(
            n,
            partial(_sweep_block, parent, seed),
            BLOCK_SEATS,
            *block_parts,
            records=reports,
        )
        blocks = stage(blocks, "parent-seating")
        n_customers, n_tables = blocks.agg(
            F.sum("n_customers"), F.sum("n_tables")
        ).first()
        return SeatingSample(
            tiles, blocks, parent._replace(n_customers=n_customers, n_tables=n_tables)
        )


def _count_words_and_pairs(texts: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Build the ``BLOCKS`` and ``TILES`` DataFrames, persisting partial counts to disk to tokenize only once."""
    counts = texts.mapInArrow(
        partial(_emit_word_and_pair_counts, n), f"{PARCELS}, is_pair boolean"
    )
    counts.persist(StorageLevel.DISK_ONLY)
    try:
        words, pairs = (
            counts.filter(F.col("is_pair") == is_pair).drop("is_pair")
            for is_pair in [False, True]
        )
        blocks = stage(
            shuffle_and_apply(n, _merge_words, BLOCKS, records=words), "words"
        )
        tiles = shuffle_and_apply(
            n * n,
            _merge_pairs,
            TILES,
            *_replicate_to_tiles(blocks, n, "words", "words"),
            records=pairs,
        )
        return blocks, stage(tiles, "pairs")
    finally:
        counts.unpersist()


def _replicate_to_tiles(
    blocks: DataFrame, n: int, as_context: str, as_dish: str
) -> list[DataFrame]:
    """Replicate each block's ``as_context`` across its row of the tile grid, and ``as_dish`` down its column."""
    replicas = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    block = F.col("address")
    return [
        replicas.select(block * n + F.col("other"), as_context),
        replicas.select(F.col("other") * n + block, as_dish),
    ]


class _TokenChunk:
    """Tokenized texts, as indices into ``words``. The empty word ends a text and is the next text's first context."""

    def __init__(self, texts: pa.Array, n_blocks: int):
        """Split after every delimiter to avoid copying words, then drop all empty words except each text's last."""
        data, offsets = text_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.string()).fill_null(""), "", 2 * WORD_END
            )
        )
        data = np.frombuffer(data.tobytes().translate(PLAIN_BYTES), np.uint8)
        bounds = np.append(0, np.flatnonzero(data == ord(WORD_END)) + 1)
        is_token = np.diff(bounds) > 1
        text_ends = np.searchsorted(bounds, offsets[1:]) - 1
        is_token[text_ends] = True
        encoded = pc.dictionary_encode(bytes_to_strings(data, bounds[:-1]))
        token_idx = np.flatnonzero(is_token)

        self.words = encoded.dictionary
        self.dishes = to_numpy(encoded.indices)[token_idx].astype(np.int64)
        self.contexts = np.roll(self.dishes, 1)
        self.sizes = np.diff(np.searchsorted(token_idx, text_ends), prepend=-1)
        self.blocks = (hash_words(self.words) % n_blocks).astype(np.int64)
        self.n_blocks = n_blocks

    def tiles(self, contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        return self.blocks[contexts] * self.n_blocks + self.blocks[dishes]

    def words_at(self, places: np.ndarray) -> pa.DictionaryArray:
        return pa.DictionaryArray.from_arrays(places.astype(np.int32), self.words)


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[tuple[pa.RecordBatch, _TokenChunk]]:
    return (
        (batch, _TokenChunk(batch["text"], n))
        for batch in text_slices(batches, CHUNK_BYTES)
    )


def _single_row_batch(**values) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _emit_word_and_pair_counts(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunk in _iter_token_chunks(batches, n):
        words = route_records(chunk.blocks, n, chunk.words, np.bincount(chunk.dishes))
        keys, counts = np.unique(
            chunk.contexts * len(chunk.words) + chunk.dishes, return_counts=True
        )
        word_ids = _decode_pair_keys(keys, len(chunk.words))
        pairs = route_records(
            chunk.tiles(*word_ids), n * n, *map(chunk.words_at, word_ids), counts
        )
        for is_pair, batch in [(False, words), (True, pairs)]:
            yield batch.append_column("is_pair", pa.repeat(is_pair, len(batch)))


def _aggregate_batches(
    merge_fn: Callable[[list[Records]], Records],
    initial: Records,
    batches: Iterator[Records],
) -> Records:
    """Aggregate batches, buffering rows until they far outnumber the running aggregate to amortize merges."""
    buffer = [initial]
    for batch in batches:
        buffer.append(batch)
        if sum(len(keys) for keys, _ in buffer) > 4 * len(buffer[0][0]):
            buffer = [merge_fn(buffer)]
    return merge_fn(buffer) if len(buffer) > 1 else buffer[0]


def _sum_word_counts(counted: list[Records]) -> Records:
    table = pa.concat_tables(pa.table(columns, ["word", "n"]) for columns in counted)
    sums = table.group_by("word", use_threads=False).aggregate([("n", "sum")])
    return [sums["word"].combine_chunks(), to_numpy(sums["n_sum"])]


def _merge_words(
    block: int, _: list, batches: Iterator[Records]
) -> Iterator[pa.RecordBatch]:
    words, counts = _aggregate_batches(
        _sum_word_counts, [pa.array([], pa.string()), np.empty(0, np.int64)], batches
    )
    order = to_numpy(pc.sort_indices(words))
    words, counts = words.take(order), counts[order]
    yield _single_row_batch(
        address=block,
        words=pack(words, counts),
        n_words=len(words),
        n_tokens=counts.sum(),
    )


def _decode_pair_keys(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``context * width + dish`` keys into context and dish ids."""
    contexts = keys // width
    return contexts, keys - contexts * width


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and each element's index into them."""
    is_start = is_run_start(values)
    return np.compress(is_start, values), np.cumsum(is_start) - 1


def _sum_pair_counts(counted: list[Records]) -> Records:
    return sum_by_sorted_key(*sort_by_key(*map(np.concatenate, zip(*counted))))


def _merge_pairs(
    tile: int, blocks: list[Records], batches: Iterator[Records]
) -> Iterator[pa.RecordBatch]:
    context_index, dish_index = (WordIndex(words) for words, _ in blocks)
    width = len(blocks[1][0]) + 1
    keyed = (
        [context_index.places(first) * width + dish_index.places(second), n]
        for first, second, n in batches
    )
    keys, counts = _aggregate_batches(
        _sum_pair_counts, [np.empty(0, np.int64)] * 2, keyed
    )
    contexts, dishes = _decode_pair_keys(keys, width)
    yield _single_row_batch(
        address=tile, pairs=pack(np.diff(contexts, prepend=0), dishes, counts)
    )


def _sweep_tile(
    n: int,
    prior: PitmanYorPrior,
    parent: ParentRestaurant,
    seed: list[int],
    tile: int,
    parts: list[Records],
    _: Iterator,
) -> Iterator[pa.RecordBatch]:
    """Run one Gibbs sweep over a tile. Singleton bigrams always have one table, so their seating is not stored."""
    (context_deltas, dishes, counts), *prev_state = parts
    contexts = np.cumsum(context_deltas)
    repeated_idx = np.flatnonzero(counts > 1)
    seating = Seating.one_table_each(counts[repeated_idx])
    if prev_state:
        prev_seating, (context_tables,), as_dish = (
            Seating(*prev_state[0]),
            *prev_state[1:],
        )
        restaurants, restaurant_idx = _factorize_sorted(contexts[repeated_idx])
        other_tables = context_tables[restaurants] - np.bincount(
            restaurant_idx, prev_seating.n_tables
        )
        base_probs = parent.predict(
            *(values[dishes[repeated_idx]] for values in as_dish)
        )

        def new_table_weights(n_tables: np.ndarray) -> np.ndarray:
            return (
                prior.opening(other_tables + np.bincount(restaurant_idx, n_tables))[
                    restaurant_idx
                ]
                * base_probs
            )

        seating = SeatingSampler(
            prior.discount, new_table_weights, np.random.default_rng([*seed, 0, tile])
        ).sweep(prev_seating)

    tables = np.ones(len(counts), np.int64)
    tables[repeated_idx] = seating.n_tables
    reports = []
    for role, (block, word_ids) in enumerate(zip(divmod(tile, n), [contexts, dishes])):
        sums = np.bincount(word_ids, tables).astype(np.int64)
        nonzero = np.flatnonzero(sums > 0)
        reports.append(
            route_records(
                np.full(len(nonzero), block), n, 2 * nonzero + role, sums[nonzero]
            ).to_struct_array()
        )
    row = _single_row_batch(
        address=tile, seating=pack(*seating), pair_tables=pack(seating.n_tables)
    )
    reports = pa.concat_arrays(reports)
    yield row.append_column(
        "reports", pa.ListArray.from_arrays([0, len(reports)], reports)
    )


def _sweep_block(
    parent: ParentRestaurant,
    seed: list[int],
    block: int,
    parts: list[Records],
    reports: Iterator[Records],
) -> Iterator[pa.RecordBatch]:
    """Sum the tiles' table counts per word, and resample the parent restaurant with them as its customers."""
    (words, _), *prev_state = parts
    sums = np.zeros(2 * len(words), np.int64)
    for indices, tables in reports:
        np.add.at(sums, indices, tables)
    context_tables, customers = sums.reshape(-1, 2).T
    seating = Seating.one_table_each(customers)
    if prev_state:
        prev_seating = Seating(*prev_state[0])
        other_tables = parent.n_tables - prev_seating.n_tables.sum()

        def new_table_weights(n_tables: np.ndarray) -> np.ndarray:
            return parent.prior.opening(other_tables + n_tables.sum()) / (
                parent.n_words + 1
            )

        sampler = SeatingSampler(
            parent.prior.discount,
            new_table_weights,
            np.random.default_rng([*seed, 1, block]),
        )
        seating = sampler.sweep(sampler.resize(prev_seating, customers))
    yield _single_row_batch(
        address=block,
        seating=pack(*seating),
        as_context=pack(context_tables),
        as_dish=pack(customers, seating.n_tables),
        n_customers=customers.sum(),
        n_tables=seating.n_tables.sum(),
    )


def _count_tile_tokens(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunk in _iter_token_chunks(batches, n):
        tiles, counts = np.unique(
            chunk.tiles(chunk.contexts, chunk.dishes), return_counts=True
        )
        yield pa.record_batch({"tile": tiles, "n": counts})


def _count_training_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [unpack(pairs.as_py())[-1].sum() for pairs in batch["pairs"]]
        yield pa.record_batch(
            {"tile": batch["address"], "n": pa.array(counts, pa.int64())}
        )


def _emit_tokens(
    n: int, lanes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_lanes = lanes.value
    lane_offsets = start_offsets(lanes.value)
    for batch, chunk in _iter_token_chunks(batches, n):
        doc_ids = to_numpy(batch["doc_id"])
        tiles = chunk.tiles(chunk.contexts, chunk.dishes)
        salts = (
            np.repeat(_hash_doc_ids(doc_ids), chunk.sizes) % n_lanes[tiles]
            if n_lanes.max() > 1
            else 0
        )
        tokens = [
            chunk.words_at(chunk.contexts),
            chunk.words_at(chunk.dishes),
            np.repeat(doc_ids, chunk.sizes),
        ]
        yield route_records(lane_offsets[tiles] + salts, n_lanes.sum(), *tokens)


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (mix_hash64(doc_ids) >> 32).astype(np.int64)


def _append_unknown_count(counts: np.ndarray) -> np.ndarray:
    """Append a zero count for unknown entries, which are indexed as -1 or ``len(counts)``."""
    return np.append(counts, 0)


def _to_log_costs(probs: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probs) * COST_UNIT).astype(np.int64)


def _score_lane(
    prior: PitmanYorPrior,
    parents: list[ParentRestaurant],
    n_tokens: int,
    n_groups: int,
    _: int,
    parts: list,
    batches: Iterator[Records],
) -> Iterator[pa.RecordBatch]:
    """Score this lane's tokens and emit partial ``SUMS`` per document."""
    context_block, dish_block, (context_deltas, known_dishes, counts), *samples = parts
    width = len(dish_block[0]) + 1
    keys = np.cumsum(context_deltas) * width + known_dishes
    counts, context_counts, dish_counts = map(
        _append_unknown_count, [counts, context_block[1], dish_block[1]]
    )
    table_slots = np.where(
        counts > 1, np.cumsum(counts > 1) + 1, counts
    )  # A count of 0 or 1 is also the table count.
    is_known = dish_counts > 0
    base_costs = _to_log_costs((dish_counts + 1) / (n_tokens + parents[0].n_words + 1))
    seatings = []
    for i, parent in enumerate(parents):
        (context_tables,), as_dish, (pair_tables,) = samples[3 * i : 3 * i + 3]
        base_probs = parent.predict(*map(_append_unknown_count, as_dish))
        seatings.append(
            (
                np.append([0, 1], pair_tables),
                _append_unknown_count(context_tables),
                base_probs,
            )
        )

    context_index = WordIndex(context_block[0])
    dish_index = WordIndex(dish_block[0])
    for contexts, dishes, doc_ids in batches:
        query_keys = context_index.places(contexts) * width + dish_index.places(dishes)
        query_keys, order = sort_by_key(query_keys, np.arange(len(query_keys)))
        inverse = np.empty_like(order)
        query_keys, inverse[order] = _factorize_sorted(query_keys)
        (contexts, dishes), pair_idx = _decode_pair_keys(
            query_keys, width
        ), find_in_sorted(keys, query_keys)
        customers = counts[pair_idx]
        slots = table_slots[pair_idx]
        n_customers = context_counts[contexts]

        prob_sum = np.zeros(len(query_keys))
        for tables, context_tables, base_probs in seatings:
            prob_sum += prior.predict(
                customers,
                tables[slots],
                n_customers,
                context_tables[contexts],
                base_probs[dishes],
            )
        metrics = [
            is_known[dishes],
            base_costs[dishes],
            _to_log_costs(prob_sum / len(parents)),
        ]
        doc_ids, *sums = sum_by_sorted_key(
            doc_ids,
            np.ones(len(inverse), bool),
            *(metric[inverse] for metric in metrics),
        )
        yield route_records(_hash_doc_ids(doc_ids) % n_groups, n_groups, doc_ids, *sums)


def _sum_partial_scores(
    _: int, __: list, batches: Iterator[Records]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(sum_by_key(*columns), ["doc_id", *SUMS]) for columns in batches
    )
