"""Count the tokens of a unigram segmentation, sharing the Viterbi computation across common prefixes.

The best score of a prefix does not depend on what follows it. Each task therefore builds a trie of the
distinct pre-tokens in a slice of texts, scores every node once, and reads each pre-token's count
from its terminal node. No shuffle is required.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from marketlens.functions.arrays import to_numpy
from marketlens.functions.ragged import (
    is_run_start,
    segment_ids,
    concat_ranges,
    start_offsets,
)
from marketlens.llm.keys import find_in_sorted
from marketlens.llm.words import (
    TokenizedTexts,
    code_points,
    bytes_to_strings,
    encode_words,
    text_bytes,
    text_udf,
)

MAX_PRE_TOKEN_CHARS = 1024
BYTE_PENALTY = (
    10.0  # Score penalty for a byte-fallback token, relative to the rarest piece.
)
CHARACTER_BITS = 21
UTF8_LIMITS = [
    0,
    0x80,
    0x800,
    0x10000,
]  # The first code point that takes one, two, three and four bytes.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceTable(NamedTuple):
    """An automaton over reversed pieces. ``steps`` holds packed (state, character) keys; state 0 is the start."""

    steps: np.ndarray
    next_states: np.ndarray
    scores: np.ndarray
    byte_score: float


def read_pieces(model_path: str) -> dict[str, float]:
    """Load the pieces of a pretrained SentencePiece model with their natural log probabilities.

    BPE models store ranks instead of probabilities, so their pieces are assigned a Zipf distribution.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = [
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    ]
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        model.id_to_piece(i).replace(SPACE_MARK, " "): float(score)
        for i, score in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for the most likely segmentation of each full ``text``.

    A space is prepended to the text. A pre-token starts at each run of spaces, at and after each line
    feed, and after ``MAX_PRE_TOKEN_CHARS`` characters without a boundary. Characters not covered by
    ``pieces`` fall back to one token per UTF-8 byte. Ties go to the segmentation with the longer last piece.

    Null and empty texts yield 0. All rows are kept, including duplicates; existing output columns are replaced.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_piece_table(pieces))
    )
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    counts = text_udf(
        lambda texts: _count_batch_tokens(texts, PieceTable(*broadcast_table.value)),
        schema,
    )("text")
    return docs.withColumns(
        {name: counts[name] for name in ["n_pre_tokens", "n_tokens", "log_probability"]}
    )


class PrefixTrie(NamedTuple):
    """A trie rooted at node 0. ``levels`` groups the other nodes by depth; ``terminals`` holds each word's last node."""

    parents: np.ndarray
    characters: np.ndarray
    levels: list[np.ndarray]
    terminals: np.ndarray


def build_trie(words: pa.Array) -> PrefixTrie:
    """Build a trie of ``words``. Sorting makes words with a common prefix adjacent, so each level takes one pass."""
    characters, lengths = code_points(words)
    starts = start_offsets(lengths)
    active = to_numpy(pc.sort_indices(words)).astype(np.int64)
    current_nodes = np.zeros(len(words), np.int64)
    edges = [np.zeros(1, np.int64)]
    levels = []
    n_nodes = 1
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        edge_keys = (
            current_nodes[active] << CHARACTER_BITS | characters[starts[active] + depth]
        )
        is_new = is_run_start(edge_keys)
        current_nodes[active] = n_nodes - 1 + np.cumsum(is_new)
        edges.append(edge_keys[is_new])
        levels.append(n_nodes + np.arange(len(edges[-1])))
        n_nodes += len(edges[-1])
    return PrefixTrie(
        *np.divmod(np.concatenate(edges), 1 << CHARACTER_BITS), levels, current_nodes
    )


def _build_piece_table(pieces: Mapping[str, float]) -> PieceTable:
    transitions, scores = {}, [-np.inf]
    for piece, score in pieces.items():
        state = 0
        for character in reversed(piece):
            state = transitions.setdefault(
                state << CHARACTER_BITS | ord(character), len(scores)
            )
            if state == len(scores):
                scores.append(-np.inf)
        scores[state] = score
    sorted_transitions = np.array(sorted(transitions.items()), np.int64).reshape(-1, 2)
    return PieceTable(
        *sorted_transitions.T.copy(),
        np.array(scores),
        min(pieces.values(), default=0.0) - BYTE_PENALTY
    )


def _viterbi_forward(
    trie: PrefixTrie, table: PieceTable
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's best score and token count, walking its ancestors to match the pieces that end there."""
    scores = np.zeros(len(trie.parents))
    counts = np.zeros(len(trie.parents), np.int64)
    for nodes in trie.levels:
        n_bytes = np.searchsorted(UTF8_LIMITS, trie.characters[nodes], "right")
        scores[nodes] = scores[trie.parents[nodes]] + n_bytes * table.byte_score
        counts[nodes] = counts[trie.parents[nodes]] + n_bytes
        ancestors = nodes
        states = np.zeros(len(nodes), np.int64)
        while len(nodes):
            transitions = find_in_sorted(
                table.steps, states << CHARACTER_BITS | trie.characters[ancestors]
            )
            active = np.flatnonzero((transitions >= 0) & (ancestors > 0))
            nodes = nodes[active]
            ancestors = trie.parents[ancestors[active]]
            states = table.next_states[transitions[active]]
            new_scores = scores[ancestors] + table.scores[states]
            improved = np.flatnonzero(new_scores >= scores[nodes])
            scores[nodes[improved]], counts[nodes[improved]] = (
                new_scores[improved],
                counts[ancestors[improved]] + 1,
            )
    return scores, counts


def _pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = text_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    )
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_start = (
        is_space & is_run_start(is_space) | is_line_feed | is_run_start(is_line_feed)
    )
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)

    lengths = np.diff(starts, append=len(data))
    is_long = lengths > MAX_PRE_TOKEN_CHARS
    byte_offsets = concat_ranges(starts[is_long], lengths[is_long])
    is_char_start = data[byte_offsets] & 0xC0 != 0x80
    char_positions = concat_ranges(
        0, np.bincount(segment_ids(lengths[is_long])[is_char_start])
    )
    split_points = byte_offsets[is_char_start][
        (char_positions % MAX_PRE_TOKEN_CHARS == 0) & (char_positions > 0)
    ]
    starts = np.insert(starts, np.searchsorted(starts, split_points), split_points)
    return encode_words(
        bytes_to_strings(data, starts), np.diff(np.searchsorted(starts, offsets))
    )


def _count_batch_tokens(texts: pa.Array, table: PieceTable) -> dict:
    pre_tokens = _pre_tokenize(texts)
    trie = build_trie(pre_tokens.vocabulary)
    text_ids = segment_ids(pre_tokens.sizes)
    scores, counts = (
        np.bincount(text_ids, values[trie.terminals][pre_tokens.ids], len(texts))
        for values in _viterbi_forward(trie, table)
    )
    return {
        "n_pre_tokens": pre_tokens.sizes,
        "n_tokens": counts.astype(np.int64),
        "log_probability": scores.astype(float),
    }
