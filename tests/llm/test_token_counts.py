import os
import re
from functools import cache

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from marketlens.llm import queries
from marketlens.llm.token_counts import build_trie, count_tokens, read_pieces
from tests.llm.corpus import (
    index_by_id,
    documents,
    get_physical_plan,
    random_text,
    read_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def public_pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))


def assert_counts_match_brute_force(actual: dict, texts: dict, pieces: dict) -> None:
    byte_score = min(pieces.values(), default=0) - 10
    max_piece_length = max(map(len, pieces), default=0)

    @cache
    def viterbi(word: str) -> tuple[float, int]:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            starts = [
                start
                for start in range(max(0, end - max_piece_length), end)
                if word[start:end] in pieces
            ]
            candidates = [
                (best[start][0] + pieces[word[start:end]], best[start][1] + 1)
                for start in starts
            ]
            candidates.append(
                (best[-1][0] + n_bytes * byte_score, best[-1][1] + n_bytes)
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = re.findall(r"\n| +[^ \n]*|[^ \n]+", f" {text}") if text else []
        segmentations = [
            viterbi(span[start : start + 1024])
            for span in spans
            for start in range(0, len(span), 1024)
        ]
        row = actual[doc_id]
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(segmentations),
            sum(count for _, count in segmentations),
        )
        assert row.log_probability == pytest.approx(
            sum(score for score, _ in segmentations)
        )


def test_query_matches_brute_force_without_shuffle(
    spark, sample_tables_dir, public_pieces
):
    result = queries.document_token_counts(spark, sample_tables_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("on_batch") == 1
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_tables_dir, "documents")
    }
    assert_counts_match_brute_force(index_by_id(result), texts, public_pieces)


def test_counts_match_hugging_face_unigram_tokenizer(spark, public_pieces):
    model = Unigram(list(public_pieces.items()), 0, False)
    texts = [random_text(200, seed) for seed in range(5)]
    actual = index_by_id(
        count_tokens(documents(spark, list(enumerate(texts))), public_pieces)
    )
    assert [actual[i].n_tokens for i in range(5)] == [
        len(model.tokenize(f" {text}")) for text in texts
    ]


@pytest.mark.parametrize(
    "pieces",
    [{" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, " abé": -9.0, "  ": -0.5}, {}],
)
def test_handles_edge_case_texts_and_score_ties(spark, pieces):
    texts = [
        None,
        "",
        " ",
        "ab",
        "ab",
        "\n\n a  b\nab ",
        "é語😀\x00",
        "abé" * 40_000,
        random_text(100_000, 0, "ab"),
    ]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))))
    actual = index_by_id(count_tokens(docs.withColumnRenamed("n", "n_tokens"), pieces))
    assert_counts_match_brute_force(actual, dict(enumerate(texts)), pieces)
    assert actual[3].n_tokens == (2 if pieces else 3)


def test_handles_all_null_texts_and_empty_input(spark):
    assert count_tokens(documents(spark, [(1, None)]), {"a": -1.0}).first()[-3:] == (
        0,
        0,
        0.0,
    )
    assert count_tokens(documents(spark, []), {"a": -1.0}).isEmpty()


def test_trie_shares_nodes_for_common_prefixes():
    trie = build_trie(pa.array(["token", "to", "tokens", "top"]))
    assert [len(level) for level in trie.levels] == [1, 1, 2, 1, 1, 1]
    assert trie.parents[trie.terminals[2]] == trie.terminals[0]
