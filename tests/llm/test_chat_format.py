"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.chat_format import format_conversations, masked_text, parse_turns
from marketlens.sources.tables import constant_table
from tests.llm.corpus import (
    get_physical_plan,
    read_rows,
    runs_python,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "<",
    "|",
    "&",
    "lt;",
    "amp;",
    "#10;",
    "\n",
    "\\",
    "😀",
    "a",
]


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def compute_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in [transcript, loss_text]
        )
        digests.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def test_round_trip_digests_match_source(spark, sample_tables_dir):
    result = queries.chat_digests(
        queries.read_table(spark, sample_tables_dir, "conversations")
    )
    assert not runs_python(result) and get_physical_plan(result).count("Exchange") == 1
    rows = [
        tuple(row.values()) for row in read_rows(sample_tables_dir, "conversations")
    ]
    assert_same_rows(result.select(result.columns[:5]), compute_digests(rows))


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 0, "user", "a"),
        (1, 0, "assistant", ""),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (None, 0, "assistant", "é<|" * 300_000)
    ]
    rows += [
        (3, turn, ["user", "assistant"][turn % 2], f"{turn}<|") for turn in range(2500)
    ]
    result = queries.chat_digests(
        with_clashing_columns(constant_table(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(result.select(result.columns[:5]), compute_digests(rows))


@pytest.mark.parametrize("part_turns", [1000, 7])
def test_adversarial_text_and_roles_cannot_inject_or_drop_turns(spark, part_turns):
    rng = random.Random(0)

    def make_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            rng.randrange(200),
            turn,
            rng.choice(["assistant", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for turn in range(1500)
    ]
    parts = format_conversations(
        constant_table(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    )
    text = F.col("text")
    parts = parts.select(
        "conv_id",
        "part",
        parse_turns(text),
        masked_text(text, F.col("loss_spans")),
        text,
    )
    parsed_conversations = defaultdict(list)
    for conv_id, _, turns, masked, formatted in sorted(parts.collect()):
        parsed_conversations[conv_id] += map(tuple, turns)
        assert len(turns) <= part_turns and formatted.count("<|") == 2 * len(turns)
        assert masked == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
    assert parsed_conversations == group_conversations(rows)


def test_turns_are_minimally_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & c"),
        (1, 1, "assistant", "<|x|> &"),
        (1, 2, "user", "&lt;"),
    ]
    row = format_conversations(constant_table(spark, rows, TURNS_SCHEMA)).first()
    assert row.text == (
        "<|im_start|>user\na < b & c<|im_end|>\n"
        "<|im_start|>assistant\n&lt;|x|> &<|im_end|>\n"
        "<|im_start|>user\n&amp;lt;<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "&lt;|x|> &"
    ] and row.n_escaped == 2


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "hello",
        "<|im_start|>user\nno end",
        "<|im_start|>user<|im_end|>\n",
        "<|im_start|>a\n<|b<|im_end|>\n",
    ]
    texts = constant_table(
        spark, [(text,) for text in [*malformed, None, ""]], "text string"
    )
    assert [row[0] for row in texts.select(parse_turns(F.col("text"))).collect()] == [
        *[None] * 5,
        [],
    ]


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(constant_table(spark, [], TURNS_SCHEMA)).isEmpty()
