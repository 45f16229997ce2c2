r"""Render conversations as ChatML training text that is guaranteed to parse back to the original turns.

    conversation = { "<|im_start|>" role "\n" content "<|im_end|>\n" }

Neither role nor content may contain ``<|``, the prefix of every control token, and a role may not contain
a newline. The parser decodes the entities ``&lt;``, ``&#10;`` and ``&amp;``.

Each turn is first rendered unescaped and parsed back. The escape level increases until the turn
round-trips, so ordinary text is unchanged and no text can inject a turn. Everything here uses
DataFrame functions; no Python runs on the executors.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import sort_into_chunks, lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
CONTROL_OPENING = "<|"
TURNS_PER_PART = 1000

ENTITIES = {
    "<": "&lt;",
    "\n": "&#10;",
    "&": "&amp;",
}  # Listed in the order the parser decodes them.
AS_IT_IS, CONTROL_STRINGS, AMPERSANDS_TOO = ESCAPE_LEVELS = range(3)


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into unescaped (role, text) turns. Return null if it is malformed."""

    def parse_turn(segment: Column) -> Column:
        body = F.substr(segment, F.lit(len(TURN_START) + 1))
        is_valid = (
            segment.startswith(TURN_START)
            & segment.contains("\n")
            & ~body.contains(CONTROL_OPENING)
        )
        role = F.substring_index(body, "\n", 1)
        content = F.substr(segment, F.instr(segment, "\n") + 1)
        return F.when(
            is_valid,
            F.struct(unescape(role).alias("role"), unescape(content).alias("text")),
        )

    def parse_segments(segments: Column) -> Column:
        return F.when(
            F.element_at(segments, -1) == "",
            F.transform(F.slice(segments, 1, F.size(segments) - 1), parse_turn),
        )

    def null_if_any_invalid(turns: Column) -> Column:
        return F.when(F.forall(turns, lambda turn: turn.isNotNull()), turns)

    # Wrap in a one-element array so each step is evaluated once, however often the next step references it.
    segments = F.array(F.split(text, re.escape(TURN_END)))
    return F.transform(F.transform(segments, parse_segments), null_if_any_invalid)[0]


def unescape(text: Column) -> Column:
    for character, entity in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def masked_text(text: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by ``loss_spans`` and concatenate it without separators."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda span: unescape(
                F.substr(text, span["start"] + 1, span["end"] - span["start"])
            ),
        ),
        "",
    )


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``n_escaped``.

    The spans cover the content of each ``loss_role`` turn as zero-based, end-exclusive code point offsets
    into ``text``. A conversation of up to ``part_turns`` turns produces one row. Longer ones are never
    aggregated whole: they are split at turn boundaries, and can be reassembled by ordering on ``part``.

    A null role or text is treated as empty, and long texts are not truncated. Rows with a null ``turn`` sort
    last, ties are broken by rendered text, and duplicate rows are kept. Null is a valid ``conv_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    turns_df = turns_df.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    long_keys_df = stage(
        turns_df.groupBy("key").count().filter(F.col("count") > part_turns),
        "long-conversations",
    )
    any_long = not long_keys_df.isEmpty()
    order = ["is_unnumbered", "turn", "rendered"]

    short_df = _render_turns(
        (
            lookup_join(turns_df, long_keys_df, ["key"], "left_anti")
            if any_long
            else turns_df
        ),
        loss_role,
    )
    formatted_df = _concat_turns(short_df, ["conv_id"], order).withColumn(
        "part", F.lit(0).cast("long")
    )
    if any_long:
        long_df = _render_turns(
            lookup_join(turns_df, long_keys_df, ["key"], "left_semi"), loss_role
        )
        parts_df = sort_into_chunks(
            long_df, ["conv_id", *order], part_turns
        ).withColumnRenamed("piece", "part")
        formatted_df = formatted_df.unionByName(
            _concat_turns(parts_df, ["conv_id", "part"], ["position"])
        )
    return formatted_df.select("conv_id", "part", "text", "loss_spans", "n_escaped")


def _escape(text: Column, level: int, is_role: bool = False) -> Column:
    if level >= AMPERSANDS_TOO:
        text = F.replace(text, F.lit("&"), F.lit(ENTITIES["&"]))
    if level >= CONTROL_STRINGS:
        text = F.replace(
            text,
            F.lit(CONTROL_OPENING),
            F.lit(CONTROL_OPENING.replace("<", ENTITIES["<"])),
        )
        text = F.replace(text, F.lit("\n"), F.lit(ENTITIES["\n"])) if is_role else text
    return text


def _render_turns(turns_df: DataFrame, loss_role: str) -> DataFrame:
    sanitized_columns = [
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ["role", "text"]
    ]
    role = F.col("role")
    text = F.col("text")
    rendered = F.col("rendered")
    candidates = [
        F.concat(
            F.lit(TURN_START),
            _escape(role, level, True),
            F.lit("\n"),
            _escape(text, level),
            F.lit(TURN_END),
        )
        for level in ESCAPE_LEVELS
    ]
    validated = [
        F.when(parse_turns(candidate) == F.array(F.struct(role, text)), candidate)
        for candidate in candidates
    ]
    first_valid = F.coalesce(
        *validated, F.raise_error("A turn does not read back at any level of escaping.")
    )
    return (
        turns_df.select("conv_id", "turn", *sanitized_columns)
        .withColumn("rendered", first_valid)
        .select(
            *["conv_id", "turn", "rendered"],
            F.col("turn").isNull().alias("is_unnumbered"),
            (role == loss_role).alias("has_loss"),
            (rendered != candidates[AS_IT_IS]).alias("is_escaped"),
        )
    )


def _concat_turns(
    rendered_df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(F.length("rendered")).over(running_window)
    )
    content_start = F.col("end") - F.length("rendered") + F.instr("rendered", "\n")
    span = F.struct(
        content_start.cast("int").alias("start"),
        (F.col("end") - len(TURN_END)).cast("int").alias("end"),
    )
    return offsets_df.groupBy(*keys).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
            "loss_spans"
        ),
        F.count_if("is_escaped").alias("n_escaped"),
    )
