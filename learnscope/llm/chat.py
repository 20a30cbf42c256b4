"""Prefix-target expansion of conversations: one training example per assistant turn.

Turns use the ChatML format: ``<|im_start|>role``, a newline, the text, ``<|im_end|>``, a newline.
Roles and texts are reversibly escaped, so message content cannot inject turn delimiters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from learnscope.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_REPLY_HEADER = f"{TURN_START}assistant\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def build_chat_examples(
    turns_df: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build training examples from rows of conv_id, turn, role and text.

    Each example has conv_id, n_turns, the ``text`` of all turns through its reply, the reply's code
    point range [loss_start, loss_end), and ``is_whole``, true if it covers the full conversation.
    With ``keep_unanswered``, a conversation that does not end in an assistant reply also produces
    one full-length example with an empty loss span, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null conv_id form one conversation. Nothing is
    truncated, other columns are ignored, and empty input produces empty output.

    A conversation must fit in a single row, like its last example. Output size is quadratic in
    conversation length, so long ones are repartitioned in chunks of ``examples_per_task`` examples.
    """
    turn = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    formatted_turns = transform(sort_array(collect_list(turn)), _format_turn).alias(
        "turns"
    )

    def is_example_end(position: Column) -> Column:
        is_reply = element_at("turns", position).startswith(_REPLY_HEADER)
        return is_reply | (lit(keep_unanswered) & (position == size("turns")))

    example_ends = F.filter(sequence(lit(1), size("turns")), is_example_end)
    conversations_df = (
        turns_df.groupBy("conv_id")
        .agg(formatted_turns)
        .withColumn("ends", example_ends)
    )
    is_long = size("ends") > examples_per_task
    chunk_starts = sequence(lit(1), size("ends"), lit(examples_per_task))
    chunked_df = (
        conversations_df.where(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("ends", F.slice("ends", col("first"), examples_per_task))
        .withColumn("needed", F.slice("turns", 1, array_max("ends")))
        .selectExpr("conv_id", "needed AS turns", "ends", "size(turns) AS length")
        .repartition("conv_id", "ends")
    )
    short_df = conversations_df.where(~is_long).withColumn("length", size("turns"))
    return _build_examples(short_df).unionByName(_build_examples(chunked_df))


def extract_loss_text() -> Column:
    """Return the unescaped text of an example's loss span."""
    return _unescape(expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def parse_turns() -> Column:
    """Parse an example's text into an array of unescaped (role, text) structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = split(substr(formatted_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    segments = split("text", re.escape(TURN_END))
    return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def _build_examples(conversations_df: DataFrame) -> DataFrame:
    last_turn = element_at("turns", col("n_turns"))
    reply_chars = length(last_turn) - len(_REPLY_HEADER + TURN_END)
    examples_df = conversations_df.withColumn("n_turns", explode("ends")).select(
        "conv_id",
        "n_turns",
        concat_ws("", F.slice("turns", 1, col("n_turns"))).alias("text"),
        when(last_turn.startswith(_REPLY_HEADER), reply_chars)
        .otherwise(0)
        .alias("reply_chars"),
        (col("n_turns") == col("length")).alias("is_whole"),
    )
    return examples_df.withColumn(
        "loss_end", length("text") - len(TURN_END)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "text",
        "loss_end - reply_chars AS loss_start",
        "loss_end",
        "is_whole",
    )


def _format_turn(turn: Column) -> Column:
    role = _escape(turn["role"], _ROLE_ESCAPES)
    text = _escape(turn["text"], _TEXT_ESCAPES)
    return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for raw, escaped in reversed(_ROLE_ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text
