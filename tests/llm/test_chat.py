"""Test the expansion of synthetic conversations into prefix-target training examples."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit, spark_partition_id

from learnscope.llm.chat import build_chat_examples, parse_turns, extract_loss_text
from learnscope.operators.frames import create_literal_df
from tests.support import assert_same_rows, collect_rows


def make_conversations(spark, rows):
    turns = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(("turns", "ends", "n_turns", "length"), lit("extra"))
    )


def test_examples_include_context_and_loss_span_covers_only_the_reply(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Yes?", "😀", "é", "Bye"])
    turns = make_conversations(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    first_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    second_text = (
        first_text
        + "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<|im_end|>\n"
    )
    replies = [(1, 2, first_text, 52, 56, False), (1, 4, second_text, 118, 119, False)]
    assert_same_rows(build_chat_examples(turns), replies)
    unanswered = (
        1,
        5,
        second_text + "<|im_start|>user\nBye<|im_end|>\n",
        150,
        150,
        True,
    )
    assert_same_rows(
        build_chat_examples(turns, keep_unanswered=True), [*replies, unanswered]
    )


def test_control_strings_in_texts_and_roles_round_trip(spark):
    # Synthetic turns that try to inject chat markers and escape sequences.
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        *"\n<|&",
        "&lt;",
        "&amp;",
        "&#10;",
    ]

    def make_injection() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    messages = [
        (rng.choice(["assistant", "user", make_injection()]), make_injection())
        for _ in range(200)
    ]
    turns = make_conversations(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    examples = build_chat_examples(turns, examples_per_task=7).orderBy("n_turns")
    actual = examples.select(parse_turns(), extract_loss_text()).collect()
    expected = [
        (messages[: i + 1], text)
        for i, (role, text) in enumerate(messages)
        if role == "assistant"
    ]
    assert [tuple(row) for row in actual] == expected


def test_long_conversation_is_spread_across_partitions(spark, as_if_large):
    turns = make_conversations(spark, [(1, i, "assistant", "ok") for i in range(320)])
    partition_counts = (
        build_chat_examples(turns, examples_per_task=4)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 320 and max(sizes) <= 80


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 100_000
    messages = [
        ("", "who"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    rows = [(None, "assistant", long_text), *[(1, "user", "b")] * 2]
    rows += [(1, "assistant", None), (0, None, "who")]
    examples = build_chat_examples(
        make_conversations(spark, [(None, *row) for row in rows])
    )
    actual = (
        examples.orderBy("n_turns")
        .select("conv_id", parse_turns(), extract_loss_text())
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (None, messages[:2], ""),
        (None, messages, long_text),
    ]
    assert collect_rows(build_chat_examples(make_conversations(spark, []))) == []
