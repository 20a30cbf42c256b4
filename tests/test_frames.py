"""Tests for the relational DataFrame helpers, with a focus on null keys."""

from __future__ import annotations

import pytest

from learnscope.operators import frames, skew
from tests.support import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: frames.create_literal_df(
        spark, rows, "key string, value string"
    )


def test_key_filter_is_exact_when_bit_set_is_saturated(pairs, monkeypatch):
    monkeypatch.setattr(skew, "_BIT_SET_WORDS", 1)
    history = [(None, "x"), *((str(n), "x") for n in range(2000))]
    matched_df = skew.filter_by_matching_keys(
        pairs(*history), pairs(*history[::2] * 2), ["key"]
    )
    assert_same_rows(matched_df, history[::2])


def test_key_filter_keeps_hot_key_rows_spread_across_partitions(
    spark, pairs, as_if_large
):
    history_df = spark.range(0, 2400, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', hex(id)) key"
    )
    matched_df = skew.filter_by_matching_keys(history_df, pairs(("hot", "x")), ["key"])
    partition_counts = (
        matched_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_counts] == [100] * 8


def test_full_join_all_matches_null_keys_and_keeps_unmatched_rows(pairs):
    right_df = pairs((None, "r"), ("b", "r")).withColumnRenamed("value", "other")
    joined_df = frames.full_join_all(
        [pairs((None, "l"), ("a", "l")), right_df], ["key"]
    )
    assert_same_rows(joined_df, [(None, "l", "r"), ("a", "l", None), ("b", None, "r")])


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(pairs):
    first, second = ("a", None), ("b", "c")
    original = frames.fingerprint(pairs(first, second))
    assert frames.fingerprint(pairs(second, first)) == original
    assert frames.fingerprint(pairs(first, second, second, second)) != original
    assert frames.fingerprint(pairs((None, "a"), second)) != original
