"""Test exact deduplication against a naive group-by on the text."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from learnscope.definitions import load_sql_definition
from learnscope.llm.bloom import MAX_FILTER_WORDS, build_duplicate_filter
from learnscope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from learnscope.llm.queries import exact_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def test_matches_reference_sql_on_sample_data(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.sql(load_sql_definition("exact_copies")).to_arrow_table()
    assert_same_rows(exact_copies(spark, small_dir), expected)


@pytest.mark.parametrize("filter_words", [MAX_FILTER_WORDS, 1])
def test_groups_are_exact_with_hot_key_and_saturated_bloom_filter(
    spark, as_if_large, filter_words
):
    rows = EDGE_CASE_ROWS + make_corpus_rows(
        ["hot"] * 200 + [str(n % 250) for n in range(400)]
    )
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text, _ in rows]
    expected = []
    for (doc_id, _, _), text in zip(rows, normalized):
        group_ids = [
            row[0] for row, other_text in zip(rows, normalized) if other_text == text
        ]
        canonical_id = min(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest)
        )
    assert_same_rows(
        find_exact_duplicates(make_corpus(spark, rows), filter_words), expected
    )


def test_keeps_exactly_one_full_row_per_text(spark):
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (0, 3, 5, 7)]
    assert_same_rows(
        drop_exact_duplicates(make_corpus(spark, EDGE_CASE_ROWS)),
        with_colliding_columns(expected),
    )


def test_nearly_all_unique_rows_skip_the_shuffle(spark):
    df = spark.range(0, 60_000, numPartitions=3).selectExpr("id % 57000 AS value")
    value_hash = xxhash64("value")
    unique_df, candidates_df = build_duplicate_filter(df, value_hash).split(
        df, value_hash
    )
    assert candidates_df.where("value < 3000").count() == 6000
    partition_counts = (
        unique_df.groupBy(spark_partition_id(), expr("value DIV 20000"))
        .count()
        .collect()
    )
    assert all(
        partition == input_partition
        for partition, input_partition, _ in partition_counts
    )
    assert sum(count for _, _, count in partition_counts) > 0.98 * 54_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
