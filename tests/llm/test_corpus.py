"""Test filtering a synthetic corpus by row key."""

from __future__ import annotations

import pytest

from learnscope.llm.corpus import kept_rows, row_key
from learnscope.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("bit_set_words", [1, 2**22])
def test_selected_rows_are_returned_once_regardless_of_bit_set_size(
    spark, monkeypatch, bit_set_words
):
    monkeypatch.setattr(skew, "_BIT_SET_WORDS", bit_set_words)
    rows = EDGE_CASE_ROWS * 2 + make_corpus_rows(
        generate_text(5, seed) for seed in range(200)
    )
    docs = make_corpus(spark, rows)
    key = row_key("doc_id")
    keys = docs.select("doc_id", key.alias("key"))
    actual = kept_rows(
        docs, key, keys, keys.where("doc_id IS NULL OR doc_id % 4 != 0").distinct()
    )
    assert_same_rows(
        actual,
        with_colliding_columns({row for row in rows if row[0] is None or row[0] % 4}),
    )
