"""Test the corpus pipeline end to end."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
)


@pytest.fixture
def run(spark, tmp_path):
    def write_and_run(rows, labels) -> list:
        make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        labels = create_literal_df(spark, labels, "doc_id long, toxic int")
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return write_and_run


def test_applies_every_stage(run):
    # "Blargh" is a placeholder for a toxic term.
    clean_rows = make_corpus_rows(
        (generate_text(40, seed) for seed in range(200)), start=100
    )
    toxic_rows = make_corpus_rows(
        (f"{generate_text(40, seed)} blargh" for seed in range(200, 260)), start=400
    )
    duplicate_rows = [
        (700, clean_rows[0][1].replace(" ", "\t"), "b"),
        (701, clean_rows[1][1].replace("k", "K"), "b"),
    ]
    labels = [(row[0], 0) for row in clean_rows[:150]] + [
        (row[0], 1) for row in toxic_rows[:45]
    ]
    output_rows = run(EDGE_CASE_ROWS + clean_rows + toxic_rows + duplicate_rows, labels)

    retained_rows = [EDGE_CASE_ROWS[i] for i in (4, 6, 8, 9, 10, 11)] + clean_rows
    expected = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in retained_rows
    }
    doc_counts = Counter((row.doc_id, row.decoded_sha256) for row in output_rows)
    assert set(doc_counts) == expected and set(doc_counts.values()) == {1, 2}


def test_empty_input_returns_no_rows(run):
    assert run([], []) == []
