"""Test prefix hashes against direct string comparison."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
from pyspark.sql.functions import expr

from learnscope.llm.prefix_hashes import (
    BASES,
    MODULI,
    PrefixHashes,
    compare_spans,
    fingerprint_texts,
)
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows


def reference_horner_hash(text: str) -> str:
    fields = [len(text)]
    for base, modulus in zip(BASES, MODULI):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % modulus
        fields.append(value)
    return "".join(f"{field:08x}" for field in fields)


def likeness(left: str, right: str) -> float:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


def test_span_fingerprint_is_position_independent():
    hashes = PrefixHashes(["ab😀ab", "\0b😀a"])
    fingerprints = hashes.fingerprints(np.array([1, 6, 5, 9]), np.array([4, 9, 6, 9]))
    assert fingerprints == [
        reference_horner_hash(text) for text in ("b😀a", "b😀a", "\0", "")
    ]


def test_fingerprints_and_similarity_match_reference_on_edge_case_rows(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS).withColumn(
        "edit", expr("overlay(text, '#', 6, 1)")
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        text, edited = ("", "") if text is None else (text, f"{text[:5]}#{text[6:]}")
        expected.append(
            (
                doc_id,
                len(text),
                reference_horner_hash(text),
                reference_horner_hash(edited),
                likeness(text, edited),
            )
        )
    assert_same_rows(fingerprint_texts(docs, ["edit"]), expected)
    assert fingerprint_texts(make_corpus(spark, [])).isEmpty()


def test_span_equality_and_longest_common_extension_match_direct_comparison(spark):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(2000):
        texts = [
            "".join(rng.choices("a😀", [9, 1], k=rng.randrange(30))) or None
            for _ in range(2)
        ]
        span_args = [rng.choice([None, *range(-1, 14)]) for _ in range(3)]
        rows.append((doc_id, *texts, *span_args))
        *starts, length = (arg or 0 for arg in span_args)
        in_bounds = all(
            0 <= start <= len(text or "") for text, start in zip(texts, starts)
        )
        prefix_len = len(
            commonprefix([(text or "")[start:] for text, start in zip(texts, starts)])
        )
        expected.append(
            (doc_id, in_bounds and 0 <= length <= prefix_len, prefix_len * in_bounds)
        )
    schema = "doc_id long, text string, other_text string, start int, other_start int, length int"
    result_df = compare_spans(create_literal_df(spark, rows, schema))
    assert_same_rows(result_df.select("doc_id", "equal", "extension"), expected)
