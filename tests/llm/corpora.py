"""Synthetic documents, including the edge cases that every corpus operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnscope.operators.frames import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *"row key digest hash word bits node root size score weight slot block ids spans".split(),
    *"license lines fingerprint n_chars parcel toxic kept repeat times".split(),
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = list(
    map("".join, product(("ka", "Lo", "mi", "ñu", "re"), "bdgnst", "aeioué"))
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(_VOCABULARY, weights, k=num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


EDGE_CASE_ROWS = [
    (9, None, "a"),
    (8, "", "a"),
    (7, " \t\r\n\x0b\x0c", None),
    (6, "One  two\tthree", "b"),
    (5, "One two three", None),
    (5, "One two three", None),
    (5, "an id that is used again", "b"),
    (None, "One two\nthree", "B"),
    (None, "no id at all", "é"),
    (-3, " ÉTÉ naïve\x1c日本語 😀\0 ", "é"),
    (4, generate_text(30_000, seed=1), "a"),
    (3, "x" * 20_000, "b"),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) rows and add the ``COLLIDING_COLUMNS``."""
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(3)
    return docs.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def make_corpus_rows(texts: Iterable[str | None], start: int = 100) -> list[tuple]:
    """Build input rows for ``make_corpus`` from texts, assigning sequential document IDs."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts, start)]


def with_colliding_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the ``COLLIDING_COLUMNS`` values so that rows match the ``make_corpus`` output."""
    return [(*row, *["extra"] * len(COLLIDING_COLUMNS)) for row in rows]
