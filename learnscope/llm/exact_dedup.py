"""Two-pass exact deduplication that shuffles only candidate duplicates.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Null is treated as the empty string. Texts are hashed in full, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from learnscope.llm.bloom import MAX_FILTER_WORDS, build_duplicate_filter
from learnscope.llm.corpus import text_or_empty
from learnscope.operators.skew import join_lookup
from learnscope.sources.storage import materialize

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return sha2(
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Each duplicate group keeps its smallest doc_id; a null ID is kept only if the group has no other.
    Repeated rows all count towards group_size and get the same result. Other columns are ignored,
    and empty input gives empty output. A smaller filter shuffles more rows for the same result.
    """
    digests = materialize(docs.select("doc_id", text_digest().alias("text_sha256")))
    digest_hash = xxhash64("text_sha256")
    unique_rows, candidates = build_duplicate_filter(
        digests, digest_hash, max_filter_words
    ).split(digests, digest_hash)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped_rows = join_lookup(
        candidates, materialize(groups), ["text_sha256"], "inner"
    )
    singletons = unique_rows.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(grouped_rows).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return exactly one full row per text: the one that ``find_exact_duplicates`` keeps.

    Ties on doc_id are broken by raw text. Map-side aggregation reduces each task's candidates to
    one per text before the shuffle, so a large duplicate group costs no more than a small one.
    """
    hashed_rows = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    digest_hash = xxhash64("digest")
    unique_rows, candidates = build_duplicate_filter(
        hashed_rows, digest_hash, max_filter_words
    ).split(hashed_rows, digest_hash)
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", "row.text")
    deduplicated = candidates.groupBy("digest").agg(
        min_by("row", sort_key).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))
