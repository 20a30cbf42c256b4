"""License detection by canonical text digest, using only DataFrame operations.

Texts that differ only in case, layout, punctuation, list markers, copyright lines or equivalent
spellings have the same digest. A hash join against known license digests then identifies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from learnscope.llm.corpus import text_or_empty
from learnscope.llm.license_texts import FULL_TEXT_DIGESTS, iter_known_license_texts
from learnscope.operators.frames import create_literal_df

# (substring, canonical form) pairs used to normalise spelling variants.
EQUIVALENT_SPELLINGS = (
    ("&", "and"),
    ("https", "http"),
    ("licenc", "licens"),
    ("offence", "offense"),
    ("practise", "practice"),
    ("ize", "ise"),
    ("ization", "isation"),
    ("yze", "yse"),
    ("favour", "favor"),
    ("labour", "labor"),
    ("logue", "log"),
    ("programme", "program"),
    ("dgement", "dgment"),
    ("elled", "eled"),
    ("willful", "wilful"),
    ("centre", "center"),
    ("whilst", "while"),
    ("owner", "holder"),
)

# Require a year or a second copyright marker, so a line starting with "copyright notice" is kept.
_COPYRIGHT_PATTERN = (
    r"(?:©|(?:copyright\b|\(c\))(?=.*(?:\d{4}|\(c\)|©|[<\[](?:year|yyyy)))).*"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)][ \t]"
_IGNORED_PREFIX_PATTERN = (
    rf"(?m)^[ \t#/*;%!<-]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses and notices as (license, digest) rows."""
    digests_df = compute_license_digests(
        create_literal_df(
            spark, iter_known_license_texts(), "license string, text string"
        )
    )
    return digests_df.union(
        create_literal_df(spark, FULL_TEXT_DIGESTS, "license string, digest string")
    )


def compute_license_digests(license_texts_df: DataFrame) -> DataFrame:
    """Convert (license, text) rows to (license, digest) rows by hashing the canonical text."""
    return license_texts_df.select(
        "license", _digest(_canonicalise_text()).alias("digest")
    )


def scan_licenses(
    docs_df: DataFrame, known_licenses_df: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, canonical_sha256, license and notices for each document.

    ``license`` is the license that matches the full text, or null. ``notices`` is a sorted list of
    those that match a full line. ``known_licenses_df`` has the columns license and either text or
    digest, and is broadcast only if Spark estimates it to be small enough. If several licenses
    match the full text, the name that sorts first is used.

    Null, empty and copyright-only texts match nothing, and known licenses without a name or text
    are ignored. Long texts are hashed in full. Rows are deduplicated by id and digest, other
    columns are ignored, and empty input gives empty output. Digests are shuffled, texts are not.
    """
    known_licenses_df = (
        load_known_licenses(docs_df.sparkSession)
        if known_licenses_df is None
        else known_licenses_df
    )
    digests_df = (
        compute_license_digests(known_licenses_df)
        if "text" in known_licenses_df.columns
        else known_licenses_df["license", "digest"]
    )
    line_digests = transform(
        array_remove(split("lines", "\n"), ""), lambda x: sha2(x, 256)
    )
    exploded_digests = posexplode(concat(array("canonical_sha256"), line_digests))
    is_full_text = col("unit") == 0
    return (
        docs_df.select("doc_id", _canonicalise_text().alias("lines"))
        .withColumn("canonical_sha256", _digest(col("lines")))
        .select("doc_id", "canonical_sha256", exploded_digests.alias("unit", "digest"))
        .join(digests_df.where(col("digest") != _digest(lit(""))), "digest", "left")
        .where(is_full_text | isnotnull("license"))
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set(when(~is_full_text, col("license")))).alias(
                "notices"
            ),
        )
    )


def _canonicalise_text() -> Column:
    """Normalise the text column, keeping only letters, digits and line breaks."""
    text = regexp_replace(lower(text_or_empty()), _IGNORED_PREFIX_PATTERN, "")
    for variant, canonical in (*EQUIVALENT_SPELLINGS, (" ", "")):
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def _digest(canonical_text: Column) -> Column:
    return sha2(replace(canonical_text, lit("\n"), lit("")), 256)
