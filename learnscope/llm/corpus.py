"""Shared conventions and helpers for the corpus operators.

A corpus has the columns ``doc_id`` and ``text``. Reporting operators ignore all other columns, and
filtering operators pass them through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from learnscope.operators.skew import KeyBitsetFilter
from learnscope.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def hash_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows in hash order, independent of partitioning.

    Rows are first downsampled to a small multiple of ``limit`` to bound the final task's input.
    """
    hash_fraction = F.abs(xxhash64(*df.columns, lit(seed)) / 2.0**63)
    candidates = df.where(hash_fraction * df.count() <= 4 * limit)
    return candidates.distinct().orderBy(hash_fraction).limit(limit)


def row_key(*columns: str) -> Column:
    """Hash a row's text and ``columns`` into a 16-byte key that tolerates duplicate or null IDs."""
    return unhex(md5(to_json(struct(*columns, xxhash64(text_or_empty())))))


def join_selected_rows(docs: DataFrame, key: Column, selected: DataFrame) -> DataFrame:
    """Join each row of ``selected`` to one document with the same ``key``, as the struct ``row``."""
    return _deduplicate_by_key(_to_keyed_rows(docs, key)).join(selected, "key")


def kept_rows(
    docs: DataFrame, key: Column, all_keys: DataFrame, kept_keys: DataFrame
) -> DataFrame:
    """Return one document per ``key`` in ``kept_keys``, optimised for filters that keep most rows.

    ``all_keys`` holds the key of every row. Keys with at least one row to drop go into a fixed-size
    bitset. Rows that miss the bitset skip the join; the rest are resolved exactly by a semi join.
    """
    kept_keys = materialize(kept_keys.select("key"))
    count_deltas = all_keys.selectExpr("key", "1 AS rows").union(
        kept_keys.selectExpr("key", "-1")
    )
    drop_counts = (
        count_deltas.groupBy("key").agg(F.sum("rows").alias("rows")).where("rows > 0")
    )
    drop_filter = KeyBitsetFilter(materialize(drop_counts.select("key")))
    keyed_rows = _to_keyed_rows(docs, key)
    verified_rows = _deduplicate_by_key(drop_filter.matching(keyed_rows)).join(
        kept_keys, "key", "left_semi"
    )
    return drop_filter.others(keyed_rows).unionByName(verified_rows).select("row.*")


def _to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(struct("*").alias("row"), key.alias("key"))


def _deduplicate_by_key(keyed_rows: DataFrame) -> DataFrame:
    """Keep one row per key, preferring non-null text.

    Spark applies the rank limit before the shuffle, so heavily duplicated rows do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(isnull("row.text"))
    )
    return (
        keyed_rows.withColumn("repeat", row_number).where("repeat = 1").drop("repeat")
    )
