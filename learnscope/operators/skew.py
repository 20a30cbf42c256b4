"""Data skew handling for hot keys, which have too many rows for one task.

A shared school account can produce a third of all logins. Hot keys are detected from a small
sample, which only selects a row's execution path: both paths give the same, complete result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from learnscope.operators.frames import join_null_safe, union_by_name
from learnscope.sources.storage import materialize

HOT_KEY_ROWS_SETTING = "spark.learnscope.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Up to this many hot keys are inlined in the query plan; larger sets stay in a DataFrame.
_MAX_LISTED_KEYS = 1000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_NUM_SALT_BUCKETS = 64

# 2**28 bits, which keeps the false positive rate acceptable up to about 50 million keys.
_BIT_SET_WORDS = 2**22

# Each broadcast row has several words of overhead, so pack many words into a row.
_WORDS_PER_ROW = 16

Transform = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


class KeyListFilter:
    """Filter for a small key set. An IN list on the first key column allows Parquet pushdown."""

    def __init__(self, key: Sequence[str], value_hash_pairs: Sequence[Row]) -> None:
        first_column_values, hashes = map(set, zip(*value_hash_pairs))
        predicate = col(key[0]).isin(list(first_column_values - {None}))
        predicate = (
            predicate | isnull(key[0]) if None in first_column_values else predicate
        )
        self._test = (
            predicate & xxhash64(*key).isin(list(hashes)) if key[1:] else predicate
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return df.where(self._test)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes."""
        return df.where(~self._test.eqNullSafe(True))


class KeyBitsetFilter:
    """Filter for any number of keys, hashed into a fixed-size bitset that can be broadcast."""

    def __init__(self, keys: DataFrame) -> None:
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        words_per_row = min(_WORDS_PER_ROW, _BIT_SET_WORDS)
        row_index = expr(
            f"pmod(shiftright({key_hash}, 32), {_BIT_SET_WORDS // words_per_row})"
        )
        word_index = expr(f"int(pmod(shiftright({key_hash}, 6), {words_per_row}))")
        bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
        bit_positions = keys.select(
            row_index.alias("_row"), word_index.alias("_word"), bit_mask.alias("_bit")
        )
        word_exprs = ", ".join(
            f"bit_or(IF(_word = {n}, _bit, 0L))" for n in range(words_per_row)
        )
        self._bits = bit_positions.groupBy("_row").agg(
            expr(f"array({word_exprs}) AS _bits")
        )
        self._is_set = (row_index == col("_row")) & (
            bit_mask.bitwiseAND(get("_bits", word_index)) != 0
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, plus false positives from hash collisions."""
        return df.join(broadcast(self._bits), self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes."""
        return df.join(broadcast(self._bits), self._is_set, "left_anti")


HotKeys = KeyListFilter | KeyBitsetFilter | None


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Return a filter for all hot keys, including null keys, or None if there are none."""
    fraction, min_count = _get_sampling_params(df)
    counts = df.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return _build_hot_key_filter(counts.where(col("count") >= min_count).select(*key))


def aggregate_and_find_hot_keys(
    df: DataFrame, key: Sequence[str], by: Sequence[str], aggregates: Sequence[Column]
) -> tuple[DataFrame, HotKeys]:
    """Materialize exact ``aggregates`` per group and detect hot keys in the same pass.

    Each sampled row is duplicated, and the copy is grouped by ``key`` instead of ``by``.
    """
    fraction, min_count = _get_sampling_params(df)
    sample_flags = expr(f"IF(rand(0) < {fraction}D, array(false, true), array(false))")
    key_aliases = {f"_sampled_{name}": name for name in key}
    group_exprs = [f"IF(_sampled, NULL, {name}) AS {name}" for name in by]
    group_exprs += [
        f"IF(_sampled, {name}, NULL) AS {alias}" for alias, name in key_aliases.items()
    ]
    aggregated = materialize(
        df.withColumn("_sampled", explode(sample_flags))
        .groupBy("_sampled", *map(expr, group_exprs))
        .agg(count("*").alias("_rows"), *aggregates)
        .where(f"NOT _sampled OR _rows >= {min_count}")
    )
    hot_keys = _build_hot_key_filter(
        aggregated.where("_sampled").select(*key_aliases).toDF(*key)
    )
    return (
        aggregated.where("NOT _sampled").drop("_sampled", "_rows", *key_aliases),
        hot_keys,
    )


def _get_sampling_params(df: DataFrame) -> tuple[float, int]:
    """Return the sampling fraction and the minimum sampled row count for a hot key."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    min_count = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    return min_count / threshold, min_count


def _build_hot_key_filter(keys: DataFrame) -> HotKeys:
    value_hash_pairs = keys.select(keys.columns[0], xxhash64(*keys.columns)).take(
        _MAX_LISTED_KEYS + 1
    )
    if not value_hash_pairs:
        return None
    log.info("found hot values of %s", keys.columns)
    if len(value_hash_pairs) > _MAX_LISTED_KEYS:
        return KeyBitsetFilter(materialize(keys))
    return KeyListFilter(keys.columns, value_hash_pairs)


def aggregate_per_customer(df: DataFrame, aggregate_fn: Transform) -> DataFrame:
    """Apply a chain of aggregations and windows whose keys all include customer_id.

    Non-hot customers are repartitioned once, after which the chain needs no further shuffle. Hot
    customers skip the repartition, so each aggregation combines their rows map-side and shuffles
    on its own finer key. ``aggregate_fn`` must therefore aggregate before applying any window.
    """
    hot_keys = find_hot_keys(df, ["customer_id"])
    if hot_keys is None:
        return aggregate_fn(df.repartition("customer_id"))
    non_hot_result = aggregate_fn(hot_keys.others(df).repartition("customer_id"))
    return non_hot_result.unionByName(aggregate_fn(hot_keys.matching(df)))


def preaggregate_hot_customers(df: DataFrame, aggregate_fn: Transform) -> DataFrame:
    """Pre-aggregate hot customers' rows, e.g. per day, to avoid skew in a per-customer window.

    Other customers already have about one row per day, so aggregating them would only add cost.
    """
    hot_keys = find_hot_keys(df, ["customer_id"])
    return (
        df
        if hot_keys is None
        else union_by_name([hot_keys.others(df), aggregate_fn(hot_keys.matching(df))])
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    then: Transform = lambda df: df,
    null_is_key: bool = False,
) -> DataFrame:
    """Join raw facts to a ``lookup`` with at most one row per key; see ``join_with_hot_keys``."""
    return join_with_hot_keys(
        facts, lookup, on, how, find_hot_keys(facts, on), then, null_is_key
    )


def join_with_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    then: Transform = lambda df: df,
    null_is_key: bool = False,
) -> DataFrame:
    """Perform ``join_lookup`` with precomputed ``hot_keys``.

    With few hot keys, their rows avoid a shuffle through a broadcast join to just the matching
    lookup rows. With many, the join is salted instead. ``then`` is applied to the hot and non-hot
    paths separately, so aggregations that include the join key reuse the join's shuffle.
    """

    def join_and_transform(
        left: DataFrame, right: DataFrame, *salt_columns: str
    ) -> DataFrame:
        if null_is_key:
            return then(
                join_null_safe(left, right, [*on, *salt_columns], how).drop(
                    *salt_columns
                )
            )
        return then(left.join(right, [*on, *salt_columns], how).drop(*salt_columns))

    if hot_keys is None:
        return join_and_transform(facts, lookup)
    lookup = materialize(lookup)
    hot_facts = hot_keys.matching(facts)
    hot_lookup = hot_keys.matching(lookup)
    if isinstance(hot_keys, KeyListFilter):
        hot_result = join_and_transform(hot_facts, broadcast(hot_lookup))
    else:
        salted_facts = hot_facts.withColumn(
            "_salt", pmod(F.hash(*facts.columns), lit(_NUM_SALT_BUCKETS))
        )
        salt_values = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        hot_result = join_and_transform(
            salted_facts, hot_lookup.withColumn("_salt", salt_values), "_salt"
        )
    return join_and_transform(hot_keys.others(facts), lookup).unionByName(hot_result)


def filter_by_matching_keys(
    history: DataFrame, recent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``history`` whose key occurs in ``recent`` (null-safe semi join).

    The history is scanned once, and only the rows that pass the bitset prefilter are shuffled.
    """
    keys = recent.select(*key)
    candidates = materialize(KeyBitsetFilter(keys).matching(history))
    return join_lookup(candidates, keys.distinct(), key, "left_semi", null_is_key=True)
