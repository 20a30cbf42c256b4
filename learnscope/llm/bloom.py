"""Detect potentially duplicated 64-bit hashes using two blocked Bloom filters.

Both filters store all bits for a hash in one 64-bit word. The first tracks the hashes seen so far
and is sharded, each shard within a single task, so it scales with the data. A hash it already
contains is a duplicate candidate. The second holds only candidates, is size-capped and broadcast.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from learnscope.llm.batches import to_list_array, find_run_starts
from learnscope.sources.storage import materialize

# 32 MB. Above about 30 million duplicated hashes false positives rise, but no duplicate is missed.
MAX_FILTER_WORDS = 2**22

_HASHES_PER_WORD = 3
_HASHES_PER_SHARD = 3_000_000
_BIT_FIELDS = (40, 46, 52, 58)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter containing every duplicated hash, stored as its non-zero words."""

    words: DataFrame
    size: int

    def split(self, df: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definitely unique rows and duplicate candidates, without a shuffle."""
        mask = _bit_mask(row_hash)
        bits = self.words["bits"]
        same_word = pmod(row_hash, lit(self.size)) == self.words["word"]
        in_filter = same_word & (bits.bitwiseAND(mask) == mask)
        words_df = broadcast(self.words)
        return df.join(words_df, in_filter, "left_anti"), df.join(
            words_df, in_filter, "left_semi"
        )


def build_duplicate_filter(
    df: DataFrame, row_hash: Column, max_words: int = MAX_FILTER_WORDS
) -> DuplicateBloomFilter:
    """Build the filter (first pass). Shuffles 8 bytes per row, a hot key at most twice a batch."""
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, n_rows // _HASHES_PER_SHARD + 1)
    words_per_shard = n_rows // (n_shards * _HASHES_PER_WORD) + 1

    def shard_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            hashes = np.concatenate([distinct, distinct[counts > 1]])
            hashes = hashes[np.argsort(hashes % n_shards)]
            starts = find_run_starts(hashes % n_shards)
            hash_lists = to_list_array(np.append(starts, len(hashes)), hashes)
            yield pa.record_batch(
                {"shard": hashes[starts] % n_shards, "hashes": hash_lists}
            )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(words_per_shard, np.int64)
        for batch in batches:
            hashes, counts = np.unique(
                batch["hashes"].flatten().to_numpy(), return_counts=True
            )
            word_idx = hashes // n_shards % words_per_shard
            mask = reduce(
                operator.or_, (1 << (hashes >> shift & 63) for shift in _BIT_FIELDS)
            )
            yield pa.record_batch(
                {"hash": hashes[(counts > 1) | (seen[word_idx] & mask == mask)]}
            )
            np.bitwise_or.at(seen, word_idx, mask)

    sharded_df = df.select(row_hash.alias("hash")).mapInArrow(
        shard_hashes, "shard long, hashes array<long>"
    )
    candidates_df = materialize(
        sharded_df.groupBy("shard").applyInArrow(find_candidates, "hash long")
    )
    n_words = min(max_words, candidates_df.count() // _HASHES_PER_WORD + 1)
    by_word = candidates_df.groupBy(pmod("hash", lit(n_words)).alias("word"))
    return DuplicateBloomFilter(
        materialize(by_word.agg(bit_or(_bit_mask(col("hash"))).alias("bits"))), n_words
    )


def _bit_mask(row_hash: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(row_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
