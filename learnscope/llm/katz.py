"""A Katz back-off language model whose tables stay partitioned across the cluster.

    P(w | h) = d(c) * c / total(h)        if the n-gram h w was seen c > 0 times
             = backoff(h) * P(w | h')     otherwise, where h' is h without its first token

The discounts d are Good-Turing estimates, and each back-off weight normalises its context's
probabilities to sum to exactly 1. The mass reserved by the empty context goes to a single unknown
word. N-grams are not pruned. Tokens are ASCII-lowercased words plus one end token. Tokens and
n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from learnscope.llm.batches import split_batches, build_output_schema
from learnscope.llm.corpus import text_or_empty
from learnscope.llm.ngrams import TokenBlock, extend
from learnscope.llm.packed_tables import (
    PACKED_TYPE,
    ColumnArrays,
    aggregate_by_key,
    split_into_shards,
    iter_rows,
    look_up,
    pack,
    assign_shards,
    materialize_packed,
    unpack,
    unpack_to_arrays,
)
from learnscope.operators.frames import create_literal_df, union_by_name
from learnscope.sources.storage import scratch_scope

# Counts above this are considered reliable and are not discounted.
GOOD_TURING_LIMIT = 5

# Pseudocount for additive smoothing in the unigram baseline.
BASELINE_PRIOR = 0.1

_NGRAM_COLUMNS = ("context", "shorter", "word")
_SUM_DTYPES = {"total": np.int64, "freed": np.float64, "covered": np.float64}
_WEIGHT_DTYPES = {"total": np.int64, "backoff": np.float64}
_VALUE_DTYPES = {"count": np.int64} | _WEIGHT_DTYPES
_COUNTS_SCHEMA = f"shard long, n long, context {PACKED_TYPE}, shorter {PACKED_TYPE}, word {PACKED_TYPE}, count {PACKED_TYPE}"
_SUMS_SCHEMA = f"shard long, key {PACKED_TYPE}, total {PACKED_TYPE}, freed {PACKED_TYPE}, covered {PACKED_TYPE}"
_CONTEXTS_SCHEMA = (
    f"shard long, key {PACKED_TYPE}, total {PACKED_TYPE}, backoff {PACKED_TYPE}"
)
_SAVED_COUNTS_SCHEMA = (
    "shard long, n long, context array<long>, shorter array<long>, word array<long>, "
    "count array<long>"
)
_SAVED_CONTEXTS_SCHEMA = (
    "shard long, key array<long>, total array<long>, backoff array<double>"
)
_SUMMARY_SCHEMA = "discounts array<array<double>>, tokens long, types long, shards long, block_bytes long"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramLevel:
    """The model's tables and discounts for one n-gram order.

    ``grams`` holds each n-gram's context, that context without its first token, its word and its
    count. ``contexts`` holds each context's total and log10 back-off weight. Both are packed tables.
    ``discounts`` is indexed by count, and its last entry applies to all higher counts.
    """

    grams: DataFrame
    contexts: DataFrame
    discounts: np.ndarray

    def entries(self, num_shards: int) -> DataFrame:
        """Union both tables into one lookup table, sharded by key into ``num_shards`` shards."""

        def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                keys = extend(unpack(row, "context"), unpack(row, "word"))
                yield split_into_shards(
                    keys, {"key": keys, "count": unpack(row, "count")}, num_shards
                )

        def shard_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                keys = unpack(row, "key")
                columns = {
                    name: unpack(row, name, dtype)
                    for name, dtype in _WEIGHT_DTYPES.items()
                }
                yield split_into_shards(keys, {"key": keys} | columns, num_shards)

        ngrams = self.grams.select("context", "word", "count")
        count_entries = ngrams.mapInArrow(
            shard_counts, f"shard long, key {PACKED_TYPE}, count {PACKED_TYPE}"
        )
        return union_by_name(
            [count_entries, self.contexts.mapInArrow(shard_weights, _CONTEXTS_SCHEMA)]
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained model: one level per n-gram order, unigrams first, plus token and type counts."""

    levels: Sequence[NgramLevel]
    tokens: int
    types: int
    shards: int
    block_bytes: int

    def save(self, folder: str) -> None:
        """Write the model to a new folder as Parquet tables partitioned by shard."""
        for n, level in enumerate(self.levels, 1):
            for name, table in (("grams", level.grams), ("contexts", level.contexts)):
                unpacked = unpack_to_arrays(table, _VALUE_DTYPES)
                unpacked.write.parquet(
                    f"{folder}/{name}_{n}", partitionBy="shard", compression="zstd"
                )
        discounts = [level.discounts.tolist() for level in self.levels]
        summary = (discounts, self.tokens, self.types, self.shards, self.block_bytes)
        spark = self.levels[0].grams.sparkSession
        create_literal_df(spark, [summary], _SUMMARY_SCHEMA).write.parquet(
            f"{folder}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model written by ``save``."""
        discounts, *metadata = spark.read.parquet(f"{folder}/summary").first()
        levels = [
            NgramLevel(
                spark.read.schema(_SAVED_COUNTS_SCHEMA).parquet(f"{folder}/grams_{n}"),
                spark.read.schema(_SAVED_CONTEXTS_SCHEMA).parquet(
                    f"{folder}/contexts_{n}"
                ),
                np.array(level_discounts),
            )
            for n, level_discounts in enumerate(discounts, 1)
        ]
        return cls(levels, *metadata)

    def score(self, docs: DataFrame, passes: int = 4) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each input row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        an additively smoothed unigram baseline. Null or empty text is scored as just the end token.
        IDs may be null or duplicated, other columns are ignored, and empty input gives empty output.

        Documents are hash-partitioned into sequential ``passes``, each freeing its scratch space for
        the next. More passes use less disk but read the model more often, for the same result.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        assigned_pass = pmod(xxhash64("doc_id"), lit(passes))
        results = []
        for pass_idx in range(passes):
            with scratch_scope(docs.sparkSession) as scratch:
                scores = self._score_all(texts.where(assigned_pass == pass_idx))
                results.append(
                    scratch.keep(materialize_packed(scores, rows_per_file=0)).drop(
                        "parcel"
                    )
                )
        return union_by_name(results)

    def _score_all(self, texts: DataFrame) -> DataFrame:
        discounts = [level.discounts for level in self.levels]
        order = len(discounts)
        block_bytes = self.block_bytes
        baseline_total = self.tokens + BASELINE_PRIOR * (self.types + 1)
        schema = build_output_schema(texts, ["doc_id"], _SCORES_SCHEMA)

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, block_bytes):
                yield TokenBlock.of(batch["text"]).to_row(batch["doc_id"])

        def get_lookup_keys(row: pa.Table) -> np.ndarray:
            block = TokenBlock.from_row(row)
            return np.concatenate(
                [block.paddings(order), block.words, *block.keys(order)]
            )

        def score_block(row: pa.Table, lookup_values: ColumnArrays) -> pa.RecordBatch:
            block = TokenBlock.from_row(row)
            unigram_counts = lookup_values["count"][order : order + len(block.words)]
            token_metrics = (
                block.at_tokens(unigram_counts > 0),
                block.at_tokens(
                    np.log10((unigram_counts + BASELINE_PRIOR) / baseline_total)
                ),
                _compute_log_probabilities(block, lookup_values, discounts),
            )
            doc_ids = row["doc_ids"].combine_chunks().flatten()
            columns = [doc_ids, block.sizes, *map(block.sum_by_text, token_metrics)]
            return pa.record_batch(columns, names=schema.names)

        id_type = texts.schema["doc_id"].dataType.simpleString()
        blocks = materialize_packed(
            texts.mapInArrow(tokenize, TokenBlock.row_schema(id_type))
        )
        num_shards = max(self.shards, blocks.count())
        lookup_table = union_by_name(level.entries(num_shards) for level in self.levels)
        return look_up(
            blocks,
            get_lookup_keys,
            lookup_table,
            _VALUE_DTYPES,
            num_shards,
            score_block,
            schema,
        )


def train_katz(
    docs: DataFrame, order: int = 2, block_bytes: int = 6_000_000, passes: int = 2
) -> KatzModel:
    """Train a Katz model from the counts of all n-grams of up to ``order`` tokens.

    Each task processes about ``block_bytes`` of text, or the equivalent in n-grams, at a time. Shards
    are split across sequential ``passes``: more passes use less disk but read the texts more often.
    Duplicate rows are all counted. A model trained on empty input gives every text probability 1.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    texts = docs.select(text_or_empty().alias("text"))
    num_shards = (
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // block_bytes + 1
    shard_masks = (
        np.arange(num_shards) % passes == pass_idx
        for pass_idx in range(min(passes, num_shards))
    )
    counts_by_pass = [
        materialize_packed(_count_ngrams(texts, order, block_bytes, shard_mask))
        for shard_mask in shard_masks
    ]
    counts = union_by_name(counts_by_pass)
    count_of_counts = array(
        *(F.sum(col("spectrum")[c]) for c in range(GOOD_TURING_LIMIT + 2))
    )
    summaries = (
        counts.groupBy("n")
        .agg(F.sum("tokens"), F.sum("types"), count_of_counts)
        .collect()
    )
    summary_by_order = {n: summary for n, *summary in summaries}
    empty_summary = (0, 0, [0] * (GOOD_TURING_LIMIT + 2))
    levels: list[NgramLevel] = []
    for n in range(1, order + 1):
        ngrams_by_pass = [
            pass_counts.where(col("n") == n) for pass_counts in counts_by_pass
        ]
        discounts = compute_good_turing_discounts(
            summary_by_order.get(n, empty_summary)[2]
        )
        levels.append(
            _build_level(
                ngrams_by_pass, discounts, levels[-1] if levels else None, num_shards
            )
        )
    return KatzModel(
        levels, *summary_by_order.get(1, empty_summary)[:2], num_shards, block_bytes
    )


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return Katz discounts indexed by count, given the number of n-grams seen 0, 1, 2, ... times.

    A discount whose estimate falls outside (0, 1) is not supported by the data and is left at 1.
    """
    discounts = np.ones(len(count_of_counts))
    cutoff = len(count_of_counts) - 1
    correction = (
        cutoff * count_of_counts[cutoff] / count_of_counts[1]
        if count_of_counts[1]
        else 1
    )
    for count in range(1, cutoff):
        if correction < 1 and count_of_counts[count]:
            ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            if correction < ratio < 1:
                discounts[count] = (ratio - correction) / (1 - correction)
    return discounts


def _compute_log_probabilities(
    block: TokenBlock, lookup_values: ColumnArrays, discounts: Sequence[np.ndarray]
) -> np.ndarray:
    """Evaluate the back-off recursion for every token in a block. Unseen contexts have weight 1.

    ``lookup_values`` covers the block's paddings, distinct words and longer n-grams, in that order.
    """
    order = len(discounts)
    split_points = np.cumsum(
        [order, len(block.words), *[block.sizes.sum()] * (order - 1)]
    )
    counts, totals, backoffs = (
        np.split(lookup_values[name], split_points)
        for name in ("count", "total", "backoff")
    )
    word_log_probs = np.full(len(block.words), backoffs[0][0])
    log_probs = block.at_tokens(
        _overwrite_seen_ngrams(word_log_probs, counts[1], totals[0][0], discounts[0])
    )
    for n in range(1, order):
        total, backoff = (
            block.before_tokens(
                block.at_tokens(values[1]) if n == 1 else values[n], values[0][n]
            )
            for values in (totals, backoffs)
        )
        log_probs += backoff
        log_probs = _overwrite_seen_ngrams(
            log_probs, counts[n + 1], total, discounts[n]
        )
    return log_probs


def _overwrite_seen_ngrams(
    log_probs: np.ndarray, count: np.ndarray, total: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Overwrite the backed-off log10 probabilities of seen n-grams with discounted estimates."""
    is_seen = count > 0
    probs = _apply_discounts(count, discounts)
    np.divide(probs, total, out=probs, where=is_seen)
    return np.log10(probs, out=log_probs, where=is_seen)


def _apply_discounts(count: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return count * discounts.take(count, mode="clip")


def _count_ngrams(
    texts: DataFrame, order: int, block_bytes: int, shard_mask: np.ndarray
) -> DataFrame:
    """Count the n-grams of the shards in ``shard_mask``, returning one row per order and shard.

    Counts are pre-aggregated within each block before the shuffle.
    """
    num_shards = len(shard_mask)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            block = TokenBlock.of(batch["text"])
            counts, words = block.word_counts(), block.words
            selected_idx = np.flatnonzero(
                shard_mask[assign_shards(words, num_shards)] & (counts > 0)
            )
            ngram_columns = dict(
                zip(
                    _NGRAM_COLUMNS,
                    (
                        np.zeros_like(selected_idx),
                        np.zeros_like(selected_idx),
                        words[selected_idx],
                    ),
                )
            )
            yield split_into_shards(
                *aggregate_by_key(
                    words[selected_idx], {"count": counts[selected_idx]}, ngram_columns
                ),
                num_shards,
                n=1,
            )
            words, paddings = block.at_tokens(words), block.paddings(order)
            keys, context = [words, *block.keys(order)], np.zeros(len(words), np.int64)
            for n, ngram_keys in enumerate(keys[1:], 2):
                backoff_context, context = context, block.before_tokens(
                    keys[n - 2], paddings[n - 1]
                )
                selected_idx = np.flatnonzero(
                    shard_mask[assign_shards(ngram_keys, num_shards)]
                )
                distinct_keys, aggregates = aggregate_by_key(
                    ngram_keys[selected_idx],
                    {"count": np.ones_like(selected_idx)},
                    {"at": selected_idx},
                )
                ngram_columns = {
                    name: values[aggregates["at"]]
                    for name, values in zip(
                        _NGRAM_COLUMNS, (context, backoff_context, words)
                    )
                }
                yield split_into_shards(
                    distinct_keys,
                    ngram_columns | {"count": aggregates["count"]},
                    num_shards,
                    n=n,
                )

    def merge_counts(rows: pa.Table) -> pa.Table:
        ngram_columns = {name: unpack(rows, name) for name in _NGRAM_COLUMNS}
        keys = extend(ngram_columns["context"], ngram_columns["word"])
        keys, columns = aggregate_by_key(
            keys, {"count": unpack(rows, "count")}, ngram_columns
        )
        counts = columns["count"]
        num_bins = GOOD_TURING_LIMIT + 2
        return (
            pa.Table.from_batches(
                [split_into_shards(keys, columns, num_shards, n=rows["n"][0].as_py())]
            )
            .append_column("tokens", pa.array([counts.sum()]))
            .append_column("types", pa.array([len(counts)]))
            .append_column(
                "spectrum",
                pa.array([np.bincount(counts[counts < num_bins], None, num_bins)]),
            )
        )

    merged_schema = f"{_COUNTS_SCHEMA}, tokens long, types long, spectrum array<long>"
    return (
        texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("shard", "n")
        .applyInArrow(merge_counts, merged_schema)
    )


def _build_level(
    ngrams_by_pass: Sequence[DataFrame],
    discounts: np.ndarray,
    lower_level: NgramLevel | None,
    num_shards: int,
) -> NgramLevel:
    """Aggregate n-grams by context one pass at a time, then merge and normalise the sums."""
    with scratch_scope(ngrams_by_pass[0].sparkSession) as scratch:
        partial_sums = [
            _compute_context_sums(ngrams, discounts, lower_level, num_shards)
            for ngrams in ngrams_by_pass
        ]
        partial_sums[:-1] = [
            materialize_packed(
                pass_sums.groupBy("shard").applyInArrow(_merge, _SUMS_SCHEMA)
            )
            for pass_sums in partial_sums[:-1]
        ]
        contexts = materialize_packed(
            union_by_name(partial_sums)
            .groupBy("shard")
            .applyInArrow(_normalise_contexts, _CONTEXTS_SCHEMA)
        )
        return NgramLevel(
            union_by_name(ngrams_by_pass), scratch.keep(contexts), discounts
        )


def _compute_context_sums(
    ngrams: DataFrame,
    discounts: np.ndarray,
    lower_level: NgramLevel | None,
    num_shards: int,
) -> DataFrame:
    """Compute partial sums per context: its ``total`` count and the mass ``freed`` by discounting.

    ``covered`` is the lower-order probability mass of the words seen after the context.
    """
    lower_discounts = lower_level.discounts if lower_level else None

    def get_lookup_keys(row: pa.Table) -> np.ndarray:
        backoff_context = unpack(row, "shorter")
        return np.array([backoff_context, extend(backoff_context, unpack(row, "word"))])

    def sum_by_context(
        row: pa.Table, lookup_values: ColumnArrays | None = None
    ) -> pa.RecordBatch:
        context = unpack(row, "context")
        count = unpack(row, "count")
        lower_order_probs = np.zeros(len(count))
        if lookup_values:
            lower_order_probs = (
                _apply_discounts(lookup_values["count"][1], lower_discounts)
                / lookup_values["total"][0]
            )
        sum_columns = {
            "total": count,
            "freed": count - _apply_discounts(count, discounts),
            "covered": lower_order_probs,
        }
        return split_into_shards(
            *aggregate_by_key(context, sum_columns, {"key": context}), num_shards
        )

    packed_ngrams = ngrams.select("parcel", *_NGRAM_COLUMNS, "count")
    if lower_level is None:
        return packed_ngrams.mapInArrow(
            lambda batches: map(sum_by_context, iter_rows(batches)), _SUMS_SCHEMA
        )
    return look_up(
        packed_ngrams,
        get_lookup_keys,
        lower_level.entries(num_shards),
        _VALUE_DTYPES,
        num_shards,
        sum_by_context,
        _SUMS_SCHEMA,
    )


def _merge(rows: pa.Table) -> pa.Table:
    """Merge a shard's partial sums by key."""
    partial_sums = {
        name: unpack(rows, name, dtype) for name, dtype in _SUM_DTYPES.items()
    }
    keys, sums = aggregate_by_key(unpack(rows, "key"), partial_sums, {})
    columns = {name: pack(values) for name, values in sums.items()}
    return pa.table({"shard": rows["shard"][:1], "key": pack(keys)} | columns)


def _normalise_contexts(rows: pa.Table) -> pa.Table:
    """Compute the total and log10 back-off weight of each context in a shard.

    A context with no discounted mass gets one extra count, to reserve probability for unseen words.
    """
    sums = _merge(rows)
    total, reserved_mass, lower_order_mass = (
        unpack(sums, name, dtype) for name, dtype in _SUM_DTYPES.items()
    )
    total = total + (reserved_mass == 0)
    reserved_mass = reserved_mass + (reserved_mass == 0)
    backoff = np.log10(reserved_mass / total / (1 - lower_order_mass))
    weights = {"total": pack(total), "backoff": pack(backoff)}
    return pa.table({"shard": sums["shard"], "key": sums["key"]} | weights)
