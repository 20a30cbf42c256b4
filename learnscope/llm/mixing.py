"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks of equal word count. A golden-ratio sequence, mapped through the cumulative
weights, assigns a source to each slot of the mix, and a source's n-th slot takes its n-th block.
Any contiguous range of slots therefore contains the sources in close to their target proportions.

Null texts have zero words, and documents with zero words are never selected. Null is a valid source
and a valid id. Rows are deduplicated by doc_id, source and text. A long text spans many blocks, and
empty input gives empty output. The mix is deterministic for a seed, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    regexp_count,
    try_element_at,
    when,
    xxhash64,
)

from learnscope.llm.corpus import (
    WORD_PATTERN,
    join_selected_rows,
    row_key,
    text_or_empty,
)
from learnscope.operators.ranking import with_row_number, with_preceding_weight
from learnscope.operators.skew import join_lookup
from learnscope.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_MIN_CELLS = 2**16

# Roughly 50 MB of prose.
WORDS_PER_PARTITION = 8_000_000


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing documents from weighted sources.

    ``pieces`` defines the mix. Ordered by slot and place, each row selects ``words`` words from
    the document doc_id, starting at ``first_word``.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, target, taken and source.

        ``taken`` is the number of words selected from the document, including repeats.
        """
        words_taken_df = self.pieces.groupBy("key").agg(F.sum("words").alias("taken"))
        return self.sizes.join(words_taken_df, "key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, words_per_partition: int = WORDS_PER_PARTITION) -> DataFrame:
        """Return the input rows in schedule order, once for each time they are selected.

        Texts are never split: each is placed where its first word is scheduled, and the one that
        crosses a source's target is included if at least half of it is selected. Every partition,
        and so every output file, is a contiguous slot range of at most about
        ``words_per_partition`` words. Slots are equal in size, so the ranges are balanced without
        a sampling pass over the texts.
        """
        doc_epochs_df = self.pieces.groupBy("key", "epoch").agg(
            F.min("slot").alias("slot"),
            min_by("place", "slot").alias("place"),
            F.sum("words").alias("words"),
            F.max("size").alias("size"),
        )
        doc_epochs_df = materialize(doc_epochs_df.where("2 * words >= size"))
        num_slots, total_words = doc_epochs_df.agg(
            F.max("slot") + 1, F.sum("size")
        ).first()
        min_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            min_partitions, (total_words or 0) // words_per_partition + 1
        )
        return (
            join_selected_rows(self.docs, _document_key(), doc_epochs_df)
            .repartitionById(
                num_partitions,
                expr(f"int(slot * {num_partitions} DIV {num_slots or 1})"),
            )
            .sortWithinPartitions("slot", "place")
            .select("row.*")
        )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` maps sources to weights (0 if omitted), or is a sequence cycled over the sources in
    code-point order, nulls last. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed by weight. Every target is met to the nearest word.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or volume < 0
        or max_epochs <= 0
        or block_words < 1
    ):
        raise ValueError(
            "weights and volume must not be negative; epochs and blocks not empty"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes_df = docs_df.select(
        _document_key().alias("key"), "doc_id", "source", word_count
    ).distinct()
    sizes_df = materialize(sizes_df)
    sources_df = _with_targets(
        _assign_source_weights(sizes_df, weights), volume, max_epochs
    )
    sizes_df = join_lookup(sizes_df, sources_df, ["source"], "inner", null_is_key=True)
    pieces_df = _split_into_blocks(sizes_df, block_words, seed).join(
        _schedule_blocks(sources_df, block_words), ["source_no", "block"]
    )
    columns = (
        "slot",
        "place",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "words",
        "size",
        "key",
    )
    return MixPlan(docs_df, sizes_df, pieces_df.select(*columns))


def _document_key() -> Column:
    return row_key("doc_id", "source")


def _assign_source_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    source_sizes_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = create_map(
            *(lit(item) for pair in named_weights.items() for item in pair)
        )
        mapped_weight = try_element_at(
            weight_map.cast("map<string, double>"), col("source")
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    else:
        weight_cycle = lit([float(value) for value in weights])
        weight = get(weight_cycle, ((col("position") - 1) % len(weights)).cast("int"))
    return materialize(
        with_row_number(source_sizes_df, [asc_nulls_last("source")]).select(
            "source",
            "source_size",
            col("position").alias("source_no"),
            coalesce(weight, lit(0.0)).alias("weight"),
        )
    )


def _with_targets(sources_df: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add target and quota by raising the words per unit weight until no more sources are capped."""
    word_cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > word_cap
        remaining_words, uncapped_weight = sources_df.agg(
            F.sum("source_size") * volume
            - F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    target = least(col("weight") * words_per_weight, word_cap)
    return sources_df.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _split_into_blocks(sizes_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document's word range within each block, reshuffling for every epoch."""
    epochs = expr("sequence(0L, (quota - 1) DIV source_size)")
    doc_epochs_df = sizes_df.where("size > 0 AND quota > 0").select(
        "key",
        "doc_id",
        "source",
        "source_no",
        "size",
        "quota",
        explode(epochs).alias("epoch"),
    )
    order_by = ["epoch", xxhash64(lit(seed), "epoch", "key"), "key"]
    spanned_blocks = expr(
        f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return (
        with_preceding_weight(doc_epochs_df, "size", order_by, ["source_no"])
        .withColumnRenamed("weight_before", "start")
        .where("start < quota")
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .withColumn("block", explode(spanned_blocks))
        .withColumns(
            {
                "place": piece_start - block_start,
                "first_word": piece_start - col("start"),
                "words": least("stop", block_start + block_words) - piece_start,
            }
        )
    )


def _schedule_blocks(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Return each slot's source and, as ``block``, its rank among that source's slots.

    The points are a permutation of the slot indices, so a source gets exactly one slot per block.
    The range join of points to source intervals uses equal-width bins (``cell``) as its join key.
    """
    block_counts_df = sources_df.where("quota > 0").selectExpr(
        "source_no", f"(quota - 1) DIV {block_words} + 1 AS blocks"
    )
    num_sources, num_slots = block_counts_df.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    cell_width = num_slots // max(num_sources, _MIN_CELLS) + 1
    intervals_df = (
        with_preceding_weight(block_counts_df, "blocks", ["source_no"], [])
        .selectExpr(
            "source_no", "weight_before AS low", "weight_before + blocks - 1 AS high"
        )
        .withColumn(
            "cell",
            explode(expr(f"sequence(low DIV {cell_width}, high DIV {cell_width})")),
        )
    )
    point_expr = f"bigint(CAST(id AS DECIMAL(19)) * {find_golden_stride(num_slots)} % {max(num_slots, 1)})"
    points_df = sources_df.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{point_expr} AS point", f"{point_expr} DIV {cell_width} AS cell"
    )
    assigned_df = points_df.join(materialize(intervals_df), "cell").where(
        "point BETWEEN low AND high"
    )
    ranked_df = with_row_number(
        assigned_df.select("slot", "source_no"), ["slot"], ["source_no"]
    )
    return ranked_df.selectExpr("slot", "source_no", "position - 1 AS block")


def find_golden_stride(num_slots: int) -> int:
    """Return the coprime stride near ``num_slots`` / phi that covers all slots most evenly.

    Strides are ranked by the sum of the continued fraction terms of stride / num_slots; lower is
    more even. For the golden ratio (phi) itself, every term is 1.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(max(1, ideal_stride - 100), ideal_stride + 101)
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
    )
