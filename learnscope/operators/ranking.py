"""Exact row numbers, ntiles and running totals for groups that are too large for one task.

A window function shuffles each group to a single task. This module instead range-partitions the
rows into ordered buckets. A row's position is its position within its bucket plus the total size
of the preceding buckets. The bucketed rows are materialized first, because range boundaries are
sampled and must not change between the two reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from learnscope.operators.frames import join_null_safe
from learnscope.sources.storage import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number within each ``by`` group, and ``group_size``.

    ``order_by`` must be unique within a group; the tiebreaker also spreads ties across buckets.
    """
    bucketed = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    bucket_stats = bucketed.groupBy(*by, "_slice").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    return join_null_safe(
        bucketed, _with_bucket_offsets(bucket_stats, by), [*by, "_slice"]
    ).select(
        *df.columns,
        expr("_offset + _serial - _first + 1").alias("position"),
        "group_size",
    )


def with_preceding_weight(
    df: DataFrame, weight_col: str, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum (``weight_before``) and total (``group_size``)."""
    bucketed = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    bucket_stats = bucketed.groupBy(*by, "_slice").agg(F.sum(weight_col).alias("_size"))
    bucket_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_sums = bucketed.withColumn(
        "_within", sum_preceding(weight_col, bucket_window)
    )
    return join_null_safe(
        running_sums, _with_bucket_offsets(bucket_stats, by), [*by, "_slice"]
    ).select(
        *df.columns, expr("_offset + _within").alias("weight_before"), "group_size"
    )


def _with_bucket_offsets(bucket_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add offsets and group sizes to one row per bucket; materialize to allow a broadcast join."""
    window = Window.partitionBy(*by)
    offset = sum_preceding("_size", window.orderBy("_slice"))
    group_size = F.sum("_size").over(window)
    return materialize(
        bucket_stats.withColumns({"_offset": offset, "group_size": group_size})
    )


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum a non-null column over the preceding rows of an ordered window."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)


def tile(
    num_tiles: int, position_col: str = "position", size_col: str = "group_size"
) -> Column:
    """Compute SQL ``ntile`` from a row number. Tile sizes differ by at most one, larger first."""
    base_size = f"({size_col} DIV {num_tiles})"
    num_large_tiles = f"({size_col} % {num_tiles})"
    tile_index = expr(
        f"""IF({position_col} <= {num_large_tiles} * ({base_size} + 1),
               ({position_col} - 1) DIV ({base_size} + 1),
               ({position_col} - 1 - {num_large_tiles}) DIV greatest({base_size}, 1))"""
    )
    return (tile_index + 1).cast("int")
