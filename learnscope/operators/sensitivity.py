"""Sensitivity of a segmentation to manually chosen thresholds and to tie-breaking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    when,
)

from learnscope.operators.frames import create_literal_df
from learnscope.operators.ranking import sum_preceding, tile
from learnscope.operators.rfm import DEFAULT_SCORING_CONFIG, aggregate_buyer_totals
from learnscope.operators.segments import SEGMENTS, DEFAULT_RULES, SegmentRules
from learnscope.sources.storage import materialize

# Each default threshold, with one step below and one step above.
THRESHOLD_GRID = {
    "champion_completion": (Decimal("0.70"), Decimal("0.75"), Decimal("0.80")),
    "loyal_completion": (Decimal("0.50"), Decimal("0.55"), Decimal("0.60")),
    "duration_factor": (Decimal("0.70"), Decimal("0.75"), Decimal("0.80")),
}


def sweep_thresholds(
    segmentation: DataFrame, grid: Mapping[str, Sequence[Decimal]] = THRESHOLD_GRID
) -> DataFrame:
    """Compute segment sizes for every combination of ``SegmentRules`` thresholds in ``grid``.

    ``moved_in`` counts the customers currently assigned to a different segment. All combinations
    are evaluated in one pass, and only their counts are shuffled.
    """
    scenarios = segmentation.withColumnRenamed("segment", "present")
    for name, values in grid.items():
        scenarios = scenarios.withColumn(
            name, explode(lit(list(values)).cast("array<decimal(3,2)>"))
        )
    rules = SegmentRules(**{name: col(name) for name in grid})
    sizes = (
        scenarios.withColumn("segment", rules.segment())
        .groupBy(*grid, "segment")
        .agg(
            count("*").alias("customers"),
            expr("count_if(segment != present) AS moved_in"),
        )
    )
    schema = ", ".join([*(f"{name} decimal(3,2)" for name in grid), "segment string"])
    combinations = create_literal_df(
        segmentation.sparkSession, product(*grid.values(), SEGMENTS), schema
    )
    return combinations.join(sizes, combinations.columns, "left").fillna(0)


def compute_tie_sensitivity(
    segmentation: DataFrame, purchases: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's f_score range across tied buyers and the number of possible segments."""
    candidate_segments = [
        when(expr(f"{score} BETWEEN f_low AND f_high"), rules.segment(lit(score)))
        for score in range(1, DEFAULT_SCORING_CONFIG.tiles + 1)
    ]
    return segmentation.join(
        _compute_f_score_ranges(purchases), "total_purchases"
    ).select(
        "customer_id",
        "total_purchases",
        "f_score",
        "segment",
        "f_low",
        "f_high",
        size(array_distinct(array_compact(array(*candidate_segments)))).alias(
            "possible_segments"
        ),
    )


def _compute_f_score_ranges(purchases: DataFrame) -> DataFrame:
    """Return the lowest and highest f_score for each purchase count.

    N purchases yield at most sqrt(2N) distinct counts, so the unpartitioned windows stay small.
    """
    histogram = (
        aggregate_buyer_totals(purchases)
        .groupBy("total_purchases")
        .agg(count("*").alias("buyers"))
        .withColumn(
            "first", sum_preceding("buyers", Window.orderBy("total_purchases")) + 1
        )
        .withColumn("last", expr("first + buyers - 1"))
        .withColumn("group_size", F.sum("buyers").over(Window.partitionBy()))
    )
    num_tiles = DEFAULT_SCORING_CONFIG.tiles
    low = tile(num_tiles, "first").alias("f_low")
    high = tile(num_tiles, "last").alias("f_high")
    return materialize(histogram.select("total_purchases", low, high))
