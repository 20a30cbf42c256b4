"""Segment history, derived from the output of ``segments.segment_snapshots``.

Each customer has one row per snapshot and, once present, appears in every later snapshot.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lag, lead, lit, when

from learnscope.functions.dates import quarter_start
from learnscope.functions.exact import safe_divide
from learnscope.operators.frames import create_literal_df, union_by_name
from learnscope.operators.measures import total_profit, with_course
from learnscope.operators.segments import SEGMENTS
from learnscope.sources.schemas import MONEY


def _timeline(order_col: str) -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(order_col)


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Count segment transitions per snapshot. New customers have a null ``from_segment``."""
    transitions = snapshots.select(
        "as_of",
        lag("segment").over(_timeline("as_of")).alias("from_segment"),
        col("segment").alias("to_segment"),
    )
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("as_of", "from_segment")
    )
    transition_counts = transitions.groupBy(*transitions.columns).agg(
        count("*").alias("customers")
    )
    return transition_counts.withColumn(
        "share", safe_divide("customers", from_segment_total)
    )


def backtest_segments(
    snapshots: DataFrame, purchases: DataFrame, courses: DataFrame, logins: DataFrame
) -> DataFrame:
    """Compute next-quarter buyers, learners and profit for each quarter end and segment.

    ``buyer_lift`` is the segment's buyer rate divided by the buyer rate of the whole snapshot.
    """
    prior_quarter_end = date_sub(
        quarter_start(coalesce("purchase_date", "login_date")), 1
    ).alias("as_of")
    outcomes = (
        union_by_name([with_course(purchases, courses), logins])
        .groupBy("customer_id", prior_quarter_end)
        .agg(
            F.max("purchase_date").alias("bought_on"),
            F.max("login_date").alias("studied_on"),
            total_profit().alias("profit"),
        )
    )
    window = Window.partitionBy("as_of")
    baseline_rate = safe_divide(
        F.sum("buyers").over(window), F.sum("customers").over(window)
    )
    return (
        snapshots.join(outcomes, ["as_of", "customer_id"], "left")
        .groupBy("as_of", "segment")
        .agg(
            count("*").alias("customers"),
            count("bought_on").alias("buyers"),
            count("studied_on").alias("learners"),
            coalesce(F.sum("profit"), lit(0)).cast(MONEY).alias("profit"),
        )
        .withColumn("buyer_rate", safe_divide("buyers", "customers"))
        .withColumn("learner_rate", safe_divide("learners", "customers"))
        .withColumn("profit_per_customer", safe_divide("profit", "customers"))
        .withColumn("buyer_lift", safe_divide("buyer_rate", baseline_rate))
    )


def project_segment_sizes(
    migration: DataFrame, start_date: date, quarters: int = 8
) -> DataFrame:
    """Project segment sizes from the ``start_date`` snapshot using pooled transition rates.

    Only the transition counts (at most 42 rows) are collected to the driver for the Markov chain.
    """
    pooled_counts = migration.groupBy("from_segment", "to_segment").agg(
        F.sum("customers").alias("moved"),
        F.sum(when(col("as_of") == start_date, col("customers")).otherwise(0)).alias(
            "at_start"
        ),
    )
    initial_sizes = np.zeros(len(SEGMENTS))
    counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    for row in pooled_counts.collect():
        initial_sizes[SEGMENTS.index(row.to_segment)] += row.at_start
        if row.from_segment is not None:
            counts[SEGMENTS.index(row.from_segment), SEGMENTS.index(row.to_segment)] = (
                row.moved
            )
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    rows = [
        (horizon, segment, float(size))
        for horizon in range(quarters + 1)
        for segment, size in zip(
            SEGMENTS, initial_sizes @ np.linalg.matrix_power(transition_matrix, horizon)
        )
    ]
    schema = "quarters_ahead int, segment string, expected_customers double"
    return create_literal_df(migration.sparkSession, rows, schema)


def build_segment_periods(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment; ``valid_to`` is exclusive."""
    window = _timeline("as_of")
    valid_to = lead("as_of").over(window)
    return (
        snapshots.withColumn("before", lag("segment").over(window))
        .where("NOT before <=> segment")
        .select(
            "customer_id",
            col("as_of").alias("valid_from"),
            valid_to.alias("valid_to"),
            "segment",
            valid_to.isNull().alias("is_current"),
        )
    )


def merge_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge newer snapshots into ``build_segment_periods`` output, closing changed periods.

    Closed periods are not shuffled. Merging the latest snapshot is idempotent.
    """
    current = history.where("is_current").selectExpr(
        "customer_id", "valid_from AS as_of", "segment"
    )
    updated = build_segment_periods(
        current.unionByName(snapshots.select(*current.columns))
    )
    return history.where("NOT is_current").unionByName(updated)
