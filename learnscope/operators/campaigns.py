"""Customer lists for retention campaigns, derived from a segmentation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    xxhash64,
)

from learnscope.operators import measures
from learnscope.operators.ranking import with_row_number
from learnscope.operators.segments import DEFAULT_RULES, SegmentRules
from learnscope.sources.schemas import ENROLMENT_KEY


def find_at_risk_signals(
    segmentation: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return frequent buyers with a warning signal, even if a higher-priority rule matched them."""
    signals = rules.warning_signals()
    return (
        segmentation.withColumns(signals)
        .where((col("f_score") >= 3) & greatest(*signals))
        .select("customer_id", "segment", "days_since_last_purchase", *signals)
    )


def select_reactivation_targets(
    segmentation: DataFrame, purchases: DataFrame, courses: DataFrame, logins: DataFrame
) -> DataFrame:
    """Rank all At Risk and Hibernating customers within their segment by historical profit."""
    customer_profit = (
        measures.with_course(purchases, courses)
        .groupBy("customer_id")
        .agg(measures.total_profit().alias("total_profit"))
    )
    last_logins = logins.groupBy("customer_id").agg(
        F.max("login_date").alias("last_login_date")
    )
    targets = (
        segmentation.where(col("segment").isin("At Risk", "Hibernating"))
        .select("customer_id", "segment")
        .join(customer_profit, "customer_id", "left")
        .join(last_logins, "customer_id", "left")
    )
    ranked = with_row_number(
        targets, [desc_nulls_last("total_profit"), "customer_id"], ["segment"]
    )
    return ranked.select(*targets.columns, col("position").alias("priority"))


def build_collector_nudges(
    segmentation: DataFrame, purchases: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Return each Collector's unfinished course count and the course closest to completion."""
    progress = assessments.groupBy(*ENROLMENT_KEY).agg(
        F.max("completion_rate").alias("best_rate"),
        F.max("completion_date").alias("finished_on"),
    )
    unfinished_courses = (
        purchases.select(*ENROLMENT_KEY)
        .dropna()
        .distinct()
        .join(progress, ENROLMENT_KEY, "left")
        .where("finished_on IS NULL")
        .withColumn("progress", expr("CAST(coalesce(best_rate, 0) AS DECIMAL(3, 2))"))
    )
    nudges = unfinished_courses.groupBy("customer_id").agg(
        count("*").alias("open_courses"),
        expr("min(struct(-progress AS remaining, course_id, progress)) AS closest"),
    )
    return nudges.join(
        segmentation.where("segment = 'Collector'"), "customer_id"
    ).select("customer_id", "open_courses", "closest.course_id", "closest.progress")


def sample_holdout_group(
    segmentation: DataFrame, fraction: Decimal = Decimal("0.1"), seed: int = 0
) -> DataFrame:
    """Sample a stratified control group of exactly ceil(fraction * size) customers per segment.

    Customers are ordered by a seeded hash of their id, so the sample is deterministic regardless
    of row order or partitioning.
    """
    hashed_customers = segmentation.select(
        "customer_id",
        "segment",
        "rfm_score",
        xxhash64(lit(seed), "customer_id").alias("lot"),
    )
    return (
        with_row_number(hashed_customers, ["lot", "customer_id"], ["segment"])
        .where(col("position") <= ceil(col("group_size") * fraction))
        .selectExpr("customer_id", "segment", "rfm_score", "group_size AS segment_size")
    )
