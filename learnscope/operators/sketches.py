"""Statistics from sketches and histograms, for queries where a full shuffle is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from learnscope.functions.dates import month_label, quarter_label, year_label
from learnscope.operators.periods import with_month
from learnscope.operators.ranking import with_preceding_weight
from learnscope.sources.storage import materialize

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def quintile_cuts(totals: DataFrame) -> DataFrame:
    """Return one row with four quintile cut points each for buyer frequency and spend.

    Each task pre-aggregates its buyers into histograms of purchase count and spend (to the cent),
    so only the histograms are ranked.
    """
    stack_expr = (
        "stack(2, 'f', CAST(total_purchases AS DECIMAL(22,2)), 'm', total_spent)"
    )
    non_null_values = totals.selectExpr(f"{stack_expr} AS (axis, value)").dropna()
    histogram = non_null_values.groupBy("axis", "value").count()

    def build_cut_points(axis: str) -> Column:
        predicate_prefix = f"axis = '{axis}' AND weight_before * 5 < group_size"
        quintiles = [
            expr(f"max(value) FILTER (WHERE {predicate_prefix} * {k})")
            for k in range(1, 5)
        ]
        return when(quintiles[0].isNotNull(), array(*quintiles))

    return with_preceding_weight(histogram, "count", ["value"], ["axis"]).agg(
        build_cut_points("f").cast("array<long>").alias("f_cuts"),
        build_cut_points("m").alias("m_cuts"),
    )


def score_by_cut_points(totals: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score buyers against precomputed ``quintile_cuts``; equal values get equal scores."""
    return (
        totals.withColumn(
            "cuts", cut_points.select(struct("f_cuts", "m_cuts")).scalar()
        )
        .select("customer_id", "total_purchases", "total_spent", "cuts.*")
        .selectExpr(
            "customer_id",
            "total_purchases",
            "total_spent",
            "aggregate(f_cuts, 1, (score, cut) -> score + int(cut < total_purchases)) AS f_score",
            "aggregate(m_cuts, 1, (score, cut) -> score + int(cut < total_spent)) AS m_score",
            "f_cuts",
            "m_cuts",
        )
    )


def learner_sketches(logins: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct learners per month and course.

    IDs are hashed first, because the sketch would ignore an empty string.
    """
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION)
    valid_logins = with_month(
        logins.dropna(subset=["customer_id", "course_id"]), "login_date"
    )
    return valid_logins.groupBy("month", "course_id").agg(sketch.alias("sketch"))


def estimate_active_learners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct learners per course for each month, quarter and year, and overall.

    Rows with a null course_id are the rollup across all courses.
    """
    labels = [
        label_fn("month") for label_fn in (month_label, quarter_label, year_label)
    ]
    periods = array(*labels, lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupingSets([["period", "course_id"], ["period"]], "period", "course_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("learners"))
    )


def compute_session_quantiles(
    logins: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of session duration per course.

    Durations are whole minutes, so a histogram is both exact and smaller than a quantile sketch.
    """
    valid_logins = logins.where("login_duration IS NOT NULL")
    histogram = valid_logins.groupBy("course_id", "login_duration").count()
    quantile_exprs = [
        f"max(login_duration) FILTER (WHERE weight_before * 100 < group_size * {p}) AS p{p}"
        for p in percentiles
    ]
    return (
        with_preceding_weight(histogram, "count", ["login_duration"], ["course_id"])
        .groupBy("course_id")
        .agg(F.sum("count").alias("sessions"), *map(expr, quantile_exprs))
    )


def heavy_accounts(logins: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the customers with at least ``share`` of all logins that have a customer_id.

    Each task pre-aggregates its counts per customer before the shuffle, so the results are exact.
    """
    counts = materialize(
        logins.dropna(subset="customer_id").groupBy("customer_id").count()
    )
    return (
        counts.withColumnRenamed("count", "estimated_logins")
        .withColumn("total_logins", counts.agg(F.sum("count")).scalar())
        .where(expr("estimated_logins / total_logins") >= share)
    )
