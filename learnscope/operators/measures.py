"""Shared definitions of the dashboard measures, evaluated per group of the ``by`` columns.

They follow BI-tool semantics for blanks: a measure with no input values is null rather than 0,
null is treated as 0 in a subtraction, and distinct counts include null as a value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit

from learnscope.functions.dates import month_start
from learnscope.functions.exact import (
    decimal_mean,
    difference,
    to_hundredths,
    safe_divide,
)
from learnscope.operators.skew import aggregate_per_customer
from learnscope.sources.schemas import MONEY

TARGET_GROWTH = Decimal("1.1")
TOP_RATING = 5
USAGE_COMPONENTS = ("minutes", "rows", "sessions", "learners")


def with_course(facts: DataFrame, courses: DataFrame) -> DataFrame:
    """Left-join the course catalogue. Unknown courses get null columns and contribute no cost."""
    return facts.join(courses, "course_id", "left")


def total_profit() -> Column:
    """Return the revenue-minus-cost aggregate for purchases enriched by ``with_course``."""
    return difference(F.sum("amount_paid"), F.sum("cogs_per_sale")).cast(MONEY)


def with_sales_components(sales: DataFrame) -> DataFrame:
    """Add the month and additive revenue, cost and ``purchases`` columns to ``with_course`` output.

    The sales measures accept these rows directly or pre-aggregated by ``merge_sales``.
    """
    components = {"revenue": col("amount_paid"), "cost": col("cogs_per_sale")}
    return purchase_counts(sales).withColumns(components)


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """Add ``month`` and ``purchases``, the only sales components that buyer measures need."""
    return purchases.withColumns(
        {"month": month_start("purchase_date"), "purchases": lit(1)}
    )


def merge_sales(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up ``with_sales_components`` output to one row per group."""
    return parts.groupBy(*by).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("purchases").alias("purchases"),
    )


def _sales_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``with_sales_components`` output."""
    revenue, cost = F.sum("revenue"), F.sum("cost")
    profit = difference(revenue, cost)
    return [
        revenue.cast(MONEY).alias("total_revenue"),
        cost.cast(MONEY).alias("total_cost"),
        profit.cast(MONEY).alias("total_profit"),
        safe_divide(profit, revenue).alias("profit_margin"),
        expr("coalesce(sum(purchases), 0) AS total_purchases"),
    ]


def _buyer_aggregates() -> list[Column]:
    """Return the aggregate expressions for one row per buyer with a ``purchases`` count."""
    returning_count = expr("nullif(count_if(purchases > 1), 0)")
    return [
        count("*").alias("buyers"),
        returning_count.alias("returning_customers"),
        expr("count_if(purchases = 1) AS new_customers"),
        safe_divide(returning_count, count("*")).alias("repeat_purchase_rate"),
    ]


def compute_sales_measures(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, cost, profit, margin and purchase count from ``with_sales_components``."""
    return parts.groupBy(*by).agg(*_sales_aggregates())


def compute_buyer_measures(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count new (one purchase in the group) and returning buyers from ``purchase_counts``."""
    buyers = parts.groupBy(*by, "customer_id").agg(
        F.sum("purchases").alias("purchases")
    )
    return buyers.groupBy(*by).agg(*_buyer_aggregates())


def compute_sales_and_buyer_measures(
    parts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sales and buyer measures in one aggregation of ``with_sales_components`` output."""
    buyers = merge_sales(parts, [*by, "customer_id"])
    return buyers.groupBy(*by).agg(*_sales_aggregates(), *_buyer_aggregates())


def build_rating_partials(
    assessments: DataFrame, date_col: str = "completion_date"
) -> DataFrame:
    """Add the month of ``date_col`` and the additive ``ratings`` and ``rating_total`` columns."""
    components = {
        "ratings": isnotnull("rating").cast("int"),
        "rating_total": to_hundredths("rating"),
    }
    return assessments.withColumns({"month": month_start(date_col), **components})


def merge_ratings(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up ``build_rating_partials`` output to one row per group."""
    return parts.groupBy(*by).agg(
        *(F.sum(c).alias(c) for c in ("ratings", "rating_total"))
    )


def compute_rating_measures(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rating count and mean from ``build_rating_partials``, weighting assessments equally."""
    avg_rating = safe_divide("rating_total", col("ratings") * 100).alias(
        "average_rating"
    )
    return merge_ratings(parts, by).select(*by, "ratings", avg_rating)


def compute_customer_measures(
    segmentation: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average the customer features, weighting customers equally."""
    avg_completion = decimal_mean("avg_completion_rate")
    avg_rating = decimal_mean("avg_rating")
    return segmentation.groupBy(*by).agg(
        count("*").alias("customers"),
        avg_completion.alias("avg_completion_rate"),
        difference(lit(1.0), avg_completion).alias("avg_miscompletion_rate"),
        avg("days_since_last_purchase").alias("avg_recency"),
        avg_rating.alias("avg_segment_rating"),
        difference(lit(float(TOP_RATING)), avg_rating).alias("avg_segment_rating_gap"),
        avg("late_avg_duration").alias("avg_session_duration"),
    )


def aggregate_learner_usage(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``minutes``, login ``rows`` and distinct ``sessions`` per customer and group.

    Duplicate logins match on every column, so even the distinct count is additive across customers.
    """

    def aggregate_usage(df: DataFrame) -> DataFrame:
        login_counts = df.groupBy(
            *by, "customer_id", "login_id", "login_duration"
        ).count()
        return login_counts.groupBy(*by, "customer_id").agg(
            expr("sum(login_duration * count) AS minutes"),
            F.sum("count").alias("rows"),
            count("*").alias("sessions"),
            lit(1).alias("learners"),
        )

    return aggregate_per_customer(logins, aggregate_usage)


def usage_aggregates() -> list[Column]:
    """Return the expressions that sum ``aggregate_learner_usage`` output across customers."""
    return [F.sum(name).alias(name) for name in USAGE_COMPONENTS]


def build_target_columns(
    measure_names: Sequence[str], growth: Decimal = TARGET_GROWTH
) -> dict[str, Column]:
    """Build a target for each measure (e.g. "revenue"): ``growth`` times the previous month."""
    return {
        f"{name}_target": (col(f"previous_month_{name}") * growth).cast("decimal(24,3)")
        for name in measure_names
    }


def with_targets(
    series: DataFrame, measure_names: Sequence[str], growth: Decimal
) -> DataFrame:
    """Add each measure's target and its gap to target, as a fraction of the target."""
    gap_columns = {
        f"{name}_gap": safe_divide(
            expr(f"total_{name} - {name}_target"), f"{name}_target"
        )
        for name in measure_names
    }
    return series.withColumns(build_target_columns(measure_names, growth)).withColumns(
        gap_columns
    )
