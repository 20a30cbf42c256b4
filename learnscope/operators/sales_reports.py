"""Report tables for the executive dashboard.

``sales`` comes from ``measures.with_sales_components`` and ``ratings`` from
``measures.build_rating_partials``. Either may be row-level, or pre-aggregated by month and the
report's other grouping columns so that several reports can share it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from learnscope.functions.dates import quarter_label, quarter_start
from learnscope.functions.exact import safe_divide
from learnscope.operators import measures
from learnscope.operators.frames import full_join_all
from learnscope.operators.periods import fill_missing_months, with_previous_month
from learnscope.operators.ranking import tile, with_row_number
from learnscope.operators.skew import join_lookup
from learnscope.sources.schemas import ENROLMENT_KEY, MONEY
from learnscope.sources.storage import materialize


def platform_kpis(sales: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row of KPIs. The monthly average excludes months with no returning buyers."""
    monthly = measures.compute_buyer_measures(_drop_null_months(sales), ["month"])
    kpi_dfs = [
        measures.compute_sales_and_buyer_measures(sales),
        measures.compute_rating_measures(ratings),
        monthly.agg(
            avg("repeat_purchase_rate").alias("avg_monthly_repeat_purchase_rate")
        ),
    ]
    return full_join_all(kpi_dfs).select(
        "total_revenue",
        "total_cost",
        "total_profit",
        "profit_margin",
        "total_purchases",
        "average_rating",
        "repeat_purchase_rate",
        "avg_monthly_repeat_purchase_rate",
    )


def _drop_null_months(df: DataFrame) -> DataFrame:
    return df.where("month IS NOT NULL")


def monthly_vs_target(
    sales: DataFrame, growth: Decimal = measures.TARGET_GROWTH
) -> DataFrame:
    """Compare monthly revenue, profit and purchases with ``growth`` times the previous month's."""
    measure_names = ("revenue", "profit", "purchases")
    lag_columns = {f"previous_month_{name}": f"total_{name}" for name in measure_names}
    monthly = measures.compute_sales_measures(
        _drop_null_months(sales), ["month"]
    ).select("month", *lag_columns.values())
    return measures.with_targets(
        with_previous_month(fill_missing_months(monthly), lag_columns),
        measure_names,
        growth,
    )


def monthly_retention(sales: DataFrame) -> DataFrame:
    """Return monthly one-time and returning buyers and the repeat rate change in percentage points."""
    monthly = measures.compute_buyer_measures(_drop_null_months(sales), ["month"])
    measure_names = ("new_customers", "repeat_purchase_rate")
    lag_columns = {f"previous_month_{name}": name for name in measure_names}
    change = expr("100 * (repeat_purchase_rate - previous_month_repeat_purchase_rate)")
    return with_previous_month(fill_missing_months(monthly), lag_columns).withColumn(
        "change_points", change
    )


def compute_ratings_by_purchase_month(
    assessments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Attribute ratings to the enrolment's first purchase month, so unfinished courses count too."""
    first_purchases = purchases.groupBy(*ENROLMENT_KEY).agg(
        F.min("purchase_date").alias("start")
    )
    return measures.build_rating_partials(
        join_lookup(assessments, first_purchases, ENROLMENT_KEY, "inner"), "start"
    )


def monthly_rating(ratings: DataFrame) -> DataFrame:
    """Return each month's average rating alongside the previous month's."""
    monthly = measures.compute_rating_measures(_drop_null_months(ratings), ["month"])
    series = fill_missing_months(monthly).fillna({"ratings": 0})
    return with_previous_month(
        series, {"previous_month_average_rating": "average_rating"}
    )


def new_vs_returning_by_quarter(sales: DataFrame) -> DataFrame:
    """Recount one-time and returning buyers per quarter, since monthly counts are not additive."""
    sales_with_quarter = _drop_null_months(sales).withColumn(
        "start", quarter_start("month")
    )
    return measures.compute_buyer_measures(sales_with_quarter, ["start"]).select(
        quarter_label("start").alias("quarter"),
        "new_customers",
        "returning_customers",
        safe_divide("new_customers", "buyers").alias("new_share"),
        col("repeat_purchase_rate").alias("returning_share"),
    )


def top_courses_by_profit(
    sales: DataFrame, courses: DataFrame, size: int = 5
) -> DataFrame:
    """Return the ``size`` most profitable catalogue courses."""
    course_sales = measures.compute_sales_measures(sales, ["course_id"]).join(
        courses, "course_id"
    )
    candidates = course_sales.select("course_id", "course_name", "total_profit")
    return _rank_top_courses(candidates, desc_nulls_last("total_profit"), size)


def top_courses_by_rating(
    ratings: DataFrame, courses: DataFrame, size: int = 5
) -> DataFrame:
    """Return the ``size`` highest-rated catalogue courses, with no minimum rating count."""
    course_ratings = measures.compute_rating_measures(ratings, ["course_id"]).join(
        courses, "course_id"
    )
    candidates = course_ratings.select(
        "course_id", "course_name", "ratings", "average_rating"
    )
    return _rank_top_courses(candidates, desc_nulls_last("average_rating"), size)


def _rank_top_courses(courses: DataFrame, order_by: Column, size: int) -> DataFrame:
    """Rank the top ``size`` courses, applying the limit first so only those rows are numbered."""
    position = row_number().over(Window.orderBy(order_by, "course_id"))
    top_courses = courses.orderBy(order_by, "course_id").limit(size)
    return top_courses.select(position.alias("position"), "*")


def profit_by_category(sales: DataFrame) -> DataFrame:
    """Return profit and profit share per category; unknown categories are grouped into one row."""
    category_sales = measures.compute_sales_measures(sales, ["course_category"])
    category_profit = materialize(
        category_sales.select("course_category", "total_profit")
    )
    grand_total = category_profit.agg(F.sum("total_profit")).scalar()
    return category_profit.withColumn(
        "profit_share", safe_divide("total_profit", grand_total)
    )


def compute_profit_concentration(
    purchases: DataFrame, courses: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Split buyers into ntiles by descending profit and compute the cumulative profit share."""
    buyer_profit = (
        measures.with_course(purchases.where("customer_id IS NOT NULL"), courses)
        .groupBy("customer_id")
        .agg(coalesce(measures.total_profit(), lit(0).cast(MONEY)).alias("profit"))
    )
    percentiles = (
        with_row_number(buyer_profit, [desc("profit"), "customer_id"])
        .groupBy(tile(num_buckets).alias("percentile"))
        .agg(
            count("*").alias("customers"),
            F.min("profit").alias("min_profit"),
            F.sum("profit").cast(MONEY).alias("total_profit"),
        )
    )
    profit = F.sum("total_profit")
    share = safe_divide(
        profit.over(Window.orderBy("percentile")), profit.over(Window.partitionBy())
    )
    return percentiles.withColumn("cumulative_share", share)
