"""Cohort analysis: retention, lifetime profit and repurchase survival."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    product,
    row_number,
    when,
    year,
)

from learnscope.functions.dates import explode_months, month_diff
from learnscope.functions.exact import safe_divide
from learnscope.operators import measures
from learnscope.operators.frames import union_by_name
from learnscope.operators.periods import with_month
from learnscope.operators.skew import aggregate_per_customer
from learnscope.sources.schemas import MONEY
from learnscope.sources.storage import materialize


def compute_cohort_retention(
    customers: DataFrame, purchases: DataFrame, logins: DataFrame
) -> DataFrame:
    """Count active learners and buyers by sign-up cohort and months since sign-up."""
    sources = {
        "joiners": (customers, "joining_date"),
        "learners": (logins, "login_date"),
        "buyers": (purchases, "purchase_date"),
    }
    activity = union_by_name(
        with_month(df, date_col).selectExpr("customer_id", "month", f"true AS {flag}")
        for flag, (df, date_col) in sources.items()
    )

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        monthly = df.groupBy("customer_id", "month").agg(
            *(F.max(c).alias(c) for c in sources)
        )
        signup_month = F.max(when(col("joiners"), col("month")))
        return monthly.withColumn(
            "cohort_month", signup_month.over(Window.partitionBy("customer_id"))
        )

    cohort_metrics = (
        aggregate_per_customer(activity, aggregate_by_month)
        .groupBy("cohort_month", "month")
        .agg(*(count(flag).alias(flag) for flag in sources))
    )
    return _fill_cohort_matrix(cohort_metrics, "joiners").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "learners",
        "buyers",
        safe_divide("learners", "cohort_size").alias("learner_rate"),
        safe_divide("buyers", "cohort_size").alias("buyer_rate"),
    )


def compute_cohort_lifetime_profit(
    purchases: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute monthly profit and cumulative profit per buyer for each first-purchase cohort."""
    valid_purchases = with_month(
        purchases.where("customer_id IS NOT NULL"), "purchase_date"
    )

    def aggregate_by_month(sales: DataFrame) -> DataFrame:
        monthly = sales.groupBy("customer_id", "month").agg(
            measures.total_profit().alias("profit")
        )
        first_month = F.min("month").over(Window.partitionBy("customer_id"))
        return monthly.withColumn("cohort_month", first_month)

    cohort_metrics = (
        aggregate_per_customer(
            measures.with_course(valid_purchases, courses), aggregate_by_month
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active"), F.sum("profit").cast(MONEY).alias("profit"))
    )
    cumulative_profit = F.sum("profit").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return _fill_cohort_matrix(cohort_metrics, "active").select(
        "cohort_month",
        "months_since",
        col("cohort_size").alias("buyers"),
        "profit",
        cumulative_profit.cast(MONEY).alias("cumulative_profit"),
        safe_divide(cumulative_profit, "cohort_size").alias(
            "cumulative_profit_per_buyer"
        ),
    )


def _fill_cohort_matrix(cohort_metrics: DataFrame, size_col: str) -> DataFrame:
    """Zero-fill missing (cohort_month, month) rows from each cohort's start to the last month.

    The cohort size is the value of ``size_col`` in the cohort's first month. Rows with a null
    cohort are only used to determine the last month.
    """
    cohort_metrics = materialize(cohort_metrics)
    return (
        cohort_metrics.where("month = cohort_month")
        .select(
            "cohort_month",
            col(size_col).alias("cohort_size"),
            cohort_metrics.agg(F.max("month")).scalar().alias("last_month"),
        )
        .withColumn("month", explode_months("cohort_month", "last_month"))
        .join(cohort_metrics, ["cohort_month", "month"], "left")
        .fillna(0)
        .withColumn("months_since", month_diff("cohort_month", "month"))
    )


def compute_repurchase_survival(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to second purchase, by year of first purchase.

    Buyers who have not repurchased by ``as_of`` are right-censored at that date.
    """
    observed = purchases.where(
        isnotnull("customer_id") & (col("purchase_date") <= as_of)
    )
    buyers = aggregate_per_customer(
        observed.select("customer_id", "purchase_date"), _first_two_purchase_dates
    )
    event_counts = buyers.groupBy(
        year("first_day").alias("cohort_year"),
        datediff(coalesce("second_day", lit(as_of)), "first_day").alias("days"),
    ).agg(
        count("second_day").alias("repurchased"),
        expr("count_if(second_day IS NULL) AS censored"),
    )
    cohort_window = Window.partitionBy("cohort_year")
    at_risk = F.sum(expr("repurchased + censored")).over(
        cohort_window.orderBy(desc("days"))
    )
    survival = product(1 - safe_divide("repurchased", "at_risk")).over(
        cohort_window.orderBy("days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "cohort_year",
        "days",
        "at_risk",
        "repurchased",
        "censored",
        survival.alias("survival"),
    )


def _first_two_purchase_dates(purchase_days: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("purchase_date")
    ranked = purchase_days.distinct().select(
        row_number().over(customer_window).alias("visit"),
        col("purchase_date").alias("first_day"),
        lead("purchase_date").over(customer_window).alias("second_day"),
    )
    return ranked.where("visit = 1")
