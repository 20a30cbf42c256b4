"""Data profiling: row counts, value ranges, distributions and course catalogue summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from learnscope.functions import exact
from learnscope.functions.dates import quarter_label, quarter_start
from learnscope.operators.behavior import assessment_aggregates, learning_means
from learnscope.operators.frames import checksum, full_join_all
from learnscope.operators.ranking import sum_preceding

_QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def course_quality(assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute each course's mean rating and completion rate, using only rated assessments."""
    rated = assessments.where("rating IS NOT NULL")
    return course_quality_from_sums(
        rated.groupBy("course_id").agg(*rated_assessment_aggregates()), courses
    )


def rated_assessment_aggregates() -> list[Column]:
    """Return ``behavior.assessment_aggregates`` restricted to assessments that have a rating."""
    return assessment_aggregates(when(isnotnull("rating"), col("completion_rate")))


def course_quality_from_sums(course_sums: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute ``course_quality`` from per-course ``rated_assessment_aggregates``."""
    return (
        course_sums.where("rating_count > 0")
        .select("course_id", *learning_means())
        .join(courses, "course_id")
        .select("course_id", "course_name", "avg_rating", "avg_completion_rate")
        .orderBy("course_id")
    )


def signups_by_quarter(customers: DataFrame) -> DataFrame:
    """Count new customers per sign-up quarter, with null joining dates sorted last."""
    return (
        customers.groupBy(quarter_start("joining_date").alias("start"))
        .agg(F.count("*").alias("new_customers"))
        .orderBy(asc_nulls_last("start"))
        .select(quarter_label("start").alias("quarter"), "new_customers")
    )


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """Return one row with the buyer count, order count, average order value and date range."""
    total_cents = F.sum("amount_paid") * 100
    return purchases.agg(
        count_distinct("customer_id").alias("total_customers"),
        F.count("*").alias("total_purchases"),
        exact.rounded_mean(total_cents, F.count("amount_paid"), "decimal(12,2)").alias(
            "avg_order_value"
        ),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


def course_popularity(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """Rank titles by purchase count. Courses with the same name and category count as one title.

    Ties share a rank, so the window only needs to sort the distinct purchase counts.
    """
    sales_col = "course_total_purchases"
    title_sales = (
        purchases.groupBy("course_id")
        .count()
        .join(courses, "course_id")
        .groupBy("course_name", "course_category")
        .agg(F.sum("count").alias(sales_col))
    )
    rank = sum_preceding("count", Window.orderBy(desc(sales_col))) + 1
    ranks = (
        title_sales.groupBy(sales_col)
        .count()
        .select(sales_col, rank.cast("int").alias("rank"))
    )
    return (
        title_sales.join(ranks, sales_col)
        .select(*title_sales.columns, "rank")
        .orderBy("rank")
    )


def compute_course_economics(courses: DataFrame) -> DataFrame:
    """Compute each course's profit per sale and margin (a fraction of price, to two decimals)."""
    profit = expr("course_price - cogs_per_sale")
    margin = exact.divide_half_up(profit * 10_000, col("course_price") * 100)
    return courses.select(
        "course_id",
        "course_name",
        "course_category",
        "course_price",
        exact.from_hundredths(margin, "decimal(16,2)").alias("margin_pct"),
        profit.alias("profit_per_sale"),
        "cogs_per_sale",
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by the first column."""
    return df.orderBy(df.columns[0]).limit(num_rows)


def table_overview(
    tables: Mapping[str, DataFrame], previews: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count and the ids in its ``preview``."""
    summaries = []
    for name, df in tables.items():
        table_name = lit(name).alias("table_name")
        first_ids = sort_array(collect_list(df.columns[0]))
        summaries.append(df.agg(table_name, F.count("*").alias("row_count")))
        summaries.append(previews[name].agg(table_name, first_ids.alias("first_ids")))
    return full_join_all(summaries, ["table_name"])


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus total length for string columns.

    The table's ``checksum`` is computed in the same scan.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            expr(f"count_if({name} IS NULL) AS null_count"),
            count_distinct(name).alias("distinct_count"),
            expr(
                f"coalesce(sum(length({name})), 0)"
                if dtype == "string"
                else "CAST(NULL AS BIGINT)"
            ).alias("text_length"),
        )
        for name, dtype in df.dtypes
    ]
    profile = df.agg(
        array(*column_stats).alias("figures"), checksum(df.columns).alias("checksum")
    )
    return profile.select(inline("figures"), "checksum")


def count_by_completion_status(assessments: DataFrame) -> DataFrame:
    """Count assessments with and without a completion date, sorted by descending count."""
    status = expr("IF(completion_date IS NULL, 'Incomplete', 'Completed') AS status")
    return assessments.groupBy(status).count().orderBy(desc("count"), "status")


def describe_scores(assessments: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for completion and rating.

    The column types allow fewer than 2,000 distinct values, so all statistics can be computed
    exactly from a histogram. Results are rounded half-even to two decimal places.
    """
    score_cols = ["completion_rate", "rating"]
    window = Window.partitionBy("column_name")
    histogram = (
        assessments.select(
            *(exact.to_hundredths(name).alias(name) for name in score_cols)
        )
        .unpivot([], score_cols, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("times"))
        .withColumn("before", sum_preceding("times", window.orderBy("value")))
        .withColumn("last_index", F.sum("times").over(window) - 1)
    )
    aggregated = histogram.groupBy("column_name").agg(
        F.sum("times").alias("count"),
        expr("CAST(sum(value * times) AS DECIMAL(18)) AS total"),
        expr(
            "CAST(sum(CAST(times AS DECIMAL(15)) * (value * value)) AS DECIMAL(21)) AS squares"
        ),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *(_quartile_times_four(k).alias(name) for name, k in _QUARTILES.items()),
    )
    count = col("count").cast("decimal(15,0)")
    total = col("total")
    stats = {
        "mean": exact.divide_half_even(total, count),
        "std": exact.root_half_even(
            count * col("squares") - total * total, count * (count - 1)
        ),
        "min": col("min"),
        **{name: exact.divide_half_even(col(name), lit(4)) for name in _QUARTILES},
        "max": col("max"),
    }
    names_df = assessments.sparkSession.range(1).select(
        explode(lit(score_cols)).alias("column_name")
    )
    return names_df.join(aggregated, "column_name", "left").select(
        "column_name",
        coalesce("count", lit(0)).alias("count"),
        *(
            exact.from_hundredths(stats[name], "decimal(5,2)").alias(name)
            for name in stats
        ),
    )


def _quartile_times_four(quartile: int) -> Column:
    """Return a histogram aggregate for the linearly interpolated quartile, scaled by four."""
    index = f"last_index * {quartile} DIV 4"
    remainder = f"last_index * {quartile} % 4"
    return expr(
        f"""sum(IF({index} - before BETWEEN 0 AND times - 1, value * (4 - {remainder}), 0)
              + IF({index} + 1 - before BETWEEN 0 AND times - 1, value * ({remainder}), 0))"""
    )
