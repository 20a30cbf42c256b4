"""Study activity over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    when,
)

from learnscope.functions.dates import month_diff
from learnscope.functions.exact import safe_divide
from learnscope.operators.frames import union_by_name
from learnscope.operators.periods import (
    with_month,
    fill_missing_days,
    fill_missing_months,
    with_previous_month,
)
from learnscope.operators.skew import preaggregate_hot_customers, aggregate_per_customer
from learnscope.sources.schemas import ENROLMENT_KEY


def study_days(logins: DataFrame) -> DataFrame:
    """Select the ``customer_id`` and ``day`` of each login, dropping rows where either is null."""
    return logins.selectExpr("customer_id", "login_date AS day").dropna()


def compute_monthly_learner_flow(logins: DataFrame) -> DataFrame:
    """Count sessions and new, retained, reactivated and churned learners per month."""

    def aggregate_customer_months(df: DataFrame) -> DataFrame:
        customer_months = (
            with_month(df.distinct(), "login_date")
            .groupBy("customer_id", "month")
            .agg(
                count("*").alias("sessions"),
                F.sum("login_duration").alias("minutes"),
                count("login_duration").alias("timed"),
            )
        )
        prev_active_month = lag("month").over(
            Window.partitionBy("customer_id").orderBy("month")
        )
        return customer_months.withColumn(
            "months_away", month_diff(prev_active_month, "month")
        )

    valid_logins = logins.drop("course_id").dropna(subset=["customer_id", "login_date"])
    monthly = (
        aggregate_per_customer(valid_logins, aggregate_customer_months)
        .groupBy("month")
        .agg(
            F.sum("sessions").alias("sessions"),
            safe_divide(F.sum("minutes"), F.sum("timed")).alias("avg_duration"),
            count("*").alias("active"),
            expr("count_if(months_away IS NULL) AS first_time"),
            expr("count_if(months_away = 1) AS retained"),
            expr("count_if(months_away > 1) AS came_back"),
        )
    )
    count_cols = [
        name for name in monthly.columns if name not in ("month", "avg_duration")
    ]
    series = with_previous_month(
        fill_missing_months(monthly).fillna(0, count_cols), {"was_active": "active"}
    )
    return series.selectExpr(
        *monthly.columns, "coalesce(was_active, 0) - retained AS fell_silent"
    )


def count_rolling_active_learners(
    logins: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct learners per day over trailing windows of the given sizes in days.

    Each study day adds +1 on that day and -1 when the window expires or the learner studies again.
    A running sum of these deltas avoids a distinct count per day and window. ``stickiness`` is the
    count for the shortest window divided by the count for the longest.
    """
    active_cols = {size: f"active_{size}d" for size in sorted(window_sizes)}
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_counts = (
        preaggregate_hot_customers(study_days(logins), lambda df: df.distinct())
        .select(
            "day",
            least(datediff(next_day, "day"), lit(max(window_sizes))).alias("pause"),
        )
        .groupBy("day", "pause")
        .count()
    )
    delta_expr = (
        "stack(2, day, count, day + least(pause, span), -count) AS (day, change)"
    )
    agg_exprs = [
        f"sum(IF(span = {size}, change, 0)) AS {name}"
        for size, name in active_cols.items()
    ]
    daily_deltas = (
        gap_counts.withColumn("span", explode(lit(list(active_cols))))
        .selectExpr("span", delta_expr)
        .groupBy("day")
        .agg(expr("max(change > 0) AS has_login"), *map(expr, agg_exprs))
    )
    last_login_day = F.max(when(col("has_login"), col("day"))).over(
        Window.partitionBy()
    )
    stickiness = safe_divide(
        active_cols[min(window_sizes)], active_cols[max(window_sizes)]
    )
    return (
        fill_missing_days(daily_deltas)
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("day"))
                for name in active_cols.values()
            }
        )
        .withColumn("last_day", last_login_day)
        .where("day <= last_day")
        .select("day", *active_cols.values(), stickiness.alias("stickiness"))
    )


def study_streaks(logins: DataFrame) -> DataFrame:
    """Compute each learner's active days, daily streak count, longest streak and longest break."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Prefer the longest streak, breaking ties by earliest start.
    streak_sort_key = "datediff(day, start) * 4294967296L - unix_date(start)"
    return (
        preaggregate_hot_customers(study_days(logins), lambda df: df.distinct())
        .withColumn("days_off", datediff("day", lag("day").over(customer_window)) - 1)
        .where("days_off IS NULL OR days_off >= 0")
        .withColumn(
            "start", expr("max(IF(days_off = 0, NULL, day))").over(running_window)
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_days"),
            expr("count_if(day = start) AS streaks"),
            expr("max(datediff(day, start)) + 1 AS longest_streak"),
            expr(f"max_by(start, {streak_sort_key}) AS longest_streak_start"),
            expr("coalesce(max(days_off), 0) AS longest_break"),
        )
    )


def build_course_funnel(
    courses: DataFrame, purchases: DataFrame, assessments: DataFrame, logins: DataFrame
) -> DataFrame:
    """Count each course's customers per funnel stage: bought, started, completed and rated.

    The exact median keeps one counter per distinct day count, so the date range bounds its memory.
    """
    events = union_by_name(
        [
            purchases.selectExpr(*ENROLMENT_KEY, "true AS bought", "purchase_date"),
            logins.selectExpr(*ENROLMENT_KEY, "true AS started"),
            assessments.selectExpr(
                *ENROLMENT_KEY, "rating IS NOT NULL AS rated", "completion_date"
            ),
        ]
    )
    enrolments = (
        events.dropna(subset=ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *(F.max(stage).alias(stage) for stage in ("bought", "started", "rated")),
            expr("max(started) AND count(completion_date) > 0 AS completed"),
            expr("datediff(min(completion_date), min(purchase_date)) AS days"),
        )
    )
    stage_counts = (
        enrolments.where("bought")
        .groupBy("course_id")
        .agg(
            count("*").alias("bought"),
            count_if("started").alias("started"),
            count_if("completed").alias("completed"),
            expr("count_if(completed AND rated) AS rated"),
            expr(
                "median(IF(completed AND days >= 0, days, NULL)) AS median_days_to_complete"
            ),
        )
    )
    funnel = courses.select("course_id").join(stage_counts, "course_id", "left")
    return funnel.fillna(0, ["bought", "started", "completed", "rated"])
