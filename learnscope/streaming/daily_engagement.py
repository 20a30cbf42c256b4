"""Sessions, learners and minutes per day and course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from learnscope.operators.periods import with_month
from learnscope.sources.output import Output
from learnscope.streaming.batch_table import MonthlyTable
from learnscope.streaming.runner import deduplicate_stream

_DAY_COURSE_KEY = ["login_date", "course_id"]


def deduplicate_sessions_and_learners(logins: DataFrame) -> DataFrame:
    """Return a stream with one row per distinct session and learner for each day and course.

    Spark's state store deduplicates across batches, so all downstream metrics are additive.
    """
    unpivoted = logins.where("login_date IS NOT NULL").selectExpr(
        *_DAY_COURSE_KEY,
        """stack(2, true, login_id, login_duration,
                    false, customer_id, NULL) AS (is_session, id, minutes)""",
    )
    return deduplicate_stream(unpivoted.where("id IS NOT NULL"))


class DailyEngagement:
    """Maintains ``daily_engagement``, overwriting only the month partitions that a batch changes."""

    def __init__(self, out: Output) -> None:
        key_schema = "month date, login_date date, course_id string"
        metrics_schema = "sessions long, learners long, total_minutes long"
        self._days = MonthlyTable(
            out,
            "daily_engagement",
            f"{key_schema}, {metrics_schema}",
            combine=_sum_increments,
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from ``deduplicate_sessions_and_learners``."""
        increments = events.groupBy(*_DAY_COURSE_KEY).agg(
            expr("count_if(is_session) AS sessions"),
            expr("count_if(NOT is_session) AS learners"),
            F.sum("minutes").alias("total_minutes"),
        )
        changed_rows = self._days.append(with_month(increments, "login_date"), batch_id)
        self._days.publish(changed_rows, batch_id)

    def current(self) -> DataFrame:
        """Return the daily metrics as of the latest batch."""
        return self._days.current().drop("month")


def _sum_increments(increments: DataFrame) -> DataFrame:
    metric_columns = ("sessions", "learners", "total_minutes")
    return increments.groupBy("month", *_DAY_COURSE_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
