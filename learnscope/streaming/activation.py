"""Purchase activation: whether a purchase is followed by logins, and the time to first login."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, unix_date

from learnscope.operators.frames import union_by_name
from learnscope.operators.skew import preaggregate_hot_customers, join_lookup
from learnscope.sources.output import Output
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize
from learnscope.streaming.batch_table import BatchTable, MonthlyTable
from learnscope.streaming.runner import select_table_rows

ACTIVATION_DAYS = 180

_ENROLMENT_DAY_KEY = [*ENROLMENT_KEY, "day"]


class PurchaseActivation:
    """Maintains ``purchase_activation``, recomputing only the enrolments affected by each batch.

    Spark's stream-stream join would keep all logins of an enrolment in one task's state. Instead,
    purchases and logins are stored in a single timeline, with logins aggregated to daily counts.
    """

    def __init__(self, out: Output, days: int = ACTIVATION_DAYS) -> None:
        self._days = days
        self._seen = BatchTable(out, "login_ids", "login_id string", ["login_id"])
        timeline_schema = "customer_id string, course_id string, day date, purchase_id string, studied long"
        self._timeline = BatchTable(
            out, "timeline", timeline_schema, ENROLMENT_KEY, _aggregate_per_day
        )
        metrics_schema = "sessions long, first_login_date date, days_to_start int"
        self._activation = MonthlyTable(
            out,
            "purchase_activation",
            f"purchase_id string, month date, {metrics_schema}",
            (),
            _merge_activation_versions,
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of purchases and logins."""
        new_purchases = select_table_rows(events, "purchases").withColumnRenamed(
            "purchase_date", "day"
        )
        logins = select_table_rows(events, "logins").selectExpr(
            *ENROLMENT_KEY, "login_date AS day", "login_id"
        )
        seen_ids = self._seen.earlier_rows_for(logins, batch_id)
        new_logins = materialize(
            logins.dropna().distinct().join(seen_ids, "login_id", "left_anti")
        )
        self._seen.append(new_logins, batch_id)
        daily_logins = new_logins.groupBy(*_ENROLMENT_DAY_KEY).agg(
            count("*").alias("studied")
        )
        new_events = self._timeline.append(
            union_by_name([new_purchases, daily_logins]).fillna({"studied": 0}),
            batch_id,
        )

        affected_enrolments = new_events.dropna(subset=ENROLMENT_KEY)
        timeline = new_events.unionByName(
            self._timeline.earlier_rows_for(affected_enrolments, batch_id)
        )
        purchases = timeline.where("purchase_id IS NOT NULL")
        session_stats = self._look_ahead(timeline.dropna(subset=_ENROLMENT_DAY_KEY))
        activation = join_lookup(
            purchases, session_stats, _ENROLMENT_DAY_KEY, "left"
        ).selectExpr(
            "purchase_id",
            "trunc(day, 'month') AS month",
            "coalesce(sessions, 0) AS sessions",
            "first_login_date",
            "datediff(first_login_date, day) AS days_to_start",
        )
        self._activation.publish(
            self._activation.append(activation, batch_id), batch_id
        )

    def current(self) -> DataFrame:
        """Return one row per purchase as of the latest batch."""
        return self._activation.current().drop("month")

    def _look_ahead(self, timeline: DataFrame) -> DataFrame:
        """Return the session count and first login in the activation window of each purchase day.

        In descending date order, the count is the difference of two running sums, so one pass is enough.
        """
        flagged_events = timeline.selectExpr(
            *_ENROLMENT_DAY_KEY, "purchase_id IS NOT NULL AS bought", "studied"
        )
        daily_sum = F.sum("studied").alias("studied")
        date_desc_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("days_back")
        from_day_window = date_desc_window.rangeBetween(Window.unboundedPreceding, 0)
        after_period_window = date_desc_window.rangeBetween(
            Window.unboundedPreceding, -self._days - 1
        )
        sessions_after_period = coalesce(
            F.sum("studied").over(after_period_window), lit(0)
        )
        sessions = F.sum("studied").over(from_day_window) - sessions_after_period
        next_login = expr("min(IF(bought, NULL, day))").over(from_day_window)
        return (
            preaggregate_hot_customers(
                flagged_events,
                lambda df: df.groupBy(*_ENROLMENT_DAY_KEY, "bought").agg(daily_sum),
            )
            .withColumn("days_back", -unix_date("day"))
            .withColumns({"sessions": sessions, "next_login": next_login})
            .where("bought")
            .withColumn("first_login_date", expr("IF(sessions > 0, next_login, NULL)"))
            .select(*_ENROLMENT_DAY_KEY, "sessions", "first_login_date")
            .distinct()
        )


def _aggregate_per_day(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy(*_ENROLMENT_DAY_KEY, "purchase_id").agg(
        F.sum("studied").alias("studied")
    )


def _merge_activation_versions(versions: DataFrame) -> DataFrame:
    """Merge each purchase's versions; sessions only increase and the first login only moves earlier."""
    return versions.groupBy("purchase_id", "month").agg(
        F.max("sessions").alias("sessions"),
        F.min("first_login_date").alias("first_login_date"),
        F.min("days_to_start").alias("days_to_start"),
    )
