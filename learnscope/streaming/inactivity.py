"""Alerts for learners whose inactivity exceeds a threshold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    lead,
    lit,
    unix_date,
)

from learnscope.functions.dates import month_start
from learnscope.operators.frames import union_by_name
from learnscope.sources.output import Output
from learnscope.streaming.batch_table import BatchTable, MonthlyTable, net

INACTIVITY_DAYS = 30


class InactivityAlerts:
    """Maintains ``inactivity_alerts``: every open or closed login gap longer than ``days``.

    The only state per learner is their activity spans (``spells``): date ranges with no such gap.
    A late-arriving login can extend, merge or add spans; alerts are derived from the gap after each.
    Each batch retracts the previous gaps of the learners it contains and inserts the updated ones.
    """

    def __init__(self, out: Output, days: int = INACTIVITY_DAYS) -> None:
        self._days = days
        base_schema = "customer_id string, last_login_date date"
        span_schema = f"{base_schema}, first_login_date date"
        self._spells = BatchTable(
            out, "spells", span_schema, ["customer_id"], self._merge
        )
        gap_schema = f"{base_schema}, returned_on date, month date, copies long"
        self._gaps = MonthlyTable(out, "inactivity_alerts", gap_schema, combine=net)
        self._latest = BatchTable(out, "latest_login", "day date", combine=_latest)

    def apply(self, study_days: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from ``activity.study_days``."""
        # Dates in one bucket are at most ``days`` apart, so each bucket forms a single span.
        date_bucket = floor(unix_date("day") / (self._days + 1))
        bucket_spans = _aggregate_login_spans(
            study_days.groupBy("customer_id", date_bucket), "day", "day"
        )
        new_spans = self._spells.append(bucket_spans, batch_id)
        previous_spans = self._spells.earlier_rows_for(new_spans, batch_id)
        gap_deltas = [
            self._gaps_after(union_by_name([new_spans, previous_spans]), 1),
            self._gaps_after(previous_spans, -1),
        ]
        changed_rows = self._gaps.append(net(union_by_name(gap_deltas)), batch_id)

        # Open gaps are measured up to the latest login overall, so they all change when it advances.
        self._latest.append(
            _latest(new_spans.selectExpr("last_login_date AS day")), batch_id
        )
        latest_epoch_day = _get_latest_epoch_day(self._latest.current(batch_id))
        if latest_epoch_day != _get_latest_epoch_day(self._latest.before(batch_id)):
            changed_rows = changed_rows.union(
                self._gaps.before(batch_id).where("returned_on IS NULL")
            )
        self._gaps.publish(
            changed_rows, batch_id, partial(self._alerts, latest_epoch_day)
        )

    def current(self) -> DataFrame:
        """Return the alerts as of the latest batch."""
        return self._alerts(
            _get_latest_epoch_day(self._latest.current()), self._gaps.current()
        ).drop("month")

    def _alerts(self, latest_epoch_day: int | None, gaps: DataFrame) -> DataFrame:
        gap_end = coalesce(unix_date("returned_on"), lit(latest_epoch_day))
        gaps_with_duration = gaps.withColumn(
            "silent_days", gap_end - unix_date("last_login_date")
        )
        return gaps_with_duration.where(col("silent_days") > self._days).drop("copies")

    def _gaps_after(self, spans: DataFrame, sign: int) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("first_login_date")
        return self._merge(spans).select(
            "customer_id",
            "last_login_date",
            lead("first_login_date").over(window).alias("returned_on"),
            month_start("last_login_date").alias("month"),
            lit(sign).alias("copies"),
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        """Merge activity spans that overlap or are within ``days`` of each other."""
        window = Window.partitionBy("customer_id").orderBy(
            "first_login_date", "last_login_date"
        )
        previous_max_end = F.max("last_login_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = datediff("first_login_date", previous_max_end) > self._days
        grouped_spans = (
            spans.withColumn("starts_anew", is_new_span)
            .withColumn("spell", count_if("starts_anew").over(window))
            .groupBy("customer_id", "spell")
        )
        return _aggregate_login_spans(
            grouped_spans, "first_login_date", "last_login_date"
        )


def _latest(days: DataFrame) -> DataFrame:
    return days.agg(F.max("day").alias("day"))


def _get_latest_epoch_day(days: DataFrame) -> int | None:
    return _latest(days).select(unix_date("day")).first()[0]


def _aggregate_login_spans(
    groups: GroupedData, start_column: str, end_column: str
) -> DataFrame:
    spans = groups.agg(
        F.min(start_column).alias("first_login_date"),
        F.max(end_column).alias("last_login_date"),
    )
    return spans.select("customer_id", "first_login_date", "last_login_date")
