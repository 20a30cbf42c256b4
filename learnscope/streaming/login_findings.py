"""Data quality findings for logins; an orphan finding is retracted when its purchase arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, expr, isnull, lit

from learnscope.functions.dates import month_start
from learnscope.operators.frames import any_null
from learnscope.operators.skew import join_lookup
from learnscope.sources.output import Output
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize
from learnscope.streaming.batch_table import BatchTable, MonthlyTable
from learnscope.streaming.runner import select_table_rows

_IS_INVALID = "has_null OR before_joining OR orphan"


class LoginFindings:
    """Maintains ``login_findings``, partitioned by login month. Valid logins are not stored."""

    def __init__(self, out: Output, customers: DataFrame) -> None:
        self._customers = customers
        enrolment_schema = "customer_id string, course_id string"
        self._bought = BatchTable(
            out, "enrolments", enrolment_schema, ENROLMENT_KEY, lambda df: df.distinct()
        )
        flags_schema = "has_null boolean, before_joining boolean, orphan boolean"
        finding_schema = (
            f"login_id string, {enrolment_schema}, month date, {flags_schema}"
        )
        self._findings = MonthlyTable(
            out, "login_findings", finding_schema, ENROLMENT_KEY, _merge_findings
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of logins and purchases."""
        logins = select_table_rows(events, "logins")
        enrolments = (
            select_table_rows(events, "purchases")
            .select(*ENROLMENT_KEY)
            .dropna()
            .distinct()
        )
        new_enrolments = self._bought.append(enrolments, batch_id)
        known_enrolments = new_enrolments.union(
            self._bought.earlier_rows_for(logins, batch_id)
        )

        enrolment_lookup = materialize(
            logins.select(*ENROLMENT_KEY)
            .distinct()
            .join(
                known_enrolments.distinct().withColumn("is_bought", lit(True)),
                ENROLMENT_KEY,
                "left",
            )
            .join(self._customers, "customer_id", "left")
        )
        flagged_logins = join_lookup(
            logins, enrolment_lookup, ENROLMENT_KEY, "left", null_is_key=True
        ).select(
            "login_id",
            *ENROLMENT_KEY,
            month_start("login_date").alias("month"),
            any_null(logins.columns).alias("has_null"),
            expr("(login_date < joining_date) IS TRUE AS before_joining"),
            isnull("is_bought").alias("orphan"),
        )
        resolved_orphans = self._findings.earlier_rows_for(
            new_enrolments, batch_id
        ).where("orphan")
        updates = flagged_logins.where(_IS_INVALID).unionByName(
            resolved_orphans.withColumn("orphan", lit(False))
        )
        changed_rows = self._findings.append(updates.distinct(), batch_id)
        self._findings.publish(changed_rows, batch_id, _filter_open_findings)

    def current(self) -> DataFrame:
        """Return the open findings as of the latest batch."""
        return _filter_open_findings(self._findings.current()).drop("month")


def _merge_findings(findings: DataFrame) -> DataFrame:
    """Merge each login's findings; a flag such as ``orphan`` stays true only if true in every row."""
    flags = (
        bool_and(name).alias(name) for name in ("has_null", "before_joining", "orphan")
    )
    return findings.groupBy("login_id", *ENROLMENT_KEY, "month").agg(*flags)


def _filter_open_findings(findings: DataFrame) -> DataFrame:
    return findings.where(_IS_INVALID).drop(*ENROLMENT_KEY)
