"""Data quality checks for dates, nulls and keys. They report violations without modifying tables.

IDs are compared by exact equality, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from learnscope.operators.frames import any_null, union_by_name
from learnscope.operators.skew import (
    HotKeys,
    join_lookup,
    join_with_hot_keys,
    aggregate_and_find_hot_keys,
)
from learnscope.sources.schemas import (
    ENROLMENT_KEY,
    FACT_TABLES,
    OPTIONAL_COLUMNS,
    id_column,
    required_columns,
)
from learnscope.sources.storage import get_input_bytes, materialize
from learnscope.task_sizes import bounded_tasks

# Table name -> null check name -> columns to check.
NULL_CHECKS = {
    "customers": {"joining_nulls": ["joining_date"]},
    "purchases": {"purchases_nulls": required_columns("purchases")},
    "logins": {"logins_nulls": required_columns("logins")},
    "assessments": {
        "assessments_nulls": required_columns("assessments"),
        "rating_nulls": ["rating"],
        "completion_date_nulls": ["completion_date"],
    },
}

_COPIES_PER_CHUNK = 10_000


def logins_before_joining(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """Return logins dated before the customer joined, materialized with bounded task sizes."""
    with bounded_tasks(logins.sparkSession, get_input_bytes(customers, logins)):
        return materialize(
            join_lookup(logins, customers, ["customer_id"], "inner")
            .where("login_date < joining_date")
            .select("login_date", "joining_date", "customer_id")
        )


def find_premature_completions(
    purchases: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Find completion dates that precede a purchase date of the same enrolment.

    ``pairs`` counts the matching (purchase, assessment) pairs. Pre-aggregating both sides by day
    keeps the join small no matter how often a course was purchased or retaken.
    """
    daily_purchases = purchases.groupBy(*ENROLMENT_KEY, "purchase_date").agg(
        count("*").alias("bought")
    )
    return _find_completions_before_purchase(daily_purchases, assessments)


def _find_completions_before_purchase(
    daily_purchases: DataFrame, assessments: DataFrame
) -> DataFrame:
    daily_completions = assessments.groupBy(*ENROLMENT_KEY, "completion_date").agg(
        count("*").alias("done")
    )
    return (
        daily_purchases.join(daily_completions, ENROLMENT_KEY)
        .where("completion_date < purchase_date")
        .selectExpr(
            "purchase_date",
            "completion_date",
            "course_id",
            "customer_id",
            "bought * done AS pairs",
        )
    )


def completions_before_purchase(
    purchases: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Explode ``find_premature_completions`` to one row per pair, in chunks to avoid skew."""
    violations = find_premature_completions(purchases, assessments)
    chunks = violations.selectExpr(
        "*", f"explode(sequence(0, pairs - 1, {_COPIES_PER_CHUNK})) AS done"
    )
    return (
        chunks.repartition(*chunks.columns)
        .selectExpr(
            "*",
            f"explode(sequence(1, least(pairs - done, {_COPIES_PER_CHUNK}))) AS copy",
        )
        .drop("pairs", "done", "copy")
    )


def find_orphans(activity: DataFrame, purchases: DataFrame, id_col: str) -> DataFrame:
    """Return the logins or assessments with no matching purchase for the customer and course."""
    enrolments = purchases.select(*ENROLMENT_KEY).distinct()
    return _select_orphan_columns(
        join_lookup(activity, enrolments, ENROLMENT_KEY, "left_anti"), id_col
    )


def _select_orphan_columns(activity: DataFrame, id_col: str) -> DataFrame:
    return activity.select(
        *ENROLMENT_KEY, id_col, lit(None).cast("string").alias("purchase_id")
    )


def null_count_aggregates(table_name: str) -> list[Column]:
    """Return one aggregate per ``NULL_CHECKS`` check of the table, counting rows with any null."""
    return [
        count_if(any_null(columns)).alias(check)
        for check, columns in NULL_CHECKS[table_name].items()
    ]


def audit_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run all null checks with one scan per table, returning one row per check."""
    return union_by_name(
        tables[name]
        .agg(*null_count_aggregates(name))
        .unpivot([], list(checks), "check_name", "row_count")
        for name, checks in NULL_CHECKS.items()
    )


def aggregate_purchases(
    purchases: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the purchase aggregates used by the checks, scanning purchases once.

    The first DataFrame has the purchase count (``bought``) and null counts per enrolment and day.
    The second has one row per enrolment, with ``last_purchase`` and the customer's ``joining_date``.
    """
    aggregates = [count("*").alias("bought"), *null_count_aggregates("purchases")]
    daily_purchases = materialize(
        purchases.groupBy(*ENROLMENT_KEY, "purchase_date").agg(*aggregates)
    )
    enrolments = (
        daily_purchases.dropna(subset=ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            lit(True).alias("is_bought"), F.max("purchase_date").alias("last_purchase")
        )
    )
    return daily_purchases, materialize(
        enrolments.join(customers, "customer_id", "left")
    )


def aggregate_activity(
    table_name: str, activity: DataFrame, aggregates: Sequence[Column] = ()
) -> tuple[DataFrame, HotKeys]:
    """Compute per-course null counts and ``aggregates``, and find hot enrolment keys, in one pass."""
    course_aggregates = [*null_count_aggregates(table_name), *aggregates]
    return aggregate_and_find_hot_keys(
        activity, ENROLMENT_KEY, ["course_id"], course_aggregates
    )


def find_invalid_logins(
    logins: DataFrame, hot_keys: HotKeys, enrolments: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Find logins before joining and orphan logins, using one join with materialized enrolments."""
    joined = join_with_hot_keys(logins, enrolments, ENROLMENT_KEY, "left", hot_keys)
    candidates = joined.where("is_bought IS NULL OR login_date < joining_date")
    candidates = materialize(
        candidates.select(*ENROLMENT_KEY, "login_id", "login_date", "is_bought")
    )
    return {
        "logins_before_joining": logins_before_joining(customers, candidates),
        "orphan_logins": _select_orphan_columns(
            candidates.where("is_bought IS NULL"), "login_id"
        ),
    }


def find_invalid_assessments(
    assessments: DataFrame,
    hot_keys: HotKeys,
    enrolments: DataFrame,
    daily_purchases: DataFrame,
) -> dict[str, DataFrame]:
    """Find premature completions and orphans, using one join with materialized enrolments."""
    joined = join_with_hot_keys(
        assessments, enrolments, ENROLMENT_KEY, "left", hot_keys
    )
    candidates = joined.where("is_bought IS NULL OR completion_date < last_purchase")
    candidates = candidates.select(
        *ENROLMENT_KEY, "assessment_id", "completion_date", "is_bought"
    )
    candidates = materialize(candidates)
    return {
        "completions_before_purchase": _find_completions_before_purchase(
            daily_purchases, candidates
        ),
        "orphan_assessments": _select_orphan_columns(
            candidates.where("is_bought IS NULL"), "assessment_id"
        ),
    }


def validation_report(
    null_counts: Mapping[str, DataFrame], violations: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each check's row count and status from per-table null counts and violating rows."""
    violation_counts = [
        df.selectExpr(f"{'pairs' if 'pairs' in df.columns else 1} AS {name}")
        for name, df in violations.items()
    ]
    partial_counts = union_by_name(
        [null_counts[table].select(*checks) for table, checks in NULL_CHECKS.items()]
        + violation_counts
    )
    report = _tally(
        partial_counts, {name: F.sum(name) for name in partial_counts.columns}
    ).fillna(0)
    is_informational = col("check_name").isin(
        [f"{column}_nulls" for column in OPTIONAL_COLUMNS]
    )
    status = (
        when(is_informational, "info")
        .when(col("row_count") == 0, "pass")
        .otherwise("fail")
    )
    return report.withColumn("status", status)


def audit_key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate IDs, duplicate enrolments and references to unknown customers or courses."""
    reports = []
    for name, df in tables.items():
        counts = _tally(
            df, {"repeated_id": count("*") - count_distinct(id_column(name))}
        )
        if name in FACT_TABLES:
            counts = counts.unionByName(_audit_enrolments(name, tables))
        reports.append(counts.select(lit(name).alias("table_name"), "*"))
    return union_by_name(reports).fillna(0)


def _audit_enrolments(table_name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count foreign key violations and duplicate enrolments in a fact table.

    Rows are aggregated per customer before the join with customers. Only logins may have multiple
    rows per enrolment.
    """
    if table_name == "logins":
        row_counts = tables[table_name].withColumn("n", lit(1))
    else:
        row_counts = (
            tables[table_name].groupBy(*ENROLMENT_KEY).agg(count("*").alias("n"))
        )
    courses = tables["courses"].selectExpr("course_id", "true AS course_known")
    customers = tables["customers"].selectExpr("customer_id", "true AS customer_known")
    customer_counts = (
        row_counts.join(courses, "course_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n - 1) FILTER (WHERE course_id IS NOT NULL) AS repeats"),
            expr("sum(IF(course_known OR course_id IS NULL, 0, n)) AS strays"),
        )
        .join(customers, "customer_id", "left")
    )
    has_customer_id = "customer_id IS NOT NULL"
    checks = {
        "unknown_customer": expr(
            f"sum(n) FILTER (WHERE {has_customer_id} AND customer_known IS NULL)"
        ),
        "unknown_course": F.sum("strays"),
    }
    if table_name != "logins":
        checks["repeated_pair"] = expr(f"sum(repeats) FILTER (WHERE {has_customer_id})")
    return _tally(customer_counts, checks)


def _tally(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates in one pass and unpivot them to (check_name, row_count) rows."""
    totals = df.agg(*(aggregate.alias(name) for name, aggregate in checks.items()))
    return totals.unpivot([], list(checks), "check_name", "row_count")
