"""Apply the validation rules to fact tables and quarantine invalid rows with a reason.

Each ``flag_invalid_*`` function returns the table's distinct rows with two extra columns:
``reason`` (null for a valid row) and ``copies`` (the number of input rows quarantined for it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from learnscope.operators.frames import any_null, full_join_all
from learnscope.operators.skew import join_lookup
from learnscope.sources.schemas import ENROLMENT_KEY, required_columns


def flag_invalid_purchases(purchases: DataFrame) -> DataFrame:
    """Flag purchases with a null in any required column."""
    return _with_quarantine_reason(
        purchases, purchases.columns, _null_field_reason("purchases"), lit(1)
    )


def flag_invalid_assessments(
    assessments: DataFrame, valid_purchases: DataFrame
) -> DataFrame:
    """Flag assessments with null required fields, no purchase, or completion before first purchase."""
    enrolments = valid_purchases.groupBy(*ENROLMENT_KEY).agg(
        F.min("purchase_date").alias("bought_on")
    )
    reason = (
        _null_field_reason("assessments")
        .when(isnull("bought_on"), "orphan")
        .when(expr("completion_date < bought_on"), "before_purchase")
    )
    joined = join_lookup(assessments, enrolments, ENROLMENT_KEY, "left")
    return _with_quarantine_reason(joined, assessments.columns, reason, lit(1))


def flag_invalid_logins(
    logins: DataFrame, valid_purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Flag logins with null required fields, no purchase, a date before sign-up, or duplicates."""
    enrolments = (
        valid_purchases.select(*ENROLMENT_KEY)
        .distinct()
        .withColumn("is_bought", lit(True))
    )
    lookup = enrolments.join(customers, "customer_id", "left")
    login_counts = join_lookup(
        logins,
        lookup,
        ENROLMENT_KEY,
        "left",
        then=lambda df: df.groupBy(*df.columns).count(),
    )
    reason = (
        _null_field_reason("logins")
        .when(isnull("is_bought"), "orphan")
        .when(expr("login_date < joining_date"), "before_joining")
        .when(col("count") > 1, "repeat")
    )
    return _with_quarantine_reason(login_counts, logins.columns, reason, col("count"))


def kept(flagged_df: DataFrame) -> DataFrame:
    """Return the clean table: valid rows, including one copy of each row flagged as a duplicate."""
    return flagged_df.where(_is_valid_or_duplicate()).drop("reason", "copies")


def get_quarantined_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their original columns, ``reason`` and ``copies``."""
    return flagged_df.where("reason IS NOT NULL")


def reconcile_row_counts(
    source_df: DataFrame, clean_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Return one row of counts; ``balanced`` is true when input equals kept plus quarantined."""
    counts = full_join_all(
        [
            source_df.agg(count("*").alias("input_rows")),
            clean_df.agg(count("*").alias("kept_rows")),
            quarantined_df.agg(expr("coalesce(sum(copies), 0) AS quarantined_rows")),
        ]
    )
    return counts.withColumn(
        "balanced", expr("input_rows = kept_rows + quarantined_rows")
    )


def _null_field_reason(table_name: str) -> Column:
    return when(any_null(required_columns(table_name)), "null_field")


def _is_valid_or_duplicate() -> Column:
    return expr("reason IS NULL OR reason = 'repeat'")


def _with_quarantine_reason(
    df: DataFrame, columns: list[str], reason: Column, occurrences: Column
) -> DataFrame:
    quarantined_count = occurrences.cast("long") - _is_valid_or_duplicate().cast("long")
    return df.withColumn("reason", reason).select(
        *columns, "reason", quarantined_count.alias("copies")
    )
