"""Data quality jobs that validate the input tables before analysis."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from learnscope.operators import quarantine, validation
from learnscope.operators.frames import union_by_name
from learnscope.plans.steps import write_validation
from learnscope.session import run_in_parallel
from learnscope.sources.output import Output
from learnscope.sources.schemas import id_column
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize


def data_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all ten data quality checks to surface issues before the segments are used.

    Writes the report, the invalid rows and four data profiles. Failed checks do not fail the job.
    """
    writer = Output.at(spark, out_dir, "data_validation")
    return write_validation(Shop(spark, data_dir).tables(), writer)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing values. This is the part of validation that needs no join."""
    return validation.audit_nulls(Shop(spark, data_dir).tables())


def logins_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins that predate the customer's joining date, which suggests one date is wrong."""
    shop = Shop(spark, data_dir)
    return validation.logins_before_joining(shop.customers, shop.logins)


def completions_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase and assessment pair where completion predates the purchase."""
    shop = Shop(spark, data_dir)
    return validation.completions_before_purchase(shop.purchases, shop.assessments)


def orphan_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins with no matching purchase, which indicates free access or an invalid ID."""
    shop = Shop(spark, data_dir)
    return validation.find_orphans(shop.logins, shop.purchases, "login_id")


def orphan_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessments with no matching purchase."""
    shop = Shop(spark, data_dir)
    return validation.find_orphans(shop.assessments, shop.purchases, "assessment_id")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and orphaned keys per table, since they make joins fan out or drop rows."""
    return validation.audit_key_integrity(Shop(spark, data_dir).tables())


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean copies of the fact tables and return each quarantined row with its reason.

    Writes ``clean/``, ``quarantine/`` and a row count reconciliation. Fails if the counts do not
    add up to the input.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "quarantine_bad_rows")
    purchases = quarantine.flag_invalid_purchases(shop.purchases)
    valid_purchases = quarantine.kept(purchases)
    validators = {
        "purchases": lambda: purchases,
        "assessments": lambda: quarantine.flag_invalid_assessments(
            shop.assessments, valid_purchases
        ),
        "logins": lambda: quarantine.flag_invalid_logins(
            shop.logins, valid_purchases, shop.customers
        ),
    }

    def split_and_reconcile(name: str) -> tuple[DataFrame, DataFrame]:
        flagged = materialize(validators[name]())
        table_name_col = lit(name).alias("table_name")
        clean, quarantined = writer.write_all(
            {
                f"clean/{name}": quarantine.kept(flagged),
                f"quarantine/{name}": quarantine.get_quarantined_rows(flagged),
            }
        ).values()
        return (
            quarantined.select(
                table_name_col, col(id_column(name)).alias("row_id"), "reason", "copies"
            ),
            quarantine.reconcile_row_counts(
                getattr(shop, name), clean, quarantined
            ).select(table_name_col, "*"),
        )

    quarantined_dfs, count_dfs = zip(
        *run_in_parallel(
            spark, *(partial(split_and_reconcile, name) for name in validators)
        )
    )
    mismatches = (
        writer.write("reconciliation", union_by_name(count_dfs))
        .where("NOT balanced")
        .collect()
    )
    if mismatches:
        raise RuntimeError(
            f"kept and quarantined rows do not add up to the input: {mismatches}"
        )
    return union_by_name(quarantined_dfs)
