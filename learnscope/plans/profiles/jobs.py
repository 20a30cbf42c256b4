"""Jobs that profile the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnscope.operators import profiling
from learnscope.sources.output import Output
from learnscope.sources.shop import Shop


def table_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Return each table's row count and first IDs, and write those rows in full as previews."""
    tables = Shop(spark, data_dir).tables()
    previews = {name: profiling.preview(df, size) for name, df in tables.items()}
    writer = Output.at(spark, out_dir, "table_overview").within("previews")
    return profiling.table_overview(tables, writer.write_all(previews))


def course_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each course's ratings and the progress of the learners who rated it."""
    shop = Shop(spark, data_dir)
    return profiling.course_quality(shop.assessments, shop.courses)


def signups_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customer sign-ups per quarter."""
    return profiling.signups_by_quarter(Shop(spark, data_dir).customers)


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of buyers, orders, order value and the date range covered."""
    return profiling.purchase_summary(Shop(spark, data_dir).purchases)


def course_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by sales, with ties sharing a rank."""
    shop = Shop(spark, data_dir)
    return profiling.course_popularity(shop.purchases, shop.courses)


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for completion and rating, to help choose thresholds."""
    return profiling.describe_scores(Shop(spark, data_dir).assessments)


def completion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assessments with and without a completion date."""
    return profiling.count_by_completion_status(Shop(spark, data_dir).assessments)


def course_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit profit and profit margin for each course."""
    return profiling.compute_course_economics(Shop(spark, data_dir).courses)
