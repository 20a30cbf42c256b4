"""Jobs that refresh entire dashboards or individual dashboard tables.

``segments_dir`` is the ``out_dir`` of a previous ``segment_customers`` run. When it is set, the job
reads that segmentation instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from learnscope.operators import (
    measures,
    periods,
    sales_reports,
    segment_reports,
    segments,
)
from learnscope.operators.measures import TARGET_GROWTH
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.operators.slicing import Slice
from learnscope.plans.steps import (
    load_or_build_segmentation,
    load_or_materialize_segmentation,
)
from learnscope.session import run_in_parallel
from learnscope.sources.output import Output
from learnscope.sources.schemas import FACT_TABLES
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize, scratch_scope
from learnscope.task_sizes import bounded_tasks


def executive_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the nine executive dashboard tables and return the single-row KPI table.

    Every table except the calendar is derived from monthly aggregates per buyer and per course.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "executive_overview")
    sales_partials = _build_sales_partials(shop)
    rating_partials = measures.build_rating_partials(shop.assessments)
    course_month_keys = ["month", "course_id"]
    with scratch_scope(spark):
        buyer_sales, course_sales, course_ratings, _ = run_in_parallel(
            spark,
            lambda: materialize(
                measures.merge_sales(sales_partials, ["month", "customer_id"])
            ),
            lambda: materialize(
                measures.merge_sales(
                    sales_partials, [*course_month_keys, "course_category"]
                )
            ),
            lambda: materialize(
                measures.merge_ratings(rating_partials, course_month_keys)
            ),
            lambda: writer.write("calendar_days", _build_calendar(shop)),
        )
        report_inputs = {
            sales_reports.monthly_vs_target: [course_sales],
            sales_reports.monthly_retention: [buyer_sales],
            sales_reports.monthly_rating: [course_ratings],
            sales_reports.new_vs_returning_by_quarter: [buyer_sales],
            sales_reports.top_courses_by_profit: [course_sales, shop.courses],
            sales_reports.top_courses_by_rating: [course_ratings, shop.courses],
            sales_reports.profit_by_category: [course_sales],
        }
        tables = {
            report.__name__: partial(report, *inputs)
            for report, inputs in report_inputs.items()
        }
        tables["kpis"] = partial(
            sales_reports.platform_kpis, buyer_sales, course_ratings
        )
        return writer.write_all(tables)["kpis"]


def _build_sales_partials(shop: Shop) -> DataFrame:
    return measures.with_sales_components(
        measures.with_course(shop.purchases, shop.courses)
    )


def _build_calendar(shop: Shop) -> DataFrame:
    return periods.calendar_days(
        [shop.customers, shop.purchases, shop.assessments, shop.logins]
    )


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension for BI tools, covering every day from the first to the last activity."""
    return _build_calendar(Shop(spark, data_dir))


def monthly_vs_target(
    spark: SparkSession, data_dir: str, growth: Decimal = TARGET_GROWTH
) -> DataFrame:
    """Compare each month's sales with a target of ``growth`` times the previous month's sales."""
    return sales_reports.monthly_vs_target(
        _build_sales_partials(Shop(spark, data_dir)), growth
    )


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-time and repeat buyers per month, with the change in repeat purchase rate."""
    purchase_counts = measures.purchase_counts(Shop(spark, data_dir).purchases)
    return sales_reports.monthly_retention(purchase_counts)


def monthly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate course ratings by completion month."""
    return sales_reports.monthly_rating(
        measures.build_rating_partials(Shop(spark, data_dir).assessments)
    )


def new_vs_returning_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers with a single purchase and with repeat purchases within each quarter."""
    purchase_counts = measures.purchase_counts(Shop(spark, data_dir).purchases)
    return sales_reports.new_vs_returning_by_quarter(purchase_counts)


def top_courses_by_profit(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top ``size`` courses by total profit."""
    shop = Shop(spark, data_dir)
    return sales_reports.top_courses_by_profit(
        _build_sales_partials(shop), shop.courses, size
    )


def top_courses_by_rating(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top ``size`` courses by mean rating."""
    shop = Shop(spark, data_dir)
    rating_partials = measures.build_rating_partials(shop.assessments)
    return sales_reports.top_courses_by_rating(rating_partials, shop.courses, size)


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down profit by course category."""
    return sales_reports.profit_by_category(
        _build_sales_partials(Shop(spark, data_dir))
    )


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of profit by buyer percentile."""
    shop = Shop(spark, data_dir)
    return sales_reports.compute_profit_concentration(shop.purchases, shop.courses)


def segment_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Report sales and engagement metrics per segment, alongside platform-wide benchmarks.

    Writes both this table and the scorecard from the same segmentation.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "segment_dashboard")
    with scratch_scope(spark):
        if segments_dir:
            segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
            usage = measures.aggregate_learner_usage(shop.logins)
        else:
            fact_tables = (shop.purchases, shop.assessments, shop.logins)
            segmentation, usage = segments.build_segments_and_usage(*fact_tables, as_of)
        tables = {
            "segment_dashboard": segment_reports.segment_dashboard(
                segmentation, shop.purchases, shop.courses, usage
            ),
            "segment_scorecard": segment_reports.segment_scorecard(segmentation),
        }
        return writer.write_all(tables)["segment_dashboard"]


def segment_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Summarize the typical customer in each segment for its persona card."""
    segmentation = load_or_build_segmentation(
        Shop(spark, data_dir), as_of, segments_dir
    )
    return segment_reports.segment_scorecard(segmentation)


def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Build a BI cube of sales measures by quarter, category and segment, with all subtotals."""
    shop = Shop(spark, data_dir)
    with bounded_tasks(spark, shop.stored_bytes(*FACT_TABLES)):
        segmentation = load_or_materialize_segmentation(shop, as_of, segments_dir)
    return segment_reports.kpi_cube(segmentation, shop.purchases, shop.courses)


def segment_monthly_targets(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_AS_OF.year,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Compare monthly revenue per segment in ``year`` with a target based on the previous month."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.segment_monthly_targets(segmentation, shop.purchases, year)


def revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Attribute monthly revenue change per segment to new, reactivated, retained and churned buyers."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.revenue_bridge(segmentation, shop.purchases)


def segment_sessions_in_context(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Compare each segment's study activity with that of other learners, by quarter and category."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.segment_sessions_in_context(
        segmentation, shop.logins, shop.courses
    )


def segment_course_affinity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Compute each course's penetration per segment and its lift relative to all buyers."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.segment_course_affinity(segmentation, shop.purchases)


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (),
    by: Sequence[str] = ("quarter", "segment"),
    where: Sequence[str] = (),
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Evaluate dashboard measures (all by default) for any slice of period, course and segment.

    ``where`` takes filters such as ``year=2024``. Filters on the same dimension are combined with OR.
    """
    filters: dict[str, list[str]] = {}
    for condition in where:
        dimension, value = condition.split("=", 1)
        filters.setdefault(dimension, []).append(value)
    shop = Shop(spark, data_dir)
    segmentation = load_or_materialize_segmentation(shop, as_of, segments_dir)
    return Slice(shop, segmentation, by, filters).report(measures)
