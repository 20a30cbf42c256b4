"""Pipeline steps shared by several jobs, including the writes of their output tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from learnscope.operators import profiling, rfm, segments, validation
from learnscope.session import run_in_parallel
from learnscope.sources.output import Output
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize, scratch_scope


def write_validation(tables: Mapping[str, DataFrame], writer: Output) -> DataFrame:
    """Write the invalid rows, four data profiles and the validation report; return the report.

    Enrolments are computed once. A single join per activity table then finds all of its invalid
    rows, and each check's output is derived from that result.
    """
    customers = tables["customers"]
    courses = tables["courses"]
    purchases = tables["purchases"]
    assessments = tables["assessments"]
    logins = tables["logins"]

    def run_checks() -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        (
            (purchase_days, enrolments),
            (login_sums, hot_logins),
            (course_sums, hot_assessments),
        ) = run_in_parallel(
            writer.spark,
            lambda: validation.aggregate_purchases(purchases, customers),
            lambda: validation.aggregate_activity("logins", logins),
            lambda: validation.aggregate_activity(
                "assessments", assessments, profiling.rated_assessment_aggregates()
            ),
        )

        def check_logins() -> dict[str, DataFrame]:
            return writer.write_all(
                validation.find_invalid_logins(
                    logins, hot_logins, enrolments, customers
                )
            )

        def check_assessments() -> dict[str, DataFrame]:
            invalid_dfs = validation.find_invalid_assessments(
                assessments, hot_assessments, enrolments, purchase_days
            )
            return writer.write_all(invalid_dfs)

        login_violations, assessment_violations, _ = run_in_parallel(
            writer.spark,
            check_logins,
            check_assessments,
            lambda: writer.write(
                "course_quality",
                profiling.course_quality_from_sums(course_sums, courses),
            ),
        )
        aggregates = {
            "purchases": purchase_days,
            "logins": login_sums,
            "assessments": course_sums,
        }
        return aggregates, login_violations | assessment_violations

    profiles = {
        "signups_by_quarter": lambda: profiling.signups_by_quarter(customers),
        "purchase_summary": lambda: profiling.purchase_summary(purchases),
        "course_popularity": lambda: profiling.course_popularity(purchases, courses),
    }
    with scratch_scope(writer.spark):
        (aggregates, violations), _ = run_in_parallel(
            writer.spark, run_checks, lambda: writer.write_all(profiles)
        )
        aggregates["customers"] = customers.agg(
            *validation.null_count_aggregates("customers")
        )
        return writer.write(
            "validation_report", validation.validation_report(aggregates, violations)
        )


def write_rfm(purchases: DataFrame, as_of: date, writer: Output) -> DataFrame:
    """Write the recency, frequency, monetary and combined scores; return the combined table."""
    with scratch_scope(writer.spark):
        scores = materialize(
            rfm.compute_rfm_scores(rfm.aggregate_buyer_totals(purchases), as_of)
        )
        tables = {
            "recency": rfm.select_recency_scores(scores),
            "frequency": rfm.select_frequency_scores(scores),
            "monetary": rfm.select_monetary_scores(scores),
            "rfm_scores": rfm.sort_by_rfm_score(rfm.drop_null_buyer(scores)),
        }
        return writer.write_all(tables)["rfm_scores"]


def write_segmentation(features: DataFrame, writer: Output) -> DataFrame:
    """Write and return the segmentation table used by the reports, and export it for BI tools."""
    segmentation = writer.write("segmentation", segments.assign_segments(features))
    writer.export(
        "segmentation",
        rfm.sort_by_rfm_score(segmentation.select(*segments.SEGMENTATION_COLUMNS)),
    )
    return segmentation


def load_or_build_segmentation(
    shop: Shop, as_of: date, segments_dir: str | None, rank_spend: bool = False
) -> DataFrame:
    """Load a previous job's segmentation from ``segments_dir`` if given, otherwise compute it.

    A computed segmentation includes m_score and rfm_score only when ``rank_spend`` is set.
    """
    if segments_dir:
        return Output(shop.spark, segments_dir).read("segmentation")
    fact_tables = (shop.purchases, shop.assessments, shop.logins)
    return segments.assign_segments(
        segments.build_customer_features(*fact_tables, as_of, rank_spend)
    )


def load_or_materialize_segmentation(
    shop: Shop, as_of: date, segments_dir: str | None
) -> DataFrame:
    """Like ``load_or_build_segmentation``, but materialize a computed result for repeated reads."""
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segmentation if segments_dir else materialize(segmentation)
