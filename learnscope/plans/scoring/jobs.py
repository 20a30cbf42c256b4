"""Jobs that score buyers and assign their segments.

``segments_dir`` is the ``out_dir`` of a previous ``segment_customers`` run. When it is set, a job
reads that segmentation instead of recomputing it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from learnscope.operators import (
    behavior,
    measures,
    rfm,
    segment_reports,
    segments,
    sensitivity,
)
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.plans.steps import (
    load_or_build_segmentation,
    write_rfm,
    write_segmentation,
)
from learnscope.sources.output import Output
from learnscope.sources.shop import Shop
from learnscope.sources.storage import scratch_scope


def rfm_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value; the total ranges from 3 to 15.

    Writes one table per score, plus the combined scores in descending order.
    """
    writer = Output.at(spark, out_dir, "rfm_scoring")
    return write_rfm(Shop(spark, data_dir).purchases, as_of, writer)


def recency_score(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each buyer's recency score from the days since their last purchase."""
    totals = rfm.aggregate_buyer_totals(Shop(spark, data_dir).purchases)
    return rfm.select_recency_scores(rfm.with_recency_score(totals, as_of))


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's frequency score from their purchase count."""
    totals = rfm.aggregate_buyer_totals(Shop(spark, data_dir).purchases)
    counts = totals.select("customer_id", "total_purchases")
    return rfm.select_frequency_scores(rfm.with_ntile_scores(counts, ["f_score"]))


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's monetary score from their total spend."""
    totals = rfm.aggregate_buyer_totals(Shop(spark, data_dir).purchases)
    spend = totals.select("customer_id", "total_spent")
    return rfm.select_monetary_scores(rfm.with_ntile_scores(spend, ["m_score"]))


def category_rfm(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute RFM scores within each course category to identify its top buyers."""
    shop = Shop(spark, data_dir)
    sales = measures.with_course(shop.purchases, shop.courses)
    return rfm.rfm_scores(sales, as_of, by=["course_category"])


def rfm_grid(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate buyers and revenue across the 125 RFM score combinations for a heat map."""
    return segment_reports.rfm_grid(
        rfm.rfm_scores(Shop(spark, data_dir).purchases, as_of)
    )


def learning_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute course completion and rating metrics per customer."""
    return behavior.learning_behavior(Shop(spark, data_dir).assessments)


def session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session metrics per customer; a ratio above 1 means longer-than-usual sessions."""
    return behavior.session_engagement(Shop(spark, data_dir).logins)


def session_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session duration for the first and second half of each customer's sessions."""
    return behavior.session_trend(Shop(spark, data_dir).logins)


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating for the first and second half of each customer's purchases."""
    shop = Shop(spark, data_dir)
    return behavior.rating_trend(shop.purchases, shop.assessments)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Assign each buyer to one of six segments, returned with the underlying scores and features.

    Writes the segmentation table used by the reports and exports it as CSV.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "segment_customers")
    with scratch_scope(spark):
        features = segments.build_customer_features(
            shop.purchases, shop.assessments, shop.logins, as_of
        )
        return write_segmentation(features, writer).select(
            *segments.SEGMENTATION_COLUMNS
        )


def segment_distribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Compute the distribution of buyers across segments and export it as CSV."""
    writer = Output.at(spark, out_dir, "segment_distribution")
    with scratch_scope(spark):
        segmentation = load_or_build_segmentation(
            Shop(spark, data_dir), as_of, segments_dir
        )
        return writer.export(
            "segment_distribution", segments.segment_distribution(segmentation)
        )


def segment_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Compute segment sizes under 27 nearby threshold combinations as a sensitivity analysis."""
    return sensitivity.sweep_thresholds(
        load_or_build_segmentation(Shop(spark, data_dir), as_of, segments_dir)
    )


def segment_tie_sensitivity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Count the segments each buyer could be assigned to under different frequency tie-breaks."""
    shop = Shop(spark, data_dir)
    return sensitivity.compute_tie_sensitivity(
        load_or_build_segmentation(shop, as_of, segments_dir), shop.purchases
    )
