"""Jobs that select customers for retention campaigns.

``segments_dir`` is the ``out_dir`` of a previous ``segment_customers`` run. When it is set, the job
reads that segmentation instead of recomputing it.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from learnscope.operators import campaigns
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.plans.steps import load_or_build_segmentation
from learnscope.sources.shop import Shop


def at_risk_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Return frequent buyers at risk of churn, and which of the three risk signals each shows."""
    return campaigns.find_at_risk_signals(
        load_or_build_segmentation(Shop(spark, data_dir), as_of, segments_dir)
    )


def reactivation_targets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Return At Risk and Hibernating buyers to target for reactivation, most profitable first."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return campaigns.select_reactivation_targets(
        segmentation, shop.purchases, shop.courses, shop.logins
    )


def collector_nudges(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Select each Collector's unfinished course with the most progress, for use in a reminder."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return campaigns.build_collector_nudges(
        segmentation, shop.purchases, shop.assessments
    )


def segment_holdout_sample(
    spark: SparkSession,
    data_dir: str,
    share: Decimal = Decimal("0.1"),
    seed: int = 0,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Sample a seeded holdout group from each segment, as a control for measuring campaigns."""
    segmentation = load_or_build_segmentation(
        Shop(spark, data_dir), as_of, segments_dir, rank_spend=True
    )
    return campaigns.sample_holdout_group(segmentation, share, seed)
