"""Jobs that track customer segments and behavior over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from learnscope.functions.dates import month_end, quarter_ends
from learnscope.operators import activity, cohorts, history, segment_reports, segments
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.plans.steps import load_or_build_segmentation
from learnscope.sources.output import Output
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize, scratch_scope

DEFAULT_SINCE = date(2022, 1, 1)


def segment_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = DEFAULT_SINCE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build a point-in-time segmentation at each quarter end, using only data up to that date.

    The table is partitioned by ``as_of``, so a run for one quarter end overwrites only that partition.
    """
    snapshot_dates = quarter_ends(since, as_of)
    writer = Output.at(spark, out_dir, "segment_snapshots")
    with scratch_scope(spark):
        snapshots = _load_or_build_snapshots(spark, data_dir, snapshot_dates)
        stored_snapshots = writer.replace_partitions(
            "segment_snapshots", snapshots, "as_of", snapshot_dates
        )
    return stored_snapshots.where(col("as_of").between(since, as_of))


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    since: date = DEFAULT_SINCE,
    as_of: date = DEFAULT_AS_OF,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Count customer transitions between segments at each quarter end.

    Set ``snapshots_dir`` to the ``out_dir`` of a ``segment_snapshots`` run to reuse its snapshots.
    """
    snapshot_dates = quarter_ends(since, as_of)
    return history.segment_migration(
        _load_or_build_snapshots(spark, data_dir, snapshot_dates, snapshots_dir)
    )


def segment_backtest(
    spark: SparkSession,
    data_dir: str,
    since: date = DEFAULT_SINCE,
    as_of: date = DEFAULT_AS_OF,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Backtest the segments' predictive value against customer activity in the following quarter.

    Only quarter ends whose following quarter is complete by ``as_of`` are evaluated.
    """
    shop = Shop(spark, data_dir)
    snapshots = _load_or_build_snapshots(
        spark, data_dir, quarter_ends(since, as_of)[:-1], snapshots_dir
    )
    return history.backtest_segments(
        snapshots, shop.purchases, shop.courses, shop.logins
    )


def segment_projection(
    spark: SparkSession,
    data_dir: str,
    quarters: int = 8,
    since: date = DEFAULT_SINCE,
    as_of: date = DEFAULT_AS_OF,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Project segment sizes using the historical transition rates from ``segment_migration``."""
    migration = segment_migration(spark, data_dir, since, as_of, snapshots_dir)
    return history.project_segment_sizes(
        migration, quarter_ends(since, as_of)[-1], quarters
    )


def segment_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = DEFAULT_SINCE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain a type 2 slowly changing dimension (SCD2) of each customer's segment.

    The first run backfills the history, and later runs merge in the missing snapshots. The result
    goes to a new table named after its last snapshot date, so an interrupted merge cannot corrupt
    its input.
    """
    writer = Output.at(spark, out_dir, "segment_history")
    snapshot_dates = quarter_ends(since, as_of)
    high_watermark = max(
        (day for day in snapshot_dates[:-1] if writer.has(f"history_{day}")),
        default=None,
    )
    missing_dates = [
        day for day in snapshot_dates if high_watermark is None or day > high_watermark
    ]
    snapshots = materialize(
        _load_or_build_snapshots(spark, data_dir, missing_dates).select(
            "as_of", "customer_id", "segment"
        )
    )
    if high_watermark is None:
        high_watermark = month_end(snapshot_dates[-1], -3)
        backfill_snapshots = snapshots.where(col("as_of") <= high_watermark)
        stored_history = writer.write(
            f"history_{high_watermark}",
            history.build_segment_periods(backfill_snapshots),
        )
    else:
        stored_history = writer.read(f"history_{high_watermark}")
    merged_history = history.merge_snapshots(
        stored_history, snapshots.where(col("as_of") > high_watermark)
    )
    return writer.write(f"history_{snapshot_dates[-1]}", merged_history)


def _load_or_build_snapshots(
    spark: SparkSession,
    data_dir: str,
    snapshot_dates: Sequence[date],
    snapshots_dir: str | None = None,
) -> DataFrame:
    if snapshots_dir:
        stored_snapshots = Output(spark, snapshots_dir).read("segment_snapshots")
        return stored_snapshots.withColumn("as_of", to_date("as_of")).where(
            col("as_of").isin(list(snapshot_dates))
        )
    shop = Shop(spark, data_dir)
    return segments.segment_snapshots(
        shop.purchases, shop.assessments, shop.logins, snapshot_dates
    )


def monthly_learner_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly active learners by prior activity, and count churn since the previous month."""
    return activity.compute_monthly_learner_flow(Shop(spark, data_dir).logins)


def rolling_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct learner counts per day over trailing 1-, 7- and 30-day windows."""
    return activity.count_rolling_active_learners(Shop(spark, data_dir).logins)


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each learner's streaks of consecutive study days and the gaps between them."""
    return activity.study_streaks(Shop(spark, data_dir).logins)


def course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each course's purchase, start, completion and rating funnel, with conversion times."""
    shop = Shop(spark, data_dir)
    return activity.build_course_funnel(
        shop.courses, shop.purchases, shop.assessments, shop.logins
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention triangle of study and purchase activity by monthly sign-up cohort."""
    shop = Shop(spark, data_dir)
    return cohorts.compute_cohort_retention(shop.customers, shop.purchases, shop.logins)


def cohort_lifetime_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative profit over time for each monthly cohort of first-time buyers."""
    shop = Shop(spark, data_dir)
    return cohorts.compute_cohort_lifetime_profit(shop.purchases, shop.courses)


def repurchase_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute survival curves for time to second purchase, by year of first purchase."""
    return cohorts.compute_repurchase_survival(Shop(spark, data_dir).purchases, as_of)


def engagement_decay(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Aggregate study activity by segment and weeks since course purchase."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.engagement_decay(segmentation, shop.purchases, shop.logins)


def segment_purchase_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    segments_dir: str | None = None,
) -> DataFrame:
    """Summarize the time between purchases per segment, to help schedule offers."""
    shop = Shop(spark, data_dir)
    segmentation = load_or_build_segmentation(shop, as_of, segments_dir)
    return segment_reports.segment_purchase_gaps(segmentation, shop.purchases)
