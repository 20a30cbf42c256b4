"""The six customer segments and the rules that assign them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    when,
)

from learnscope.functions.exact import divide_half_up, from_hundredths
from learnscope.operators import behavior
from learnscope.operators.cutoffs import WHOLE_HISTORY, Cutoffs
from learnscope.operators.measures import USAGE_COMPONENTS
from learnscope.operators.rfm import RFM_COLUMNS, rfm_scores, rule_scores
from learnscope.session import run_in_parallel
from learnscope.sources.storage import materialize

SEGMENTS = ("Champion", "Collector", "At Risk", "Loyal", "New", "Hibernating")

FEATURE_COLUMNS = [
    *RFM_COLUMNS,
    "avg_completion_rate",
    "avg_rating",
    "total_sessions",
    "engagement_ratio",
    "early_avg_duration",
    "late_avg_duration",
    "early_avg_rating",
    "late_avg_rating",
]
SEGMENTATION_COLUMNS = [*FEATURE_COLUMNS, "segment"]


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for the segmentation rules. Each may be a column, to vary it per row."""

    champion_completion: Decimal | Column = Decimal("0.75")
    champion_engagement: Decimal | Column = Decimal("1.00")
    loyal_completion: Decimal | Column = Decimal("0.55")
    duration_factor: Decimal | Column = Decimal("0.75")
    rating_drop: Decimal | Column = Decimal("0.5")

    def warning_signals(self) -> dict[str, Column]:
        """Return the three churn risk signals; a null signal is treated as false.

        Means are compared by cross-multiplying totals and counts to avoid rounding errors, because
        half-point ratings often land exactly on the threshold.
        """
        early_duration, late_duration, _ = _to_common_denominator("duration")
        early_rating, late_rating, denominator = _to_common_denominator("rating")
        signals = {
            "absent": col("r_score") <= 2,
            "shorter_sessions": late_duration < early_duration * self.duration_factor,
            "falling_ratings": early_rating - late_rating
            > denominator * (self.rating_drop * 100),
        }
        return {name: signal.eqNullSafe(True) for name, signal in signals.items()}

    def segment(self, f_score: Column | None = None) -> Column:
        """Return the segment of a ``build_customer_features`` row, using the first matching rule.

        ``f_score`` overrides the row's own score, for what-if analysis.
        """
        recency = col("r_score")
        frequency = col("f_score") if f_score is None else f_score
        completion = col("avg_completion_rate")
        is_champion = (
            (least(recency, frequency) >= 4)
            & (completion >= self.champion_completion)
            & (col("engagement_ratio") >= self.champion_engagement)
        )
        # At Risk already catches inactive frequent buyers, so Loyal needs no recency check.
        frequent_buyer_segment = (
            when(is_champion, "Champion")
            .when(completion < self.loyal_completion, "Collector")
            .when(greatest(*self.warning_signals().values()), "At Risk")
            .when(completion >= self.loyal_completion, "Loyal")
        )
        matched_segment = when(frequency >= 3, frequent_buyer_segment).when(
            recency == 5, "New"
        )
        return coalesce(matched_segment, lit("Hibernating"))


DEFAULT_RULES = SegmentRules()


def _to_common_denominator(metric: str) -> tuple[Column, Column, Column]:
    """Return the numerators of the early and late means, and their common denominator."""
    early_count = f"CAST(early_{metric}_count AS DECIMAL(14))"
    late_count = f"CAST(late_{metric}_count AS DECIMAL(14))"
    return (
        expr(f"early_{metric}_total * {late_count}"),
        expr(f"late_{metric}_total * {early_count}"),
        expr(f"{early_count} * {late_count}"),
    )


def build_customer_features(
    purchases: DataFrame,
    assessments: DataFrame,
    logins: DataFrame,
    as_of: date,
    include_m_score: bool = True,
) -> DataFrame:
    """Build one row per buyer: ``FEATURE_COLUMNS``, then the exact early/late totals and counts.

    A feature is null if the buyer has no corresponding activity. If ``include_m_score`` is false,
    m_score and rfm_score are omitted.
    """
    scores, behavior_tables = run_in_parallel(
        purchases.sparkSession,
        lambda: (rfm_scores if include_m_score else rule_scores)(purchases, as_of),
        lambda: build_behavior_tables(purchases, assessments, logins),
    )
    return join_features(scores, *behavior_tables)


def build_segments_and_usage(
    purchases: DataFrame, assessments: DataFrame, logins: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized segmentation and learner usage, sharing one shuffle of logins.

    The usage is as in ``measures.aggregate_learner_usage``.
    """
    scores, (session_features, course_features) = run_in_parallel(
        purchases.sparkSession,
        lambda: rule_scores(purchases, as_of),
        lambda: build_behavior_tables(purchases, assessments, logins, with_usage=True),
    )
    features = join_features(
        scores, session_features.drop(*USAGE_COMPONENTS), course_features
    )
    return materialize(assign_segments(features)), session_features.select(
        "customer_id", *USAGE_COMPONENTS
    )


def build_behavior_tables(
    purchases: DataFrame,
    assessments: DataFrame,
    logins: DataFrame,
    cutoffs: Cutoffs = WHOLE_HISTORY,
    with_usage: bool = False,
) -> list[DataFrame]:
    """Materialize the session and course feature tables, with one row per customer and cutoff."""
    return run_in_parallel(
        purchases.sparkSession,
        lambda: materialize(behavior.session_features(logins, cutoffs, with_usage)),
        lambda: materialize(
            behavior.build_course_features(purchases, assessments, cutoffs)
        ),
    )


def join_features(
    scores: DataFrame, *feature_dfs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join feature tables with one row per customer to the RFM scores."""
    for feature_df in feature_dfs:
        scores = scores.join(feature_df, [*by, "customer_id"], "left")
    leading_columns = [
        *by,
        *(name for name in FEATURE_COLUMNS if name in scores.columns),
    ]
    return scores.select(
        *leading_columns,
        *(name for name in scores.columns if name not in leading_columns),
    )


def assign_segments(
    features: DataFrame, rules: SegmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``segment`` column to the output of ``build_customer_features``."""
    return features.withColumn("segment", rules.segment())


def segment_snapshots(
    purchases: DataFrame,
    assessments: DataFrame,
    logins: DataFrame,
    snapshot_dates: Sequence[date],
    rules: SegmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute scores and segments as of each of ``snapshot_dates``, in a single pass.

    A snapshot includes the purchases and logins up to its date, and the assessments of the
    courses purchased by then.
    """
    if not snapshot_dates:
        raise ValueError("at least one snapshot day is needed")
    cutoffs = Cutoffs(tuple(sorted(set(snapshot_dates))))
    scores, behavior_tables = run_in_parallel(
        purchases.sparkSession,
        lambda: rfm_scores(
            cutoffs.spread(purchases, "purchase_date"), col("as_of"), ["as_of"]
        ),
        lambda: build_behavior_tables(purchases, assessments, logins, cutoffs),
    )
    features = join_features(scores, *behavior_tables, by=["as_of"])
    return assign_segments(features, rules).select(
        "as_of", "customer_id", "r_score", "f_score", "m_score", "segment"
    )


def segment_distribution(segmentation: DataFrame) -> DataFrame:
    """Return each segment's size and percentage (to two decimal places), largest first."""
    sizes = segmentation.groupBy("segment").agg(count("*").alias("segment_count"))
    total_customers = F.sum("segment_count").over(Window.partitionBy())
    basis_points = divide_half_up(col("segment_count") * 10_000, total_customers)
    shares = sizes.withColumn(
        "segment_percentage", from_hundredths(basis_points, "decimal(5,2)")
    )
    return shares.orderBy(desc("segment_count"), "segment")
