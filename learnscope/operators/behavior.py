"""Post-purchase behavior features: course completion, study time and ratings.

Early and late means come with an integer ``*_total`` numerator and a ``*_count`` denominator, so
that the segment rules can compare them as exact fractions. Rating totals are in hundredths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from learnscope.functions.exact import to_hundredths, safe_divide, rounded_mean
from learnscope.operators.cutoffs import WHOLE_HISTORY, Cutoffs
from learnscope.operators.halves import mark_halves
from learnscope.operators.skew import find_hot_keys, aggregate_and_find_hot_keys
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize

_ASSESSMENT_SUMS = [
    "completion_total",
    "completion_count",
    "rating_total",
    "rating_count",
]
_USAGE_SUMS = (
    "sum(minutes) AS minutes",
    "sum(events) AS rows",
    "sum(new_ids) AS sessions",
    "1 AS learners",
)


def aggregate_assessments(
    assessments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum (in hundredths) and count the completion rates and ratings in each group."""
    return assessments.groupBy(*group_cols).agg(
        *assessment_aggregates(col("completion_rate"))
    )


def assessment_aggregates(completion_rate: Column) -> list[Column]:
    """Return the ``aggregate_assessments`` expressions for the given completion rate column."""
    return [
        F.sum(to_hundredths(completion_rate)).alias("completion_total"),
        count(completion_rate).alias("completion_count"),
        F.sum(to_hundredths("rating")).alias("rating_total"),
        count("rating").alias("rating_count"),
    ]


def learning_means() -> list[Column]:
    """Derive two-decimal avg_completion_rate and avg_rating from ``aggregate_assessments`` rows."""
    return [
        rounded_mean(
            col(f"{metric}_total"), col(f"{metric}_count"), "decimal(3,2)"
        ).alias(name)
        for name, metric in (
            ("avg_completion_rate", "completion"),
            ("avg_rating", "rating"),
        )
    ]


def learning_behavior(assessments: DataFrame) -> DataFrame:
    """Compute each customer's mean completion rate (including unrated courses) and mean rating."""
    return aggregate_assessments(assessments, ["customer_id"]).select(
        "customer_id", *learning_means()
    )


def aggregate_study_time(logins: DataFrame, weight: str = "1") -> DataFrame:
    """Sum ``sessions``, sessions with a duration (``timed``) and ``minutes`` per enrolment."""
    aggregates = _sums("sessions", "timed", "minutes")
    return with_session_columns(logins, weight).groupBy(*ENROLMENT_KEY).agg(*aggregates)


def compute_engagement_from_study_time(study_time: DataFrame) -> DataFrame:
    """Compute ``session_engagement`` from ``aggregate_study_time`` columns, aggregated or not."""
    with_course_means = study_time.join(_compute_course_means(study_time), "course_id")
    return with_course_means.groupBy("customer_id").agg(*_engagement_aggregates())


def session_engagement(logins: DataFrame) -> DataFrame:
    """Compute each customer's session count and mean ratio of duration to the course mean."""
    return compute_engagement_from_study_time(with_session_columns(logins))


def session_trend(logins: DataFrame) -> DataFrame:
    """Compute the mean duration of the early and late halves of each customer's sessions."""
    return session_trend_with_totals(logins).select(
        "customer_id", "early_avg_duration", "late_avg_duration"
    )


def session_trend_with_totals(logins: DataFrame) -> DataFrame:
    """Compute ``session_trend``, keeping the total and count behind each mean."""
    hot_keys = find_hot_keys(logins, ["customer_id"])
    marked_logins = mark_halves(
        logins.drop("course_id"), "login_date", "login_id", hot_keys
    )
    totals = marked_logins.groupBy("customer_id").agg(*_duration_aggregates())
    return with_half_means(totals, "duration")


def session_features(
    logins: DataFrame, cutoffs: Cutoffs = WHOLE_HISTORY, with_usage: bool = False
) -> DataFrame:
    """Compute ``session_engagement`` and ``session_trend`` per snapshot in one shuffle of logins.

    A first pass aggregates by course and detects hot customer keys. Logins with a null customer
    count towards the course means only, unless ``with_usage`` also requests the
    ``measures.aggregate_learner_usage`` metrics for all logins.
    """
    course_totals, hot_keys = aggregate_and_find_hot_keys(
        with_session_columns(logins).withColumn(
            "login_date", cutoffs.coarsen("login_date")
        ),
        key=["customer_id"],
        by=["course_id", "login_date"],
        aggregates=_sums("timed", "minutes"),
    )
    if cutoffs.days:
        course_means = _compute_course_means(
            cutoffs.spread(course_totals, "login_date"), cutoffs.keys
        )
    else:
        course_means = course_totals.select(
            "course_id", safe_divide("minutes", "timed").alias("course_mean")
        )
    included_logins = logins if with_usage else logins.where("customer_id IS NOT NULL")
    marked_logins = mark_halves(
        included_logins,
        "login_date",
        "login_id",
        hot_keys,
        cutoffs,
        count_ids=with_usage,
    )
    usage_aggregates = map(F.expr, _USAGE_SUMS if with_usage else ())
    totals = (
        with_session_columns(marked_logins, weight="events")
        .join(course_means, [*cutoffs.keys, "course_id"], "left")
        .groupBy(*cutoffs.keys, "customer_id")
        .agg(*_engagement_aggregates(), *_duration_aggregates(), *usage_aggregates)
    )
    return with_half_means(totals, "duration")


def rating_trend(purchases: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compute the mean course rating in the early and late halves of each customer's purchases.

    The split includes unrated purchases. A course bought twice counts its ratings twice.
    """
    features = build_course_features(purchases, assessments.where("rating IS NOT NULL"))
    rated_customers = features.where("early_rating_count + late_rating_count > 0")
    return rated_customers.select("customer_id", "early_avg_rating", "late_avg_rating")


def build_course_features(
    purchases: DataFrame, assessments: DataFrame, cutoffs: Cutoffs = WHOLE_HISTORY
) -> DataFrame:
    """Compute ``learning_behavior`` and ``rating_trend`` per snapshot in one pass over both tables.

    Assessments have no date, so a snapshot includes those of the courses bought by its cutoff.
    Both sides are aggregated to one row per enrolment before the join, so repeat purchases and
    retakes multiply counts instead of causing join fan-out.
    """
    events = purchases.drop("amount_paid")
    hot_keys = find_hot_keys(purchases, ["customer_id"])
    marked_purchases = mark_halves(
        events, "purchase_date", "purchase_id", hot_keys, cutoffs
    )
    purchase_counts = marked_purchases.groupBy(*cutoffs.keys, *ENROLMENT_KEY).agg(
        F.sum("events").alias("events"), F.sum("early_events").alias("early_events")
    )
    assessment_totals = aggregate_assessments(assessments, ENROLMENT_KEY)
    totals = (
        assessment_totals.join(
            purchase_counts, ENROLMENT_KEY, "inner" if cutoffs.days else "left"
        )
        .groupBy(*cutoffs.keys, "customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in _ASSESSMENT_SUMS),
            *_half_aggregates("rating", total="rating_total", count="rating_count"),
        )
    )
    features = totals.select("*", *learning_means()).drop(*_ASSESSMENT_SUMS)
    return with_half_means(features, "rating", unit=100)


def with_session_columns(logins: DataFrame, weight: str = "1") -> DataFrame:
    """Add the ``aggregate_study_time`` columns, counting each login row as ``weight`` sessions."""
    return logins.selectExpr(
        "*",
        f"{weight} AS sessions",
        f"IF(login_duration IS NULL, 0, {weight}) AS timed",
        f"login_duration * {weight} AS minutes",
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _compute_course_means(
    study_time: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each course's mean session duration as ``course_mean``.

    The result is materialized so that the join back to the sessions is planned on its actual size.
    """
    by_course = study_time.where("course_id IS NOT NULL").groupBy(
        *group_cols, "course_id"
    )
    return materialize(
        by_course.agg(
            safe_divide(F.sum("minutes"), F.sum("timed")).alias("course_mean")
        )
    )


def _engagement_aggregates() -> list[Column]:
    mean_of_ratios = F.expr(
        "try_divide(sum(try_divide(minutes, course_mean)), sum(IF(course_mean != 0, timed, 0)))"
    )
    # Cast to ten decimals first to remove floating-point error, so ties round away from zero.
    return [
        F.expr("sum(sessions) FILTER (WHERE course_id IS NOT NULL) AS total_sessions"),
        mean_of_ratios.cast("decimal(38,10)")
        .try_cast("decimal(18,2)")
        .alias("engagement_ratio"),
    ]


def _duration_aggregates() -> list[Column]:
    return _half_aggregates(
        "duration", total="login_duration", count="int(login_duration IS NOT NULL)"
    )


def _half_aggregates(metric: str, **exprs: str) -> list[Column]:
    """Sum each per-event expression over the early and late halves from ``mark_halves``."""
    weights = {"early": "early_events", "late": "(events - early_events)"}
    return [
        F.expr(f"sum({expr} * {weight}) AS {half}_{metric}_{suffix}")
        for half, weight in weights.items()
        for suffix, expr in exprs.items()
    ]


def with_half_means(totals: DataFrame, metric: str, unit: int = 1) -> DataFrame:
    """Add the early and late means from their counts and totals, which are scaled by ``unit``."""
    return totals.selectExpr(
        "*",
        *(
            f"try_divide({half}_{metric}_total, {half}_{metric}_count * {unit}) AS {half}_avg_{metric}"
            for half in ("early", "late")
        ),
    )
