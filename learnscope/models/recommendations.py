"""Next-course recommendations based on course-to-course purchase transitions.

A course's score is the probability that it is bought next, given the customer's latest course: the
observed transition rate, smoothed towards the course's overall popularity. Only consecutive
purchases are paired, so the cost is linear rather than quadratic in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    row_number,
)

from learnscope.operators.frames import union_by_name
from learnscope.operators.ranking import with_row_number
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize

# Weight of the popularity prior, as a pseudo-count of transitions from a course.
_PRIOR_STRENGTH = 20


def recommend_courses(
    purchases: DataFrame, courses: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Return each buyer's top unowned courses per ``predictor`` ("model" and "best_sellers").

    ``bought_later`` indicates whether the customer bought the course after the cutoff.
    """
    valid_purchases = purchases.dropna(subset=["customer_id", "purchase_date"]).join(
        courses, "course_id", "left_semi"
    )
    owned_courses = materialize(
        _with_next_course(valid_purchases.where(col("purchase_date") <= cutoff))
    )
    holdout_purchases = (
        valid_purchases.where(col("purchase_date") > cutoff)
        .select(*ENROLMENT_KEY)
        .distinct()
    )
    union_inputs = [
        _generate_candidates(owned_courses, courses, top_n),
        owned_courses.selectExpr(*ENROLMENT_KEY, "true AS is_owned"),
        holdout_purchases.withColumn("is_owned", lit(False)),
    ]
    candidates = (
        union_by_name(union_inputs)
        .repartition("customer_id")
        .groupBy(*ENROLMENT_KEY)
        .agg(*(F.max(name).alias(name) for name in ("score", "popularity", "is_owned")))
        .where("is_owned IS NOT TRUE")
        .selectExpr(
            *ENROLMENT_KEY,
            "is_owned IS FALSE AS bought_later",
            "stack(2, 'model', score, 'best_sellers', popularity) AS (predictor, score)",
        )
        .where("score IS NOT NULL")
    )
    return (
        candidates.withColumn("position", _rank_by_score("customer_id", "predictor"))
        .where(col("position") <= top_n)
        .select(
            "predictor", "customer_id", "position", "course_id", "score", "bought_later"
        )
    )


def count_recommendation_hits(recommendations: DataFrame) -> DataFrame:
    """Count each predictor's recommendations and how many of them were bought later."""
    return recommendations.groupBy("predictor").agg(
        count("*").alias("offers"), count_if("bought_later").alias("hits")
    )


def _generate_candidates(
    owned_courses: DataFrame, courses: DataFrame, top_n: int
) -> DataFrame:
    """Generate scored candidates for each buyer from course transitions and best sellers.

    For a customer who owns k courses, the best unowned ones are within the first top_n + k of each
    ranking, so truncating the rankings there does not change the result.
    """
    best_sellers = materialize(_rank_best_sellers(owned_courses, courses))
    transitions = materialize(_rank_next_courses(owned_courses, best_sellers))
    candidate_ranks = owned_courses.where("next_course IS NULL").selectExpr(
        "customer_id",
        "course_id AS latest",
        f"explode(sequence(1, owns + {top_n})) AS place",
    )
    transition_candidates = candidate_ranks.join(
        transitions, ["latest", "place"]
    ).select(*ENROLMENT_KEY, "score")
    popularity_candidates = (
        candidate_ranks.join(best_sellers, "place")
        .join(
            transitions.where("place = 1").select("latest", "steps"), "latest", "left"
        )
        .selectExpr(
            *ENROLMENT_KEY,
            "popularity",
            f"{_smoothed_rate_sql('0', 'coalesce(steps, 0)')} AS score",
        )
    )
    return union_by_name([transition_candidates, popularity_candidates])


def _rank_by_score(*partition_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "course_id")
    )


def _smoothed_rate_sql(count_expr: str, total_expr: str) -> str:
    return f"({count_expr} + {_PRIOR_STRENGTH} * popularity) / ({total_expr} + {_PRIOR_STRENGTH})"


def _with_next_course(purchases: DataFrame) -> DataFrame:
    """Pair each owned course with the next one bought; window size is bounded by the catalogue."""
    customer_window = Window.partitionBy("customer_id")
    return (
        purchases.groupBy(*ENROLMENT_KEY)
        .agg(F.min("purchase_date").alias("since"))
        .select(
            *ENROLMENT_KEY,
            lead("course_id")
            .over(customer_window.orderBy("since", "course_id"))
            .alias("next_course"),
            count("*").over(customer_window).alias("owns"),
        )
    )


def _rank_best_sellers(owned_courses: DataFrame, courses: DataFrame) -> DataFrame:
    """Rank every course in the catalogue by its share of all enrolments."""
    total_enrolments = owned_courses.agg(greatest(count("*"), lit(1))).scalar()
    shares = courses.join(
        owned_courses.groupBy("course_id").count(), "course_id", "left"
    ).select(
        "course_id", (coalesce("count", lit(0)) / total_enrolments).alias("popularity")
    )
    ranked = with_row_number(shares, [desc("popularity"), "course_id"])
    return ranked.selectExpr("course_id", "popularity", "position AS place")


def _rank_next_courses(owned_courses: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Rank the observed transitions from each ``latest`` course by score."""
    return (
        owned_courses.selectExpr("course_id AS latest", "next_course AS course_id")
        .groupBy("latest", "course_id")
        .agg(count("*").alias("taken"))
        .join(best_sellers.drop("place"), "course_id")
        .withColumn("steps", F.sum("taken").over(Window.partitionBy("latest")))
        .withColumn("score", expr(_smoothed_rate_sql("taken", "steps")))
        .withColumn("place", _rank_by_score("latest"))
    )
