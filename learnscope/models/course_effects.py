"""Course ratings adjusted for rater bias.

The model is rating = mean + customer effect + course effect, with a ridge penalty on all effects.
Given the course effects, each customer's effect has a closed form. Substituting it leaves a linear
system over the courses alone, which conjugate gradient solves in a few passes over the ratings.
All vectors stay in DataFrames; only dot products are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from learnscope.functions.exact import to_hundredths, safe_divide
from learnscope.operators.frames import union_by_name
from learnscope.session import cached
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize, scratch_scope

_MAX_ITERATIONS = 500
_RELATIVE_TOLERANCE = 1e-9


def compute_adjusted_ratings(assessments: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each course's rating count, mean and adjusted rating (global mean + course effect)."""
    ratings = (
        assessments.dropna(subset=[*ENROLMENT_KEY, "rating"])
        .groupBy(*ENROLMENT_KEY)
        .agg(count("*").alias("times"), F.sum(to_hundredths("rating")).alias("total"))
        .withColumn(
            "pull", col("times") / (F.sum("times").over(_customer_window()) + penalty)
        )
    )
    with cached(ratings), scratch_scope(ratings.sparkSession) as scratch:
        global_mean = (
            ratings.agg(safe_divide(F.sum("total"), F.sum("times") * 100)).first()[0]
            or 0.0
        )
        course_effects = scratch.keep(
            materialize(
                _solve_conjugate_gradient(
                    ratings, _initialise_solver_state(ratings, global_mean, penalty)
                )
            )
        )
    adjusted_rating = (col("effect") + global_mean).alias("adjusted_rating")
    return course_effects.select(
        "course_id", "ratings", "average_rating", adjusted_rating
    )


def _customer_window() -> WindowSpec:
    """Return a window over each customer's rated courses, matching the cached partitioning."""
    return Window.partitionBy("customer_id")


def _initialise_solver_state(
    ratings: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Start with zero course effects and the residual left after removing customer effects."""
    centred_total = col("total") / 100 - col("times") * global_mean
    return (
        ratings.withColumn(
            "unexplained",
            centred_total - col("pull") * F.sum(centred_total).over(_customer_window()),
        )
        .groupBy("course_id")
        .agg(
            F.sum("times").alias("ratings"),
            safe_divide(F.sum("total"), F.sum("times") * 100).alias("average_rating"),
            (F.sum("times") + penalty).alias("weight"),
            lit(0.0).alias("effect"),
            F.sum("unexplained").alias("residual"),
        )
        .withColumn("direction", expr("residual / weight"))
    )


def _solve_conjugate_gradient(ratings: DataFrame, state: DataFrame) -> DataFrame:
    """Solve for the course effects by conjugate gradient, with ``weight`` as the preconditioner."""
    state = materialize(state)
    if state.isEmpty():
        return state
    tolerance = None
    for _ in range(_MAX_ITERATIONS):
        dot_products = Observation()
        state = materialize(
            _with_matrix_vector_product(ratings, state).observe(
                dot_products,
                expr("sum(residual * residual / weight) AS error"),
                expr("sum(direction * response) AS curvature"),
                expr("sum(residual * response / weight) AS overlap"),
                expr("sum(response * response / weight) AS spread"),
            )
        )
        error, curvature, cross_term, response_norm_sq = (
            dot_products.get[name]
            for name in ("error", "curvature", "overlap", "spread")
        )
        if error == 0:
            return state
        tolerance = tolerance or error * _RELATIVE_TOLERANCE**2
        step_size = error / curvature
        next_error = (
            error - 2 * step_size * cross_term + step_size**2 * response_norm_sq
        )
        residual = col("residual") - step_size * col("response")
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": residual,
                "direction": residual / col("weight")
                + next_error / error * col("direction"),
            }
        ).drop("response")
        if next_error <= tolerance:
            return state
    raise RuntimeError(
        f"the course effects did not converge in {_MAX_ITERATIONS} passes"
    )


def _with_matrix_vector_product(ratings: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``direction`` vector."""
    customer_direction_sum = F.sum(expr("times * direction")).over(_customer_window())
    customer_terms = ratings.join(
        state.select("course_id", "direction"), "course_id", "left"
    ).select("course_id", (col("pull") * customer_direction_sum).alias("absorbed"))
    passthrough_cols = [
        F.max(name).alias(name) for name in state.columns if name != "course_id"
    ]
    response = expr("max(weight * direction) - sum(absorbed) AS response")
    return (
        union_by_name([state, customer_terms])
        .groupBy("course_id")
        .agg(*passthrough_cols, response)
    )
