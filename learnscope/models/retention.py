"""A Cox proportional-hazards model relating a buyer's early activity to time to repurchase.

Each Newton step is one aggregation grouped by survival time in days. Only those sums are collected
to the driver, and their number is bounded by the date range.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    least,
    lit,
    log1p,
)

from learnscope.functions.exact import decimal_mean
from learnscope.models.segment_clusters import standardize
from learnscope.operators.frames import create_literal_df, union_by_name
from learnscope.operators.skew import join_lookup
from learnscope.sources.storage import materialize, scratch_scope

COVARIATES = ("purchases", "sessions", "completions", "duration", "rating")

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-7


def build_early_activity_features(
    purchases: DataFrame,
    assessments: DataFrame,
    logins: DataFrame,
    as_of: date,
    window_days: int = 90,
) -> DataFrame:
    """Compute ``COVARIATES`` over each buyer's first ``window_days``, if ended before ``as_of``.

    ``repurchased`` flags a purchase after that window. ``waited`` is the number of days from the
    end of the window to that purchase, right-censored at ``as_of``.
    """
    events = union_by_name(
        [
            purchases.selectExpr("customer_id", "purchase_date AS day", "purchase_id"),
            logins.selectExpr(
                "customer_id", "login_date AS day", "login_id", "login_duration"
            ),
            assessments.selectExpr(
                "customer_id", "completion_date AS day", "assessment_id", "rating"
            ),
        ]
    )
    observation_windows = (
        purchases.groupBy("customer_id")
        .agg(F.min("purchase_date").alias("start"))
        .withColumn("end", date_add(least("start", lit(as_of)), window_days - 1))
        .where(col("end") < as_of)
    )

    def aggregate_features(df: DataFrame) -> DataFrame:
        next_purchase_date = expr("min(day) FILTER (WHERE day > end)")
        return (
            df.where("day >= start AND (day <= end OR purchase_id IS NOT NULL)")
            .distinct()
            .groupBy("customer_id", "end")
            .agg(
                expr(
                    "ln(1 + count(purchase_id) FILTER (WHERE day <= end)) AS purchases"
                ),
                log1p(count("login_id")).alias("sessions"),
                log1p(count("assessment_id")).alias("completions"),
                avg("login_duration").alias("duration"),
                decimal_mean("rating").alias("rating"),
                next_purchase_date.isNotNull().alias("repurchased"),
                datediff(coalesce(next_purchase_date, lit(as_of)), "end").alias(
                    "waited"
                ),
            )
        )

    past_events = events.where(col("day") <= as_of).dropna(subset="customer_id")
    return join_lookup(
        past_events, observation_windows, ["customer_id"], "inner", aggregate_features
    ).drop("end")


def fit_hazard_ratios(features: DataFrame) -> DataFrame:
    """Estimate the repurchase hazard ratio per standard deviation of each covariate.

    ``features`` is the output of ``build_early_activity_features``. The fit maximises the partial
    log-likelihood, with Breslow's method for ties, minus half the sum of the squared coefficients.
    This L2 penalty keeps estimates finite when a covariate is constant or a perfect predictor.
    """
    with scratch_scope(features.sparkSession):
        features = standardize(materialize(features), COVARIATES)
        counts = features.agg(count("*"), count_if("repurchased")).first()
        coefficients, neg_hessian = _maximise_likelihood(features)
    std_errors = np.sqrt(np.diag(np.linalg.inv(neg_hessian)))
    rows = [
        (*row, *counts) for row in zip(COVARIATES, np.exp(coefficients), std_errors)
    ]
    schema = "factor string, hazard_ratio double, std_error double, buyers long, repurchased long"
    return create_literal_df(features.sparkSession, rows, schema)


def _maximise_likelihood(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton's method with step halving; return the coefficients and the negative Hessian."""
    coefficients = step = np.zeros(len(COVARIATES))
    best_value = -np.inf
    for _ in range(_MAX_ITERATIONS):
        value, gradient, neg_hessian = _objective(features, coefficients + step)
        if not best_value - 1e-10 * abs(best_value) <= value < np.inf:
            step = step / 2
            continue
        coefficients = coefficients + step
        best_value = value
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients + step, neg_hessian
    raise RuntimeError(
        f"the hazard ratios did not converge in {_MAX_ITERATIONS} passes"
    )


def _objective(
    features: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the penalised log-likelihood, its gradient and its negative Hessian."""
    terms = ("1D", *COVARIATES)
    risk_expr = f"exp({' + '.join(f'{name} * ({c!r}D)' for name, c in zip(COVARIATES, coefficients.tolist()))})"
    agg_exprs = [f"sum(IF(repurchased, {term}, 0))" for term in terms]
    agg_exprs += [
        f"sum(risk * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    ]
    sums_by_time = (
        features.withColumn("risk", expr(risk_expr))
        .groupBy("waited")
        .agg(*map(expr, agg_exprs))
    )
    sums = np.array(sorted(sums_by_time.collect(), reverse=True)).reshape(
        -1, len(agg_exprs) + 1
    )[:, 1:]

    has_events, num_terms = sums[:, 0] > 0, len(terms)
    event_counts = sums[has_events, 0]
    event_covariate_sums = sums[:, 1:num_terms].sum(axis=0)
    risk_set_sums = np.zeros((len(event_counts), num_terms, num_terms))
    row_idx, col_idx = np.triu_indices(num_terms)
    risk_set_sums[:, row_idx, col_idx] = risk_set_sums[:, col_idx, row_idx] = sums[
        :, num_terms:
    ].cumsum(axis=0)[has_events]
    moments = risk_set_sums / risk_set_sums[:, :1, :1]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    return (
        event_covariate_sums @ coefficients
        - event_counts @ np.log(risk_set_sums[:, 0, 0])
        - coefficients @ coefficients / 2,
        event_covariate_sums - event_counts @ means - coefficients,
        np.tensordot(event_counts, covariances, 1) + np.eye(len(coefficients)),
    )
