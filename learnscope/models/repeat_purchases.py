"""The BG/NBD model of repeat purchases, with time in days.

A customer buys at a constant rate, drawn from Gamma(r, alpha), and after each repeat purchase
churns permanently with a probability drawn from Beta(a, b). The log-likelihood is summed on the
executors for many candidate parameter sets per pass, so Newton's method needs about ten passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    log1p,
    pandas_udf,
    when,
)

from learnscope.sources.storage import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BgNbdParameters(NamedTuple):
    """Parameters of the Gamma(r, alpha) purchase rate and the Beta(a, b) churn probability."""

    r: float
    alpha: float
    a: float
    b: float


# Use multiple starting points because the likelihood can have several maxima on small datasets.
_INITIAL_GUESSES = (
    BgNbdParameters(1.0, 100.0, 1.0, 3.0),
    BgNbdParameters(0.2, 10.0, 0.1, 5.0),
    BgNbdParameters(5.0, 200.0, 0.3, 0.3),
)

# Optimisation runs in log space. With at most one purchase a day, alpha stays far above e**-6.
_LOWER_BOUNDS = np.array([-20.0, -6.0, -20.0, -20.0])
_UPPER_BOUND = 25.0
_STEP_SIZES = np.array([2.0, 1.0, 0.3, 0.03])
_MAX_STEP_SIZE = 2.0
_FINITE_DIFFERENCE_STEP = 1e-3
_MIN_IMPROVEMENT = 1e-7
_MAX_ITERATIONS = 200

# Central-difference stencil: the centre, then forward and backward offsets per axis and axis pair.
_AXIS_PAIRS = [(i, j) for i, j in product(range(4), repeat=2) if i <= j]
_DIRECTIONS = np.array([np.isin(range(4), pair) for pair in _AXIS_PAIRS], dtype=float)
_STENCIL = _FINITE_DIFFERENCE_STEP * np.vstack([np.zeros(4), _DIRECTIONS, -_DIRECTIONS])


def build_purchase_histories(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's frequency (repeat purchase days), recency and age.

    Recency (``last_day``) and age are the days from the first purchase to the last purchase and to
    ``as_of``, respectively.
    """
    first_purchase_date = F.min("purchase_date")
    return (
        purchases.where(isnotnull("customer_id") & (col("purchase_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            (count_distinct("purchase_date") - 1).alias("frequency"),
            datediff(F.max("purchase_date"), first_purchase_date).alias("last_day"),
            datediff(lit(as_of), first_purchase_date).alias("age"),
        )
    )


def fit(histories: DataFrame) -> BgNbdParameters:
    """Fit the parameters to the output of ``build_purchase_histories`` by maximum likelihood."""
    num_partitions = histories.sparkSession.sparkContext.defaultParallelism
    history_counts = histories.groupBy("frequency", "last_day", "age").count()
    history_counts = materialize(
        history_counts.repartition(num_partitions, "last_day", "age")
    )
    if history_counts.isEmpty():
        return _INITIAL_GUESSES[0]
    log_parameters = np.log(_INITIAL_GUESSES)
    best_log_likelihoods = np.full(len(log_parameters), -np.inf)
    candidates_by_start = {
        start_idx: log_parameters[[start_idx]]
        for start_idx in range(len(log_parameters))
    }
    for _ in range(_MAX_ITERATIONS):
        stencil_points = (
            np.stack(list(candidates_by_start.values()))[:, :, None, :] + _STENCIL
        )
        evaluations = zip(
            list(candidates_by_start.items()),
            _mean_log_likelihood(history_counts, stencil_points),
        )
        for (start_idx, candidates), log_likelihoods in evaluations:
            best_idx = log_likelihoods[:, 0].argmax()
            improvement = log_likelihoods[best_idx, 0] - best_log_likelihoods[start_idx]
            if improvement > 0:
                log_parameters[start_idx], best_log_likelihoods[start_idx] = (
                    candidates[best_idx],
                    log_likelihoods[best_idx, 0],
                )
            if improvement > _MIN_IMPROVEMENT:
                next_candidates = log_parameters[start_idx] + np.outer(
                    _STEP_SIZES, _newton_step(log_likelihoods[best_idx])
                )
                candidates_by_start[start_idx] = next_candidates.clip(
                    _LOWER_BOUNDS, _UPPER_BOUND
                )
            else:
                del candidates_by_start[start_idx]
        if not candidates_by_start:
            return BgNbdParameters(
                *np.exp(log_parameters[best_log_likelihoods.argmax()]).tolist()
            )
    raise RuntimeError(f"the BG/NBD fit did not converge in {_MAX_ITERATIONS} passes")


def predict(
    histories: DataFrame, parameters: BgNbdParameters, horizon_days: int = 90
) -> DataFrame:
    """Add the parameters, probability of being active and expected purchase days in the horizon."""
    r, alpha, a, b = parameters
    frequency, age = col("frequency"), col("age")
    log_age_ratio = log1p((age - col("last_day")) / (alpha + col("last_day")))
    churn_odds = a / (b + (frequency - 1)) * exp((r + frequency) * log_age_ratio)
    p_alive = when(frequency == 0, 1.0).otherwise(1 / (1 + churn_odds))

    @pandas_udf("double")
    def expected_if_active_udf(frequency: pd.Series, age: pd.Series) -> pd.Series:
        expected = _expected_purchases_if_active(
            frequency.to_numpy(), age.to_numpy(), parameters, horizon_days
        )
        return pd.Series(expected)

    return histories.select(
        "*",
        *(lit(value).alias(name) for name, value in parameters._asdict().items()),
        p_alive.alias("p_alive"),
        (p_alive * expected_if_active_udf(frequency, age)).alias("expected_purchases"),
    )


def _mean_log_likelihood(
    history_counts: DataFrame, log_parameters: np.ndarray
) -> np.ndarray:
    """Evaluate all candidate parameter sets in one pass; each task emits one sum per candidate."""
    candidates = np.exp(log_parameters).reshape(-1, 4)

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, num_buyers = np.zeros(len(candidates)), 0
        for batch in batches:
            *history, count = (
                batch[["frequency", "last_day", "age", "count"]].to_numpy().T
            )
            totals += [
                np.sum(count * _log_likelihood(*history, BgNbdParameters(*candidate)))
                for candidate in candidates
            ]
            num_buyers += count.sum()
        yield pd.DataFrame(
            {"trial": range(len(candidates)), "total": totals, "buyers": num_buyers}
        )

    partial_sums = history_counts.mapInPandas(
        sum_partition, "trial long, total double, buyers long"
    )
    means = (
        partial_sums.groupBy("trial").agg(expr("sum(total) / sum(buyers)")).collect()
    )
    return np.reshape([mean for _, mean in sorted(means)], log_parameters.shape[:-1])


def _log_likelihood(
    frequency: np.ndarray,
    recency: np.ndarray,
    age: np.ndarray,
    parameters: BgNbdParameters,
) -> np.ndarray:
    """Compute the log-likelihood of each purchase history.

    For integer frequencies, the gamma and beta functions reduce to a cumulative product.
    """
    r, alpha, a, b = parameters
    k = np.arange(frequency.max())
    log_products = np.append(0, np.cumsum(np.log(r + k) - np.log1p(a / (b + k))))

    def log_time_term(day: np.ndarray) -> np.ndarray:
        return -r * np.log1p(day / alpha) - frequency * np.log(alpha + day)

    log_churn_term = log_time_term(recency) + np.log(
        a / (b + np.maximum(frequency - 1, 0))
    )
    return log_products[frequency] + np.logaddexp(
        log_time_term(age), np.where(frequency > 0, log_churn_term, -np.inf)
    )


def _newton_step(stencil_values: np.ndarray) -> np.ndarray:
    """Compute an ascent step from the values on ``_STENCIL``, even in non-concave regions."""
    forward, backward = np.split(stencil_values[1:], 2)
    first_derivs = dict(
        zip(_AXIS_PAIRS, (forward - backward) / (2 * _FINITE_DIFFERENCE_STEP))
    )
    second_derivs = dict(
        zip(
            _AXIS_PAIRS,
            (forward + backward - 2 * stencil_values[0]) / _FINITE_DIFFERENCE_STEP**2,
        )
    )
    hessian = np.zeros((4, 4))
    for i, j in _AXIS_PAIRS:
        hessian[i, j] = (
            second_derivs[i, j]
            if i == j
            else (second_derivs[i, j] - second_derivs[i, i] - second_derivs[j, j]) / 2
        )
    eigenvalues, eigenvectors = np.linalg.eigh(hessian, UPLO="U")
    step_lengths = (
        eigenvectors.T
        @ [first_derivs[i, i] for i in range(4)]
        / np.maximum(np.abs(eigenvalues), 1e-8)
    )
    return eigenvectors @ step_lengths.clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)


def _expected_purchases_if_active(
    frequency: np.ndarray,
    age: np.ndarray,
    parameters: BgNbdParameters,
    horizon_days: int,
) -> np.ndarray:
    """Sum, over k, the probability that a k-th purchase occurs in the horizon before churn.

    Ignoring churn, the purchase count is negative binomial. Unlike the usual hypergeometric
    formula, this series has only positive terms and no pole at a = 1.
    """
    r, alpha, a, b = parameters
    horizon_fraction = horizon_days / (alpha + age + horizon_days)
    pmf = np.exp((r + frequency) * np.log1p(-horizon_fraction))
    tail_prob = 1 - pmf
    survival_prob = np.ones(len(age))
    expected, k = np.zeros(len(age)), 0
    while np.any(tail_prob * survival_prob > 1e-8 * (1 - horizon_fraction)):
        expected += tail_prob * survival_prob
        survival_prob *= (b + frequency + k) / (a + b + frequency + k)
        pmf *= horizon_fraction * (r + frequency + k) / (k + 1)
        tail_prob = np.where(pmf > 0, tail_prob - pmf, 0)
        k += 1
    return expected
