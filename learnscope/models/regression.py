"""Training and evaluation of generalised linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, expr, greatest, lit

from learnscope.operators.frames import create_literal_df
from learnscope.session import cached, run_in_parallel

# A small ridge penalty that keeps constant or duplicate features from breaking the fit.
_RIDGE_PENALTY = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    ``features`` are non-null SQL expressions. With no training rows, the probability is 0.5.
    """
    log_odds = _fit_linear_predictor(
        train_df, features, label, weight="1", family="binomial"
    )
    return 1 / (1 + exp(-log_odds))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str
) -> Column:
    """Fit a weighted least-squares regression and return its prediction, floored at 0."""
    return greatest(
        _fit_linear_predictor(train_df, features, label, weight, "gaussian"), lit(0.0)
    )


def _fit_linear_predictor(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str, family: str
) -> Column:
    """Fit a GLM and return its linear predictor. IRLS needs few passes and uses no randomness."""
    if train_df.isEmpty():
        return lit(0.0)
    feature_cols = [expr(f"double({feature})") for feature in features]
    examples = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        expr(f"double({label}) AS label"),
        expr(f"double({weight}) AS weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    with cached(examples):
        model = estimator.fit(examples)
    # The last digits depend on task completion order, so round them off for reproducible results.
    intercept, *coefficients = (
        round(float(c), 8) for c in (model.intercept, *model.coefficients)
    )
    return sum(
        (col * coef for col, coef in zip(feature_cols, coefficients)), lit(intercept)
    )


def compute_roc_auc(
    df: DataFrame, label: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Compute each predictor's exact ROC AUC, which is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    has_both_classes = df.select(label).distinct().count() == 2

    def evaluate_predictor(name: str) -> tuple[str, float | None]:
        score = predictors[name]
        scored = df.selectExpr(f"double({label}) AS label", f"double({score}) AS score")
        return name, evaluator.copy().evaluate(scored) if has_both_classes else None

    auc_rows = run_in_parallel(
        df.sparkSession, *(partial(evaluate_predictor, name) for name in predictors)
    )
    return create_literal_df(
        df.sparkSession, auc_rows, "predictor string, area_under_roc double"
    )


def compute_rmse(
    df: DataFrame, label_col: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute the root mean squared error of each named predictor."""
    errors = df.select(
        *(
            (prediction - F.col(label_col)).cast("double").alias(name)
            for name, prediction in predictors.items()
        )
    )
    rmse = errors.agg(
        *(expr(f"sqrt(avg({name} * {name})) AS {name}") for name in predictors)
    )
    return rmse.unpivot([], list(predictors), "predictor", "root_mean_squared_error")
