"""Buyer churn prediction and spend forecasting, trained on historical outcomes.

Training examples are point-in-time feature snapshots at each earlier cutoff, labeled with the
outcome of the following period. Rows after the final cutoff are dropped first to prevent leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    last_day,
    lit,
    sequence,
)

from learnscope.functions.dates import month_end, month_diff
from learnscope.models import regression
from learnscope.operators.frames import union_by_name
from learnscope.operators.periods import with_month
from learnscope.operators.skew import aggregate_per_customer
from learnscope.sources.schemas import MONEY
from learnscope.sources.storage import get_input_bytes, materialize
from learnscope.task_sizes import bounded_tasks

_RECENT_MONTHS = (1, 3, 6, 12)

_CHURN_FEATURES = (
    "ln(1 + days_since_purchase)",
    "least(days_since_purchase, 730) / 365",
    "ln(1 + days_as_buyer)",
    "ln(1 + coalesce(days_since_login, days_as_buyer))",
    "ln(purchases)",
    "ln(buying_months)",
    *(f"ln(1 + purchases_{months}m)" for months in _RECENT_MONTHS),
    *(f"ln(1 + logins_{months}m)" for months in _RECENT_MONTHS),
)

# Keep the model linear in past purchases and spend so that forecasts scale for team accounts.
_SPEND_FEATURES = (
    "exp(-days_since_purchase / 90)",
    "exp(-days_as_buyer / 180)",
    "coalesce(exp(-days_since_login / 60), 0)",
    "ln(1 + logins_3m)",
    "purchases * 180 / (days_as_buyer + 180)",
    "purchases_3m",
    "purchases_6m",
    "purchases_12m",
    "spend_12m / 100",
)


def predict_churn(purchases: DataFrame, logins: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's churn probability (no purchase in three months) and actual outcome."""
    training_df, scoring_df = _build_training_and_scoring_sets(
        purchases, logins, cutoff, months=3
    )
    probability = regression.fit_logistic_regression(
        training_df, _CHURN_FEATURES, "next_purchases = 0"
    )
    return _with_actuals(scoring_df, purchases, cutoff, months=3).select(
        "customer_id",
        isnull("actual_purchases").alias("lapsed"),
        probability.alias("lapse_probability"),
        "days_since_purchase",
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the churn model and a recency-only baseline."""
    predictors = {"model": "lapse_probability", "recency": "days_since_purchase"}
    return regression.compute_roc_auc(predictions, "lapsed", predictors)


def forecast_spend(purchases: DataFrame, logins: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each buyer's six-month spend, alongside actuals for the previous and next six months.

    Frequent buyers have higher variance, so they are down-weighted in the fit.
    """
    training_df, scoring_df = _build_training_and_scoring_sets(
        purchases, logins, cutoff, months=6
    )
    weight_expr = "1 / (2 + purchases_12m)"
    predicted_spend = regression.fit_linear_regression(
        training_df, _SPEND_FEATURES, "next_spend", weight_expr
    )
    return _with_actuals(scoring_df, purchases, cutoff, months=6).select(
        "customer_id",
        col("spend_6m").cast(MONEY).alias("previous_spend"),
        coalesce("actual_spend", lit(0)).cast(MONEY).alias("actual_spend"),
        predicted_spend.alias("predicted_spend"),
    )


def evaluate_spend_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute RMSE for the model and two baselines: per-buyer and mean previous spend."""
    predictors = {
        "model": col("predicted_spend"),
        "own_previous_spend": col("previous_spend"),
        "mean_previous_spend": forecasts.agg(avg("previous_spend")).scalar(),
    }
    return regression.compute_rmse(forecasts, "actual_spend", predictors)


def _build_training_and_scoring_sets(
    purchases: DataFrame, logins: DataFrame, cutoff: date, months: int
) -> tuple[DataFrame, DataFrame]:
    if cutoff != month_end(cutoff):
        raise ValueError(f"the cutoff must be the last day of a month, not {cutoff}")
    past_events = union_by_name(
        with_month(df.where(col(date_col) <= cutoff), date_col).where(
            "customer_id IS NOT NULL"
        )
        for df, date_col in ((purchases, "purchase_date"), (logins, "login_date"))
    )

    def build_histories(events: DataFrame) -> DataFrame:
        return _build_buyer_histories(
            _aggregate_monthly_activity(events), cutoff, months
        )

    with bounded_tasks(purchases.sparkSession, get_input_bytes(purchases, logins)):
        histories = materialize(aggregate_per_customer(past_events, build_histories))
    return histories.where(col("as_of") < cutoff), histories.where(
        col("as_of") == cutoff
    )


def _aggregate_monthly_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id", "month").agg(
        count("purchase_date").alias("purchases"),
        F.sum("amount_paid").alias("spend"),
        count("login_date").alias("logins"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.max("login_date").alias("last_login"),
    )


def _build_buyer_histories(activity: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Build features and next-period labels per buyer and period, back to their first purchase."""

    def build_sum_expr(metric: str, min_age: int, max_age: int) -> str:
        return f"coalesce(sum({metric}) FILTER (WHERE age BETWEEN {min_age} AND {max_age}), 0)"

    history_filter = "FILTER (WHERE age >= 0)"
    agg_exprs = [
        f"sum(purchases) {history_filter} AS purchases",
        f"count(first_purchase) {history_filter} AS buying_months",
        f"datediff(as_of, min(first_purchase) {history_filter}) AS days_as_buyer",
        f"datediff(as_of, max(last_purchase) {history_filter}) AS days_since_purchase",
        f"datediff(as_of, max(last_login) {history_filter}) AS days_since_login",
        *(
            f"{build_sum_expr(metric, 0, lookback - 1)} AS {metric}_{lookback}m"
            for metric in ("purchases", "logins")
            for lookback in _RECENT_MONTHS
        ),
        *(
            f"{build_sum_expr('spend', 0, lookback - 1)} AS spend_{lookback}m"
            for lookback in (6, 12)
        ),
        *(
            f"{build_sum_expr(metric, -months, -1)} AS next_{metric}"
            for metric in ("purchases", "spend")
        ),
    ]
    first_purchase_date = F.min("first_purchase").over(
        Window.partitionBy("customer_id")
    )
    return (
        activity.withColumn("tenure", month_diff(first_purchase_date, lit(cutoff)))
        .withColumn("back", explode(sequence(lit(0), "tenure", lit(months))))
        .withColumn("as_of", last_day(add_months(lit(cutoff), -col("back"))))
        .withColumn("age", month_diff("month", "as_of"))
        .groupBy("customer_id", "as_of")
        .agg(*map(expr, agg_exprs))
        .where("purchases > 0")
    )


def _with_actuals(
    buyers: DataFrame, purchases: DataFrame, cutoff: date, months: int
) -> DataFrame:
    purchase_date = col("purchase_date")
    actuals = (
        purchases.where(
            (purchase_date > cutoff) & (purchase_date <= month_end(cutoff, months))
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("actual_purchases"),
            F.sum("amount_paid").alias("actual_spend"),
        )
    )
    return buyers.join(actuals, "customer_id", "left")
