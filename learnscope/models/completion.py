"""Course completion prediction from the first two weeks of study activity after purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from learnscope.models import regression
from learnscope.operators.frames import union_by_name
from learnscope.operators.measures import with_course
from learnscope.operators.skew import join_lookup
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize

EARLY_DAYS = 14

# The last two features are leave-one-out target encodings of the customer and course. Each training
# enrolment contributes +1 if completed and -1 otherwise, and the row's own outcome is excluded. The
# smoothing constants shrink estimates based on few enrolments toward zero.
_FEATURES = (
    "ln(1 + greatest(early_minutes, 0))",
    "ln(1 + greatest(second_week_minutes, 0))",
    "ln(1 + greatest(early_minutes, 0) / greatest(early_sessions, 1))",
    "ln(1 + early_sessions)",
    "early_days",
    "int(early_sessions = 0)",
    "ln(1 + greatest(course_price, 0))",
    "(customer_record - own_record) / (customer_trials - abs(own_record) + 3)",
    "(course_record - own_record) / (course_trials - abs(own_record) + 30)",
)


def predict_completion(
    courses: DataFrame,
    purchases: DataFrame,
    assessments: DataFrame,
    logins: DataFrame,
    split_date: date,
) -> DataFrame:
    """Train on enrolments that start before ``split_date`` and predict completion for the rest."""
    enrolments = materialize(_build_enrolments(purchases, assessments, split_date))
    course_stats = materialize(
        enrolments.groupBy("course_id").agg(
            expr("sum(own_record) AS course_record"),
            expr("sum(abs(own_record)) AS course_trials"),
        )
    )
    features_df = enrolments.join(
        _compute_early_study_features(logins, enrolments), ENROLMENT_KEY, "left"
    ).fillna(0)
    examples = materialize(
        with_course(features_df.join(course_stats, "course_id"), courses)
    )
    is_training = col("start") < split_date
    probability = regression.fit_logistic_regression(
        examples.where(is_training), _FEATURES, "completed"
    )
    return examples.where(~is_training).select(
        *ENROLMENT_KEY,
        "early_minutes",
        "completed",
        probability.alias("completion_probability"),
    )


def evaluate_completion_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the completion model and a baseline using only ``early_minutes``."""
    predictors = {"model": "completion_probability", "early_minutes": "early_minutes"}
    return regression.compute_roc_auc(predictions, "completed", predictors)


def _build_enrolments(
    purchases: DataFrame, assessments: DataFrame, split_date: date
) -> DataFrame:
    """Return each enrolment's start date, outcome and customer-level completion statistics."""
    events = union_by_name([purchases, assessments]).dropna(subset=ENROLMENT_KEY)
    training_outcome = when(
        col("start") < split_date, expr("IF(completed, 1, -1)")
    ).otherwise(0)
    customer_window = Window.partitionBy("customer_id")
    return (
        events.groupBy(*ENROLMENT_KEY)
        .agg(
            F.min("purchase_date").alias("start"),
            expr("count(completion_date) > 0 AS completed"),
        )
        .where("start IS NOT NULL")
        .withColumn("own_record", training_outcome)
        .withColumn("customer_record", F.sum("own_record").over(customer_window))
        .withColumn("customer_trials", F.sum(F.abs("own_record")).over(customer_window))
    )


def _compute_early_study_features(
    logins: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Compute study activity features over the first ``EARLY_DAYS`` days of each enrolment."""
    start_dates = enrolments.select(*ENROLMENT_KEY, "start")
    return join_lookup(
        logins, start_dates, ENROLMENT_KEY, "inner", then=_aggregate_early_logins
    )


def _aggregate_early_logins(logins: DataFrame) -> DataFrame:
    """Aggregate early logins per enrolment, filtering first so only those rows are deduplicated."""
    return (
        logins.withColumn("day", datediff("login_date", "start"))
        .where(col("day").between(0, EARLY_DAYS - 1))
        .distinct()
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("login_duration").alias("early_minutes"),
            expr("sum(login_duration) FILTER (WHERE day >= 7) AS second_week_minutes"),
            count("*").alias("early_sessions"),
            expr("bit_count(bit_or(shiftleft(1, day))) AS early_days"),
        )
    )
