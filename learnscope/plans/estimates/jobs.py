"""Jobs that trade a small, known error for far less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnscope.operators import rfm, sketches
from learnscope.sources.output import Output
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score frequency and spend using quintile cut points, so tied values get the same score.

    Writes the cut points so that new buyers can be scored without re-ranking existing ones.
    """
    buyer_totals = materialize(
        rfm.drop_null_buyer(rfm.aggregate_buyer_totals(Shop(spark, data_dir).purchases))
    )
    writer = Output.at(spark, out_dir, "approx_rfm_scores")
    cut_points = writer.write("quintile_cuts", sketches.quintile_cuts(buyer_totals))
    return sketches.score_by_cut_points(buyer_totals, cut_points)


def approx_active_learners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct learners per course and period to about 1%, without shuffling the logins.

    Writes one small sketch per month and course, and derives every period's estimate from them.
    """
    writer = Output.at(spark, out_dir, "approx_active_learners")
    monthly_sketches = sketches.learner_sketches(Shop(spark, data_dir).logins)
    return sketches.estimate_active_learners(
        writer.write("learner_sketches", monthly_sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session length per course from a histogram."""
    return sketches.compute_session_quantiles(Shop(spark, data_dir).logins)


def heavy_login_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: accounts with at least ``share`` of all logins, usually schools or bots."""
    return sketches.heavy_accounts(Shop(spark, data_dir).logins, share)
