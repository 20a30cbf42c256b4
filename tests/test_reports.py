"""Tests for empty months, filters and row order in reports, using hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from learnscope import Shop
from learnscope.operators.sales_reports import (
    monthly_rating,
    compute_ratings_by_purchase_month,
)
from learnscope.plans.dashboards import jobs as dashboards
from learnscope.plans.profiles import jobs as profiles
from learnscope.plans.quality import jobs as quality
from learnscope.plans.scoring.jobs import segment_customers
from tests.support import assert_same_rows, collect_rows, make_table_df, write_shop


@pytest.fixture(scope="module")
def four_months(tmp_path_factory) -> str:
    """Write four months of data in which each sale has a revenue of 100 and a cost of 40.

    February has no sales, so no buyers are retained from February to March.
    """
    sales = [("u1", 1), ("u1", 1), ("u2", 1), ("u1", 3), ("u2", 4), ("u2", 4)]
    return write_shop(
        tmp_path_factory.mktemp("four_months"),
        courses=[("C1", "Ink", "Drawing", 100, 40)],
        purchases=[
            (f"P{n}", u, "C1", date(2024, m, 9), 100) for n, (u, m) in enumerate(sales)
        ],
        logins=[
            ("L1", "u1", "C1", "2024-01-09", 30),
            ("L2", "visitor", "C1", "2024-04-09", 10),
        ],
    )


@pytest.fixture(scope="module")
def report(spark, four_months, tmp_path_factory):
    """Return ``kpi_report`` bound to the April 30 segments: u1 is Hibernating and u2 is New."""
    segments_dir = str(tmp_path_factory.mktemp("segments"))
    segment_customers(spark, four_months, segments_dir, date(2024, 4, 30))
    return partial(dashboards.kpi_report, spark, four_months, segments_dir=segments_dir)


def test_empty_month_has_null_profit_and_sets_no_target(spark, four_months):
    monthly_df = dashboards.monthly_vs_target(spark, four_months).orderBy("month")
    assert collect_rows(
        monthly_df.select("total_profit", "previous_month_revenue", "revenue_target")
    ) == [
        (180, None, None),
        (None, 300, 330),
        (60, None, None),
        (120, 100, 110),
    ]


def test_mean_excludes_months_without_returning_buyers(spark, four_months):
    kpis_df = dashboards.executive_overview(spark, four_months)
    assert collect_rows(kpis_df) == [(600, 240, 360, 0.6, 6, None, 1.0, 0.75)]


def test_ratings_can_be_grouped_by_first_purchase_month(spark, four_months):
    assessments = [
        ("A1", "u1", "C1", 1, 5, "2024-04-01"),
        ("A2", "u2", "C1", 0, 2, None),
    ]
    purchases = Shop(spark, four_months).purchases
    ratings = compute_ratings_by_purchase_month(
        make_table_df(spark, "assessments", assessments), purchases
    )
    assert collect_rows(monthly_rating(ratings)) == [(date(2024, 1, 1), 2, 3.5, None)]


def test_revenue_target_uses_previous_month_outside_filter(report):
    april_df = report(["total_revenue", "revenue_target"], [], ["month=2024-04-01"])
    assert collect_rows(april_df) == [(200, 110)]


def test_platform_measures_ignore_only_the_segment_filter(report):
    measures = ["total_purchases", "avg_recency", "platform_avg_session_duration"]
    assert_same_rows(
        report(measures, ["quarter"], ["segment=New"]),
        [("2024-Q1", 1, 21.0, 30.0), ("2024-Q2", 2, 21.0, 10.0)],
    )
    assert_same_rows(
        report(measures[2:], ["segment"]), [("New", 20.0), ("Hibernating", 20.0)]
    )


def test_rejects_unknown_measures_and_dimensions(report):
    with pytest.raises(ValueError, match="unknown measures"):
        report(["revenue"])
    with pytest.raises(ValueError, match="unknown dimensions"):
        report([], ["weekday"])


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (profiles.course_quality, lambda row: row.course_id),
        (profiles.signups_by_quarter, lambda row: (row.quarter is None, row.quarter)),
        (profiles.course_popularity, lambda row: row.rank),
        (profiles.completion_status, lambda row: -row["count"]),
    ],
)
def test_profiles_are_sorted(spark, awkward_dir, job, key):
    rows = job(spark, awkward_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)


def test_describe_scores_rounds_half_to_even(spark, tmp_path):
    assessments = [
        ("A1", "u", "C1", "0.52", "4.0", None),
        ("A2", "u", "C2", "0.57", None, None),
    ]
    stats_df = profiles.describe_scores(
        spark, write_shop(tmp_path, assessments=assessments)
    )
    assert_same_rows(
        stats_df.select("column_name", "mean", "std", "p50"),
        [
            ("completion_rate", *map(Decimal, ("0.54", "0.04", "0.54"))),
            ("rating", 4, None, 4),
        ],
    )


def test_completions_before_purchase_returns_all_pairs_for_duplicate_join_keys(
    spark, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        purchases=[(f"P{n}", "u", "C1", "2024-02-02", 1) for n in range(151)],
        assessments=[(f"A{n}", "u", "C1", 1, None, "2024-02-01") for n in range(151)],
    )
    assert quality.completions_before_purchase(spark, data_dir).count() == 151 * 151
