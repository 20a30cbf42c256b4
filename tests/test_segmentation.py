"""Boundary tests for scores, features and segment rules, with hand-computed expected values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from learnscope.operators import behavior, rfm, segments
from learnscope.operators.frames import create_literal_df
from tests.support import assert_same_rows, collect_rows, make_table_df

AS_OF = date(2023, 6, 30)


def make_sequential_rows(values_by_customer: dict[str, list]) -> list[tuple]:
    """Build one (id, customer, course, date, value) row per value, incrementing date and course."""
    return [
        (f"{customer}{n}", customer, f"C{n}", AS_OF + timedelta(n), value)
        for customer, values in values_by_customer.items()
        for n, value in enumerate(values)
    ]


def test_recency_thresholds_are_inclusive(spark):
    expected = {
        -1: 5,
        30: 5,
        31: 4,
        90: 4,
        91: 3,
        180: 3,
        181: 2,
        365: 2,
        366: 1,
        None: 1,
    }
    purchases = [
        (f"P{days}", f"U{days}", "C1", days and AS_OF - timedelta(days), 1)
        for days in expected
    ]
    result = rfm.rfm_scores(make_table_df(spark, "purchases", purchases), AS_OF)
    assert (
        dict(collect_rows(result.select("days_since_last_purchase", "r_score")))
        == expected
    )


def test_rfm_breaks_ties_by_customer_id_and_sorts_null_spend_last(spark):
    amounts = {"a": [None], **{customer: [10] for customer in "bcdef"}, None: [1]}
    result = rfm.rfm_scores(
        make_table_df(spark, "purchases", make_sequential_rows(amounts)), AS_OF
    )
    assert_same_rows(
        result.select("customer_id", "f_score", "m_score"),
        [("a", 1, 5), ("b", 1, 1), ("c", 2, 2), ("d", 2, 2), ("e", 3, 3), ("f", 4, 4)],
    )


def test_rfm_accepts_custom_scoring_config(spark):
    purchases = make_table_df(
        spark,
        "purchases",
        make_sequential_rows({"a": [1], "b": [1, 1], "c": [9, 9, 9]}),
    )
    config = rfm.RfmScoringConfig(recency_limits=(-1,), tiles=2)
    result = rfm.rfm_scores(purchases, AS_OF, scale=config).select(
        "customer_id", "rfm_score"
    )
    assert_same_rows(result, [("a", 3), ("b", 4), ("c", 6)])


def test_learning_behavior_rounds_half_up(spark):
    assessments = [
        ("A1", "u", "C1", "0.52", None, None),
        ("A2", "u", "C2", "0.57", "4.5", None),
    ]
    result = behavior.learning_behavior(
        make_table_df(spark, "assessments", assessments)
    )
    assert collect_rows(result) == [("u", Decimal("0.55"), Decimal("4.50"))]


def test_engagement_is_mean_of_ratios(spark):
    sessions = [
        ("u1", "A", 30),
        ("u2", "A", 10),
        ("u1", "B", 60),
        ("u3", "Z", 0),
        ("u4", None, 9),
    ]
    logins = [
        (f"L{n}", *keys, None, minutes) for n, (*keys, minutes) in enumerate(sessions)
    ]
    assert_same_rows(
        behavior.session_engagement(make_table_df(spark, "logins", logins)),
        [("u1", 2, Decimal("1.25")), ("u2", 1, Decimal("0.50")), ("u3", 1, None)],
    )


def test_session_trend_assigns_middle_session_to_late_half(spark):
    logins = make_table_df(
        spark, "logins", make_sequential_rows({"one": [40], "three": [60, 30, 30]})
    )
    result = behavior.session_trend(logins)
    assert_same_rows(
        result.select("customer_id", "early_avg_duration", "late_avg_duration"),
        [("one", None, 40.0), ("three", 60.0, 30.0)],
    )


def test_session_trend_splits_hot_key_duplicates_across_halves(spark, as_if_large):
    logins = [
        *((f"A{n}", "hot", "C1", None, 100) for n in range(10)),
        *[("B", "hot", "C1", None, 10)] * 70,
        *((f"C{n}", "hot", "C1", None, 1) for n in range(20)),
    ]
    result = behavior.session_trend(make_table_df(spark, "logins", logins))
    assert collect_rows(result.select("early_avg_duration", "late_avg_duration")) == [
        (28.0, 6.4)
    ]


def test_rating_trend_counts_unrated_purchases_when_splitting_halves(spark):
    rows = make_sequential_rows(
        {"fading": [5, 3, None, None], "single": [4], "silent": [None, None]}
    )
    assessments = make_table_df(
        spark, "assessments", [(*row[:3], 1, row[4], None) for row in rows]
    )
    result = behavior.rating_trend(make_table_df(spark, "purchases", rows), assessments)
    assert_same_rows(
        result.select("customer_id", "early_avg_rating", "late_avg_rating"),
        [("fading", 4.0, None), ("single", None, 4.0)],
    )


def test_segment_rules_apply_in_priority_order_with_exact_comparisons(spark):
    flat_trend = (400, 1, 400, 1)
    null_trend = (None,) * 4
    large_count = 10**12
    cases = [
        ("Champion", 4, 4, "0.75", "1.00", flat_trend, (450, 1, 350, 1)),
        ("Loyal", 4, 4, "0.75", "0.99", flat_trend, flat_trend),
        ("Collector", 1, 3, "0.54", "1.00", flat_trend, flat_trend),
        ("At Risk", 2, 3, "0.55", "1.00", flat_trend, flat_trend),
        ("At Risk", 2, 3, None, None, null_trend, null_trend),
        ("Loyal", 3, 3, "0.55", "1.00", (40, 1, 30, 1), (450, 1, 400, 1)),
        ("Loyal", 3, 3, "0.55", "1.00", (40, 3, 70, 7), (1300, 3, 1150, 3)),
        (
            "At Risk",
            3,
            3,
            "0.55",
            "1.00",
            (40 * large_count, large_count, 30 * large_count - 1, large_count),
            flat_trend,
        ),
        ("At Risk", 3, 3, "0.55", "1.00", flat_trend, (450, 1, 350, 1)),
        ("New", 5, 2, None, None, null_trend, null_trend),
        ("Hibernating", 4, 2, "1.00", "2.00", flat_trend, flat_trend),
        ("Hibernating", 5, 5, None, None, null_trend, null_trend),
    ]
    trend_fields = [
        f"{half}_{metric}_{agg} long"
        for metric in ("duration", "rating")
        for half in ("early", "late")
        for agg in ("total", "count")
    ]
    features = create_literal_df(
        spark,
        [
            (r, f, *(value and Decimal(value) for value in means), *durations, *ratings)
            for _, r, f, *means, durations, ratings in cases
        ],
        "r_score int, f_score int, avg_completion_rate decimal(3,2), "
        f"engagement_ratio decimal(18,2), {', '.join(trend_fields)}",
    )
    result = segments.assign_segments(features).select("segment")
    assert collect_rows(result) == [case[:1] for case in cases]


def test_segment_distribution_sorts_by_count_descending_with_unadjusted_percentages(
    spark,
):
    segments_df = create_literal_df(
        spark, [("New",)] + [("Loyal",)] * 31, "segment string"
    )
    assert collect_rows(segments.segment_distribution(segments_df)) == [
        ("Loyal", 31, Decimal("96.88")),
        ("New", 1, Decimal("3.13")),
    ]
