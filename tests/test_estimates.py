"""Tests that compare approximate aggregates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from learnscope.operators.campaigns import sample_holdout_group
from learnscope.plans.estimates import jobs
from learnscope.plans.scoring.jobs import segment_customers
from tests.support import read_shop, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(value, values: list, probability: float) -> None:
    target_rank = probability * len(values)
    tolerance = 0.001 * len(values) + 1
    assert value in values
    assert sum(other < value for other in values) <= target_rank + tolerance
    assert sum(other <= value for other in values) >= target_rank - tolerance


def test_cut_points_approximate_quintiles_and_determine_scores(spark, data_dir):
    buyers = jobs.approx_rfm_scores(spark, data_dir).collect()
    purchase_counts = Counter(
        row[1] for row in read_shop(data_dir)["purchases"] if row[1] is not None
    )
    assert {row.customer_id: row.total_purchases for row in buyers} == purchase_counts
    for measure, prefix in (("total_purchases", "f"), ("total_spent", "m")):
        (cuts,) = {tuple(row[f"{prefix}_cuts"]) for row in buyers}
        values = [row[measure] for row in buyers if row[measure] is not None]
        for quintile, cut in enumerate(cuts, 1):
            assert_near_quantile(cut, values, quintile / 5)
        for row in buyers:
            score = (
                None
                if row[measure] is None
                else 1 + sum(cut < row[measure] for cut in cuts)
            )
            assert row[f"{prefix}_score"] == score


def test_learner_estimates_are_within_five_percent(spark, data_dir):
    learners = defaultdict(set)
    for _, customer, course, day, _ in read_shop(data_dir)["logins"]:
        if None not in (customer, course, day):
            quarter = f"{day.year}-Q{(day.month + 2) // 3}"
            for period in (f"{day:%Y-%m}", quarter, f"{day.year}", "all"):
                learners[period, course].add(customer)
                learners[period, None].add(customer)
    estimates = collect_rows(jobs.approx_active_learners(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(learners.keys())
    for period, course, estimate in estimates:
        assert estimate == pytest.approx(len(learners[period, course]), rel=0.05)


def test_session_quantiles_are_within_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for _, _, course, _, minutes in read_shop(data_dir)["logins"]:
        if minutes is not None:
            durations[course].append(minutes)
    result = collect_rows(jobs.approx_session_quantiles(spark, data_dir))
    assert len(result) == len(durations)
    for course, session_count, *quantiles in result:
        assert session_count == len(durations[course])
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(value, durations[course], probability)


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_heavy_hitters_match_exact_counts(spark, data_dir, share):
    counts = Counter(
        row[1] for row in read_shop(data_dir)["logins"] if row[1] is not None
    )
    total = counts.total()
    expected = {
        (customer, n, total) for customer, n in counts.items() if n / total >= share
    }
    assert (
        expected
        and set(collect_rows(jobs.heavy_login_accounts(spark, data_dir, share)))
        == expected
    )


def test_holdout_has_exact_size_and_is_unbiased_and_deterministic(spark, data_dir):
    segments_df = segment_customers(spark, data_dir)
    holdout_pdf = sample_holdout_group(segments_df).toPandas()
    for segment, members in segments_df.toPandas().groupby("segment"):
        sample = holdout_pdf[holdout_pdf.segment == segment]
        is_sampled = members.customer_id.isin(sample.customer_id)
        assert len(sample) == is_sampled.sum() == math.ceil(Decimal(len(members)) / 10)
        assert set(sample.segment_size) == {len(members)}
        for values in (members.rfm_score, members.customer_id.rank()):
            tolerance = 5 * values.std(ddof=0) / math.sqrt(len(sample))
            assert abs(values[is_sampled].mean() - values.mean()) <= tolerance

    def sample_customer_ids(df, seed: int) -> set[str]:
        return {
            row.customer_id for row in sample_holdout_group(df, seed=seed).collect()
        }

    assert sample_customer_ids(segments_df.repartition(5), seed=0) == set(
        holdout_pdf.customer_id
    )
    assert sample_customer_ids(segments_df, seed=1) != set(holdout_pdf.customer_id)
