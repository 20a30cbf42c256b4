"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from learnscope import Shop
from learnscope.cli import jobs
from learnscope.operators import activity, behavior, segments, skew, validation
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.plans.dashboards.jobs import segment_monthly_targets
from learnscope.session import session_settings
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_logins(spark):
    """Return logins in which a third of the rows share one customer, course and date."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "concat('L', id) AS login_id",
        "IF(id % 3 = 0, 'hot', concat('U', id % 5000)) AS customer_id",
        "'C1' AS course_id",
        "DATE '2024-01-01' AS login_date",
        "int(id % 90) AS login_duration",
    )


def test_segmentation_avoids_python_udfs_and_uses_equi_joins(spark, small_dir, plan_of):
    shop = Shop(spark, small_dir)
    fact_dfs = (shop.purchases, shop.assessments, shop.logins)
    segments_df = segments.assign_segments(
        segments.build_customer_features(*fact_dfs, DEFAULT_AS_OF)
    )
    plan = plan_of(segments_df) + plan_of(behavior.session_features(shop.logins))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "operator", [behavior.session_features, activity.study_streaks]
)
def test_logins_are_shuffled_once(spark, small_dir, plan_of, operator):
    plan = plan_of(operator(Shop(spark, small_dir).logins))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    streaks_plan = plan_of(activity.study_streaks(Shop(spark, small_dir).logins))
    assert "ReadSchema: struct<customer_id:string,login_date:date>" in streaks_plan
    targets_plan = plan_of(segment_monthly_targets(spark, small_dir))
    assert "GreaterThanOrEqual(purchase_date,2023-12-01)" in targets_plan


def test_sampling_detects_only_the_hot_key(spark, skewed_logins):
    assert skew.find_hot_keys(skewed_logins, ["customer_id"]) is None
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: 2000}):
        hot_keys = skew.find_hot_keys(skewed_logins, ["customer_id"])
    assert_same_rows(
        hot_keys.matching(skewed_logins), skewed_logins.where("customer_id = 'hot'")
    )
    assert_same_rows(
        hot_keys.others(skewed_logins), skewed_logins.where("customer_id != 'hot'")
    )


def test_hot_key_filter_is_pushed_down(spark, awkward_dir, plan_of):
    logins_df = Shop(spark, awkward_dir).logins
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: 200}):
        hot_keys = skew.find_hot_keys(logins_df, ["customer_id"])
    assert "EqualTo(customer_id,school)" in plan_of(hot_keys.matching(logins_df))


def test_hot_key_rows_are_spread_across_partitions(
    spark, small_dir, skewed_logins, as_if_large
):
    orphans_df = validation.find_orphans(
        skewed_logins, Shop(spark, small_dir).purchases, "login_id"
    )
    counts_df = orphans_df.groupBy(spark_partition_id()).agg(
        expr("count_if(customer_id = 'hot')")
    )
    counts = [row[1] for row in counts_df.collect()]
    assert sum(counts) == 10_000 and max(counts) <= 2500
