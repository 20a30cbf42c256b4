"""Test that synthetic shop data is valid, deterministic and matches its customer profiles."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, mode

from learnscope import Shop
from learnscope.operators.frames import fingerprint, create_literal_df
from learnscope.plans.quality.jobs import data_validation, key_integrity_audit
from learnscope.plans.scoring.jobs import segment_customers
from learnscope.sources.output import Output
from tests.generator import synthetic
from tests.support import collect_rows, make_table_df

NUM_ACCOUNTS = 3000
CATALOGUE = [
    (f"C{n:02d}", f"Course {n}", f"Subject {n % 3}", 20 + 5 * n, 10) for n in range(15)
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    writer = Output(spark, str(tmp_path_factory.mktemp("generated")))
    accounts = synthetic.generate_accounts(spark, NUM_ACCOUNTS)
    courses = make_table_df(spark, "courses", CATALOGUE)
    writer.write_all(synthetic.generate_shop(accounts, courses, synthetic.Scenario()))
    return Shop(spark, writer.folder)


def test_generated_tables_pass_data_quality_checks(spark, shop):
    assert data_validation(spark, shop.folder).where("status = 'fail'").collect() == []
    assert (
        key_integrity_audit(spark, shop.folder).where("row_count > 0").collect() == []
    )


def test_row_counts_and_value_ranges_match_profiles(shop):
    expected_purchases = [
        profile.weight * sum(profile.purchases) / 2 for profile in synthetic.PROFILES
    ]
    expected_logins = [
        n * sum(p.sessions_per_course) / 2
        for n, p in zip(expected_purchases, synthetic.PROFILES)
    ]
    assert shop.purchases.count() == pytest.approx(
        NUM_ACCOUNTS * sum(expected_purchases), rel=0.04
    )
    assert shop.logins.count() == pytest.approx(
        NUM_ACCOUNTS * sum(expected_logins), rel=0.06
    )

    sales_per_course = shop.purchases.groupBy("course_id").count().toPandas()["count"]
    assert list(sales_per_course) == pytest.approx(
        [sales_per_course.mean()] * len(CATALOGUE), rel=0.1
    )
    assessments = shop.assessments.toPandas()
    assert len(assessments) == sales_per_course.sum()
    assert assessments.rating.notna().mean() == pytest.approx(0.7, abs=0.02)
    assert set(assessments.rating.dropna()) <= {Decimal(n) / 2 for n in range(1, 11)}
    assert assessments.completion_rate.between(0, 1).all()
    assert collect_rows(
        shop.logins.agg(F.min("login_duration"), F.max("login_duration"))
    ) == [(5, 150)]


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, shop):
    accounts = synthetic.generate_accounts(spark, NUM_ACCOUNTS).repartition(11)
    regenerated_tables = synthetic.generate_shop(
        accounts, shop.courses.repartition(3), synthetic.Scenario()
    )
    for name, df in shop.tables().items():
        assert fingerprint(regenerated_tables[name]) == fingerprint(df)
    reseeded_tables = synthetic.generate_shop(
        accounts, shop.courses, synthetic.Scenario(seed=1)
    )
    assert fingerprint(reseeded_tables["purchases"]) != fingerprint(shop.purchases)


def test_segments_match_ground_truth_profiles(spark, shop):
    ground_truth_df = synthetic.generate_customers(
        shop.customers, len(CATALOGUE), synthetic.Scenario()
    )
    joined_df = segment_customers(spark, shop.folder).join(
        ground_truth_df, "customer_id"
    )
    mode_by_segment = dict(
        collect_rows(joined_df.groupBy("segment").agg(mode("profile.name")))
    )
    assert all(
        mode_by_segment[name] == name.lower()
        for name in ("Champion", "Collector", "Loyal", "New")
    )


def test_generator_caps_purchases_at_catalogue_size_and_applies_custom_rating_bonus(
    spark,
):
    courses = make_table_df(spark, "courses", CATALOGUE[:2]).withColumn(
        "rating_bonus", lit(-9.0)
    )
    accounts = synthetic.generate_accounts(spark, 50)
    tables = synthetic.generate_shop(accounts, courses, synthetic.Scenario())
    assert {
        row[1]
        for row in collect_rows(tables["purchases"].groupBy("customer_id").count())
    } == {1, 2}
    assert {row.rating for row in tables["assessments"].collect()} == {
        None,
        Decimal("0.5"),
    }


def test_profit_and_cost_are_derived_from_margin(spark):
    schema = "course_price decimal(12,2), margin_pct decimal(3,2)"
    prices_df = create_literal_df(spark, [(Decimal(99), Decimal("0.57"))], schema)
    result = synthetic.with_profit_and_cost(prices_df).select(
        "profit_per_sale", "cogs_per_sale"
    )
    assert collect_rows(result) == [(Decimal("56.43"), Decimal("42.57"))]
