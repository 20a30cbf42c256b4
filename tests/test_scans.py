"""Tests for table scan counts and task parallelism with hot keys, based on Spark's metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from learnscope import Shop
from learnscope.cli import jobs
from learnscope.models import bundles
from learnscope.operators import sketches
from learnscope.operators.skew import HOT_KEY_ROWS_SETTING
from learnscope.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    read_shop,
    rows_read,
    measure_max_stage_tasks,
)

FACTS = ("purchases", "assessments", "logins")


@pytest.fixture(scope="module")
def segments_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("segments"))
    jobs()["segment_customers"](spark, awkward_dir, output_dir)
    return output_dir


@pytest.fixture
def scans_of(spark, awkward_dir):
    row_counts = {name: len(rows) for name, rows in read_shop(awkward_dir).items()}

    def count_scans(job_name: str, **options) -> dict[str, float]:
        with session_settings(spark, {HOT_KEY_ROWS_SETTING: 40}), rows_read(
            spark
        ) as rows_scanned:
            result = jobs()[job_name](spark, awkward_dir, **options).toArrow()
        assert_matches_reference_sql(result, job_name, awkward_dir)
        return {
            table: rows_scanned(f"{awkward_dir}/{table}.parquet") / row_counts[table]
            for table in row_counts
        }

    return count_scans


@pytest.mark.parametrize("summarize", [sketches.heavy_accounts, sketches.quintile_cuts])
def test_scan_task_count_matches_input_partitions(spark, summarize):
    df = spark.range(0, 5000, numPartitions=50).selectExpr(
        "string(id % 70) AS customer_id",
        "id % 9 AS total_purchases",
        "CAST(id AS DECIMAL(22,2)) AS total_spent",
    )
    assert measure_max_stage_tasks(spark, lambda: summarize(df).collect()) == 50


def test_single_csv_file_is_parsed_once_in_parallel(spark, tmp_path):
    lines = [f"L{n},U{n % 7},C1,2024-01-01,{n}" for n in range(2000)]
    header = "login_id,customer_id,course_id,login_date,login_duration"
    (tmp_path / "logins.csv").write_text("\n".join([header, *lines]))
    shop = Shop(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert measure_max_stage_tasks(spark, lambda: shop.logins) >= 12
    with rows_read(spark) as rows_scanned:
        assert shop.logins.agg(F.sum("login_duration")).first()[0] == sum(range(2000))
    assert rows_scanned("logins.csv") == 0


def test_baskets_sharing_a_hot_course_are_spread_across_all_partitions(spark):
    baskets_df = spark.range(4000).selectExpr(
        "array('everyone') AS bundle",
        "array(string(id % 61), hex(id % 67)) AS rest",
        "1 AS buyers",
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        counts = (
            bundles.merge_duplicate_baskets(baskets_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(counts) == 8 and max(row["count"] for row in counts) < 700
