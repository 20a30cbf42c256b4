"""Task count must scale with input size, and unchanged rows must not be shuffled."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from learnscope import Shop
from learnscope.cli import jobs
from learnscope.session import session_settings
from learnscope.sources.storage import get_input_bytes
from learnscope.task_sizes import TASK_BYTES_SETTING, bounded_tasks
from tests.support import measure_max_stage_tasks, write_shop

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"

# Synthetic shop data and CSV delivery for these tests.
LOGINS = [
    (f"L{n}", f"U{n % 200}", f"C{n % 9}", f"2024-0{n % 7 + 1}-15", n)
    for n in range(1000)
]
DELIVERY_LINES = [
    "login_id,customer_id,course_id,login_date,login_duration",
    "L0,U1,C1,2024-02-15,5",
    "L1000,U1,C1,2024-03-15,6",
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    shop_dir = write_shop(
        tmp_path_factory.mktemp("sized"),
        customers=[(f"U{n}", "2024-02-01") for n in range(200)],
        courses=[(f"C{n}", f"Course {n}", f"Topic {n % 2}", 50, 20) for n in range(9)],
        purchases=[
            (f"P{n}", f"U{n % 199}", f"C{n % 9}", f"2024-{n * n % 11 + 1:02d}-10", 50)
            for n in range(600)
        ],
        logins=LOGINS + LOGINS[:2],
        csv_lines=[
            (n, "logins.csv", "logins", "2025-01-04", n, line)
            for n, line in enumerate(DELIVERY_LINES, 1)
        ],
    )
    return Shop(spark, shop_dir)


@pytest.mark.parametrize("rows", [2000, 8000])
def test_shuffle_partition_size_stays_bounded_as_input_grows(spark, as_if_large, rows):
    with session_settings(spark, {TASK_BYTES_SETTING: 1600}), bounded_tasks(
        spark, 8 * rows
    ):
        partition_ids_df = (
            spark.range(rows)
            .repartition("id")
            .selectExpr("spark_partition_id() AS task")
        )
        partition_sizes = partition_ids_df.groupBy("task").count().collect()
    assert max(row["count"] for row in partition_sizes) < 260


def test_bounded_tasks_keeps_lower_limits_and_restores_conf_after_overlapping_contexts(
    spark,
):
    with session_settings(
        spark, {SPLIT: "1k", "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        original_conf = spark.conf.getAll
        with ExitStack() as first_context:
            first_context.enter_context(bounded_tasks(spark, 10**8))
            with bounded_tasks(spark, 10**9):
                first_context.close()
                assert (spark.conf.get(SPLIT), spark.conf.get(PARTITIONS)) == (
                    "1k",
                    "239",
                )
        assert spark.conf.getAll == original_conf


def test_input_size_lookup_handles_paths_with_spaces(spark, tmp_path):
    shop = Shop(spark, write_shop(tmp_path / "my shop", logins=LOGINS))
    (file,) = (tmp_path / "my shop" / "logins.parquet").iterdir()
    assert (
        get_input_bytes(shop.logins)
        == shop.stored_bytes("logins")
        == file.stat().st_size
    )


def run_with_task_bytes(shop: Shop, job_name: str, task_bytes: int):
    """Run a job and return (max tasks per stage, result). The session has 8 shuffle partitions."""
    spark, results = shop.spark, []
    with session_settings(spark, {TASK_BYTES_SETTING: task_bytes}):
        job = jobs()[job_name]
        max_tasks = measure_max_stage_tasks(
            spark, lambda: results.append(job(spark, shop.folder).toArrow())
        )
    return max_tasks, results[0]
