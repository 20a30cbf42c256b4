"""Keep the amount of data per task bounded, regardless of a job's input size.

Spark sizes tasks by compressed bytes, and the shop's rows compress to a few bytes each. The default
128 MB split then holds about 20 million rows, which a task cannot sort or group without spilling.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from learnscope.session import session_settings

TASK_BYTES_SETTING = "spark.learnscope.taskBytes"
DEFAULT_TASK_BYTES = "4m"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

# Per session: the number of active contexts, and the stack that restores settings after the last exits.
_active_sessions: dict[SparkSession, tuple[int, ExitStack]] = {}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def bounded_tasks(
    spark: SparkSession, stored_bytes: int, growth: int = 1
) -> Iterator[None]:
    """Temporarily configure Spark so that task count, not task size, scales with ``stored_bytes``.

    ``growth`` is the approximate number of intermediate rows per input row. Session settings that
    already give smaller tasks are preserved. Only actions that run inside the context are affected.
    Overlapping contexts in one session share the smallest sizes until the last of them exits.
    """
    with _SETTINGS_LOCK:
        ref_count, exit_stack = _active_sessions.get(spark, (0, ExitStack()))
        exit_stack.enter_context(
            session_settings(spark, _compute_settings(spark, stored_bytes, growth))
        )
        _active_sessions[spark] = (ref_count + 1, exit_stack)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_count, exit_stack = _active_sessions.pop(spark)
            if ref_count > 1:
                _active_sessions[spark] = (ref_count - 1, exit_stack)
            else:
                exit_stack.close()


def _compute_settings(
    spark: SparkSession, stored_bytes: int, growth: int
) -> dict[str, object]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = parse_bytes(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    partition_bytes = max(task_bytes // growth, 1)
    limits = {
        "spark.sql.files.maxPartitionBytes": 2 * partition_bytes,
        "spark.sql.files.openCostInBytes": partition_bytes // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * partition_bytes,
        "spark.sql.autoBroadcastJoinThreshold": task_bytes,
    }
    settings: dict[str, object] = {}
    for key, limit in limits.items():
        configured = spark.conf.get(key, None)
        if configured is None or (
            not configured.startswith("-") and parse_bytes(configured) > limit
        ):
            settings[key] = limit
    num_partitions = stored_bytes // partition_bytes + 1
    if num_partitions > int(spark.conf.get(_PARTITIONS_SETTING)):
        # A streaming query has one state store per partition, and each uses memory while loaded.
        settings |= {_PARTITIONS_SETTING: num_partitions, _UNLOAD_STATE_SETTING: "true"}
    return settings
