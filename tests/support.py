"""Test helpers for building small tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from learnscope.definitions import load_sql_definition
from learnscope.operators.skew import HOT_KEY_ROWS_SETTING
from learnscope.session import session_settings
from learnscope.sources.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS

SCHEMAS = {**TABLE_SCHEMAS, "csv_lines": CSV_LINES_SCHEMA}

# Force the large-data code paths on tiny tables: hot keys, many partitions and no broadcast joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a base table from tuples. Dates may be strings; decimals may be strings or numbers."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def convert(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(data_type):
            return date.fromisoformat(value)
        return value

    records = [
        {
            field.name: convert(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_shop(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append a part file to all six tables in ``data_dir``; omitted tables get an empty file."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(make_arrow_table(name, tables.get(name, [])), part_path)
    return str(data_dir)


def read_shop(data_dir: str) -> dict[str, list[tuple]]:
    """Return the rows of all six tables in ``data_dir``, keyed by table name."""
    return {
        name: collect_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))
        for name in SCHEMAS
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under ``directory``, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                columns = ", ".join(SCHEMAS[name].names)
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT {columns} FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [(v is None, isinstance(v, float) or v) for v in row]
        )

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = sort_rows(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the named SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_sql_definition(name))
    actual_schema, expected_schema = (
        from_arrow_schema(t.schema).simpleString() for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Yield a function that counts the rows the block scanned from paths containing a substring.

    The counts are only available after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().lastOption()
        return latest.get().executionId() if latest.isDefined() else -1

    scans: list[tuple[str, int]] = []
    first_execution_id = get_latest_execution_id() + 1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda substring: sum(
            count for description, count in scans if substring in description
        )
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        metrics = status_store.executionMetrics(execution_id).mkString("\n")
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan"):
                metric_id = re.search(
                    r"number of output rows,(\d+)", node.metrics().toString()
                )[1]
                match = re.search(rf"^{metric_id} -> ([\d,]+)", metrics, re.MULTILINE)
                scans.append(
                    (node.desc(), int(match[1].replace(",", "")) if match else 0)
                )


def measure_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest task count among its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        n
        for job in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
