"""Helpers for the cluster's shared file system and for materializing intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "current_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a location on any storage Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def get_input_bytes(*dfs: DataFrame) -> int:
    """Return the total size in bytes of the DataFrames' input files."""
    spark = dfs[0].sparkSession
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    files = (path_cls(uri_cls(file)) for df in dfs for file in df.inputFiles())
    return sum(
        file.getFileSystem(hadoop_conf).getFileStatus(file).getLen() for file in files
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories written by the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_page: int = 20_000,
    compression: str | None = None,
) -> None:
    """Write or overwrite a Parquet table, with the ``_SUCCESS`` marker that ``is_complete`` checks."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if file_system.exists(hadoop_path):
        target_prefix = (
            f"{file_system.makeQualified(hadoop_path).toUri().getRawPath()}/"
        )
        if any(
            urlsplit(file).path.startswith(target_prefix) for file in df.inputFiles()
        ):
            raise ValueError(f"{path} cannot be replaced by rows that are read from it")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer = writer.option("parquet.page.row.count.limit", rows_per_page)
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed successfully at ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session in a single process may leave the setting out; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="learnscope-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/learnscope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **writer_options: object) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner an actual size
    instead of an estimate, so joins broadcast the table if it is small and shuffle it otherwise.
    The table is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.options(**writer_options).parquet(path)
    return _track_scratch_table(
        path, spark.read.schema(df.schema).parquet(path), _current_scope.get()
    )


class ScratchScope:
    """Registry of the scratch tables created in one ``scratch_scope`` block, keyed by path."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer = outer
        self.tables: dict[str, DataFrame] = {}

    def keep(self, table: DataFrame) -> DataFrame:
        """Move a table from ``materialize`` to the outer scope so that it outlives this block."""
        (path,) = (
            path
            for path, tracked_table in self.tables.items()
            if tracked_table is table
        )
        return _track_scratch_table(path, self.tables.pop(path), self.outer)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Delete the block's scratch tables on exit, except those passed to ``ScratchScope.keep``."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for path in scope.tables:
            remove_owned_dir(spark, path)


def _track_scratch_table(
    path: str, table: DataFrame, scope: ScratchScope | None
) -> DataFrame:
    if scope is None:
        file_system, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.tables[path] = table
    return table
