"""Read and write named tables in a job's output directory."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from learnscope.session import run_in_parallel
from learnscope.sources import storage
from learnscope.sources.csv_files import read_export, write_csv

_OWNER_MARKER = "_learnscope"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """Write tables as ``<name>.parquet`` or ``<name>.csv``, the layout that ``Shop`` reads.

    A write overwrites only the table of that name. Writes return a DataFrame backed by the written
    files, so downstream steps do not recompute it.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, job_name: str) -> Output:
        """Create a writer for ``folder``, defaulting to a new directory in shared storage.

        The directory must be new, empty or written by a previous job, so that unrelated data is
        never overwritten.
        """
        folder = str(folder or storage.new_scratch_path(spark, job_name)).rstrip("/")
        contents = storage.list_children(spark, folder)
        if not contents:
            storage.touch(spark, f"{folder}/{_OWNER_MARKER}")
        elif _OWNER_MARKER not in contents:
            raise FileExistsError(f"{folder} holds files that no learnscope job wrote")
        return cls(spark, folder)

    def within(self, name: str) -> Output:
        """Return a writer for a subdirectory."""
        return Output(self.spark, f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named Parquet table was completely written."""
        return storage.is_complete(self.spark, self._table(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named Parquet table."""
        if schema is None:
            return self.spark.read.parquet(self._table(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self._table(name))
            .select(*schema.names)
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write or fully overwrite the named Parquet table."""
        storage.write_table(df, self._table(name), partition_by)
        log.info("wrote %s", self._table(name))
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write several tables in parallel. Tables passed as callables are also built in parallel."""

        def build_and_write(name: str) -> DataFrame:
            source = tables[name]
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        written_dfs = run_in_parallel(
            self.spark, *(partial(build_and_write, name) for name in tables)
        )
        return dict(zip(tables, written_dfs))

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Idempotently add a batch to an append-only table by overwriting its batch partition."""
        storage.write_table(df, f"{self._table(name)}/batch={batch_id}")

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partition_dates: Iterable[date | str | None] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the full table.

        Partitions in ``partition_dates`` are always overwritten, so those without rows in ``df``
        are truncated.
        """
        table_path = self._table(name)
        prefix = f"{partition_by}="
        partition_paths = [
            f"{table_path}/{prefix}{day or _NULL_PARTITION}" for day in partition_dates
        ]
        previous_files = {
            path: storage.list_children(self.spark, path) for path in partition_paths
        }
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(table_path, mode="overwrite", partitionBy=partition_by)
        paths_to_truncate = [
            p
            for p in partition_paths
            if previous_files[p]
            and previous_files[p] == storage.list_children(self.spark, p)
        ]
        if not any(
            child.startswith(prefix)
            for child in storage.list_children(self.spark, table_path)
        ):
            # Readers infer the schema from a data file, so even an empty table needs one.
            paths_to_truncate = [f"{table_path}/{prefix}{_NULL_PARTITION}"]
        for path in paths_to_truncate:
            storage.write_table(df.drop(partition_by).limit(0), path)
        log.info("replaced partitions of %s", table_path)
        return self.read(name, df.schema)

    def export(self, name: str, df: DataFrame, quote_all: bool = True) -> DataFrame:
        """Export a table as CSV files with headers, preserving the row order of ``df``."""
        write_csv(df, f"{self.folder}/{name}.csv", quote_all, mode="overwrite")
        log.info("exported %s/%s.csv", self.folder, name)
        return self.read_export(name, df.schema)

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        """Read a table written by ``export``."""
        return read_export(self.spark, f"{self.folder}/{name}.csv", schema)

    def once(self, step: str, inputs: object, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step's last attempt completed with the same ``inputs``.

        This lets an interrupted job resume. Each attempt creates one marker before writing and
        another after, so a partially written table is never treated as complete.
        """
        marker_dir = f"{self.folder}/_steps/{step}"
        finished_suffix = (
            f"finished-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"
        )
        markers = storage.list_children(self.spark, marker_dir)
        if markers and markers[-1].endswith(finished_suffix):
            log.info("skipping step %s, which has already finished", step)
            return
        storage.touch(self.spark, f"{marker_dir}/{len(markers):09d}-started")
        action()
        storage.touch(
            self.spark, f"{marker_dir}/{len(markers) + 1:09d}-{finished_suffix}"
        )

    def _table(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
