"""Read the shop's tables as streams and process them in micro-batches."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader

from learnscope.operators.frames import union_by_name
from learnscope.sources.csv_files import stream_csv
from learnscope.sources.delivery_files import (
    DELIVERIES_DIR,
    to_csv_lines,
    read_delivery_text,
)
from learnscope.sources.output import Output
from learnscope.sources.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS
from learnscope.sources.storage import exists, scratch_scope

FILES_PER_BATCH_SETTING = "spark.learnscope.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()
_LINE_IDS_PER_BATCH = 10**12

BatchHandler = Callable[[DataFrame, int], None]

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's Parquet or CSV files, raising ``FileNotFoundError`` if the table is missing."""
    schema = CSV_LINES_SCHEMA if name == "csv_lines" else TABLE_SCHEMAS[name]
    # A glob pattern lets the path be either a single file or a directory.
    base_path = f"{data_dir}/{name}"
    glob_pattern = f"{data_dir}/{{{name}}}"
    if exists(spark, f"{base_path}.parquet"):
        return (
            _create_stream_reader(spark)
            .schema(schema)
            .parquet(f"{glob_pattern}.parquet", recursiveFileLookup=True)
        )
    if exists(spark, f"{base_path}.csv"):
        return stream_csv(
            _create_stream_reader(spark), spark, f"{glob_pattern}.csv", schema
        )
    raise FileNotFoundError(f"neither {base_path}.parquet nor {base_path}.csv exists")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``deliveries/``, falling back to the csv_lines table; see ``wrap_csv_lines_handler``."""
    if exists(spark, f"{data_dir}/{DELIVERIES_DIR}"):
        return read_delivery_text(_create_stream_reader(spark), data_dir)
    return read_stream(spark, data_dir, "csv_lines")


def wrap_csv_lines_handler(apply_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler so that it receives ``read_deliveries`` batches in ``CSV_LINES_SCHEMA``.

    Generated line ids are offset by batch id, so they increase across batches.
    """

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch.columns:
            batch = to_csv_lines(batch, ids_after=batch_id * _LINE_IDS_PER_BATCH)
        apply_batch(batch, batch_id)

    return wrapper


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    # With the default maxFileAge, Spark skips files more than a week older than the newest one.
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def read_streams(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Union several tables into one stream so they share a checkpoint; see ``select_table_rows``."""
    return union_by_name(
        read_stream(spark, data_dir, name).withColumn("source", lit(name))
        for name in names
    )


def select_table_rows(events: DataFrame, name: str) -> DataFrame:
    """Select one table's rows and columns from the output of ``read_streams``."""
    return events.where(col("source") == name).select(*TABLE_SCHEMAS[name].names)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its state shows it first and last seen in the same batch.
    """
    seen_times = (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    return seen_times.where("first_seen = last_seen").select(*df.columns)


def run_micro_batches(
    stream: DataFrame,
    out: Output,
    apply_batch: BatchHandler,
    trigger_interval: str | None,
) -> None:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint in ``out``.

    The query stops once all available files are processed, unless a ``trigger_interval`` such as
    "5 minutes" is given. A batch is replayed after a failure, so ``apply_batch`` must be idempotent.
    """

    def apply_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            apply_batch(batch, batch_id)
        log.info("applied batch %d to %s", batch_id, out.folder)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_and_clean_up)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _default_to_rocksdb_state_store(out.spark):
        query = writer.start(checkpointLocation=f"{out.folder}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, as state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
