"""Load the shop's tables from a data directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from learnscope.sources import storage
from learnscope.sources.csv_files import read_csv
from learnscope.sources.delivery_files import (
    DELIVERIES_DIR,
    to_csv_lines,
    read_delivery_text,
)
from learnscope.sources.schemas import CSV_LINES_SCHEMA, TABLE_SCHEMAS


@dataclass
class Shop:
    """Tables in ``folder``, each a file or directory named ``<table>.parquet`` or ``<table>.csv``.

    Tables are loaded lazily, so only the ones that a job reads need to exist.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def customers(self) -> DataFrame:
        """One row per account."""
        return self._open("customers", TABLE_SCHEMAS["customers"])

    @cached_property
    def courses(self) -> DataFrame:
        """The course catalogue."""
        return self._open("courses", TABLE_SCHEMAS["courses"])

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per charge for a single course."""
        return self._open("purchases", TABLE_SCHEMAS["purchases"])

    @cached_property
    def assessments(self) -> DataFrame:
        """Course progress and ratings by customer."""
        return self._open("assessments", TABLE_SCHEMAS["assessments"])

    @cached_property
    def logins(self) -> DataFrame:
        """One row per study session; rows with the same login_id are duplicates."""
        return self._open("logins", TABLE_SCHEMAS["logins"])

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Raw lines of the CSV files in ``deliveries/``, falling back to the ``csv_lines`` table."""
        if storage.exists(self.spark, f"{self.folder}/{DELIVERIES_DIR}"):
            return to_csv_lines(read_delivery_text(self.spark.read, self.folder))
        return self._open("csv_lines", CSV_LINES_SCHEMA)

    def tables(self) -> dict[str, DataFrame]:
        """Return the five base tables, keyed by name."""
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}

    def stored_bytes(self, *names: str) -> int:
        """Return the total size in bytes of the named tables' files without reading them."""
        relative_paths = [
            f"{name}.{extension}" for name in names for extension in ("parquet", "csv")
        ]
        relative_paths += [DELIVERIES_DIR] if "csv_lines" in names else []
        return sum(
            storage.size(self.spark, f"{self.folder}/{path}") for path in relative_paths
        )

    def create_views(self) -> None:
        """Register each base table as a temporary view of the same name for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        base_path = f"{self.folder}/{name}"
        if storage.exists(self.spark, f"{base_path}.parquet"):
            return (
                self.spark.read.schema(schema)
                .parquet(f"{base_path}.parquet")
                .select(*schema.names)
            )
        if storage.exists(self.spark, f"{base_path}.csv"):
            return read_csv(self.spark, f"{base_path}.csv", schema)
        raise FileNotFoundError(
            f"neither {base_path}.parquet nor {base_path}.csv exists"
        )
