"""General-purpose DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals. Arrow inlines it in the plan with a known size."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the scan would leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(operator.or_, (isnull(name) for name in columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality. Supports inner and left-sided join types."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def full_join_all(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames into one row per key. Each input must have at most one row per key.

    Equivalent to a null-safe full outer join of all inputs in a single shuffle; ``by`` may be empty.
    """
    unioned = union_by_name(dfs)
    aggregates = [F.max(name).alias(name) for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*aggregates)


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, using an aggregate to deduplicate before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    deduplicated = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *value_cols)).alias("last")
    )
    return deduplicated.select(*key_cols, "last.*").select(*df.columns)


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that ignores row order but is sensitive to duplicates."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return expr(f"coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))), 0)")


def fingerprint(df: DataFrame) -> int:
    """Compute the ``checksum`` of a whole table in one scan, without shuffling its rows."""
    return int(df.agg(checksum(df.columns)).first()[0])
