"""The reporting date dimension, time series gap filling and previous-month values.

The windows in this module run over series already aggregated to one row per day or month, so
their size is bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    isnotnull,
    lag,
    lead,
)
from pyspark.sql.types import DateType

from learnscope.functions import dates
from learnscope.operators.frames import union_by_name


def calendar_days(tables: Iterable[DataFrame]) -> DataFrame:
    """Build a daily date dimension, with month and quarter, spanning all dates in the tables."""
    all_dates = union_by_name(
        df.select(col(field.name).alias("date"))
        for df in tables
        for field in df.schema
        if isinstance(field.dataType, DateType)
    )
    date_range = all_dates.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return date_range.select(dates.explode_days("first", "last").alias("date")).select(
        "date",
        dates.month_start("date").alias("month"),
        dates.month_label("date").alias("year_month"),
        dates.quarter_label("date").alias("quarter"),
    )


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Drop rows with a null ``date_col`` and add the date's ``month``."""
    return df.where(isnotnull(date_col)).withColumn(
        "month", dates.month_start(date_col)
    )


def fill_missing_months(series: DataFrame) -> DataFrame:
    """Insert a row of nulls for each missing month within a series keyed by ``month``."""
    gap_end = add_months(lead("month").over(Window.orderBy("month")), -1)
    return _fill_gaps(series, "month", gap_end, dates.explode_months("month", "until"))


def fill_missing_days(series: DataFrame) -> DataFrame:
    """Insert a row of nulls for each missing day within a series keyed by ``day``."""
    gap_end = date_sub(lead("day").over(Window.orderBy("day")), 1)
    return _fill_gaps(series, "day", gap_end, dates.explode_days("day", "until"))


def _fill_gaps(
    series: DataFrame, key: str, gap_end: Column, explode_expr: Column
) -> DataFrame:
    """Explode each row over the gap that follows it, avoiding a second pass to find the range."""
    exploded = series.withColumn("until", coalesce(gap_end, key)).withColumn(
        "step", explode_expr
    )
    value_exprs = [
        f"IF(step = {key}, {name}, NULL) AS {name}"
        for name in series.columns
        if name != key
    ]
    return exploded.selectExpr(f"step AS {key}", *value_exprs)


def with_previous_month(
    series: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add previous-month values to a gap-free series; ``columns`` maps new names to sources."""
    window = Window.partitionBy(*by).orderBy("month")
    return series.withColumns(
        {name: lag(columns[name]).over(window) for name in columns}
    )
