"""Date arithmetic that avoids timestamps, so results are independent of the time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    explode,
    lit,
    lpad,
    quarter,
    sequence,
    transform,
    trunc,
    when,
)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(day, "quarter")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; no rows if either is null."""
    return explode(sequence(start, end))


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate the first day of each month from the month of ``start`` through that of ``end``."""
    offsets = sequence(lit(0), month_diff(start, end))
    return explode(
        transform(offsets, lambda offset: add_months(month_start(start), offset))
    )


def year_label(day: Column | str) -> Column:
    """Format a date as a year label, e.g. ``2023``."""
    year = F.year(day)
    year_str = year.cast("string")
    return when(year.between(0, 999), lpad(year_str, 4, "0")).otherwise(year_str)


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, e.g. ``2023-Q3``."""
    return concat(year_label(day), lit("-Q"), quarter(day).cast("string"))


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2023-07``."""
    return concat(year_label(day), lit("-"), lpad(F.month(day).cast("string"), 2, "0"))


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def quarter_ends(start: date, end: date) -> tuple[date, ...]:
    """Return the calendar quarter-end dates between ``start`` and ``end`` inclusive."""
    end_dates = []
    quarter_end = month_end(start, -start.month % 3)
    while quarter_end <= end:
        end_dates.append(quarter_end)
        quarter_end = month_end(quarter_end, 3)
    return tuple(end_dates)
