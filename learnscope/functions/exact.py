"""Exact arithmetic, needed because segment thresholds are compared against rounded means.

The mean of 0.52 and 0.57 is 0.545. With doubles it rounds to 0.54, which would misclassify a Loyal
customer as a Collector, so means are kept as an integer sum and a count for as long as possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    pmod,
    sqrt,
    try_divide,
    when,
)

_WIDE_INTEGER_TYPE = "decimal(30,0)"


def to_hundredths(value: Column | str) -> Column:
    """Convert a decimal with up to two places to an integer number of hundredths.

    This avoids overflow on large tables; Spark's sum of a decimal(2,1) overflows at 10**11.
    """
    return ((col(value) if isinstance(value, str) else value) * 100).cast("long")


def from_hundredths(hundredths: Column, decimal_type: str) -> Column:
    """Convert an integer number of hundredths to a decimal."""
    return (hundredths.cast("decimal(20,0)") / 100).cast(decimal_type)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero; null if the divisor is 0."""
    numer = dividend.cast(_WIDE_INTEGER_TYPE)
    denom = divisor.cast(_WIDE_INTEGER_TYPE)
    magnitude = call_function("div", 2 * F.abs(numer) + F.abs(denom), 2 * F.abs(denom))
    return when(
        denom != 0, when((numer < 0) == (denom < 0), magnitude).otherwise(-magnitude)
    )


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive count, rounding half to even."""
    numer = dividend.cast(_WIDE_INTEGER_TYPE)
    denom = divisor.cast(_WIDE_INTEGER_TYPE)
    remainder = pmod(numer, denom)
    floor = call_function("div", numer - remainder, denom)
    return when(denom > 0, _round_half_even(floor, 2 * remainder - denom))


def root_half_even(dividend: Column, divisor: Column) -> Column:
    """Return the square root of a ratio of integers, rounding half to even."""
    floor = F.floor(sqrt(dividend.cast("double") / divisor.cast("double")))
    twice_midpoint = 2 * floor + 1
    midpoint_diff = 4 * dividend - twice_midpoint * twice_midpoint * divisor
    return when(divisor > 0, _round_half_even(floor, midpoint_diff))


def _round_half_even(floor: Column, midpoint_diff: Column) -> Column:
    """Return ``floor`` or ``floor + 1`` by the sign of ``midpoint_diff``; ties round to even."""
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (floor % 2 != 0))
    return floor + round_up.cast("int")


def rounded_mean(total_hundredths: Column, count: Column, decimal_type: str) -> Column:
    """Return the exact mean to two places, rounding half away from zero; null if count is 0."""
    return from_hundredths(divide_half_up(total_hundredths, count), decimal_type)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double; null if the divisor is 0."""
    numer, denom = (
        col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return try_divide(numer.cast("double"), denom.cast("double"))


def decimal_mean(column: str) -> Column:
    """Aggregate a decimal column to its unrounded mean; ``avg`` keeps only a few decimal places."""
    return safe_divide(F.sum(to_hundredths(column)), F.count(column) * 100)


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` as dashboards do: one null operand counts as 0, two give null."""
    return coalesce(left - right, left, -right)
