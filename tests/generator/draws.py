"""Deterministic random values derived from a seed and a row's keys.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_add,
    datediff,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

_UNIFORM_RESOLUTION = 2**52


class KeyedRandom:
    """Generates independent random values per key; ``salt`` distinguishes draws for the same row."""

    def __init__(self, seed: int, *keys: Column | str) -> None:
        self._seed = seed
        self._keys = keys

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed number strictly between ``low`` and ``high``."""
        return (
            low
            + (high - low)
            * (pmod(self._hash(salt), _UNIFORM_RESOLUTION) + 0.5)
            / _UNIFORM_RESOLUTION
        )

    def integer(self, salt: str, low: Column | int, high: Column) -> Column:
        """Return an integer from ``low`` to ``high`` inclusive, or ``low`` if the range is empty."""
        range_size = greatest(high - low + 1, lit(1))
        return (low + pmod(self._hash(salt), range_size)).cast("int")

    def day(self, salt: str, start: Column, end: Column) -> Column:
        """Return a date from ``start`` to ``end`` inclusive, or ``start`` if the range is empty."""
        return date_add(start, self.integer(salt, 0, datediff(end, start)))

    def normal(self, salt: str, mean: Column, stddev: Column) -> Column:
        """Return a normally distributed number, using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{salt} radius")))
        return mean + stddev * radius * cos(self.uniform(f"{salt} angle", 0, math.tau))

    def _hash(self, salt: str) -> Column:
        return xxhash64(lit(self._seed), lit(salt), *self._keys)
