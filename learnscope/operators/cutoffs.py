"""Point-in-time snapshots for multiple cutoff dates in a single pass."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive cutoff dates in ascending order, each defining a snapshot keyed by ``as_of``.

    With no dates, a single unkeyed snapshot contains all rows, including those with a null date.
    """

    days: tuple[date, ...] = ()

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify a snapshot."""
        return ["as_of"] if self.days else []

    def tests(self, date_col: str) -> list[Column]:
        """Return one predicate per snapshot, true when ``date_col`` falls within that snapshot."""
        return [expr(f"{date_col} <= DATE '{cutoff}'") for cutoff in self.days] or [
            lit(True)
        ]

    def coarsen(self, date_col: str) -> Column:
        """Round a date up to the first cutoff on or after it, preserving snapshot membership."""
        cases = (
            f"IF({date_col} <= DATE '{cutoff}', DATE '{cutoff}', NULL)"
            for cutoff in self.days
        )
        return expr(f"coalesce({', '.join([*cases, 'date(NULL)'])}) AS {date_col}")

    def spread(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into its snapshots, adding the keys and a 0-based ``view`` index."""
        if not self.days:
            return df.withColumn("view", lit(0))
        date_literals = ", ".join(f"DATE '{cutoff}'" for cutoff in self.days)
        exploded = df.selectExpr(
            "*", f"posexplode(array({date_literals})) AS (view, as_of)"
        )
        return exploded.where(f"{date_col} <= as_of")


WHOLE_HISTORY = Cutoffs()
