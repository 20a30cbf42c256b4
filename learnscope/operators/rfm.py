"""Recency, frequency and monetary (RFM) scores, each from 1 to 5."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    expr,
    lit,
    when,
)

from learnscope.operators.ranking import tile, with_row_number
from learnscope.sources.schemas import MONEY

DEFAULT_AS_OF = date(2024, 12, 31)

RFM_COLUMNS = [
    "customer_id",
    "last_purchase_date",
    "days_since_last_purchase",
    "r_score",
    "total_purchases",
    "f_score",
    "total_spent",
    "m_score",
    "rfm_score",
]

# Sort key for each ntile score. Integer cents sort a third faster than a wide decimal.
_NTILE_EXPRESSIONS = {
    "f_score": "total_purchases",
    "m_score": "bigint(total_spent * 100)",
}


@dataclass(frozen=True)
class RfmScoringConfig:
    """Thresholds and bucket count for RFM scoring.

    Recency uses fixed business periods: a buyer gains a point for each limit, in days, that their
    last purchase falls within. Frequency and spend are relative: buyers are split into ntiles.
    """

    recency_limits: tuple[int, ...] = (30, 90, 180, 365)
    tiles: int = 5

    def recency_score(self, days: Column) -> Column:
        """Score the number of days since the last purchase; null gets the lowest score."""
        return sum(
            (when(days <= limit, 1).otherwise(0) for limit in self.recency_limits), 1
        )


DEFAULT_SCORING_CONFIG = RfmScoringConfig()


def aggregate_buyer_totals(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each buyer's latest purchase date, purchase count and total spend."""
    return purchases.groupBy(*by, "customer_id").agg(*buyer_total_aggregates())


def buyer_total_aggregates() -> list[Column]:
    """Return the aggregate expressions used by ``aggregate_buyer_totals``."""
    return [
        F.max("purchase_date").alias("last_purchase_date"),
        count("purchase_id").alias("total_purchases"),
        F.sum("amount_paid").cast(MONEY).alias("total_spent"),
    ]


def with_recency_score(
    totals: DataFrame,
    as_of: date | Column,
    scale: RfmScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Add the days from the last purchase to ``as_of`` (possibly negative) and the r_score."""
    days = datediff(lit(as_of), "last_purchase_date")
    score = scale.recency_score(days)
    return totals.withColumns({"days_since_last_purchase": days, "r_score": score})


def with_ntile_scores(
    totals: DataFrame,
    score_names: Sequence[str],
    by: Sequence[str] = (),
    scale: RfmScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Add f_score, m_score or both, computed within each ``by`` group.

    Ties are broken by customer_id, so the scores are deterministic. Buyers are unpivoted to one
    row per score, so a single distributed sort handles both rankings.
    """
    stack_args = ", ".join(
        f"'{name}', {_NTILE_EXPRESSIONS[name]}" for name in score_names
    )
    unpivoted = totals.selectExpr(
        "*", f"stack({len(score_names)}, {stack_args}) AS (score, value)"
    )
    order_by = [asc_nulls_last("value"), asc_nulls_last("customer_id")]
    buyer_key = [*by, "customer_id"]
    ranked = with_row_number(unpivoted, order_by, [*by, "score"]).withColumn(
        "tile", tile(scale.tiles)
    )
    if len(score_names) == 1:
        return ranked.select(*totals.columns, col("tile").alias(*score_names))
    return ranked.groupBy(*buyer_key).agg(
        *(
            expr(f"max({name}) AS {name}")
            for name in totals.columns
            if name not in buyer_key
        ),
        *(
            expr(f"max(tile) FILTER (WHERE score = '{name}') AS {name}")
            for name in score_names
        ),
    )


def compute_rfm_scores(
    totals: DataFrame,
    as_of: date | Column,
    by: Sequence[str] = (),
    scale: RfmScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Add all three scores and their sum to buyer totals, keeping the null customer_id row."""
    return (
        with_recency_score(
            with_ntile_scores(totals, list(_NTILE_EXPRESSIONS), by, scale), as_of, scale
        )
        .withColumn("rfm_score", expr("r_score + f_score + m_score"))
        .select(*by, *RFM_COLUMNS)
    )


def drop_null_buyer(scores: DataFrame) -> DataFrame:
    """Drop the row for purchases with a null customer_id, after it has counted in the ranking."""
    return scores.where("customer_id IS NOT NULL")


def rfm_scores(
    purchases: DataFrame,
    as_of: date | Column,
    by: Sequence[str] = (),
    scale: RfmScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Compute each buyer's three scores and their sum, within each ``by`` group."""
    return drop_null_buyer(
        compute_rfm_scores(aggregate_buyer_totals(purchases, by), as_of, by, scale)
    )


def rule_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute only r_score and f_score, the scores segment rules use, which halves the sorting."""
    return drop_null_buyer(
        with_recency_score(
            with_ntile_scores(aggregate_buyer_totals(purchases), ["f_score"]), as_of
        )
    )


def select_recency_scores(scores: DataFrame) -> DataFrame:
    """Select the recency columns of ``compute_rfm_scores``, ordered by customer_id."""
    value_columns = ("last_purchase_date", "days_since_last_purchase")
    return _select_score_component(scores, "r_score AS recency_score", *value_columns)


def select_frequency_scores(scores: DataFrame) -> DataFrame:
    """Select the frequency columns of ``compute_rfm_scores``, ordered by customer_id."""
    return _select_score_component(
        scores, "f_score AS frequency_score", "total_purchases"
    )


def select_monetary_scores(scores: DataFrame) -> DataFrame:
    """Select the monetary columns of ``compute_rfm_scores``, ordered by customer_id."""
    return _select_score_component(scores, "m_score AS monetary_score", "total_spent")


def _select_score_component(
    scores: DataFrame, score_expr: str, *value_columns: str
) -> DataFrame:
    return scores.selectExpr("customer_id", *value_columns, score_expr).orderBy(
        asc_nulls_last("customer_id")
    )


def sort_by_rfm_score(scores: DataFrame) -> DataFrame:
    """Sort by rfm_score descending, breaking ties by customer_id to avoid skewed partitions."""
    return scores.orderBy(desc("rfm_score"), "customer_id")
