"""Revenue, profit and repeat purchases per month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from learnscope.functions.exact import difference
from learnscope.operators import measures
from learnscope.operators.frames import union_by_name
from learnscope.sources.output import Output
from learnscope.sources.schemas import MONEY
from learnscope.sources.storage import materialize
from learnscope.streaming.batch_table import BatchTable, MonthlyTable, net

_BUYER_MONTH_KEY = ["month", "customer_id"]
_SALES_SCHEMA = "revenue decimal(22,2), cost decimal(22,2), purchases long"


class MonthlyKpis:
    """Maintains ``monthly_kpis``, overwriting only the month partitions that a batch changes.

    Each batch looks up previous purchase counts for its own buyers only. These identify who is new
    to a month and who has just become a returning customer, which makes buyer counts additive too.
    """

    def __init__(self, out: Output, courses: DataFrame) -> None:
        self._courses = courses
        buyer_schema = "month date, customer_id string, purchases long"
        sum_purchases = partial(net, figures=["purchases"])
        self._buyers = BatchTable(
            out, "buyer_purchases", buyer_schema, _BUYER_MONTH_KEY, sum_purchases
        )
        increment_schema = f"month date, {_SALES_SCHEMA}, buyers long, repeaters long"
        self._months = MonthlyTable(
            out, "monthly_kpis", increment_schema, combine=_sum_increments
        )

    def apply(self, purchases: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of purchases."""
        sales = measures.with_sales_components(
            measures.with_course(purchases, self._courses)
        )
        buyer_sales = materialize(
            measures.merge_sales(sales.where("month IS NOT NULL"), _BUYER_MONTH_KEY)
        )
        self._buyers.append(buyer_sales, batch_id)
        previous_counts = self._buyers.earlier_rows_for(buyer_sales, batch_id)
        increments = (
            union_by_name(
                [
                    buyer_sales,
                    previous_counts.selectExpr(*_BUYER_MONTH_KEY, "purchases AS had"),
                ]
            )
            .groupBy(*_BUYER_MONTH_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("revenue", "cost", "purchases")),
                expr("int(count(had) = 0) AS buyers"),
                expr(
                    "int(IF(count(had) = 0, sum(purchases) > 1, sum(had) = 1)) AS repeaters"
                ),
            )
        )
        self._months.publish(
            self._months.append(_sum_increments(increments), batch_id),
            batch_id,
            _compute_kpis,
        )

    def current(self) -> DataFrame:
        """Return the monthly KPIs as of the latest batch."""
        return _compute_kpis(self._months.current())


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("month").agg(
        *(F.sum(name).cast(MONEY).alias(name) for name in ("revenue", "cost")),
        *(F.sum(name).alias(name) for name in ("purchases", "buyers", "repeaters")),
    )


def _compute_kpis(months: DataFrame) -> DataFrame:
    return months.select(
        "month",
        col("purchases").alias("total_purchases"),
        col("revenue").alias("total_revenue"),
        difference(col("revenue"), col("cost")).cast(MONEY).alias("total_profit"),
        "buyers",
        expr("nullif(repeaters, 0) AS returning_customers"),
    )
