"""Frequent itemset mining for bundles of courses that many customers own together."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    product,
    sort_array,
    struct,
)

from learnscope.operators.frames import union_by_name
from learnscope.sources.schemas import ENROLMENT_KEY
from learnscope.sources.storage import materialize, scratch_scope


def find_frequent_bundles(
    purchases: DataFrame, min_support: Fraction = Fraction(1, 200), min_buyers: int = 5
) -> DataFrame:
    """Find all sets of two or more courses that meet both ``min_support`` and ``min_buyers``.

    Support is the fraction of buyers who own the set. Baskets contain only individually frequent
    courses, sorted by ascending frequency, and identical baskets are merged into one row with a
    ``buyers`` count. There is no size limit on baskets or bundles.
    """
    with scratch_scope(purchases.sparkSession) as scratch:
        enrolments = materialize(purchases.select(*ENROLMENT_KEY).dropna().distinct())
        total_buyers = enrolments.select("customer_id").distinct().count()
        min_count = max(min_buyers, math.ceil(total_buyers * min_support))
        frequent_courses = materialize(
            enrolments.groupBy("course_id").count().where(col("count") >= min_count)
        )
        courses_by_frequency = sort_array(collect_list(struct("count", "course_id")))[
            "course_id"
        ]
        baskets = (
            enrolments.join(frequent_courses, "course_id")
            .groupBy("customer_id")
            .agg(courses_by_frequency.alias("rest"))
            .selectExpr("slice(rest, 1, 0) AS bundle", "rest", "1 AS buyers")
        )
        support = col("buyers") / total_buyers
        expected_support = product(col("count") / total_buyers)
        bundles = (
            union_by_name(_iter_frequent_itemsets(extend_bundles(baskets), min_count))
            .selectExpr("array_sort(bundle) AS course_ids", "buyers")
            .withColumn("course_id", explode("course_ids"))
            .join(frequent_courses, "course_id")
            .groupBy("course_ids", "buyers")
            .agg(support.alias("support"), (support / expected_support).alias("lift"))
        )
        return scratch.keep(materialize(bundles))


def extend_bundles(baskets: DataFrame) -> DataFrame:
    """Emit one row per course in ``rest``, with that course appended to ``bundle``."""
    return baskets.selectExpr("*", "posexplode(rest) AS (place, course_id)").selectExpr(
        "array_append(bundle, course_id) AS bundle",
        "slice(rest, place + 2, size(rest)) AS rest",
        "buyers",
    )


def merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Merge identical baskets that can still be extended, summing their ``buyers``.

    The shuffle also spreads a popular bundle's rows across all tasks, which mitigates skew.
    """
    extendable_baskets = baskets.where("size(rest) > 0")
    return extendable_baskets.groupBy("bundle", "rest").agg(
        F.sum("buyers").alias("buyers")
    )


def _iter_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent bundles of each size from two up, pruning infrequent ones at each step."""
    while True:
        candidates = extend_bundles(materialize(merge_duplicate_baskets(baskets)))
        bundle_counts = candidates.groupBy("bundle").agg(
            F.sum("buyers").alias("buyers")
        )
        frequent_bundles = materialize(bundle_counts.where(col("buyers") >= min_count))
        yield frequent_bundles
        if frequent_bundles.isEmpty():
            return
        baskets = candidates.join(frequent_bundles, "bundle", "left_semi")
