"""Dashboard measures grouped and filtered by any combination of dimensions.

Each fact table is aggregated separately and only the results are joined, so join fan-out never
inflates an amount. Segments are a snapshot: filters never cause them to be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, struct, year

from learnscope.functions.dates import month_start, quarter_label
from learnscope.functions.exact import safe_divide
from learnscope.operators import measures
from learnscope.operators.frames import join_null_safe, full_join_all
from learnscope.operators.segment_reports import with_segment
from learnscope.session import run_in_parallel
from learnscope.sources.shop import Shop
from learnscope.sources.storage import materialize

_COURSE_DIMENSIONS = ("course_id", "course_name", "course_category")
DIMENSIONS = ("year", "quarter", "month", *_COURSE_DIMENSIONS, "segment")


@dataclass(frozen=True)
class Slice:
    """A report slice, defined by grouping dimensions (``by``) and allowed values (``where``)."""

    shop: Shop
    segmentation: DataFrame
    by: Sequence[str] = ()
    where: Mapping[str, Sequence[object]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = [name for name in (*self.by, *self.where) if name not in DIMENSIONS]
        if unknown:
            raise ValueError(f"unknown dimensions {unknown}; choose from {DIMENSIONS}")

    def report(self, measure_names: Sequence[str] = ()) -> DataFrame:
        """Return one row per ``by`` group with the requested ``MEASURES`` (all by default).

        If no requested measure supports every grouping dimension, the report contains the groups
        that have a purchase.
        """
        measure_names = list(measure_names or MEASURES)
        unknown = [name for name in measure_names if name not in MEASURES]
        if unknown:
            raise ValueError(f"unknown measures {unknown}; choose from {MEASURES}")
        measure_groups = [
            group
            for group in _MEASURE_GROUPS
            if set(group.measures) & set(measure_names)
        ]
        has_full_grain = any(
            set(self.by) <= set(group.dimensions) for group in measure_groups
        )
        measure_groups += [] if has_full_grain else _MEASURE_GROUPS[:1]
        source_specs = {
            group.source: self.limited_to(group.dimensions) for group in measure_groups
        }
        load_tasks = (partial(source, spec) for source, spec in source_specs.items())
        source_dfs = dict(
            zip(source_specs, run_in_parallel(self.shop.spark, *load_tasks))
        )
        measure_dfs = [
            group.over(self, source_dfs[group.source]) for group in measure_groups
        ]
        full_grain_dfs = [df for df in measure_dfs if set(self.by) <= set(df.columns)]
        coarser_dfs = [df for df in measure_dfs if not set(self.by) <= set(df.columns)]
        return reduce(
            _join_coarser_measures, coarser_dfs, full_join_all(full_grain_dfs, self.by)
        ).select(*self.by, *measure_names)

    def condense(
        self, partials: DataFrame, merge_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        """Pre-aggregate a fact table by customer, month and the course dimensions in use.

        Segments are joined if needed. The result is materialized and shared by all of the table's
        measures, so the table is read and shuffled once.
        """
        used_dimensions = {*self.by, *self.where}
        sums = merge_fn(
            partials,
            ["customer_id", "month", *sorted(used_dimensions & {*_COURSE_DIMENSIONS})],
        )
        if "segment" in used_dimensions:
            sums = with_segment(sums, self.segmentation, "left")
        return materialize(sums)

    def within(self, df: DataFrame, months_later: int = 0) -> DataFrame:
        """Derive year and quarter from the ``month`` column, then apply the slice filter.

        Shifting rows forward a month with ``months_later`` gives any measure's previous-month
        value, even if that month is outside the filter. Null months are dropped when shifting.
        """
        if months_later:
            df = df.where("month IS NOT NULL")
        month = add_months("month", months_later)
        period_columns = {
            "year": year(month),
            "quarter": quarter_label(month),
            "month": month,
        }
        return self.filter(df.withColumns(period_columns))

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose dimension values are allowed by ``where``."""
        for name, values in self.where.items():
            df = df.where(col(name).isin(list(values)))
        return df

    def limited_to(self, dimensions: Sequence[str]) -> Slice:
        """Return a coarser slice that groups and filters only on the given ``dimensions``."""
        return replace(
            self,
            by=[name for name in self.by if name in dimensions],
            where={
                name: values
                for name, values in self.where.items()
                if name in dimensions
            },
        )


def _join_coarser_measures(report: DataFrame, figures: DataFrame) -> DataFrame:
    """Join coarser-grained measures to the report on their shared dimensions, if any."""
    join_keys = [name for name in figures.columns if name in DIMENSIONS]
    if join_keys:
        return join_null_safe(report, figures, join_keys, "left")
    overall = figures.select(struct("*")).scalar()
    return report.withColumn("overall", overall).select(*report.columns, "overall.*")


def _load_sales_partials(cells: Slice) -> DataFrame:
    sales = measures.with_course(cells.shop.purchases, cells.shop.courses)
    return cells.condense(measures.with_sales_components(sales), measures.merge_sales)


def _load_rating_partials(cells: Slice) -> DataFrame:
    assessments = measures.with_course(cells.shop.assessments, cells.shop.courses)
    return cells.condense(
        measures.build_rating_partials(assessments), measures.merge_ratings
    )


def _load_segmentation(cells: Slice) -> DataFrame:
    return cells.filter(cells.segmentation)


def _load_usage(cells: Slice) -> DataFrame:
    logins = cells.shop.logins.withColumn("month", month_start("login_date"))
    if {*cells.by, *cells.where}.intersection(_COURSE_DIMENSIONS):
        logins = measures.with_course(logins, cells.shop.courses)
    return measures.aggregate_learner_usage(cells.within(logins), cells.by)


def _compute_sales(cells: Slice, sums: DataFrame, months_later: int = 0) -> DataFrame:
    return measures.compute_sales_and_buyer_measures(
        cells.within(sums, months_later), cells.by
    )


def _compute_previous_month_sales(cells: Slice, sums: DataFrame) -> DataFrame:
    sales = _compute_sales(cells, sums, months_later=1)
    previous_month_sales = sales.withColumnsRenamed(
        {
            name: f"previous_month_{name.removeprefix('total_')}"
            for name in sales.columns
            if name not in cells.by
        }
    )
    return previous_month_sales.withColumns(
        measures.build_target_columns(["revenue", "profit", "purchases"])
    )


def _compute_monthly_repeat_rate(cells: Slice, sums: DataFrame) -> DataFrame:
    group_columns = list(dict.fromkeys([*cells.by, "month"]))
    monthly = measures.compute_buyer_measures(cells.within(sums), group_columns)
    avg_repeat_rate = avg("repeat_purchase_rate").alias(
        "avg_monthly_repeat_purchase_rate"
    )
    return monthly.where("month IS NOT NULL").groupBy(*cells.by).agg(avg_repeat_rate)


def _compute_ratings(cells: Slice, sums: DataFrame, months_later: int = 0) -> DataFrame:
    return measures.compute_rating_measures(cells.within(sums, months_later), cells.by)


def _compute_previous_month_ratings(cells: Slice, sums: DataFrame) -> DataFrame:
    ratings = _compute_ratings(cells, sums, months_later=1)
    return ratings.withColumnRenamed("average_rating", "previous_month_average_rating")


def _members(cells: Slice, segmentation: DataFrame) -> DataFrame:
    return measures.compute_customer_measures(segmentation, cells.by)


def _compute_platform_averages(cells: Slice, usage: DataFrame) -> DataFrame:
    return usage.groupBy(*cells.by).agg(
        safe_divide(F.sum("minutes"), F.sum("sessions")).alias(
            "platform_avg_session_duration"
        ),
        safe_divide(F.sum("rows"), F.sum("learners")).alias(
            "platform_avg_logins_per_user"
        ),
    )


class _MeasureGroup(NamedTuple):
    """Measures computed by one aggregation of a source, and the dimensions they support."""

    source: Callable[[Slice], DataFrame]
    evaluate: Callable[[Slice, DataFrame], DataFrame]
    measures: tuple[str, ...]
    dimensions: tuple[str, ...] = DIMENSIONS

    def over(self, cells: Slice, source_df: DataFrame) -> DataFrame:
        cells = cells.limited_to(self.dimensions)
        return self.evaluate(cells, source_df).select(*cells.by, *self.measures)


_MEASURE_GROUPS = (
    _MeasureGroup(
        _load_sales_partials,
        _compute_sales,
        (
            "total_revenue",
            "total_cost",
            "total_profit",
            "profit_margin",
            "total_purchases",
            "returning_customers",
            "new_customers",
            "repeat_purchase_rate",
        ),
    ),
    _MeasureGroup(
        _load_sales_partials,
        _compute_previous_month_sales,
        (
            "previous_month_revenue",
            "previous_month_profit",
            "previous_month_purchases",
            "previous_month_new_customers",
            "previous_month_repeat_purchase_rate",
            "revenue_target",
            "profit_target",
            "purchases_target",
        ),
    ),
    _MeasureGroup(
        _load_sales_partials,
        _compute_monthly_repeat_rate,
        ("avg_monthly_repeat_purchase_rate",),
    ),
    _MeasureGroup(_load_rating_partials, _compute_ratings, ("average_rating",)),
    _MeasureGroup(
        _load_rating_partials,
        _compute_previous_month_ratings,
        ("previous_month_average_rating",),
    ),
    _MeasureGroup(
        _load_segmentation,
        _members,
        (
            "avg_completion_rate",
            "avg_miscompletion_rate",
            "avg_recency",
            "avg_segment_rating",
            "avg_segment_rating_gap",
            "avg_session_duration",
        ),
        dimensions=("segment",),
    ),
    _MeasureGroup(
        _load_usage,
        _compute_platform_averages,
        ("platform_avg_session_duration", "platform_avg_logins_per_user"),
        dimensions=tuple(name for name in DIMENSIONS if name != "segment"),
    ),
)

MEASURES = tuple(name for group in _MEASURE_GROUPS for name in group.measures)
