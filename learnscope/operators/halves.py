"""Split each customer's event history into an early and a late half."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    row_number,
    when,
)

from learnscope.operators.cutoffs import WHOLE_HISTORY, Cutoffs
from learnscope.operators.frames import join_null_safe, union_by_name
from learnscope.operators.ranking import sum_preceding, with_preceding_weight
from learnscope.operators.skew import HotKeys
from learnscope.sources.storage import materialize


def mark_halves(
    events: DataFrame,
    date_col: str,
    id_col: str,
    hot_keys: HotKeys,
    cutoffs: Cutoffs = WHOLE_HISTORY,
    count_ids: bool = False,
) -> DataFrame:
    """Mark the first floor(n/2) of each customer's n events as early, in each snapshot.

    Events are ordered by ``date_col`` (nulls last), then by ``id_col``; events that share an id
    must be exact duplicates. The result keeps the remaining input columns. Each output row
    represents ``events`` identical events, of which ``early_events`` are early. ``count_ids`` adds
    a ``new_ids`` column that sums to the distinct id count. Rows matching ``hot_keys`` are
    materialized once.
    """
    if hot_keys is None:
        ranked = _rank_by_window(events, date_col, id_col, cutoffs)
    else:
        hot_events = materialize(hot_keys.matching(events))
        hot_ranked = _rank_by_daily_counts(
            hot_events, date_col, id_col, cutoffs, count_ids
        )
        ranked = union_by_name(
            [
                _rank_by_window(hot_keys.others(events), date_col, id_col, cutoffs),
                hot_ranked,
            ]
        )
    early_events = F.expr(
        "greatest(0, least(events, sizes[view] DIV 2 - events_before))"
    )
    return cutoffs.spread(ranked, date_col).select(
        *cutoffs.keys,
        *(name for name in events.columns if name not in (date_col, id_col)),
        "events",
        early_events.alias("early_events"),
        *(["new_ids"] if count_ids else []),
    )


def _count_events_per_view(
    weight: Column, date_col: str, cutoffs: Cutoffs, window: WindowSpec
) -> Column:
    """Count the customer's events in each snapshot. A snapshot is a prefix of the history."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return array(
        *(
            F.sum(when(cond, weight)).over(full_window)
            for cond in cutoffs.tests(date_col)
        )
    )


def _rank_by_window(
    events: DataFrame, date_col: str, id_col: str, cutoffs: Cutoffs
) -> DataFrame:
    """Rank events for non-skewed customers, using one shuffle and one sort for all snapshots."""
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_last(date_col), id_col)
    return events.withColumns(
        {
            "events": lit(1).cast("long"),
            "events_before": row_number().over(window).cast("long") - 1,
            "sizes": _count_events_per_view(lit(1), date_col, cutoffs, window),
            "new_ids": (~lag(id_col).over(window).eqNullSafe(col(id_col))).cast("long"),
        }
    )


def _rank_by_daily_counts(
    events: DataFrame, date_col: str, id_col: str, cutoffs: Cutoffs, count_ids: bool
) -> DataFrame:
    """Rank hot-key events from daily counts, sorting by id only on days that span a midpoint."""
    daily_key = ["customer_id", date_col]
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_last(date_col))
    spans_midpoint = (
        "exists(sizes, n -> n DIV 2 - events_before BETWEEN 1 AND day_size - 1)"
    )
    daily_counts = materialize(
        events.groupBy(*daily_key)
        .agg(count("*").alias("day_size"))
        .withColumn("events_before", sum_preceding("day_size", window))
        .withColumn(
            "sizes", _count_events_per_view(col("day_size"), date_col, cutoffs, window)
        )
        .withColumn("is_split", coalesce(F.expr(spans_midpoint), lit(False)))
    )

    # Nulling the ids on unsplit days lets those events be pre-aggregated before the shuffle. There
    # is at most one split day per hot customer and snapshot, which bounds the broadcast size.
    split_days = broadcast(
        daily_counts.where("is_split").select(*daily_key, "is_split")
    )
    count_exprs = {"events": count("*")} | (
        {"new_ids": count_distinct("id")} if count_ids else {}
    )
    event_groups = materialize(
        join_null_safe(events, split_days, daily_key, "left")
        .withColumns({"id": col(id_col), id_col: when(col("is_split"), col(id_col))})
        .groupBy(*events.columns, "is_split")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    split_groups = with_preceding_weight(
        event_groups.where("is_split"), "events", [id_col], daily_key
    )
    unsplit_groups = event_groups.where("is_split IS NULL").withColumn(
        "weight_before", lit(0)
    )
    return join_null_safe(
        union_by_name([split_groups, unsplit_groups]), daily_counts, daily_key
    ).select(
        *events.columns,
        *count_exprs,
        F.expr("events_before + weight_before").alias("events_before"),
        "sizes",
    )
