"""Tests that compare distributed ranking with Spark's built-in window functions."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, row_number

from learnscope.operators.frames import create_literal_df
from learnscope.operators.ranking import tile, with_row_number, with_preceding_weight
from tests.support import assert_same_rows

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.none() | st.integers(0, 3),
        st.integers(1, 9),
    ),
    max_size=60,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(ROWS_STRATEGY)
def test_row_numbers_and_preceding_weights_match_window_functions(
    spark, as_if_large, rows
):
    rows_with_ids = [(str(index), *row) for index, row in enumerate(rows)]
    df = create_literal_df(
        spark, rows_with_ids, "id string, team string, value int, weight long"
    )
    order_by = [desc_nulls_last("value"), "id"]
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(*order_by)
    weight_sum = F.sum("weight")

    assert_same_rows(
        with_row_number(df, order_by, ["team"]),
        df.select("*", row_number().over(ordered_window), count("*").over(team_window)),
    )
    assert_same_rows(
        with_preceding_weight(df, "weight", order_by, ["team"]),
        df.select(
            "*",
            weight_sum.over(ordered_window) - col("weight"),
            weight_sum.over(team_window),
        ),
    )


def test_tied_values_are_numbered_consecutively_across_partitions(spark, as_if_large):
    df = spark.range(5000).withColumn("value", lit(1)).repartition(7)
    assert (
        with_row_number(df, ["value", "id"]).where("position = id + 1").count() == 5000
    )


@pytest.mark.parametrize("tiles", [1, 5, 100])
def test_tile_matches_ntile_for_every_group_size(spark, tiles):
    sizes_df = spark.range(1, 230)
    df = sizes_df.selectExpr("id AS group_size", "explode(sequence(1, id)) AS position")
    ntile = F.ntile(tiles).over(Window.partitionBy("group_size").orderBy("position"))
    assert df.select((tile(tiles) == ntile).alias("same")).where("NOT same").isEmpty()
