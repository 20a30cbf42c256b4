"""Tests against hand-computed results for tiny tables with nulls, ties and gaps."""

from __future__ import annotations

from datetime import date

import pytest

from learnscope.cli import jobs
from learnscope.operators import history
from learnscope.operators.frames import create_literal_df
from tests.support import assert_same_rows, write_shop

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def with_row_ids(prefix: str, rows: list[tuple]) -> list[tuple]:
    return [(f"{prefix}{index}", *row) for index, row in enumerate(rows)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on a dataset with no February purchases.

    Customers a and b have frequency scores of 2 and 1, so both are Hibernating.
    """
    data_dir = write_shop(
        tmp_path_factory.mktemp("by_hand"),
        customers=[
            ("a", "2024-01-20"),
            ("b", "2024-01-01"),
            ("c", "2024-03-01"),
            ("d", None),
        ],
        courses=[
            ("C1", "Ink", "Art", 100, 40),
            ("C2", "Ink", "art", 50, None),
            ("C3", "Oil", None, 20, 5),
            ("C4", "Unsold", "Art", 10, 1),
        ],
        purchases=with_row_ids(
            "P",
            [
                ("a", "C1", "2024-01-05", 100),
                ("a", "C2", "2024-01-05", 50),
                ("a", "C1", "2024-03-10", None),
                ("b", "C3", "2024-01-31", 55),
                (None, "unknown", "2024-03-02", 7),
                (None, "unknown", "2024-03-03", 3),
                (None, "C1", "2024-04-01", 100),
                (None, "C1", None, -20),
            ],
        ),
        assessments=with_row_ids(
            "A",
            [
                ("a", "C1", 1, 4, "2024-01-15"),
                ("a", "C1", 1, 5, "2024-02-15"),
                ("b", "C3", 1, None, "2024-01-01"),
                (None, "C2", 1, "4.5", None),
            ],
        ),
        logins=[
            *[("L0", "a", "C1", "2024-01-05", 10)] * 2,
            ("L1", "a", "C1", "2024-01-06", None),
            ("L2", "a", "C1", "2024-01-12", 30),
            ("L3", "a", "C1", "2024-03-10", 20),
            ("L4", "a", "C3", "2024-03-11", 5),
            ("L5", "b", "C3", "2024-01-30", 5),
            ("L6", "c", "C1", None, 5),
        ],
    )
    return lambda job_name: jobs()[job_name](spark, data_dir)


def test_segment_without_outgoing_transitions_retains_customers(spark):
    transitions = [
        (JAN, None, "New", 4),
        (APR, "New", "New", 2),
        (APR, "New", "Loyal", 2),
    ]
    schema = "as_of date, from_segment string, to_segment string, customers long"
    sizes_df = history.project_segment_sizes(
        create_literal_df(spark, transitions, schema), APR, quarters=2
    )
    assert_same_rows(
        sizes_df.where("expected_customers > 0"),
        [
            (0, "New", 2.0),
            (0, "Loyal", 2.0),
            (1, "New", 1.0),
            (1, "Loyal", 3.0),
            (2, "New", 0.5),
            (2, "Loyal", 3.5),
        ],
    )
