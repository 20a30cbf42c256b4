"""Tests for exact arithmetic, date helpers and strict CSV field parsing."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, IntegerType

from learnscope.functions import csv_fields, dates, exact
from learnscope.operators.frames import create_literal_df
from tests.support import collect_rows


def apply(spark, function, arguments: list[tuple], schema: str) -> list:
    df = create_literal_df(spark, arguments, schema)
    return [row[0] for row in collect_rows(df.select(function(*map(col, df.columns))))]


def test_division_and_square_root_match_decimal_arithmetic(spark):
    numerators = [*range(-30, 31), 5 * 10**14 - 1, 5 * 10**14, 25 * 10**13 + 1]
    pairs = list(product(numerators, [1, 2, 4, 7, 10**15]))
    non_negative_pairs = [pair for pair in pairs if pair[0] >= 0]
    cases = [
        (exact.divide_half_up, [*pairs, (5, -2), (-5, -2)], Decimal, ROUND_HALF_UP),
        (exact.divide_half_even, pairs, Decimal, ROUND_HALF_EVEN),
        (exact.root_half_even, non_negative_pairs, Decimal.sqrt, ROUND_HALF_EVEN),
    ]
    for function, arguments, transform, rounding in cases:
        expected = [
            transform(Decimal(a) / b).quantize(1, rounding) for a, b in arguments
        ]
        assert apply(spark, function, [*arguments, (1, 0)], "a long, b long") == [
            *expected,
            None,
        ]


def test_difference_treats_single_null_operand_as_zero(spark):
    arguments = [(5, 2), (5, None), (None, 2), (None, None)]
    assert apply(spark, exact.difference, arguments, "a int, b int") == [3, 5, -2, None]


def test_date_labels_are_zero_padded_and_preserve_nulls(spark):
    days = [(date(2023, 7, 9),), (date(987, 12, 31),), (None,)]
    assert apply(spark, dates.quarter_label, days, "day date") == [
        "2023-Q3",
        "0987-Q4",
        None,
    ]
    assert apply(spark, dates.month_label, days, "day date") == [
        "2023-07",
        "0987-12",
        None,
    ]


def test_quarter_ends_bounds_are_inclusive():
    expected = (date(2023, 9, 30), date(2023, 12, 31), date(2024, 3, 31))
    assert dates.quarter_ends(expected[0], expected[-1]) == expected
    assert dates.quarter_ends(date(2023, 10, 1), date(2024, 3, 30)) == expected[1:2]


def test_split_record_parses_strictly(spark):
    # Synthetic CSV lines, some deliberately malformed.
    long_field = '"' + '""x' * 100_000 + '"'
    cases = {
        "a,,b": ["a", "", "b"],
        '"a,b","",': ["a,b", "", ""],
        '"two\nlines",é': ["two\nlines", "é"],
        f"{long_field},b": ['"x' * 100_000, "b"],
        '"open,b': None,
        'st"ray,b': None,
        '"a" ,b': None,
        "a,b\n": None,
        "a,b\r": None,
    }
    lines = [(line,) for line in cases]
    assert apply(spark, csv_fields.split_record, lines, "text string") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "rejected"),
    [
        (
            IntegerType(),
            {"45.0": 45, "-0": 0, "0" * 60 + "7": 7, "-2147483648": -(2**31)},
            ["45.5", "45.", ".0", "+1", " 1", "1\n", "1e3", "2147483648", "٣"],
        ),
        (
            DecimalType(3, 2),
            {
                "1": Decimal(1),
                "-9.99": Decimal("-9.99"),
                "00.5" + "0" * 60: Decimal("0.5"),
            },
            ["10", "0.125", "0.1" + "0" * 60 + "1", "1,5", "NaN", "-"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-09 00:00:00",
                "17/08/2024",
                "0000-01-01",
            ],
        ),
    ],
)
def test_parse_field_rejects_malformed_values_and_lossy_casts(
    spark, kind, accepted, rejected
):
    rows = [(text,) for text in (*accepted, *rejected)]
    values = apply(
        spark, lambda text: csv_fields.parse_field(text, kind), rows, "text string"
    )
    assert values == [*accepted.values(), *[None] * len(rejected)]
