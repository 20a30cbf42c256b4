"""Edge-case tables that meet only the schema guarantees: ids are non-null, and unique up to duplicate rows.

They contain nulls, orphaned and near-identical ids, extreme values, empty months, many ties, deliberately
corrupted CSV lines, and one hot customer with a third of the rows, many of them on one course and day.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

HOT_CUSTOMER_ID = "school"
CUSTOMERS = [f"U{n:02d}" for n in range(60)] + ["", "u01", "U01 ", "é", "ｚ", "😀"]
COURSES = [f"C{n}" for n in range(12)] + ["", "c1"]
TEXTS = [
    "Ink",
    "ink",
    " Ink ",
    'Say "hi", then',
    "a\\b\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#入門🎨",
    "",
]
AMOUNTS = ["19.00", "19.00", "49.50", "0", "-19.00", "0.01", "120.00"]
DAYS = [
    *(date(2022, 1, 1) + timedelta(n) for n in range(0, 500, 43)),
    *(date(2023, 11, 1) + timedelta(n) for n in range(0, 440, 15)),
    *(date(2024, 12, 26) + timedelta(n) for n in range(8)),
    date(2021, 6, 30),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2025, 5, 1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for the five base tables and csv_lines."""
    rng = random.Random(seed)

    def pick(values: list, null_rate: float = 0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_event() -> tuple:
        if rng.random() < 0.15:
            return HOT_CUSTOMER_ID, "C1", date(2024, 2, 29)
        return (
            (HOT_CUSTOMER_ID if rng.random() < 0.2 else pick(CUSTOMERS)),
            pick(COURSES),
            pick(DAYS),
        )

    def make_assessment() -> tuple:
        customer, course, day = make_event()
        completion_rate = pick(
            ["0.52", "0.57", "0.74", "0.75", "1.00", "0.95", "0", "1.20", "-0.01"]
        )
        rating = pick(["0.5", "3.5", "4.0", "4.5", "5.0", "9.9", "-0.3"], null_rate=0.3)
        return (
            customer,
            course,
            completion_rate,
            rating,
            pick([day, *DAYS], null_rate=0.5),
        )

    row_factories = {
        "customers": lambda: (pick(DAYS),),
        "courses": lambda: (
            pick(TEXTS),
            pick(TEXTS[:4], 0.2),
            pick(AMOUNTS),
            pick(AMOUNTS, 0.2),
        ),
        "purchases": lambda: (*make_event(), pick(AMOUNTS)),
        "assessments": make_assessment,
        "logins": lambda: (*make_event(), pick([0, -5, 15, 30, 40, 40, 60, 2880])),
    }
    ids = {
        "customers": [*CUSTOMERS[3:], HOT_CUSTOMER_ID, "never buys"],
        "courses": [*COURSES[1:-1], "never sells"],
        "purchases": [f"P{n}" for n in range(330)],
        "assessments": [f"A{n}" for n in range(600)],
        "logins": [f"L{n}" for n in range(1200)],
    }
    tables = {
        name: [(row_id, *row_factories[name]()) for row_id in ids[name]]
        for name in row_factories
    }
    tables["courses"] += [
        (f"T{n}", text, text, "1.00", "0.25") for n, text in enumerate(TEXTS)
    ]
    tables["purchases"] += [
        ("P-huge-1", "U07", "C2", date(2024, 3, 3), "9999999999.99"),
        ("P-huge-2", "U07", "C2", date(2024, 3, 3), "9999999999.99"),
        ("P-bare", "no details", None, None, None),
    ]
    tables["logins"] += [
        ("L-long-1", "U08", "C9", date(2024, 3, 3), 2**31 - 1),
        ("L-long-2", "U08", "C9", date(2024, 3, 3), 2**31 - 1),
        ("L-idle", "U09", "always zero", date(2024, 3, 3), 0),
        *rng.choices(tables["logins"], k=60),
        *[("L500-resent", HOT_CUSTOMER_ID, "C1", date(2024, 2, 29), 7)] * 150,
    ]
    rng.shuffle(tables["logins"])

    lines = []
    for name, make_row in [*row_factories.items()] * 4:
        export_date = date(2025, 1, 4) + timedelta(rng.randrange(3))
        file_metadata = (f"{export_date}/{name}.csv", name, export_date)
        lines.append((*file_metadata, 1, "\ufeffa,header"))
        for line_no in range(2, 45):
            row_id = rng.choice([*ids[name][:25], *(f"new{n}" for n in range(50))])
            row = (
                rng.choice(tables[name])
                if rng.random() < 0.1
                else (row_id, *make_row())
            )
            lines.append((*file_metadata, line_no, _generate_fuzzed_csv_line(row, rng)))
    lines.append(
        ("other.csv", "Purchases", date(2025, 1, 4), 2, "P1,U01,C1,2024-01-01,1")
    )
    lines.append(("empty.csv", "logins", date(2025, 1, 4), 1, None))
    tables["csv_lines"] = [(line_id, *line) for line_id, line in enumerate(lines)]
    return tables


def _generate_fuzzed_csv_line(row: tuple, rng: random.Random) -> str | None:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        should_quote = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    fields = [format_field(value) for value in row]
    line = ",".join(fields)
    if rng.random() < 0.8:
        return line
    offset = rng.randrange(len(line) + 1)
    return rng.choice(
        [
            None,
            line[:offset],
            line[:offset] + rng.choice('",\r\n .-0x') + line[offset:],
            line + rng.choice(["0", ".0", ".", "\n"]),
            ",".join(["", *fields[1:]]),
        ]
    )
