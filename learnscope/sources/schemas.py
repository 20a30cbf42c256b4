"""Explicit schemas for the shop's tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DAY = DateType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(22, 2)

FACT_TABLES = ("purchases", "assessments", "logins")

# Composite join key of the fact tables: one customer's enrolment in one course.
ENROLMENT_KEY = ["customer_id", "course_id"]


def _table(**columns: DataType) -> StructType:
    """Build a schema with every column nullable, so that invalid rows reach validation."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each table is its ID column.
TABLE_SCHEMAS = {
    "customers": _table(customer_id=TEXT, joining_date=DAY),
    "courses": _table(
        course_id=TEXT,
        course_name=TEXT,
        course_category=TEXT,
        course_price=PRICE,
        cogs_per_sale=PRICE,
    ),
    "purchases": _table(
        purchase_id=TEXT,
        customer_id=TEXT,
        course_id=TEXT,
        purchase_date=DAY,
        amount_paid=PRICE,
    ),
    "assessments": _table(
        assessment_id=TEXT,
        customer_id=TEXT,
        course_id=TEXT,
        completion_rate=DecimalType(3, 2),
        rating=DecimalType(2, 1),
        completion_date=DAY,
    ),
    "logins": _table(
        login_id=TEXT,
        customer_id=TEXT,
        course_id=TEXT,
        login_date=DAY,
        login_duration=IntegerType(),
    ),
}

# A dump of the course catalogue may also include each course's margin and profit.
PRICED_COURSES_SCHEMA = _table(
    course_id=TEXT,
    course_name=TEXT,
    course_category=TEXT,
    course_price=PRICE,
    margin_pct=DecimalType(16, 2),
    profit_per_sale=DecimalType(13, 2),
    cogs_per_sale=PRICE,
)

# One row per line of a delivered CSV file, before any parsing.
CSV_LINES_SCHEMA = _table(
    line_id=LongType(),
    file_name=TEXT,
    table_name=TEXT,
    export_date=DAY,
    line_no=IntegerType(),
    line_text=TEXT,
)

# A course can be unrated or unfinished; a null in any other column is invalid.
OPTIONAL_COLUMNS = ("rating", "completion_date")


def id_column(table_name: str) -> str:
    """Return the name of the table's ID column."""
    return TABLE_SCHEMAS[table_name].names[0]


def required_columns(table_name: str) -> list[str]:
    """Return the columns that must be non-null in a valid row of the table."""
    return [
        name for name in TABLE_SCHEMAS[table_name].names if name not in OPTIONAL_COLUMNS
    ]
