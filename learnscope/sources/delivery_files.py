"""Read a directory of delivered CSV files as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    lag,
    lead,
    regexp_extract,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from learnscope.functions.csv_fields import split_record
from learnscope.sources import text_lines
from learnscope.sources.schemas import TABLE_SCHEMAS
from learnscope.sources.storage import materialize

DELIVERIES_DIR = "deliveries"

_FILE_NAME_PATTERN = r"(?i)^([0-9]{4}-[0-9]{2}-[0-9]{2})/([^-./]*)[^/]*\.csv(\.gz)?$"


def read_delivery_text(
    reader: DataFrameReader | DataStreamReader, data_dir: str
) -> DataFrame:
    """Read the lines of all files under ``deliveries/``, skipping names starting with "." or "_"."""
    text_df = reader.text(
        f"{data_dir}/{DELIVERIES_DIR}", recursiveFileLookup=True, lineSep="\n"
    )
    return text_lines.with_file_metadata(text_df)


def to_csv_lines(text_df: DataFrame, ids_after: int = 0) -> DataFrame:
    """Convert ``read_delivery_text`` output to ``CSV_LINES_SCHEMA``, numbered in file arrival order.

    The export date and table are parsed from file names like ``2025-01-04/purchases-001.csv``.
    Any other file gets an empty table name, so its lines are quarantined.
    """
    file_name = substring_index("path", f"/{DELIVERIES_DIR}/", -1)
    export_date = regexp_extract(file_name, _FILE_NAME_PATTERN, 1).try_cast("date")
    table_name = when(
        export_date.isNotNull(), regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
    ).otherwise("")
    lines = text_lines.with_line_numbers(text_df).select(
        (col("line_id") + ids_after).alias("line_id"),
        file_name.alias("file_name"),
        table_name.alias("table_name"),
        coalesce(export_date, to_date("arrived")).alias("export_date"),
        col("line_no").cast("int"),
        "line_text",
    )
    records = _merge_multiline_course_records(lines)
    return records.withColumn(
        "line_text", text_lines.strip_carriage_return(col("line_text"))
    )


def _merge_multiline_course_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of course records that contain quoted line breaks.

    Lines are merged only if they form one well-formed record and none is a complete record on its
    own, so an unclosed quote from a corrupt upload cannot absorb valid records.
    """

    def is_course_record(text: Column) -> Column:
        fields = split_record(text_lines.strip_carriage_return(text))
        return array_size(fields).eqNullSafe(len(TABLE_SCHEMAS["courses"]))

    file_window = Window.partitionBy("file_name").orderBy("first_id")
    course_lines = lines.where("table_name = 'courses' AND line_no > 1")
    spans = materialize(
        course_lines.where(text_lines.has_odd_quotes())
        .select("file_name", col("line_id").alias("first_id"))
        .withColumn("last_id", lead("first_id").over(file_window))
        .dropna()
    )
    if spans.isEmpty():
        return lines
    records = (
        text_lines.assemble_multiline_records(course_lines, spans)
        .where(is_course_record(col("record")) & ~exists("parts", is_course_record))
        .withColumn("taken_id", lag("last_id").over(file_window))
        .where("NOT taken_id <=> first_id")
    )
    return text_lines.replace_lines_with_records(lines, records)
