"""Read and write RFC 4180 CSV files with headers, as used by databases and BI tools."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from learnscope.functions.csv_fields import split_record, parse_field
from learnscope.operators.ranking import with_row_number
from learnscope.sources import text_lines
from learnscope.sources.storage import materialize, scratch_scope

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because most readers cannot split a file with quoted line breaks.
_ROWS_PER_FILE = 5_000_000


def write_csv(
    df: DataFrame,
    path: str,
    quote_all: bool = False,
    mode: str = "error",
    rows_per_file: int = _ROWS_PER_FILE,
    header: bool = True,
) -> None:
    """Write a directory of CSV files, with headers by default. File names sort in row order."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(
        path, mode=mode, header=header, quoteAll=quote_all, emptyValue="", lineSep="\n"
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, preserving carriage returns inside text fields."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Parse an external CSV file or directory once and materialize it as a typed table.

    Columns are matched by header name in any order, and extra columns are ignored. Empty fields
    and missing ``optional`` columns are null. A malformed record fails the read with its file and
    line number; use ``operators.deliveries`` for untrusted files.

    Even a single file is split across many tasks: it is read line by line, and only the lines of
    records with quoted line breaks are then merged.
    """
    with scratch_scope(spark) as scratch:
        text_df = spark.read.text(path, lineSep="\n")
        records = _merge_multiline_records(
            text_lines.with_line_numbers(text_lines.with_file_metadata(text_df))
        ).withColumn(
            "fields", split_record(text_lines.strip_carriage_return(col("line_text")))
        )
        header = _parse_header(
            text_df, path, [name for name in schema.names if name not in optional]
        )
        typed_columns, is_valid = [], array_size("fields") == len(header)
        for field in schema:
            field_index = (
                header.index(field.name) if field.name in header else len(header)
            )
            raw_value = nullif(get("fields", field_index), lit(""))
            typed_columns.append(
                _cast_field(raw_value, field.dataType).alias(field.name)
            )
            is_valid &= raw_value.isNull() | isnotnull(field.name)
        is_header = (col("line_no") == 1) & col("fields").eqNullSafe(lit(header))
        parsed_df = records.where(~is_header & ~col("line_text").isin("", "\r")).select(
            "*", *typed_columns
        )
        source_location = format_string("line %d of %s", "line_no", "path")
        error_location = when(is_valid & (col("line_no") > 1), None).otherwise(
            source_location
        )
        table = materialize(
            parsed_df.select(*schema.names, error_location.alias("_fault"))
        )
        if malformed_row := table.select("_fault").dropna().first():
            raise ValueError(
                f"{malformed_row[0]} does not fit the columns {', '.join(header)}"
            )
        return scratch.keep(table).drop("_fault")


def stream_csv(
    reader: DataStreamReader, spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream CSV files that share the existing files' header, failing on a malformed record."""
    declared_types = {field.name: field.dataType for field in schema}
    header = _parse_header(spark.read.text(path), path, schema.names)
    file_schema = StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in header]
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return reader.schema(file_schema).options(**options).csv(path).select(*schema.names)


def _parse_header(text_df: DataFrame, path: str, required: Sequence[str]) -> list[str]:
    first_row = (
        text_df.limit(1)
        .select(split_record(text_lines.strip_carriage_return(col("value"))))
        .first()
    )
    header = first_row and first_row[0] or []
    missing = [name for name in required if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return header


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of records that contain quoted line breaks.

    In a well-formed file, lines with an odd number of quotes alternately open and close a record.
    """
    boundary_lines = materialize(
        lines.where(text_lines.has_odd_quotes()).select("path", "line_id")
    )
    if boundary_lines.isEmpty():
        return lines
    spans = (
        with_row_number(boundary_lines, ["line_id"], ["path"])
        .groupBy("path", expr("(position - 1) DIV 2"))
        .agg(F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id"))
        .select("first_id", "last_id")
    )
    return text_lines.replace_lines_with_records(
        lines, text_lines.assemble_multiline_records(lines, materialize(spans))
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a raw CSV field to ``data_type``.

    Other tools write floats, so decimals are rounded to the target scale and 45.0 is accepted as
    an integer.
    """
    strict_value = parse_field(raw_value, data_type)
    return (
        coalesce(raw_value.try_cast(data_type), strict_value)
        if isinstance(data_type, NumericType)
        else strict_value
    )
