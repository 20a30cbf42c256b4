"""Number the lines of text files read in parallel, and assemble multiline records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    left,
    length,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from learnscope.sources.storage import materialize

# Quotes further apart than this are treated as unmatched, so their lines remain malformed.
MAX_LINES_PER_RECORD = 100_000


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file path, modification time and block offset to batch or streaming text input."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS arrived",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file line_no and an arrival-ordered line_id to ``with_file_metadata`` output.

    Large files are read in several blocks, so a line's number is its position in its block plus
    the line count of the preceding blocks. The window functions process only one row per block.
    """
    lines = materialize(text_df.withColumn("serial", monotonically_increasing_id()))
    global_running_total = F.sum("size").over(
        Window.orderBy("arrived", "path", "block")
    )
    file_running_total = F.sum("size").over(Window.partitionBy("path").orderBy("block"))
    blocks = materialize(
        lines.groupBy("arrived", "path", "block")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .withColumns(
            {"last_line_id": global_running_total, "last_line_no": file_running_total}
        )
        .drop("arrived")
    )
    return lines.join(blocks, ["path", "block"]).selectExpr(
        "last_line_id - (last_serial - serial) AS line_id",
        "path",
        "arrived",
        "last_line_no - (last_serial - serial) AS line_no",
        "line_text",
    )


def has_odd_quotes() -> Column:
    """Return whether a line has an odd number of quotes, so opens or closes a multiline field."""
    return expr(
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )


def assemble_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect each span's lines (first_id to last_id) as ``parts`` and concatenate as ``record``."""
    span_lines = _members(
        spans.where(expr("last_id - first_id") < MAX_LINES_PER_RECORD)
    )
    parts = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    return (
        lines.select("line_id", "line_text")
        .join(span_lines, "line_id")
        .groupBy(*spans.columns)
        .agg(parts.alias("parts"))
        .withColumn("record", array_join("parts", "\n"))
    )


def replace_lines_with_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Replace each record's first line with the full record and drop its continuation lines.

    ``records`` comes from ``assemble_multiline_records`` and must not contain overlapping spans.
    """
    span_lines = _members(
        materialize(records.select("first_id", "last_id", "record"))
    ).selectExpr(
        "line_id",
        "line_id > first_id AS continues",
        "IF(continues, NULL, record) AS record",
    )
    return (
        lines.join(span_lines, "line_id", "left")
        .where("continues IS NOT TRUE")
        .withColumn("line_text", coalesce("record", "line_text"))
        .select(*lines.columns)
    )


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _members(spans: DataFrame) -> DataFrame:
    return spans.withColumn("line_id", explode(sequence("first_id", "last_id")))
