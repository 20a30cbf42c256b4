"""Strict parsing of a single CSV record and its typed fields.

Spark's ``from_csv`` repairs stray quotes, trims numbers and drops excess decimal places. Such input
lines must be rejected instead, so that no value is silently altered during ingestion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear-time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_record(text: Column) -> Column:
    """Split a record into unquoted fields; null unless it is exactly one well-formed record."""
    is_simple = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    unquoted = transform(fields, _unquote)
    return when(is_simple, split(text, ",")).when(text.rlike(_RECORD_PATTERN), unquoted)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``; null if it is malformed or cannot be cast losslessly."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegerType):
        return parse_field(text, DecimalType(10, 0)).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        int_part = f"0*[0-9]{{1,{data_type.precision - data_type.scale}}}"
        frac_part = rf"\.(?=[0-9])[0-9]{{0,{data_type.scale}}}+0*+"
        return when(
            text.rlike(rf"\A-?{int_part}(?:{frac_part})?\z"), text.try_cast(data_type)
        )
    raise TypeError(f"no CSV reading is defined for {data_type.simpleString()}")
