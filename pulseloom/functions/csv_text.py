"""The export CSV dialect: comma-delimited, minimal quoting, doubled inner quotes, CRLF endings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

LINE_END = "\r\n"

# The fields of an exported line, in order.
EXPORT_FIELDS = ("csn", "mrn", "unit", "sampling_rate", "observation_time", "samples")

FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+"|[^",]*?)'
RECORD_PATTERN = ",".join([FIELD_PATTERN] * len(EXPORT_FIELDS))


def encode_csv_field(text: Column) -> Column:
    """Encode a CSV field. Nulls and empty strings both produce an empty field."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def encode_csv_record(*columns: str) -> Column:
    """Encode string columns as a CSV record, without the line terminator."""
    return concat_ws(",", *(encode_csv_field(col(name)) for name in columns))


def parse_csv_record(line: Column) -> Column:
    """Parse an exported line into its six unquoted fields, or return null if it is malformed."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(line.rlike(rf"\A{RECORD_PATTERN}\z"), transform(fields, unquote))
