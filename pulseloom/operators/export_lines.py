"""Parse the lines of previously exported files into typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from pulseloom.functions.csv_text import EXPORT_FIELDS, parse_csv_record
from pulseloom.functions.instants import is_valid_epoch_seconds
from pulseloom.functions.numbers import parse_number_list
from pulseloom.functions.tagged_json import JSON_NUMBER
from pulseloom.operators.columns import with_columns_once

_NUMBER = rf"(?:{JSON_NUMBER}|nan|-?inf)"
_ITEM = rf"(?>{_NUMBER}|None)"
_LIST = rf"(?:\[(?:{_ITEM}(?:, {_ITEM})*+)?\])"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding a ``status`` and the six exported fields.

    A crash can truncate a line or merge two lines. Each line is parsed independently, so an
    unclosed quote never affects adjacent lines. The status is ``ok`` for a record of exactly six
    fields with a well-formed rate, time and sample list. Otherwise it is ``bad_line`` and all
    fields are null. Empty fields and ``None`` samples become null.
    """
    parsed = with_columns_once(lines, {"_fields": parse_csv_record(col("line"))})
    csn, mrn, unit, rate, time, samples = (
        nullif(col("_fields")[index], lit("")) for index in range(len(EXPORT_FIELDS))
    )
    is_valid = (
        (rate.isNull() | rate.rlike(rf"\A{_NUMBER}\z"))
        & time.rlike(rf"\A{_NUMBER}\z")
        & is_valid_epoch_seconds(time.try_cast("double"))
        & (samples.isNull() | samples.rlike(rf"\A{_LIST}\z"))
    )
    validated = with_columns_once(
        parsed, {"status": when(is_valid, "ok").otherwise("bad_line")}
    )
    numeric_fields = (
        rate.try_cast("double"),
        time.try_cast("double"),
        parse_number_list(samples),
    )
    fields = {
        name: when(col("status") == "ok", value)
        for name, value in zip(
            EXPORT_FIELDS, (csn, mrn, unit, *numeric_fields), strict=True
        )
    }
    return validated.withColumns(fields).drop("_fields")
