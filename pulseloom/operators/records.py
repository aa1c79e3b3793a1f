"""Convert matched frames into export records: a destination file and a CSV line."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from pulseloom.functions.csv_text import encode_csv_record
from pulseloom.functions.file_names import export_file_name
from pulseloom.functions.instants import to_local_date
from pulseloom.functions.numbers import format_number_list, number_text
from pulseloom.operators.ordered import OrderedGroups


def with_destination(matched_frames: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``export_day`` and ``file_name``.

    The export day is the local date of the frame's first sample. Frames are never split at
    midnight, and late-arriving frames are still assigned to that day.
    """
    file_name_parts = map(col, ("export_day", "csn", "source_system", "unit"))
    with_day = matched_frames.withColumn(
        "export_day", to_local_date("observed_at", time_zone)
    )
    return with_day.withColumn("file_name", export_file_name(*file_name_parts))


def with_payload_text(frames: DataFrame) -> DataFrame:
    """Add ``time_text``, ``rate_text`` and ``samples_text``, empty where a frame has no value."""
    return frames.withColumns(_payload_texts())


@cache
def _payload_texts() -> dict[str, Column]:
    return {
        "time_text": number_text(col("time_json")),
        "rate_text": coalesce(number_text(col("rate_json")), lit("")),
        "samples_text": coalesce(format_number_list(col("samples_json")), lit("")),
    }


def with_line(matched_frames: DataFrame) -> DataFrame:
    """Add ``line``, the frame encoded as a CSV record, excluding the bed and national number."""
    return with_payload_text(matched_frames).withColumn("line", _line())


@cache
def _line() -> Column:
    # Formatted numbers never contain quotes, so the long sample list needs no scan to escape them.
    samples = col("samples_text")
    quoted = when(samples.contains(","), concat(lit('"'), samples, lit('"')))
    text_fields = encode_csv_record("csn", "mrn", "unit")
    return concat_ws(
        ",", text_fields, "rate_text", "time_text", quoted.otherwise(samples)
    )


def build_export_records(
    matched_frames: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Add the destination columns and the CSV line to each matched frame."""
    return with_line(with_destination(matched_frames, time_zone))


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Add ``line_no`` to materialized ``records``, numbering each file's lines in arrival order."""
    return OrderedGroups.of(
        records, ["file_name"], ["message_id"], stored=True
    ).numbered("line_no")
