"""Merge historical export files and new messages into one record per encounter and signal.

The export splits recordings at midnight and retains duplicate messages. This job deduplicates the
frames from both origins and orders them by time across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    replace,
    substr,
    when,
)

from pulseloom.functions.csv_text import EXPORT_FIELDS
from pulseloom.linking.visibility import create_matcher
from pulseloom.operators.copies import deduplicate
from pulseloom.operators.export_lines import parse_export_lines
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.operators.records import with_line
from pulseloom.options import DEFAULT_OPTIONS, ExportOptions
from pulseloom.sinks.tables import Table
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import staged

RECORD_SCHEMA = """
    origin string, origin_id bigint, csn string, mrn string, source_system string, unit string,
    frame_no bigint, sampling_rate double, observation_time double, samples array<double>
"""
REJECTED_SCHEMA = "origin string, origin_id bigint, reason string"

_RECORD_KEY = ("csn", "mrn", "source_system", "unit")
# Exports take precedence because the origin 'export' sorts before 'message'.
_PRECEDENCE_COLUMNS = ("origin", "origin_id")


def write_encounter_records(
    lines_df: DataFrame,
    messages_df: DataFrame,
    hospital: HospitalTables,
    output_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> tuple[Table, Table]:
    """Overwrite and return the ``records`` and ``set_aside`` tables in ``output_dir``.

    Each file of ``records`` is sorted by ``csn``, so filters on that column skip most of the data.
    ``frame_no`` is the 1-based position of a frame in its record. Frames are deduplicated by line
    and source, keeping the first; historical exports take precedence over messages. Invalid lines,
    invalid or unmatched messages, and frames without a contact serial number (``no_csn``) are
    written to ``set_aside`` with the rejection reason.
    """
    spark = messages_df.sparkSession
    records_table = Table(
        spark, output_dir, "records", RECORD_SCHEMA, sort_by=(*_RECORD_KEY, "frame_no")
    )
    rejected_table = Table(spark, output_dir, "set_aside", REJECTED_SCHEMA)
    parsed_df = parse_export_lines(lines_df).withColumn(
        "source_system", _extract_source_from_file_name()
    )
    routed_df = with_line(create_matcher(hospital, options).route(messages_df))
    historical_df = _normalise_to_frames(parsed_df, "export", "line_id")
    new_df = _normalise_to_frames(routed_df, "message", "message_id")
    with staged(historical_df.union(new_df)) as frames_df:
        rejected_table.write(frames_df.where("reason IS NOT NULL"))
        valid_df = frames_df.where("reason IS NULL").drop("reason")
        deduplicated_df = deduplicate(
            valid_df, ["line_digest", "source_system"], _PRECEDENCE_COLUMNS
        )
        sort_columns = ["observation_time", *_PRECEDENCE_COLUMNS]
        ordered_groups = OrderedGroups.of(
            deduplicated_df.drop("line_digest"), _RECORD_KEY, sort_columns, stored=True
        )
        return (
            records_table.write(ordered_groups.numbered("frame_no"), rebalance=False),
            rejected_table,
        )


def _normalise_to_frames(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    key_columns = {name: nullif(col(name), lit("")) for name in _RECORD_KEY}
    key_columns["source_system"] = nullif(key_columns["source_system"], lit("None"))
    return df.withColumns(key_columns).selectExpr(
        f"'{origin}' AS origin",
        f"{id_column} AS origin_id",
        "source_system",
        *EXPORT_FIELDS,
        "unhex(sha2(line, 256)) AS line_digest",
        "CASE WHEN status != 'ok' THEN status WHEN csn IS NULL THEN 'no_csn' END AS reason",
    )


def _extract_source_from_file_name() -> Column:
    """Extract the text between the line's CSN and unit in its file name, or null on a mismatch."""
    name_after_date = substr(replace(col("file_name"), lit("%2F"), lit("/")), lit(11))
    unit_fallback = when(name_after_date.endswith(".None.csv"), "None").otherwise("")
    prefix = concat(lit("."), "csn", lit("."))
    suffix = concat(lit("."), coalesce("unit", unit_fallback), lit(".csv"))
    source_length = length(name_after_date) - length(prefix) - length(suffix)
    matches_pattern = (
        name_after_date.startswith(prefix)
        & name_after_date.endswith(suffix)
        & (source_length >= 0)
    )
    return when(
        matches_pattern, substr(name_after_date, length(prefix) + 1, source_length)
    )
