"""Queries that build the export from stored messages, report on it, or read prior exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.csv_text import EXPORT_FIELDS
from pulseloom.jobs import backfill, earlier_exports, typed_copies
from pulseloom.jobs.encounters import write_encounter_records
from pulseloom.operators.records import with_destination, with_line
from pulseloom.plans.inputs import Inputs
from pulseloom.reports import exports
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sources.namespaces import SourceError
from pulseloom.sources.schemas import PRIOR_EXPORTS
from pulseloom.storage import scratch_folder

SECRET_SETTING = "spark.pulseloom.pseudonymSecret"
SECRET_VARIABLE = "PULSELOOM_PSEUDONYM_SECRET"


def export_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export day and file name of each matched frame."""
    return Inputs(spark, data_dir).filed.select("message_id", "export_day", "file_name")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each matched frame as a CSV line."""
    return with_line(Inputs(spark, data_dir).matched).select("message_id", "line")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the CSV dataset and return its records parsed into columns."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    exported_df = backfill.export_csv_dataset(
        inputs.messages, inputs.hospital, output_dir
    ).read()
    return exported_df.select("file_name", "line_no", "export_day", *EXPORT_FIELDS)


def named_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one named file per destination and return each file's line count, size and hash."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "named-files")
    return backfill.export_named_files(inputs.messages, inputs.hospital, output_dir)


def export_append_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the prior export to a directory, append the messages and return per-file stats."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "append")
    files = NamedFiles(spark, f"{output_dir}/files")
    restored = files.write(inputs.table(PRIOR_EXPORTS), "line_id", stored=True)
    appender = backfill.append_to_named_files(
        inputs.messages, inputs.hospital, files, output_dir
    )
    return appender.growth(restored)


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be exported and return them with the rejection reason."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "quarantine")
    return backfill.quarantine_messages(
        inputs.messages, inputs.hospital, output_dir
    ).read()


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported fields to a typed table partitioned by day and return it."""
    matched_df = Inputs(spark, data_dir).matched
    return typed_copies.write_export_rows(
        matched_df, scratch_folder(spark, "rows")
    ).read()


def pseudonymous_export(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Write a research copy with pseudonymised identifiers and return it.

    A secret is required. It is taken from ``secret``, then the Spark config key
    ``spark.pulseloom.pseudonymSecret``, then the ``PULSELOOM_PSEUDONYM_SECRET`` environment variable.
    """
    secret = (
        secret
        or spark.conf.get(SECRET_SETTING, None)
        or os.environ.get(SECRET_VARIABLE)
    )
    if not secret:
        raise SourceError(
            f"Pseudonyms need a secret: set {SECRET_SETTING} or {SECRET_VARIABLE}"
        )
    matched_df = Inputs(spark, data_dir).matched
    output_dir = scratch_folder(spark, "research")
    research_table = typed_copies.write_pseudonymised_copy(
        matched_df, output_dir, secret
    )
    return research_table.read().drop("export_day")


def export_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export manifest: each file's frame count, sample count and time range."""
    return exports.build_manifest(Inputs(spark, data_dir).filed).drop("moved_frames")


def export_local_days(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/London"
) -> DataFrame:
    """Return the export manifest with day boundaries in the hospital's local time zone."""
    local_day_df = with_destination(Inputs(spark, data_dir).filed, time_zone)
    return exports.build_manifest(local_day_df).drop("sample_count")


def mixed_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export files that contain more than one signal."""
    return exports.find_mixed_files(Inputs(spark, data_dir).filed)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message outcomes by received day and gateway."""
    return exports.reconcile_messages(Inputs(spark, data_dir).routed)


def encounter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data recorded for each encounter."""
    return exports.encounter_catalog(Inputs(spark, data_dir).filed)


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of patients, visits, beds and frames, per day and overall."""
    return exports.daily_distinct_counts(Inputs(spark, data_dir).filed)


def export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior export into a typed table and return every line with its parse status."""
    lines_df = Inputs(spark, data_dir).table(PRIOR_EXPORTS)
    typed_table, rejected_table = earlier_exports.load_exports(
        lines_df, scratch_folder(spark, "loaded")
    )
    valid_df = typed_table.read().selectExpr(
        "line_id", "file_name", "'ok' AS status", *EXPORT_FIELDS
    )
    invalid_df = rejected_table.read().selectExpr(
        "line_id", "file_name", "'bad_line' AS status"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each file in the prior export."""
    inputs = Inputs(spark, data_dir)
    return exports.audit_prior_exports(inputs.table(PRIOR_EXPORTS), inputs.hospital)


def export_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the prior export in time order without malformed or duplicate lines and return it."""
    lines_df = Inputs(spark, data_dir).table(PRIOR_EXPORTS)
    return earlier_exports.compact_exports(lines_df, scratch_folder(spark, "compacted"))


def encounter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the prior export and the messages into one record per encounter and signal."""
    inputs = Inputs(spark, data_dir)
    lines_df = inputs.table(PRIOR_EXPORTS)
    output_dir = scratch_folder(spark, "encounters")
    records_table, _ = write_encounter_records(
        lines_df, inputs.messages, inputs.hospital, output_dir
    )
    return records_table.read()
