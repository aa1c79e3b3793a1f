"""Batch export of stored messages.

Each job validates the messages, matches the valid ones to a visit and exports the matches.
Rejected messages are written to ``<output>/quarantine`` with the rejection reason, so a bad message
never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulseloom.linking.visibility import create_matcher
from pulseloom.operators.records import build_export_records
from pulseloom.options import DEFAULT_OPTIONS, ExportOptions
from pulseloom.sinks.csv_dataset import MAX_VERBATIM_KEY_LENGTH, CsvDataset
from pulseloom.sinks.named_files import FileAppender, NamedFiles, total_bytes
from pulseloom.sinks.quarantine import message_quarantine
from pulseloom.sinks.tables import BatchTable, StateTable, Table
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.namespaces import SourceError
from pulseloom.storage import staged


def export_csv_dataset(
    messages: DataFrame,
    hospital: HospitalTables,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    key_digits: int = MAX_VERBATIM_KEY_LENGTH,
) -> CsvDataset:
    """Write the export as a :class:`CsvDataset`. A rerun overwrites it and its quarantine."""
    dataset = CsvDataset(messages.sparkSession, output)
    quarantine = _get_overwritable_quarantine(messages, output)
    with _split_records_and_rejects(messages, hospital, options) as (
        records_df,
        rejected_df,
    ):
        quarantine.write(rejected_df)
        dataset.write(records_df, key_digits)
    return dataset


def export_named_files(
    messages: DataFrame,
    hospital: HospitalTables,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write one named file per destination to ``<output>/files`` and return per-file statistics.

    A rerun produces the same directory contents as a fresh run. If late-arriving hospital records
    leave a previously written file with no lines, that file is moved to ``<output>/withdrawn``.
    """
    spark = messages.sparkSession
    files = NamedFiles(spark, f"{output}/files")
    manifests = BatchTable(Table(spark, output, "file_lists", "file_name string"))
    last_run = manifests.last_complete()
    quarantine = _get_overwritable_quarantine(messages, output)
    with _split_records_and_rejects(messages, hospital, options) as (
        records_df,
        rejected_df,
    ):
        quarantine.write(rejected_df)
        file_names_df = records_df.select("file_name").distinct()
        manifest_df = (
            manifests.batch(last_run + 1).write(file_names_df, rebalance=False).read()
        )
        chunks = files.write(records_df, "message_id", stored=True)
    if last_run >= 0:
        stale_files_df = manifests.read(last_run).join(
            manifest_df, "file_name", "left_anti"
        )
        files.withdraw(stale_files_df, f"{output}/withdrawn/run={last_run + 1}")
    return files.measure(manifest_df, total_bytes(chunks))


def append_to_named_files(
    messages: DataFrame,
    hospital: HospitalTables,
    files: NamedFiles,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> FileAppender:
    """Append to a directory of export files, writing each message at most once across runs.

    ``output`` holds the quarantine and the append journal. The journal must be kept between runs.
    """
    appender = FileAppender(files, f"{output}/journal")
    quarantine = get_append_quarantine(messages.sparkSession, output)
    with _split_records_and_rejects(messages, hospital, options) as (
        records_df,
        rejected_df,
    ):
        appender.append_new(records_df)
        prior_rejects_df = quarantine.read().join(messages, "message_id", "left_anti")
        all_rejects_df = prior_rejects_df.unionByName(
            rejected_df.select(*prior_rejects_df.columns)
        )
        quarantine.write(all_rejects_df, quarantine.version() + 1)
    return appender


def get_append_quarantine(spark: SparkSession, output: str) -> StateTable:
    """Return the table of messages rejected by any append run and not exported by a later one."""
    return StateTable(message_quarantine(spark, output))


def quarantine_messages(
    messages: DataFrame,
    hospital: HospitalTables,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> Table:
    """Write only the messages that an export would reject."""
    routed_df = create_matcher(hospital, options).route(messages)
    return _get_overwritable_quarantine(messages, output).write(
        routed_df.where("status != 'ok'")
    )


def _get_overwritable_quarantine(messages: DataFrame, output: str) -> Table:
    quarantine = message_quarantine(messages.sparkSession, output)
    existing_files = (
        set(quarantine.read().inputFiles()) if quarantine.is_complete() else set()
    )
    if existing_files and not existing_files.isdisjoint(messages.inputFiles()):
        raise SourceError(f"The job would replace its own input, {quarantine.path}")
    return quarantine


@contextmanager
def _split_records_and_rejects(
    messages: DataFrame, hospital: HospitalTables, options: ExportOptions
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the export records and rejected messages, decoding and matching only once.

    Each staged row keeps either its export line or its raw body, never both.
    """
    routed_df = create_matcher(hospital, options).route(messages)
    results_df = build_export_records(routed_df, options.time_zone).selectExpr(
        "message_id",
        "received_at",
        "gateway",
        "status",
        "export_day",
        "file_name",
        "IF(status = 'ok', line, NULL) AS line",
        "IF(status = 'ok', NULL, body) AS body",
    )
    with staged(results_df) as staged_df:
        yield staged_df.where("status = 'ok'"), staged_df.where("status != 'ok'")
