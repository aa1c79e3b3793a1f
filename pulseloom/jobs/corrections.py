"""Reconcile a live export with late-arriving hospital records.

Corrections read frames only from the export log, are idempotent, and can run while the stream is
active. Run only one correction per log at a time. Afterwards, use :func:`redeliver_corrected_files`
to update the delivered files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, length

from pulseloom import storage
from pulseloom.functions.csv_text import encode_csv_record
from pulseloom.linking.matching import VisitMatcher
from pulseloom.operators.joins import lookup_join
from pulseloom.operators.records import with_destination
from pulseloom.options import DEFAULT_OPTIONS, ExportOptions
from pulseloom.sinks.export_log import (
    LINE_COLUMNS,
    ExportLog,
    ExportState,
    build_log_entries,
    explode_affected_files,
)
from pulseloom.sinks.named_files import NamedFiles, total_bytes
from pulseloom.sources.hospital import HospitalTables


def replay_quarantine(
    log: ExportLog, hospital: HospitalTables, options: ExportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Move quarantined messages that now match a visit into the export.

    Returns one row per previously quarantined message, with its ``first_status``, its
    ``final_status`` and, if the final status is ``ok``, its visit and file.
    """
    state = log.current()
    recovered_df = _rematch_quarantined_frames(
        state, VisitMatcher(hospital, options.lookback), options.time_zone
    )
    added_df = state.revise(storage.materialize(recovered_df), rewrite=False)
    return (
        state.quarantine()
        .join(added_df, "message_id", "left")
        .selectExpr(
            "message_id",
            "status AS first_status",
            "IF(action IS NULL, status, 'ok') AS final_status",
            "new_visit_id AS hospital_visit_id",
            "new_file_name AS file_name",
        )
    )


def reattribute(
    log: ExportLog, hospital: HospitalTables, options: ExportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Rematch all frames and rewrite the destinations whose lines change.

    Returns the change log of frames ``added`` from quarantine or ``moved`` to another visit.
    Exported frames that no longer match any visit are left unchanged.
    """
    state = log.current()
    matcher = VisitMatcher(hospital, options.lookback)
    time_zone = options.time_zone
    changed_df = _reassign_exported_frames(state, matcher, time_zone).union(
        _rematch_quarantined_frames(state, matcher, time_zone)
    )
    return state.revise(storage.materialize(changed_df), rewrite=True)


def redeliver_corrected_files(log: ExportLog, files: NamedFiles) -> None:
    """Apply corrections to the files delivered by the stream. The stream must be stopped.

    Only files that gained or lost a line are replaced. Files left with no lines are archived under
    ``withdrawn`` in the log's folder.
    """
    state = log.current()
    marker_dir = f"{log.folder}/journal/revisions"
    delivered_revision = max(
        storage.numbered_children(files.spark, marker_dir, "_through_"), default=-1
    )
    if state.revision <= delivered_revision:
        return
    # Deliver any batch that was stored but not yet appended, or it would be duplicated later.
    log.delivery(files).append(log.lines_of_batch(state.batch), state.batch)
    changes_df = state.changes().where(col("revision") > delivered_revision)
    affected_files_df = (
        explode_affected_files(changes_df).select("file_name").distinct()
    )
    lines_df = lookup_join(state.lines(), affected_files_df, ["file_name"], "left_semi")
    empty_files_df = affected_files_df.join(
        files.write(lines_df, "message_id"), "file_name", "left_anti"
    )
    files.withdraw(empty_files_df, f"{log.folder}/withdrawn/revision={state.revision}")
    storage.leave_marker(files.spark, f"{marker_dir}/_through_{state.revision}")


def publish(log: ExportLog, files: NamedFiles, day: date | None = None) -> DataFrame:
    """Write the log's lines, optionally for one day, to a new folder and return file statistics."""
    lines_df = log.current().lines()
    if day is not None:
        lines_df = lines_df.where(col("export_day") == day)
    parts_df = files.write(lines_df, "message_id")
    return files.measure(parts_df, total_bytes(parts_df))


def _rematch_quarantined_frames(
    state: ExportState, matcher: VisitMatcher, time_zone: str
) -> DataFrame:
    matched_df = matcher.matched_frames(state.quarantine().drop("status"))
    return build_log_entries(matched_df, time_zone).selectExpr(
        *LINE_COLUMNS,
        "CAST(NULL AS bigint) AS old_visit_id",
        "CAST(NULL AS string) AS old_file_name",
    )


def _reassign_exported_frames(
    state: ExportState, matcher: VisitMatcher, time_zone: str
) -> DataFrame:
    # Only the first two fields of a line depend on the visit, so the samples need no reparsing.
    id_prefix = encode_csv_record("csn", "mrn")
    unassigned_df = (
        state.lines()
        .withColumn("identity_length", length(id_prefix))
        .withColumnsRenamed(
            {"hospital_visit_id": "old_visit_id", "file_name": "old_file_name"}
        )
        .drop("csn", "mrn")
    )
    rematched_df = matcher.narrowed_to(unassigned_df).with_winner(unassigned_df)
    moved_df = rematched_df.where("hospital_visit_id != old_visit_id")
    return (
        with_destination(moved_df, time_zone)
        .withColumn(
            "line", concat(id_prefix, expr("substr(line, identity_length + 1)"))
        )
        .selectExpr(*LINE_COLUMNS, "old_visit_id", "old_file_name")
    )
