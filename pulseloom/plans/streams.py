"""Queries that replay the stored messages through a streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import corrections
from pulseloom.linking.matching import IS_UNMATCHED
from pulseloom.operators.columns import summarize
from pulseloom.operators.records import with_line_numbers
from pulseloom.options import ExportOptions
from pulseloom.plans.inputs import Inputs
from pulseloom.reports.exports import file_lateness
from pulseloom.sinks.named_files import total_bytes
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.schemas import FRAME_MESSAGES, PRIOR_EXPORTS
from pulseloom.storage import scratch_folder
from pulseloom.streaming import monitors
from pulseloom.streaming.archive import MessageArchive
from pulseloom.streaming.export import DeduplicatingExport, LiveExport
from pulseloom.streaming.holding import HoldingExport
from pulseloom.streaming.replay import replay, replay_with_crash


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table(FRAME_MESSAGES)


def _run_live_export(
    spark: SparkSession,
    data_dir: str,
    as_received: bool = False,
    min_deliveries: int = 2,
) -> LiveExport:
    job = _create_export_job(spark, data_dir, as_received=as_received)
    replay(job, _messages(spark, data_dir), min_deliveries)
    return job


def _create_export_job(
    spark: SparkSession,
    data_dir: str,
    kind: type = LiveExport,
    as_received: bool = False,
) -> LiveExport:
    output_dir = scratch_folder(spark, "live")
    return kind(
        spark,
        data_dir,
        output_dir,
        ExportOptions(as_received=as_received),
        f"{output_dir}/files",
    )


def _run_correction(
    spark: SparkSession, data_dir: str, correct: Callable[..., DataFrame]
) -> DataFrame:
    job = _run_live_export(spark, data_dir, as_received=True, min_deliveries=1)
    report_df = correct(job.log, HospitalTables.read(spark, data_dir))
    corrections.redeliver_corrected_files(job.log, job.delivery.files)
    return report_df


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live export to a directory of named CSV files and return each file's lines."""
    delivery = _run_live_export(spark, data_dir).delivery
    return delivery.files.read_records(delivery.pieces())


def stream_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream to the prior export's files while new hospital rows are also arriving.

    Returns each file's existing and appended line counts, size and hash.
    """
    job = _create_export_job(spark, data_dir, as_received=True)
    prior_export_df = Inputs(spark, data_dir).table(PRIOR_EXPORTS)
    restored = job.delivery.files.write(prior_export_df, "line_id", stored=True)
    replay(job, _messages(spark, data_dir))
    return job.delivery.growth(restored)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the live export, then return the record count for each destination."""
    job = _create_export_job(spark, data_dir)
    replay_with_crash(job, _messages(spark, data_dir))
    snapshot = job.log.current()
    size_bytes = total_bytes(job.delivery.pieces())
    exported_df = job.delivery.files.measure(snapshot.lines(), size_bytes).selectExpr(
        "file_name AS destination", "line_count AS records", "content_sha256"
    )
    rejected_df = snapshot.quarantine().selectExpr(
        "concat('quarantine/', status) AS destination"
    )
    return exported_df.unionByName(
        summarize(rejected_df, ["destination"], records="count(*)"),
        allowMissingColumns=True,
    )


def stream_late_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live export and report late and out-of-order frames per file."""
    return file_lateness(_run_live_export(spark, data_dir).log.current().lines())


def stream_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live export against hospital rows as of each arrival and return the match results."""
    snapshot = _run_live_export(spark, data_dir, as_received=True).log.current()
    exported_df = snapshot.lines().selectExpr(
        "message_id", "'ok' AS status", "hospital_visit_id", "mrn", "csn", "file_name"
    )
    unmatched_df = snapshot.quarantine().where(IS_UNMATCHED)
    return exported_df.unionByName(
        unmatched_df.select("message_id", "status"), allowMissingColumns=True
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess a live export's quarantined messages against the complete hospital tables."""
    return _run_correction(spark, data_dir, corrections.replay_quarantine)


def export_reattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reattribute a live export against the complete hospital tables and return each change."""
    return _run_correction(spark, data_dir, corrections.reattribute)


def stream_dedup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live export with resent frames deduplicated and return the exported lines."""
    job = _create_export_job(spark, data_dir, DeduplicatingExport)
    replay(job, _messages(spark, data_dir))
    lines_df = job.log.current().lines().select("message_id", "file_name", "line")
    return with_line_numbers(lines_df).select(
        "message_id", "file_name", "line_no", "line"
    )


def stream_hold_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live export, buffering frames for late visits; return each held frame's outcome."""
    job = HoldingExport(spark, data_dir, scratch_folder(spark, "holding"))
    replay(job, _messages(spark, data_dir))
    job.settle()
    return job.decisions()


def frame_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream partitioned by received day and return each body's size and hash."""
    archive = MessageArchive(spark, scratch_folder(spark, "archive"))
    replay(archive, _messages(spark, data_dir))
    return archive.read().selectExpr(
        "message_id",
        "received_at",
        "received_day",
        "gateway",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's message volume, invalid count and lag in five-minute windows."""
    monitor = monitors.FeedHealth(spark, scratch_folder(spark, "health"))
    replay(monitor, _messages(spark, data_dir))
    return monitor.read()


def stream_bed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bed's activity sessions and the gaps between them."""
    monitor = monitors.BedSessions(spark, scratch_folder(spark, "sessions"))
    replay(monitor, _messages(spark, data_dir))
    return monitor.read()


def stream_bed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest frame for each bed, source and unit, with its encounter."""
    monitor = monitors.BedState(spark, data_dir, scratch_folder(spark, "bed-state"))
    replay(monitor, _messages(spark, data_dir))
    return monitor.read()


def approx_busiest_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beds that send at least 1% of all frames, with approximate counts."""
    monitor = monitors.BusiestBeds(spark, scratch_folder(spark, "busiest"))
    replay(monitor, _messages(spark, data_dir))
    return monitor.read()
