"""Subcommand handlers. Each one reads its inputs and runs a single job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulseloom.cli import arguments
from pulseloom.cli.arguments import namespace_from_args, export_options_from_args
from pulseloom.jobs import backfill, corrections, earlier_exports, typed_copies
from pulseloom.jobs.channel_files import split_by_channel
from pulseloom.jobs.encounters import write_encounter_records
from pulseloom.jobs.hospital_snapshot import snapshot_hospital
from pulseloom.linking.visibility import create_matcher
from pulseloom.plans.catalog import QUERIES
from pulseloom.sinks.export_log import ExportLog
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sources.export_folder import read_export_folder
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import read_messages, spread, stream_messages
from pulseloom.storage import exists
from pulseloom.streaming import monitors
from pulseloom.streaming.archive import MessageArchive
from pulseloom.streaming.export import DeduplicatingExport, LiveExport
from pulseloom.streaming.holding import HoldingExport
from pulseloom.streaming.job import StreamJob

_MONITORS = {
    "health": monitors.FeedHealth,
    "sessions": monitors.BedSessions,
    "busiest": monitors.BusiestBeds,
}
_EXPORTERS_BY_LAYOUT = {
    "files": backfill.export_named_files,
    "dataset": backfill.export_csv_dataset,
}


def run_live_export(spark: SparkSession, args: Namespace) -> None:
    """Export messages as they arrive, resuming from the last checkpoint."""
    delivery_dir = None if args.log_only else _get_delivery_dir(args)
    job_args = (
        spark,
        namespace_from_args(args),
        args.output,
        export_options_from_args(args),
        delivery_dir,
    )
    if args.hold_hours is not None:
        job = HoldingExport(*job_args, patience=timedelta(hours=args.hold_hours))
    else:
        job = (DeduplicatingExport if args.drop_repeats else LiveExport)(*job_args)
    _run_streaming_job(job, args)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Export stored messages in a single batch."""
    _EXPORTERS_BY_LAYOUT[args.layout](
        *_read_batch_inputs(spark, args), args.output, export_options_from_args(args)
    )


def append_to_files(spark: SparkSession, args: Namespace) -> None:
    """Append stored messages to existing export files, skipping those already appended."""
    messages, hospital = _read_batch_inputs(spark, args)
    files = NamedFiles(spark, args.files)
    backfill.append_to_named_files(
        messages, hospital, files, args.output, export_options_from_args(args)
    )


def store_typed_copy(spark: SparkSession, args: Namespace) -> None:
    """Write matched frames to a Parquet table partitioned by day, optionally pseudonymised."""
    messages, hospital = _read_batch_inputs(spark, args)
    matched_df = create_matcher(
        hospital, export_options_from_args(args)
    ).matched_frames(messages)
    if args.secret_file is None:
        typed_copies.write_export_rows(matched_df, args.output, args.time_zone)
    else:
        secret = args.secret_file.read_text().strip()
        typed_copies.write_pseudonymised_copy(
            matched_df, args.output, secret, args.time_zone
        )


def split_channels(spark: SparkSession, args: Namespace) -> None:
    """Export stored messages, splitting multi-channel files into one file per channel."""
    messages, hospital = _read_batch_inputs(spark, args)
    matched_df = create_matcher(
        hospital, export_options_from_args(args)
    ).matched_frames(messages)
    split_by_channel(matched_df, args.output, args.time_zone)


def merge_encounters(spark: SparkSession, args: Namespace) -> None:
    """Merge existing export files and stored messages into one typed table, sorted by encounter."""
    lines_df = read_export_folder(spark, args.files)
    write_encounter_records(
        lines_df,
        *_read_batch_inputs(spark, args),
        args.output,
        export_options_from_args(args),
    )


def correct_export(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a stopped live export and its files with late-arriving hospital records."""
    apply_corrections = (
        corrections.replay_quarantine
        if args.quarantine_only
        else corrections.reattribute
    )
    export_log = ExportLog(spark, args.output)
    previous_revision = export_log.current().revision
    apply_corrections(
        export_log,
        HospitalTables.read(spark, namespace_from_args(args)),
        export_options_from_args(args),
    )
    if not args.log_only and exists(spark, _get_delivery_dir(args)):
        corrections.redeliver_corrected_files(
            export_log, NamedFiles(spark, _get_delivery_dir(args))
        )
    export_log.current().changes().where(col("revision") > previous_revision).groupBy(
        "action"
    ).count().show()


def publish_export(spark: SparkSession, args: Namespace) -> None:
    """Write the current state of a live export, including corrections, as named CSV files."""
    corrections.publish(
        ExportLog(spark, args.output), NamedFiles(spark, args.files), args.day
    )


def archive_messages(spark: SparkSession, args: Namespace) -> None:
    """Archive all incoming messages, partitioned by day received."""
    _run_streaming_job(MessageArchive(spark, args.output), args)


def run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming summary of the feed: gateway health, bed sessions or busiest beds."""
    monitor = _MONITORS[args.kind](spark, args.output)
    _run_streaming_job(monitor, args)
    monitor.read().show(truncate=False)


def track_bed_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table of the latest frame per bed and signal, with its encounter."""
    monitor = monitors.BedState(
        spark, namespace_from_args(args), args.output, args.lookback
    )
    _run_streaming_job(monitor, args)
    monitor.read().show(truncate=False)


def take_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the data needed for matching from the hospital database."""
    snapshot_hospital(spark, namespace_from_args(args), args.output)


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load existing export files into a typed table, quarantining invalid lines."""
    earlier_exports.load_exports(read_export_folder(spark, args.files), args.output)


def compact_files(spark: SparkSession, args: Namespace) -> None:
    """Copy existing export files, sorting by time and dropping invalid or duplicate lines."""
    earlier_exports.compact_exports(read_export_folder(spark, args.files), args.output)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.save_as is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.save_as)


def _read_batch_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, HospitalTables]:
    return spread(read_messages(spark, args.messages)), HospitalTables.read(
        spark, namespace_from_args(args)
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    messages = stream_messages(job.spark, args.messages, args.max_batch_bytes)
    if args.once:
        job.catch_up(messages)
    else:
        job.start(messages, args.every).awaitTermination()


def _get_delivery_dir(args: Namespace) -> str:
    return args.deliver_to or f"{args.output}/files"


def _add_delivery_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--deliver-to", help="the flat folder of named CSV files (OUTPUT/files)"
    )
    group.add_argument(
        "--log-only", action="store_true", help="leave CSV files to 'publish'"
    )


def _add_live_export_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--drop-repeats", action="store_true", help="write a resent body once"
    )
    group.add_argument(
        "--hold-hours", type=float, help="wait so long for a frame's visit"
    )


def _add_layout_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layout",
        choices=_EXPORTERS_BY_LAYOUT,
        default="files",
        help="one named file per destination, or a dataset with a folder for each (%(default)s)",
    )


def _add_secret_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--secret-file", type=Path, help="use pseudonyms keyed by this secret"
    )


def _add_correction_scope_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine-only", action="store_true", help="move no exported frame"
    )


def _add_day_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--day", type=date.fromisoformat, help="only the files of this day"
    )


def _add_monitor_kind_arg(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=_MONITORS)


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--save-as", help="a new folder for the whole result; else a few rows show"
    )


_MATCHING_ARGS = (
    arguments.hospital,
    arguments.lookback,
    arguments.time_zone,
    arguments.output,
)
_BATCH_EXPORT_ARGS = (arguments.stored_messages, *_MATCHING_ARGS, arguments.as_received)
_STREAM_ARGS = (arguments.arriving_messages, arguments.output)

# Maps each subcommand to its handler, followed by the functions that add its arguments.
COMMANDS = {
    "stream": (
        run_live_export,
        arguments.arriving_messages,
        *_MATCHING_ARGS,
        arguments.as_received,
        _add_delivery_args,
        _add_live_export_args,
    ),
    "backfill": (run_backfill, *_BATCH_EXPORT_ARGS, _add_layout_arg),
    "append": (append_to_files, *_BATCH_EXPORT_ARGS, arguments.files),
    "typed-copy": (store_typed_copy, *_BATCH_EXPORT_ARGS, _add_secret_arg),
    "channels": (split_channels, *_BATCH_EXPORT_ARGS),
    "encounters": (merge_encounters, *_BATCH_EXPORT_ARGS, arguments.files),
    "correct": (
        correct_export,
        *_MATCHING_ARGS,
        _add_delivery_args,
        _add_correction_scope_arg,
    ),
    "publish": (publish_export, arguments.output, arguments.files, _add_day_arg),
    "archive": (archive_messages, *_STREAM_ARGS),
    "monitor": (run_monitor, _add_monitor_kind_arg, *_STREAM_ARGS),
    "bed-state": (
        track_bed_state,
        *_STREAM_ARGS,
        arguments.hospital,
        arguments.lookback,
    ),
    "snapshot": (take_snapshot, arguments.hospital, arguments.output),
    "load": (load_files, arguments.files, arguments.output),
    "compact": (compact_files, arguments.files, arguments.output),
    "query": (run_query, _add_query_args),
}
