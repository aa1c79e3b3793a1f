"""Reusable CLI argument groups, and helpers that convert parsed arguments to library objects."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import timedelta

from pulseloom.options import DEFAULT_LOOKBACK, ExportOptions
from pulseloom.sources import namespaces
from pulseloom.sources.hospital import HOSPITAL_SCHEMAS

# Maps JDBC options to environment variables, which keep credentials off the command line.
CREDENTIAL_VARIABLES = {
    "user": "PULSELOOM_DB_USER",
    "password": "PULSELOOM_DB_PASSWORD",
}


def stored_messages(parser: ArgumentParser) -> None:
    """Add the input path argument for batch jobs."""
    parser.add_argument(
        "--messages", required=True, help="a landing folder, archive or quarantine"
    )


def arriving_messages(parser: ArgumentParser) -> None:
    """Add the input path, batch size and trigger arguments for streaming jobs."""
    parser.add_argument(
        "--messages", required=True, help="the folder in which Parquet files land"
    )
    parser.add_argument(
        "--max-batch-bytes", type=int, help="the most input to take in one batch"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", default="1 minute", help="time between batches (%(default)s)"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up with what has landed, and stop"
    )


def hospital(parser: ArgumentParser) -> None:
    """Add the arguments that locate the four hospital tables. See :func:`namespace_from_args`."""
    parser.add_argument(
        "--hospital",
        required=True,
        help="a folder of Parquet tables, catalog:DATABASE or jdbc:URL",
    )
    parser.add_argument(
        "--db-schema", default="public", help="the JDBC schema (%(default)s)"
    )
    parser.add_argument(
        "--db-partitions",
        type=int,
        default=namespaces.DEFAULT_JDBC_PARTITIONS,
        help="the ranges of ids, and so the connections, to read a JDBC table in (%(default)s)",
    )
    parser.add_argument(
        "--table",
        type=_parse_rename,
        action="append",
        default=[],
        metavar="OURS=THEIRS",
        help="a table that has another name there; may be repeated",
    )


def lookback(parser: ArgumentParser) -> None:
    """Add the lookback window argument, which limits the visits a frame can match."""
    parser.add_argument(
        "--lookback-days",
        type=_parse_lookback,
        default=DEFAULT_LOOKBACK,
        dest="lookback",
        metavar="DAYS",
        help=f"how long before a frame its visit may have begun ({DEFAULT_LOOKBACK.days})",
    )


def time_zone(parser: ArgumentParser) -> None:
    """Add the time zone argument used to assign frames to daily files."""
    parser.add_argument(
        "--time-zone",
        type=_parse_time_zone,
        default="UTC",
        help="whose midnight ends a day (%(default)s)",
    )


def as_received(parser: ArgumentParser) -> None:
    """Add the point-in-time flag, which ignores hospital rows recorded after a message arrived."""
    parser.add_argument(
        "--as-received",
        action="store_true",
        help="use only the hospital rows that had been recorded when each message came",
    )


def output(parser: ArgumentParser) -> None:
    """Add the argument for the job's output directory."""
    parser.add_argument("--output", required=True, help="the job's own folder")


def files(parser: ArgumentParser) -> None:
    """Add the argument for a flat directory of export files."""
    parser.add_argument(
        "--files", required=True, help="a flat folder of named CSV files"
    )


def namespace_from_args(args: Namespace) -> namespaces.Namespace:
    """Build the table namespace specified by the :func:`hospital` arguments."""
    scheme, _, database = args.hospital.partition(":")
    table_names = dict(args.table)
    if scheme == "catalog":
        return namespaces.CatalogDatabase(database, table_names=table_names)
    if scheme == "jdbc":
        credentials = {
            key: os.environ[var]
            for key, var in CREDENTIAL_VARIABLES.items()
            if var in os.environ
        }
        return namespaces.JdbcSchema(
            args.hospital,
            args.db_schema,
            credentials,
            partitions=args.db_partitions,
            table_names=table_names,
        )
    return namespaces.ParquetFolder(args.hospital, table_names=table_names)


def export_options_from_args(args: Namespace) -> ExportOptions:
    """Build export options from the parsed arguments."""
    return ExportOptions(
        args.lookback, args.time_zone, getattr(args, "as_received", False)
    )


def _parse_rename(text: str) -> tuple[str, str]:
    logical_name, _, physical_name = text.partition("=")
    known_tables = [schema.name for schema in HOSPITAL_SCHEMAS]
    if logical_name not in known_tables or not physical_name:
        raise ArgumentTypeError(
            f"expected OURS=THEIRS with one of {', '.join(known_tables)}"
        )
    return logical_name, physical_name


def _parse_lookback(text: str) -> timedelta:
    if not text.isdecimal():
        raise ArgumentTypeError("expected a whole number of days")
    return timedelta(days=int(text))


def _parse_time_zone(text: str) -> str:
    try:
        return ExportOptions(time_zone=text).time_zone
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
