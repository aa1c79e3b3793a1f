"""Quarantine tables that store rejected input unmodified, along with the rejection reason."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulseloom.sinks.tables import Table
from pulseloom.sources.schemas import FRAME_MESSAGES, PRIOR_EXPORTS


def message_quarantine(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of unexported messages. It keeps the input schema, so any job can read it."""
    return Table(
        spark, output_dir, "quarantine", f"{FRAME_MESSAGES.ddl}, status string"
    )


def line_quarantine(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of truncated and malformed lines from prior export files."""
    return Table(spark, output_dir, "bad_lines", PRIOR_EXPORTS.ddl)
