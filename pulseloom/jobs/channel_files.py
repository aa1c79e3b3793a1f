"""Export frames to one file per channel, splitting files that would interleave several channels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseloom.operators.records import build_export_records
from pulseloom.signals.channels import summarize_frames, separate_channels
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sinks.tables import Table
from pulseloom.storage import staged

CHANNEL_ASSIGNMENT_SCHEMA = """
    message_id bigint, file_name string, observed_at timestamp, channel bigint, channels bigint,
    channel_file_name string
"""


def split_by_channel(
    matched_df: DataFrame, output_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write each export line to its channel's file in ``<output_dir>/files``, in arrival order.

    Returns the ``<output_dir>/channels`` table, which maps each frame to its channel and file. Use
    a new ``output_dir`` for each run, since additional frames can change the set of output files.
    """
    spark = matched_df.sparkSession
    with staged(
        summarize_frames(
            build_export_records(matched_df, time_zone), "file_name", "line"
        )
    ) as summaries_df:
        assignments_df = separate_channels(summaries_df)
        lines_df = assignments_df.selectExpr(
            "message_id", "channel_file_name AS file_name", "line"
        )
        NamedFiles(spark, f"{output_dir}/files").write(lines_df, "message_id")
        return (
            Table(spark, output_dir, "channels", CHANNEL_ASSIGNMENT_SCHEMA)
            .write(assignments_df)
            .read()
        )
