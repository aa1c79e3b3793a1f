"""Load and compact historical export files, given as ``(line_id, file_name, line)`` rows.

Both jobs quarantine invalid lines in ``<output_dir>/bad_lines`` and do not modify their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseloom.functions.instants import to_local_date, from_epoch_seconds
from pulseloom.operators.columns import summarize
from pulseloom.operators.export_lines import parse_export_lines
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sinks.quarantine import line_quarantine
from pulseloom.sinks.tables import Table
from pulseloom.storage import staged

TYPED_LINE_SCHEMA = """
    line_id bigint, file_name string, csn string, mrn string, unit string, sampling_rate double,
    observation_time double, samples array<double>, observed_day date
"""


def load_exports(lines_df: DataFrame, output_dir: str) -> tuple[Table, Table]:
    """Write valid lines to a typed table partitioned by day; return it and the quarantine table."""
    spark = lines_df.sparkSession
    frames_table = Table(
        spark, output_dir, "frames", TYPED_LINE_SCHEMA, partition_by=("observed_day",)
    )
    with staged(parse_export_lines(lines_df)) as parsed_df:
        observed_day = to_local_date(from_epoch_seconds(parsed_df["observation_time"]))
        frames_table.write(
            parsed_df.where("status = 'ok'").withColumn("observed_day", observed_day)
        )
        return frames_table, line_quarantine(spark, output_dir).write(
            parsed_df.where("status != 'ok'")
        )


def compact_exports(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite each file to ``<output_dir>/files`` in time order, without invalid or duplicate lines.

    Lines are deduplicated on their full text, since two channels can share a timestamp. Returns the
    new files read back as ``file_name``, ``line_no`` and ``line``.
    """
    spark = lines_df.sparkSession
    required_columns = (*lines_df.columns, "status", "observation_time")
    with staged(parse_export_lines(lines_df).select(*required_columns)) as parsed_df:
        line_quarantine(spark, output_dir).write(parsed_df.where("status != 'ok'"))
        deduplicated_df = summarize(
            parsed_df.where("status = 'ok'"),
            ["file_name", "observation_time", "line"],
            line_id="min(line_id)",
        )
        ordered_groups = OrderedGroups.of(
            deduplicated_df, ["file_name"], ["observation_time", "line_id"]
        )
    files = NamedFiles(spark, f"{output_dir}/files")
    return files.read_records(
        files.write(ordered_groups.numbered("line_no"), "line_no")
    )
