"""Append-only log for a live export. Each message is stored once, as a CSV line or in quarantine.

Each batch appends the lines for all destinations as a few large files per day, instead of updating
thousands of small ones. Exported and quarantined messages are two partitions of the same write, so
they are always consistent:

    messages/batch=7/outcome=exported/export_day=2024-10-24/
    messages/batch=7/outcome=quarantined/

Committed batches are immutable. Corrections are appended as revisions, which become visible only
once complete, so readers never see a partial change and earlier snapshots stay available for audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.operators.records import build_export_records
from pulseloom.operators.sizes import size_in_bytes
from pulseloom.sinks.named_files import FileAppender, NamedFiles
from pulseloom.sinks.tables import BatchTable, Table, column_names
from pulseloom.sources.messages import MESSAGE_COLUMNS

# Each line is stored with the columns needed to rematch it without the original message.
LINE_SCHEMA = """
    message_id bigint, file_name string, line string, received_at timestamp, body_digest binary,
    location_string string, source_system string, unit string, observed_at timestamp,
    hospital_visit_id bigint, mrn string, csn string, export_day date
"""
LINE_COLUMNS = column_names(LINE_SCHEMA)
ENTRY_SCHEMA = (
    f"{LINE_SCHEMA}, gateway string, body string, status string, outcome string"
)
IS_EXPORTED = "outcome = 'exported'"
CHANGE_SCHEMA = """
    message_id bigint, action string, old_visit_id bigint, new_visit_id bigint,
    old_file_name string, new_file_name string, rewritten_through bigint
"""


def build_log_entries(routed_messages: DataFrame, time_zone: str) -> DataFrame:
    """Build one log entry per message: its CSV line if the match ``status`` is ok, else its body."""
    is_exported = expr("status = 'ok'")
    outcome_columns = {
        "outcome": when(is_exported, "exported").otherwise("quarantined"),
        **{
            name: when(is_exported, col(name))
            for name in ("export_day", "file_name", "line")
        },
        "body": when(~is_exported, col("body")),
    }
    entries = build_export_records(routed_messages, time_zone).withColumns(
        outcome_columns
    )
    return entries.selectExpr(*column_names(ENTRY_SCHEMA))


class ExportLog:
    """Log of the export batches and revisions stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        partition_columns = ("export_day",)
        sort_columns = ("file_name", "message_id")
        messages_table = Table(
            spark,
            folder,
            "messages",
            ENTRY_SCHEMA,
            ("outcome", *partition_columns),
            sort_columns,
        )
        self.batches = BatchTable(messages_table)
        self.revised_lines = BatchTable(
            Table(
                spark, folder, "revised", LINE_SCHEMA, partition_columns, sort_columns
            )
        )
        self.changes = BatchTable(Table(spark, folder, "changes", CHANGE_SCHEMA))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.batches.batch(batch_id).is_complete()

    def append(self, batch_id: int, entries: DataFrame, rebalance: bool = True) -> None:
        """Write one batch of :func:`build_log_entries` output, overwriting any partial attempt."""
        self.batches.batch(batch_id).write(entries, rebalance)

    def lines_of_batch(self, batch_id: int) -> DataFrame:
        """Return the exported lines of one batch."""
        return self.batches.batch(batch_id).read().where(IS_EXPORTED)

    def delivery(self, files: NamedFiles) -> FileAppender:
        """Create an appender that writes this log's batches to a directory of named files."""
        return FileAppender(files, f"{self.folder}/journal")

    def current(self) -> ExportState:
        """Return a snapshot of the export. Batches committed later are not visible in it."""
        revision = self.changes.last_complete()
        return ExportState(self, self.batches.last_complete(), revision)


@dataclass(frozen=True)
class ExportState:
    """Snapshot of an export log as of a given batch and revision."""

    log: ExportLog
    batch: int
    revision: int

    def lines(self) -> DataFrame:
        """Return the exported lines. ``message_id`` defines their order within a ``file_name``."""
        batch_lines = self.log.batches.read(self.batch).where(IS_EXPORTED)
        if self.revision < 0:
            return batch_lines.selectExpr(*LINE_COLUMNS)
        rewritten_files = summarize(
            explode_affected_files(
                self.changes().where("rewritten_through IS NOT NULL")
            ),
            ["file_name"],
            last_batch="max(rewritten_through)",
            last_revision="max(revision)",
        )
        size_bytes = size_in_bytes(rewritten_files)

        def drop_superseded(lines: DataFrame, is_current_sql: str) -> DataFrame:
            joined = lookup_join(
                lines, rewritten_files, ["file_name"], "left", most_bytes=size_bytes
            )
            return joined.where(f"coalesce({is_current_sql}, true)").selectExpr(
                *LINE_COLUMNS
            )

        revised_lines = self.log.revised_lines.read(self.revision)
        return drop_superseded(batch_lines, "batch > last_batch").union(
            drop_superseded(revised_lines, "batch >= last_revision")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their ``status``."""
        entries = self.log.batches.read(self.batch).where(f"NOT {IS_EXPORTED}")
        quarantined = entries.selectExpr(*MESSAGE_COLUMNS, "status")
        if self.revision < 0:
            return quarantined
        return quarantined.join(
            self.changes().where("action = 'added'"), "message_id", "left_anti"
        )

    def changes(self) -> DataFrame:
        """Return the change log of frames added or moved by corrections, with their ``revision``."""
        return self.log.changes.read(self.revision).withColumnRenamed(
            "batch", "revision"
        )

    def revise(self, changed_lines: DataFrame, rewrite: bool) -> DataFrame:
        """Commit changed lines as the next revision and return its change log entries.

        ``changed_lines`` must have the :data:`LINE_COLUMNS` plus ``old_visit_id`` and
        ``old_file_name``, which are null for a frame released from quarantine. It is read several
        times.

        With ``rewrite``, every destination that gains or loses a line is rewritten in full, and
        one left empty is dropped. Otherwise the revision is append-only, so no line may move.
        """
        changes = changed_lines.selectExpr(
            "message_id",
            "IF(old_visit_id IS NULL, 'added', 'moved') AS action",
            "old_visit_id",
            "hospital_visit_id AS new_visit_id",
            "old_file_name",
            "file_name AS new_file_name",
        )
        if changed_lines.isEmpty():
            return changes
        lines = changed_lines.selectExpr(*LINE_COLUMNS)
        if rewrite:
            affected_files = (
                explode_affected_files(changes).select("file_name").distinct()
            )
            existing_lines = lookup_join(
                self.lines(), affected_files, ["file_name"], "left_semi"
            )
            lines = lines.unionByName(
                existing_lines.join(changed_lines, "message_id", "left_anti")
            )
        rewritten_through = lit(self.batch if rewrite else None).cast("long")
        self.log.revised_lines.batch(self.revision + 1).write(lines)
        changes_table = self.log.changes.batch(self.revision + 1)
        changes_table.write(changes.withColumn("rewritten_through", rewritten_through))
        return changes_table.read().drop("rewritten_through")


def explode_affected_files(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per ``file_name`` that gains or loses its line."""
    file_names_sql = "array_compact(array(old_file_name, new_file_name))"
    return changes.selectExpr("*", f"explode({file_names_sql}) AS file_name")
