"""Sink that writes exactly one named CSV file per destination to a flat directory.

Writes run in two phases so that a skewed destination does not stall the job. First, all lines are
range-partitioned, sorted and spooled to shared storage, with parallelism scaled to the data size.
Then only the chunk metadata is grouped by file, and each file is assembled by copying byte ranges.
Assembly uses one task per file, or multiple tasks for a large file on a mounted file system.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, posexplode, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom import storage
from pulseloom.functions.csv_text import LINE_END, RECORD_PATTERN
from pulseloom.functions.file_names import safe_file_name
from pulseloom.operators.columns import summarize
from pulseloom.operators.sizes import size_in_bytes
from pulseloom.session import shuffle_parallelism
from pulseloom.sinks import file_tasks
from pulseloom.sinks.tables import BatchTable, Table
from pulseloom.tuning import LINE_BYTES_PER_TASK, MAX_UNSPLIT_FILE_BYTES

_CHUNK_SCHEMA = from_arrow_schema(file_tasks.CHUNK_SCHEMA)


class NamedFiles:
    """Reads and writes CSV files directly under ``folder`` (UTF-8, no header, CRLF line endings).

    A file becomes visible under its final name only once it is complete, and is not rewritten if
    its content is unchanged. Names that are invalid on a file system are sanitized with
    ``safe_file_name``; results still report the full original name.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)

    def write(
        self, lines: DataFrame, order_col: str, stored: bool = False
    ) -> DataFrame:
        """Create or overwrite one file per ``file_name`` with its ``line`` values.

        ``order_col`` is an integer column that is unique within a file. ``lines`` is scanned twice,
        plus once more to choose the task count if ``stored`` is true. Returns the chunk metadata,
        which can be passed to :meth:`measure` and :meth:`read_records`.
        """
        with storage.passing_folder(
            self.spark, storage.working_root(self.spark)
        ) as spool_path:
            spooled_df = self.spool(
                lines, order_col, spool_path, append=False, stored=stored
            )
            chunks = storage.materialize(spooled_df)
            self.assemble(chunks)
        return chunks

    def withdraw(self, files: DataFrame, archive_path: str) -> None:
        """Move each ``file_name`` to ``archive_path``. No files are deleted."""
        names_df = files.select(safe_file_name(col("file_name")).alias("stored_name"))
        names_df = storage.materialize(names_df.distinct())
        if not names_df.isEmpty():
            destination = storage.qualify_path(self.spark, archive_path)
            storage.make_folder(self.spark, destination)
            self._run(partial(file_tasks.move_files, destination=destination), names_df)

    def measure(self, files: DataFrame, size_bytes: int = 0) -> DataFrame:
        """Return ``line_count``, ``byte_count`` and ``content_sha256`` for each given file.

        ``size_bytes`` is the estimated total size, used only to choose the task count.
        """
        names_df = (
            files.select("file_name")
            .distinct()
            .repartition(self._tasks_for(size_bytes))
        )
        return names_df.withColumn(
            "stored_name", safe_file_name(col("file_name"))
        ).mapInArrow(
            partial(file_tasks.measure_files, folder_path=self.folder),
            from_arrow_schema(file_tasks.FILE_STATS_SCHEMA),
        )

    def read_records(self, chunks: DataFrame) -> DataFrame:
        """Read files of well-formed records chunk by chunk and return numbered lines.

        ``chunks`` must include every chunk of each file, whether from one write or many appends.
        """
        ranges_df = _with_offsets(chunks).select(
            "file_name", "stored_name", "position", "length", "lines_before"
        )
        text_df = ranges_df.repartition(
            self._tasks_for(total_bytes(chunks))
        ).mapInArrow(
            partial(file_tasks.read_ranges, folder_path=self.folder),
            f"{ranges_df.schema.toDDL()}, text binary",
        )
        pattern = lit(f"({RECORD_PATTERN}){LINE_END}")
        records = posexplode(regexp_extract_all(col("text").cast("string"), pattern))
        return text_df.select("file_name", "lines_before", records).selectExpr(
            "file_name", "lines_before + pos + 1 AS line_no", "col AS line"
        )

    def spool(
        self,
        lines: DataFrame,
        order_col: str,
        spool_path: str,
        append: bool,
        stored: bool = False,
    ) -> DataFrame:
        """Spool lines to ``spool_path`` when the result is evaluated (phase one of a write).

        Set ``stored`` if ``lines`` is cheap to rescan; its size then determines the task count.
        """
        spool_fn = partial(
            file_tasks.spool_lines,
            spool_path=spool_path,
            append_to=self.folder if append else None,
        )
        num_tasks = self._tasks_for(
            size_in_bytes(lines.select("line")) if stored else 0
        )
        # Without an explicit count, Spark coalesces small partitions but never splits large ones.
        partition_args = (
            [num_tasks] if num_tasks > shuffle_parallelism(self.spark) else []
        )
        return (
            lines.repartitionByRange(*partition_args, "file_name", order_col)
            .sortWithinPartitions("file_name", order_col)
            .select(
                "file_name",
                safe_file_name(col("file_name")).alias("stored_name"),
                col(order_col).alias("first_sequence"),
                concat("line", lit(LINE_END)).cast("binary").alias("text"),
            )
            .mapInArrow(spool_fn, _CHUNK_SCHEMA)
        )

    def assemble(self, chunks: DataFrame) -> None:
        """Assemble the output files from spooled chunks (phase two of a write)."""
        storage.make_folder(self.spark, self.folder)
        num_tasks = self._tasks_for(total_bytes(chunks))
        offsets_df = _with_offsets(chunks.repartition(num_tasks, "stored_name"))
        # Parallel assembly copies the existing content, so it only pays off if the file doubles.
        is_large = expr(
            f"new_bytes > greatest(old_bytes, {MAX_UNSPLIT_FILE_BYTES.of(self.spark)})"
        )
        if (
            file_tasks.is_mounted(self.folder)
            and not offsets_df.where(is_large).isEmpty()
        ):
            self._assemble_side_by_side(offsets_df.where(is_large), num_tasks)
            offsets_df = offsets_df.where(~is_large)
        self._run(
            file_tasks.join_pieces,
            offsets_df.sortWithinPartitions("stored_name", "position"),
        )

    def _assemble_side_by_side(self, offsets_df: DataFrame, num_tasks: int) -> None:
        """Write each file's chunks to a hidden temp file in parallel, then move it into place."""
        split_bytes = MAX_UNSPLIT_FILE_BYTES.of(self.spark)
        temp_name_expr = "concat('.unfinished-', sha2(concat(spool_folder, stored_name), 256)) AS target"
        chunks = offsets_df.selectExpr("*", temp_name_expr)
        files = chunks.where("position = 0")
        existing_chunks = (
            files.where("old_bytes > 0")
            .withColumn(
                "position",
                expr(f"explode(sequence(0L, old_bytes - 1, {split_bytes}L))"),
            )
            .withColumns(
                {
                    "spool_folder": lit(self.folder),
                    "spool": col("stored_name"),
                    "offset": col("position"),
                    "length": expr(f"least({split_bytes}, old_bytes - position)"),
                }
            )
        )
        new_chunks = chunks.withColumn("position", expr("nvl(old_bytes, 0) + position"))
        self._run(
            file_tasks.place_pieces,
            existing_chunks.union(new_chunks).repartition(
                num_tasks, "target", "position"
            ),
        )
        self._run(file_tasks.reveal_files, files)

    def _tasks_for(self, size_bytes: int) -> int:
        """Return a task count that uses the whole cluster and bounds the bytes per task."""
        min_tasks = math.ceil(size_bytes / LINE_BYTES_PER_TASK.of(self.spark))
        return max(shuffle_parallelism(self.spark), min_tasks)

    def _run(self, task_fn: Callable, df: DataFrame) -> None:
        result_df = df.mapInArrow(
            partial(task_fn, folder_path=self.folder), "file_name string"
        )
        result_df.write.format("noop").mode("append").save()


def total_bytes(chunks: DataFrame) -> int:
    """Return the total size of ``chunks`` in bytes. Triggers a Spark job."""
    return chunks.selectExpr("nvl(sum(length), 0)").first()[0]


def _with_offsets(chunks: DataFrame) -> DataFrame:
    """Add each chunk's byte offset (``position``), line offset and per-file ``new_bytes`` total."""
    # A large file has one chunk per 10,000 lines, so its window fits in a single task.
    file_window = Window.partitionBy("stored_name")
    running_window = file_window.orderBy("old_bytes", "first_sequence")
    return chunks.withColumns(
        {
            "position": F.sum("length").over(running_window) - col("length"),
            "lines_before": F.sum("lines").over(running_window) - col("lines"),
            "new_bytes": F.sum("length").over(file_window),
        }
    )


class FileAppender:
    """Appends lines to named files with exactly-once semantics across retries.

    Each append is first recorded in a write-ahead journal at ``journal_path``, with its bytes and
    each file's previous length. Applying an entry is idempotent, so one interrupted by a crash is
    simply replayed. Only one appender may write to a directory at a time.
    """

    def __init__(self, files: NamedFiles, journal_path: str) -> None:
        spark = files.spark
        self.files = files
        self._journal = journal_path
        self._messages = BatchTable(
            Table(spark, journal_path, "messages", "message_id bigint")
        )
        self._pieces = BatchTable(
            Table(spark, journal_path, "pieces", _CHUNK_SCHEMA.toDDL())
        )

    def append(self, records: DataFrame, entry_id: int, since: int = -1) -> None:
        """Append each record's ``line`` in ``message_id`` order, unless ``entry_id`` is committed.

        Entry IDs must increase. Files with no new lines are not modified. ``records`` is scanned
        three times. Pass ``since`` to avoid listing the journal: it must be an entry ID after which
        any entries before ``entry_id`` are numbered consecutively.
        """
        is_committed = self._pieces.batch(entry_id).is_complete()
        last_entry_id = self._pieces.last_complete(entry_id if is_committed else since)
        if last_entry_id >= 0:
            self._carry_out(last_entry_id)
        if entry_id > last_entry_id:
            with storage.passing_folder(
                self.files.spark, f"{self._journal}/spool"
            ) as spool_path:
                chunks = self.files.spool(
                    records, "message_id", spool_path, append=True, stored=True
                )
                self._pieces.batch(entry_id).write(chunks, rebalance=False)
                self._carry_out(entry_id)

    def append_new(self, records: DataFrame) -> None:
        """Append records, skipping any ``message_id`` already appended by this method."""
        last_entry_id = self._pieces.last_complete()
        if last_entry_id >= 0:
            # IDs increase over time, so a range filter lets Parquet skip most of a long journal.
            min_id, max_id = records.selectExpr(
                "min(message_id)", "max(message_id)"
            ).first()
            appended_df = self._messages.read(last_entry_id).where(
                col("message_id").between(min_id, max_id)
            )
            records = records.join(appended_df, "message_id", "left_anti")
        self._messages.batch(last_entry_id + 1).write(records)
        self.append(records, last_entry_id + 1, since=last_entry_id)

    def pieces(self) -> DataFrame:
        """Return metadata for all appended chunks, each a run of ``lines`` in one ``file_name``."""
        return self._pieces.read().drop("batch")

    def growth(self, old_chunks: DataFrame) -> DataFrame:
        """Return per-file ``old_lines`` (in ``old_chunks``), appended ``new_lines``, size and hash."""
        old_counts = summarize(old_chunks, ["file_name"], old_lines="sum(lines)")
        new_counts = summarize(self.pieces(), ["file_name"], new_lines="sum(lines)")
        counts = old_counts.join(new_counts, "file_name", "full").fillna(0)
        size_bytes = total_bytes(old_chunks) + total_bytes(self.pieces())
        return counts.join(
            self.files.measure(counts, size_bytes).drop("line_count"), "file_name"
        )

    def _carry_out(self, entry_id: int) -> None:
        spark = self.files.spark
        chunk_table = self._pieces.batch(entry_id)
        marker_path = f"{chunk_table.path}/_carried_out"
        if not storage.exists(spark, marker_path):
            self.files.assemble(chunk_table.read())
            storage.leave_marker(spark, marker_path)
