"""Parquet tables in a job's output directory."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def column_names(schema: str) -> list[str]:
    """Return the column names from a DDL string of comma-separated ``name type`` pairs."""
    return [column.split()[0] for column in schema.split(",")]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``<folder>/<name>`` that is fully overwritten on each write.

    Attributes:
        schema: DDL string of comma-separated ``name type`` pairs.
        partition_by: partition columns, which enable partition pruning on read.
        sort_by: sort columns within each file, which enable data skipping on read.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The table's storage path."""
        return f"{self.folder}/{self.name}"

    def write(self, df: DataFrame, rebalance: bool = True) -> Table:
        """Overwrite the table with ``df``, keeping only the columns in the schema.

        Rebalancing adds a shuffle that coalesces small partitions into few files and splits skewed
        ones across tasks. It is unnecessary if ``df`` comes directly from a shuffle.
        """
        output_df = df.selectExpr(*column_names(self.schema))
        if rebalance:
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = output_df.write.options(
            partitionOverwriteMode="static", **{_SUCCESS_MARKER_SETTING: "true"}
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))
        return self

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.selectExpr(*column_names(self.schema))

    def is_complete(self) -> bool:
        """Return whether the last write completed successfully."""
        return storage.exists(self.spark, f"{self.path}/_SUCCESS")

    def part(self, name: str) -> Table:
        """Return a table with the same schema and layout in the subdirectory ``name``."""
        return replace(self, folder=self.path, name=name)


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID. Rewriting a batch overwrites only that partition."""

    table: Table

    def batch(self, batch_id: int) -> Table:
        """Return one batch's partition as a standalone table."""
        return self.table.part(f"batch={batch_id}")

    def last_complete(self, since: int = -1) -> int:
        """Return the highest committed batch ID, or -1 if there is none.

        If batch ``since`` is committed, scan forward from it to the first gap instead of listing
        all batches.
        """
        if since >= 0 and self.batch(since).is_complete():
            return next(n for n in count(since) if not self.batch(n + 1).is_complete())
        batch_ids = storage.numbered_children(
            self.table.spark, self.table.path, "batch="
        )
        return next((n for n in reversed(batch_ids) if self.batch(n).is_complete()), -1)

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        """Read rows with their ``batch`` through ``max_batch_id`` (default: the last committed)."""
        max_batch_id = self.last_complete() if max_batch_id is None else max_batch_id
        df = replace(self.table, schema=f"{self.table.schema}, batch bigint").read()
        return (
            df.where(f"batch <= {max_batch_id}") if max_batch_id >= 0 else df.limit(0)
        )


@dataclass(frozen=True)
class StateTable:
    """A versioned table in which each version is derived from the previous one.

    Versions are double-buffered across two subdirectories, so the version being read is never the
    one being overwritten, and a step retried after a crash sees the same input.
    """

    table: Table

    def write(self, df: DataFrame, version: int) -> Table:
        """Write ``df`` as ``version``, retaining the previous version."""
        slot = self._slot(1 if self._newest_slot(version) == 0 else 0).write(df)
        storage.leave_marker(slot.spark, f"{slot.path}/_version_{version}")
        return slot

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version (below ``before``, if given); empty if there is none."""
        slot_index = self._newest_slot(before)
        return (
            self._slot(0).read().limit(0)
            if slot_index is None
            else self._slot(slot_index).read()
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._slots_by_version(), default=-1)

    def _slot(self, index: int) -> Table:
        return self.table.part(f"slot_{index}")

    def _slots_by_version(self) -> dict[int, int]:
        spark = self.table.spark
        return {
            version: index
            for index in (0, 1)
            for version in storage.numbered_children(
                spark, self._slot(index).path, "_version_"
            )
        }

    def _newest_slot(self, before: int | None) -> int | None:
        slots = self._slots_by_version()
        eligible_versions = [
            version for version in slots if before is None or version < before
        ]
        return slots[max(eligible_versions)] if eligible_versions else None


@dataclass(frozen=True)
class LogStructuredTable:
    """An append-only table that compacts batches 0, 1, 2, ... into O(log n) levels.

    Levels work like a binary counter: level ``k`` holds ``2 ** k`` batches and is active when bit
    ``k`` of the batch count is set. A new batch is written to the first free level, merged with all
    lower levels. Active levels are never overwritten, so a write is safe to retry after a crash.
    """

    table: Table

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch. All earlier batches must already have been added."""
        free_level = (batch_id ^ (batch_id + 1)).bit_length() - 1
        lower_levels_df = self.read(2**free_level - 1)
        self._part(free_level).write(
            lower_levels_df.union(df.select(*lower_levels_df.columns))
        )

    def read(self, num_batches: int) -> DataFrame:
        """Read all rows, given that ``num_batches`` batches have been added."""
        level_dfs = (
            self._part(k).read()
            for k in range(num_batches.bit_length())
            if num_batches >> k & 1
        )
        empty_df = self.table.spark.createDataFrame([], self.table.schema).limit(0)
        return reduce(DataFrame.union, level_dfs, empty_df)

    def _part(self, level: int) -> Table:
        return self.table.part(f"part_{level}")
