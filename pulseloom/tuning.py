"""Spark config thresholds that select execution strategies. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast a join side only if its size has been measured and is within this limit.
BROADCAST_BYTES = IntSetting("spark.pulseloom.maxBroadcastBytes", 64 * 1024 * 1024)
# Above this number of stays, build only the part of the bed history that the frames need.
MAX_FULL_HISTORY_STAYS = IntSetting("spark.pulseloom.maxWholeHistoryStays", 250_000)
# Split a group across tasks only if it exceeds both this row count and the average rows per task.
MAX_UNSPLIT_GROUP_ROWS = IntSetting("spark.pulseloom.maxUnsplitGroupRows", 50_000)
# Write a named file in parallel if it grows by more than this and its directory is mounted.
MAX_UNSPLIT_FILE_BYTES = IntSetting(
    "spark.pulseloom.maxUnsplitFileBytes", 256 * 1024 * 1024
)
# Maximum rows compared with each probe row in one step of an as-of join.
PAGE_ROWS = IntSetting("spark.pulseloom.timelinePageRows", 256)
# Maximum edges a task holds in memory while computing connected components.
LINKS_PER_TASK = IntSetting("spark.pulseloom.maxLinksPerTask", 1_000_000)
# Target number of samples exploded per task, so that grouping and sorting fit in memory.
SAMPLES_PER_TASK = IntSetting("spark.pulseloom.samplesPerTask", 500_000)
# Maximum bytes of stored messages decoded per task while a stream processes its backlog.
BACKLOG_SPLIT_BYTES = IntSetting(
    "spark.pulseloom.maxBacklogSplitBytes", 16 * 1024 * 1024
)
# Target bytes per task when sorting lines, writing them to named files or reading them back.
LINE_BYTES_PER_TASK = IntSetting("spark.pulseloom.lineBytesPerTask", 64 * 1024 * 1024)
