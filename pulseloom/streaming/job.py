"""Base classes for streaming jobs: output directory, checkpointing and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulseloom.session import limit_split_size
from pulseloom.tuning import BACKLOG_SPLIT_BYTES


class StreamJob(ABC):
    """A streaming job that stores both its results and its checkpoint under ``output``.

    Batch IDs restart with a new checkpoint, so the results and checkpoint must stay together.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self.progress = f"{output}/progress"

    @abstractmethod
    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the messages and stores the results."""

    def start(self, messages: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers one micro-batch per ``every`` interval."""
        return self._writer(messages).trigger(processingTime=every).start()

    def catch_up(self, messages: DataFrame) -> None:
        """Process all messages available since the last checkpoint, then stop.

        Decoded messages are up to ten times their stored size, and each task caches and sorts its
        whole partition. The split size is capped so a larger backlog uses more tasks instead of
        larger ones.
        """
        with limit_split_size(
            messages.sparkSession, BACKLOG_SPLIT_BYTES.of(self.spark)
        ):
            self._writer(messages).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        return self.sink(messages).option("checkpointLocation", self.progress)


class MicroBatchJob(StreamJob):
    """A streaming job that writes each micro-batch using ``foreachBatch``.

    Spark commits a batch only after :meth:`process` returns. After a crash it replays the same
    messages with the same batch ID, so processing must be idempotent.
    """

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only their updated rows."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write the results."""
