"""A durable archive of the raw feed, from which exports can be replayed and backfilled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pulseloom.functions.instants import to_local_date
from pulseloom.sinks.tables import Table
from pulseloom.sources.schemas import FRAME_MESSAGES
from pulseloom.streaming.job import StreamJob


class MessageArchive(StreamJob):
    """Archives every raw message without validation, partitioned by UTC date of receipt.

    Spark's file sink logs the files of committed batches, so a retried batch adds no duplicates.
    """

    @property
    def _table(self) -> Table:
        schema = f"{FRAME_MESSAGES.ddl}, received_day date"
        return Table(self.spark, self.output, "messages", schema)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        output_df = messages.withColumn("received_day", to_local_date("received_at"))
        writer = output_df.writeStream.format("parquet").partitionBy("received_day")
        return writer.option("path", self._table.path)

    def read(self, day: date | None = None) -> DataFrame:
        """Read the archived messages, optionally filtered to a single ``day``."""
        messages = self._table.read()
        return messages if day is None else messages.where(col("received_day") == day)
