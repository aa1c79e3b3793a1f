"""Batch and streaming readers for raw bedside messages.

All jobs expect the schema ``(message_id, received_at, gateway, body)``, where ``message_id`` is
unique and increases in arrival order. Any batch or streaming source projected to it can be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from pulseloom.session import task_slots
from pulseloom.sources.namespaces import read_parquet
from pulseloom.sources.schemas import FRAME_MESSAGES

MESSAGE_COLUMNS = tuple(FRAME_MESSAGES.columns)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a landing directory, an archive or a quarantine table."""
    return read_parquet(spark, path, FRAME_MESSAGES)


def stream_messages(
    spark: SparkSession, landing_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files in a landing directory, oldest file first."""
    reader = spark.readStream.schema(FRAME_MESSAGES.ddl)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(landing_dir)


def spread(messages: DataFrame) -> DataFrame:
    """Repartition input that has few partitions so that decoding uses the whole cluster.

    Bodies compress well, so even a small file holds a lot of JSON. Inputs that already have enough
    partitions are returned unchanged.
    """
    num_slots = task_slots(messages.sparkSession)
    if 2 * messages.rdd.getNumPartitions() > num_slots:
        return messages
    return messages.repartition(num_slots, "message_id")


def feed_time_range(messages: DataFrame) -> tuple[Column, Column]:
    """Return the min and max ``received_at`` as literal columns, or nulls for empty input."""
    bound_exprs = ("unix_micros(min(received_at))", "unix_micros(max(received_at))")
    min_micros, max_micros = messages.selectExpr(*bound_exprs).first()
    return tuple(
        timestamp_micros(lit(value).cast("long")) for value in (min_micros, max_micros)
    )
