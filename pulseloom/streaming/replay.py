"""Replay stored messages through a streaming job to rebuild its output or test crash recovery."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pulseloom import storage
from pulseloom.operators.ordered import with_quantile_slices
from pulseloom.session import task_slots
from pulseloom.sources.messages import spread, stream_messages
from pulseloom.streaming.job import MicroBatchJob, StreamJob

MESSAGES_PER_TASK = 1_000_000

# Each delivery comes from a subset of the input splits. Small row groups let all tasks read it.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(job: StreamJob, messages_df: DataFrame, min_deliveries: int = 2) -> None:
    """Replay stored messages in ``message_id`` order through a job that has not run before.

    Messages are range-partitioned into deliveries, and the job restarts from its checkpoint for
    each one. Deliveries are sized to at most about a million messages per task.
    """
    for stream_df in _deliver(messages_df, job, min_deliveries):
        job.catch_up(stream_df)


def replay_with_crash(
    job: MicroBatchJob, messages_df: DataFrame, min_deliveries: int = 2
) -> None:
    """Like :func:`replay`, but fail the last batch before its checkpoint commit, then retry it.

    The failure is injected after the batch's output has been written.
    """
    *earlier_streams, last_stream = _deliver(messages_df, job, min_deliveries)
    for stream_df in earlier_streams:
        job.catch_up(stream_df)
    _CrashingJob(job).run_until_crash(last_stream)
    job.catch_up(last_stream)


def _deliver(
    messages_df: DataFrame, job: StreamJob, min_deliveries: int
) -> Iterator[DataFrame]:
    """Stage messages partitioned by delivery, and yield streams that each add one partition."""
    spark = job.spark
    landing_path = f"{job.output}/landing"
    max_delivery_size = MESSAGES_PER_TASK * task_slots(spark)
    num_deliveries = max(
        min_deliveries, math.ceil(messages_df.count() / max_delivery_size)
    )
    bucketed_df = with_quantile_slices(
        messages_df, "message_id", num_deliveries, "delivery"
    )
    writer = spread(bucketed_df).write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(landing_path, partitionBy="delivery")
    delivery_ids = storage.numbered_children(spark, landing_path, "delivery=")
    for count in range(1, len(delivery_ids) + 1):
        included_ids = ",".join(map(str, delivery_ids[:count]))
        yield stream_messages(spark, f"{landing_path}/delivery={{{included_ids}}}")
    if not delivery_ids:
        yield stream_messages(spark, landing_path)


class _CrashingJob(MicroBatchJob):
    """Wraps a job, sharing its checkpoint, and raises an error after the job writes a batch."""

    def __init__(self, job: MicroBatchJob) -> None:
        super().__init__(job.spark, job.output)
        self._job = job
        self._crashed = False

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return self._job.prepare(messages_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._job.process(batch_df, batch_id)
        self._crashed = True
        raise RuntimeError(f"rehearsed crash after batch {batch_id} was written")

    def run_until_crash(self, messages_df: DataFrame) -> None:
        try:
            self.catch_up(messages_df)
        except StreamingQueryException:
            if not self._crashed:
                raise
