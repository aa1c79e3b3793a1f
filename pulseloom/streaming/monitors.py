"""Streaming aggregations over the feed, with results independent of micro-batch boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from pulseloom.functions.instants import floor_timestamp, to_micros, micros_between
from pulseloom.operators.columns import summarize
from pulseloom.operators.frames import parse_messages, parse_valid_frames
from pulseloom.operators.joins import join_null_safe
from pulseloom.operators.ordered import OrderedGroups, lead_value
from pulseloom.operators.spans import merge_spans
from pulseloom.options import DEFAULT_LOOKBACK, ExportOptions
from pulseloom.sinks.tables import BatchTable, StateTable, Table
from pulseloom.sources.namespaces import Namespace
from pulseloom.storage import cached
from pulseloom.streaming.job import MicroBatchJob
from pulseloom.streaming.refresh import MatcherCache


def _frames_with_bed(messages_df: DataFrame) -> DataFrame:
    return parse_valid_frames(messages_df).where("location_string IS NOT NULL")


class FeedHealth(MicroBatchJob):
    """Tracks volume, invalid messages and lag per gateway in tumbling windows of arrival time.

    Each batch writes partial aggregates for its windows, which are merged on read. Windows never
    need to be finalized, and no state is kept in memory between batches.
    """

    _SCHEMA = """
        gateway string, window_start timestamp, messages bigint, invalid bigint,
        sample_count bigint, max_lag_micros bigint
    """

    def __init__(
        self, spark: SparkSession, output: str, window: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, output)
        self.window = window
        self._shares = BatchTable(Table(spark, output, "windows", self._SCHEMA))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages).select(
            "gateway",
            "status",
            "sample_count",
            floor_timestamp("received_at", to_micros(self.window)).alias(
                "window_start"
            ),
            micros_between("observed_at", "received_at").alias("lag"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_agg_df = summarize(
            batch_df,
            ["gateway", "window_start"],
            messages="count(*)",
            invalid="count_if(status != 'ok')",
            sample_count="sum(IF(status = 'ok', sample_count, 0))",
            max_lag_micros="max(IF(status = 'ok', lag, NULL))",
        )
        self._shares.batch(batch_id).write(partial_agg_df, rebalance=False)

    def read(self) -> DataFrame:
        """Return one row per gateway and window, including windows that are still open."""
        return summarize(
            self._shares.read(),
            ["gateway", "window_start"],
            messages="sum(messages)",
            invalid="sum(invalid)",
            sample_count="sum(sample_count)",
            max_lag_micros="max(max_lag_micros)",
        )


class BedSessions(MicroBatchJob):
    """Sessionizes each bed's frames, using ``max_silence`` as the inactivity gap.

    Frames within ``max_silence`` of each other always share a session, so each batch writes only
    one row per bed and tumbling window of that length. These spans are merged on read, so a late
    frame can still extend a session or merge two sessions.
    """

    _SCHEMA = "location_string string, span_start timestamp, span_end timestamp, frames bigint"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_silence: timedelta = timedelta(seconds=60),
    ) -> None:
        super().__init__(spark, output)
        self.max_silence = max_silence
        self._activity = BatchTable(Table(spark, output, "activity", self._SCHEMA))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _frames_with_bed(messages).select("location_string", "observed_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = floor_timestamp(
            "observed_at", max(1, to_micros(self.max_silence))
        )
        activity_df = summarize(
            batch_df.withColumn("window", window_start),
            ["location_string", "window"],
            span_start="min(observed_at)",
            span_end="max(observed_at)",
            frames="count(*)",
        )
        self._activity.batch(batch_id).write(activity_df, rebalance=False)

    def read(self) -> DataFrame:
        """Return one row per session with the gap to the next (null for a bed's last session)."""
        bed_keys = ["location_string"]
        sessions_df = merge_spans(
            self._activity.read(), bed_keys, to_micros(self.max_silence), ["frames"]
        )
        return (
            OrderedGroups.of(sessions_df, bed_keys, ["span_start"])
            .scan(silence_micros=lead_value("gap_micros"))
            .rows.selectExpr(
                *bed_keys,
                "span_start AS session_start",
                "span_end AS session_end",
                "frames",
                "silence_micros",
            )
        )


class BedState(MicroBatchJob):
    """Maintains the latest frame and its matched encounter for each bed, source and unit.

    Frames timestamped more than ``max_lead`` after their arrival indicate clock skew and are
    dropped, since such a frame could otherwise remain the latest for weeks.
    """

    _SIGNAL = ("location_string", "source_system", "unit")
    _SCHEMA = """
        location_string string, source_system string, unit string, message_id bigint,
        observed_at timestamp, hospital_visit_id bigint, csn string, frames bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        hospital: Namespace | str,
        output: str,
        lookback: timedelta = DEFAULT_LOOKBACK,
        max_lead: timedelta = timedelta(minutes=5),
    ) -> None:
        super().__init__(spark, output)
        self.max_lead = max_lead
        self._matchers = MatcherCache(spark, hospital, ExportOptions(lookback))
        self._state = StateTable(Table(spark, output, "state", self._SCHEMA))

    def prepare(self, messages: DataFrame) -> DataFrame:
        self._matchers.current()
        is_within_max_lead = micros_between("received_at", "observed_at") <= to_micros(
            self.max_lead
        )
        return summarize(
            _frames_with_bed(messages).where(is_within_max_lead),
            self._SIGNAL,
            frame="max(struct(observed_at, message_id))",
            frames="count(*)",
        ).selectExpr(*self._SIGNAL, "frame.*", "frames")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            updated_df = (
                self._matchers.current().narrowed_to(changed_df).with_winner(changed_df)
            )
            state_df = self._state.read(before=batch_id)
            unchanged_df = join_null_safe(
                state_df, changed_df, self._SIGNAL, "left_anti"
            )
            self._state.write(
                updated_df.select(*state_df.columns).union(unchanged_df), batch_id
            )

    def read(self) -> DataFrame:
        """Return the current state table."""
        return self._state.read()


class BusiestBeds(MicroBatchJob):
    """Finds the beds that send the most frames, using a fixed-size heavy-hitters sketch.

    Misspelled names make bed cardinality unbounded, so at most ``counters`` beds are tracked using
    the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). For N frames,
    counts are never overestimated and are underestimated by at most N / (``counters`` + 1).
    """

    # The row with a null location_string holds the exact total frame count.
    _SCHEMA = "location_string string, frames bigint"

    def __init__(self, spark: SparkSession, output: str, counters: int = 2000) -> None:
        super().__init__(spark, output)
        self.counters = counters
        self._summary = StateTable(Table(spark, output, "summary", self._SCHEMA))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _frames_with_bed(messages).select("location_string")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.selectExpr(
            "explode(array(location_string, NULL)) AS location_string", "1L AS frames"
        )
        combined_df = increments_df.union(self._summary.read(before=batch_id))
        with cached(
            summarize(combined_df, ["location_string"], frames="sum(frames)")
        ) as counts_df:
            top_counts = (
                counts_df.select("frames")
                .orderBy(desc("frames"))
                .take(self.counters + 2)
            )
            decrement = (
                top_counts[-1].frames if len(top_counts) == self.counters + 2 else 0
            )
            adjusted_count = expr(
                f"IF(location_string IS NULL, frames, frames - {decrement})"
            )
            self._summary.write(
                counts_df.withColumn("frames", adjusted_count).where("frames > 0"),
                batch_id,
            )

    def read(self, min_share: float = 0.01) -> DataFrame:
        """Return all beds with at least ``min_share`` of frames, and possibly some just below."""
        summary_df = self._summary.read()
        total_frames = (
            summary_df.where("location_string IS NULL").select(F.max("frames")).scalar()
        )
        return (
            summary_df.where("location_string IS NOT NULL")
            .withColumnRenamed("frames", "estimated_frames")
            .withColumn("total_frames", total_frames)
            .where(
                f"estimated_frames >= total_frames * {min_share - 1 / self.counters}D"
            )
        )
