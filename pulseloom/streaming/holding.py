"""Streaming export that buffers frames until late-arriving hospital records can be matched."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from pulseloom.functions.instants import to_micros, shift_timestamp
from pulseloom.linking.matching import IS_UNMATCHED, VisitMatcher
from pulseloom.linking.visibility import PointInTimeMatcher
from pulseloom.operators.frames import parse_messages
from pulseloom.options import DEFAULT_OPTIONS, ExportOptions
from pulseloom.sinks.tables import BatchTable, StateTable, Table
from pulseloom.sources.messages import MESSAGE_COLUMNS, feed_time_range
from pulseloom.sources.namespaces import Namespace
from pulseloom.sources.schemas import FRAME_MESSAGES
from pulseloom.streaming.export import EXPORT_INPUT_COLUMNS, LiveExport

DEFAULT_HOLD_TIMEOUT = timedelta(hours=24)

DECISION_SCHEMA = """
    message_id bigint, outcome string, decided_at timestamp, hospital_visit_id bigint, csn string
"""
_HELD_SCHEMA = f"""
    {FRAME_MESSAGES.ddl}, status string, location_string string, observed_at timestamp,
    known_at timestamp, hospital_visit_id bigint, mrn string, csn string,
    outcome string, decided_at timestamp
"""
_FRAME_COLUMNS = (*MESSAGE_COLUMNS, "status", "location_string", "observed_at")
_VISIT_COLUMNS = ("hospital_visit_id", "mrn", "csn")
_PENDING_COLUMNS = (*_FRAME_COLUMNS, "known_at", *_VISIT_COLUMNS)


class HoldingExport(LiveExport):
    """Buffers frames with no recorded visit and exports each one once its visit is available.

    ``patience`` is the hold timeout: a frame still unmatched that long after it was received is
    quarantined. Time is derived from the messages' ``received_at`` and the hospital rows'
    ``stored_from``, so results do not depend on processing time or batch boundaries. Time does not
    advance while the stream is idle; call :meth:`settle` to advance it. Pending frames are
    rematched only after a restart or when the hospital tables have changed.
    """

    # Leave gaps between micro-batch IDs for the batches written by settle().
    _STRIDE = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        hospital: Namespace | str,
        output: str,
        options: ExportOptions = DEFAULT_OPTIONS,
        deliver_to: str | None = None,
        patience: timedelta = DEFAULT_HOLD_TIMEOUT,
    ) -> None:
        as_received_options = ExportOptions(
            options.lookback, options.time_zone, as_received=True
        )
        super().__init__(spark, hospital, output, as_received_options, deliver_to)
        self.patience = patience
        self._held = StateTable(Table(spark, output, "held", _HELD_SCHEMA))
        self._decisions = BatchTable(Table(spark, output, "decisions", DECISION_SCHEMA))
        self._last_matcher: VisitMatcher | None = None

    def settle(self, now: datetime | None = None) -> None:
        """Resolve pending frames that are due by ``now``. Call only while the stream is stopped.

        If ``now`` is omitted, the hospital tables are treated as final and all frames are resolved.
        """
        last_batch_id = self.log.current().batch
        if last_batch_id < 0:
            return
        matcher = self._matchers.current()
        pending_df = self._pending(before=last_batch_id + 1)
        if matcher is not self._last_matcher:
            frames_df = _drop_match_results(pending_df)
            pending_df = matcher.narrowed_to(frames_df).match_when_known(frames_df)
        self._decide(pending_df, lit(now).cast("timestamp"), last_batch_id + 1)
        self._finish_settlement(last_batch_id + 1)
        self._last_matcher = matcher

    def waiting(self) -> DataFrame:
        """Return the frames that are still pending."""
        return self._pending(before=self.log.current().batch + 1).select(
            *_FRAME_COLUMNS
        )

    def decisions(self) -> DataFrame:
        """Return each released frame's outcome (``matched`` or ``expired``) and decision time."""
        return self._decisions.read(self.log.current().batch).drop("batch")

    def _export(
        self, batch_df: DataFrame, matcher: PointInTimeMatcher, batch_id: int
    ) -> None:
        # Complete any settle() call interrupted by a crash: its persisted decisions are final.
        state_version = self._held.version()
        if state_version > 0 and state_version % self._STRIDE:
            self._finish_settlement(state_version)

        held_df = self._pending(before=batch_id)
        frames_df = batch_df.withColumn("was_held", lit(False))
        if matcher is not self._last_matcher:
            retry_df = _drop_match_results(held_df).withColumn("was_held", lit(True))
            held_df = held_df.limit(0)
            frames_df = frames_df.unionByName(retry_df, allowMissingColumns=True)
        _, max_received_at = feed_time_range(batch_df)
        is_held = expr(f"was_held OR known_at IS NOT NULL OR {IS_UNMATCHED}")
        # The batch is already cached; repeating the visit lookup is cheaper than a second cache.
        routed_df = matcher.narrowed_to(frames_df).match_when_known(frames_df)
        pending_df = routed_df.where(is_held).select(*_PENDING_COLUMNS).union(held_df)
        self._decide(pending_df, coalesce(max_received_at, "received_at"), batch_id)
        released_df = self._release(batch_id)
        self._store(
            routed_df.where(~is_held).select(*released_df.columns).union(released_df),
            batch_id,
        )
        self._last_matcher = matcher

    def _pending(self, before: int) -> DataFrame:
        """Return unresolved frames, each with the visit it will be assigned, if any."""
        return (
            self._held.read(before).where("outcome IS NULL").select(*_PENDING_COLUMNS)
        )

    def _decide(self, pending_df: DataFrame, now: Column, batch_id: int) -> None:
        """Mark frames due by ``now`` as matched or expired, and write the updated state."""
        deadline = shift_timestamp("received_at", to_micros(self.patience))
        known_at = coalesce("known_at", "received_at")
        matched_in_time = col("hospital_visit_id").isNotNull() & (known_at <= deadline)
        decided_at = when(matched_in_time, known_at).otherwise(deadline)
        is_due = coalesce(decided_at <= now, lit(True))
        decision_columns = {
            "status": expr("IF(status = 'ok', 'no_visit', status)"),
            "outcome": when(is_due & matched_in_time, "matched").when(
                is_due, "expired"
            ),
            "decided_at": when(is_due, decided_at),
            **{name: when(matched_in_time, col(name)) for name in _VISIT_COLUMNS},
        }
        self._held.write(pending_df.withColumns(decision_columns), batch_id)

    def _release(self, batch_id: int) -> DataFrame:
        """Write the decisions for a batch and return its matched and expired frames."""
        decided_df = self._held.read(before=batch_id + 1).where("outcome IS NOT NULL")
        self._decisions.batch(batch_id).write(decided_df, rebalance=False)

        status_expr = "IF(outcome = 'matched', 'ok', status) AS final_status"
        frames_df = parse_messages(
            decided_df.selectExpr(*MESSAGE_COLUMNS, *_VISIT_COLUMNS, status_expr)
        )
        released_df = frames_df.withColumn("status", col("final_status"))
        return released_df.select(*EXPORT_INPUT_COLUMNS, *_VISIT_COLUMNS)

    def _finish_settlement(self, batch_id: int) -> None:
        if not self.log.has_batch(batch_id):
            self._deliver(batch_id - 1)
            self._store(self._release(batch_id), batch_id)
        self._deliver(batch_id)


def _drop_match_results(held_df: DataFrame) -> DataFrame:
    """Drop the match columns and reset the status so held frames can be rematched."""
    return held_df.select(*_FRAME_COLUMNS).withColumn("status", lit("ok"))
