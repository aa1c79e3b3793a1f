"""Point-in-time matching of frames against the hospital tables.

Hospital rows are often recorded hours after the events they describe, so the latest visit at a bed
may not be visible yet when a frame arrives. The match is therefore bitemporal: it depends on both
the start time and the recording time of each visit. It is computed per block of start times (see
``operators.ranges``), which avoids joining a busy bed's frames to all of its visits.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pulseloom.functions.instants import MICROS_PER_SECOND, to_micros
from pulseloom.linking.history import MATCHED_VISIT_COLUMNS, VisitHistory
from pulseloom.linking.matching import VisitMatcher, with_lookback_window
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.operators.ordered import OrderedGroups, max_before, group_min
from pulseloom.operators.ranges import (
    BLOCK_KEYS,
    explode_point_blocks,
    explode_range_blocks,
)
from pulseloom.operators.sizes import size_in_bytes
from pulseloom.options import ExportOptions
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize
from pulseloom.tuning import BROADCAST_BYTES

_BED_KEY = ["location_string"]
_BED_BLOCK_KEY = [*_BED_KEY, *BLOCK_KEYS]
_WINDOW_KEY = [*_BED_KEY, "window_start", "window_end"]
_LOOKUP_KEY = [*_WINDOW_KEY, "received_at"]
_VISIT_STRUCT_SQL = f"struct({', '.join(MATCHED_VISIT_COLUMNS)})"


def create_matcher(
    hospital: HospitalTables,
    options: ExportOptions,
    history: VisitHistory | None = None,
) -> VisitMatcher:
    """Create the matcher selected by ``options``."""
    matcher_cls = PointInTimeMatcher if options.as_received else VisitMatcher
    return matcher_cls(hospital, options.lookback, history)


class PointInTimeMatcher(VisitMatcher):
    """Matches each frame using only the history recorded as of its ``received_at``."""

    @property
    def rereads_frames(self) -> bool:
        return True

    def match(self, parsed: DataFrame) -> DataFrame:
        """Like :meth:`VisitMatcher.match`, but ``parsed`` cannot be a streaming DataFrame."""
        matched = self.match_when_known(parsed)
        overrides = {
            name: expr(f"IF(known_at IS NULL, {name}, NULL)")
            for name in MATCHED_VISIT_COLUMNS
        }
        overrides["status"] = expr("IF(known_at IS NULL, status, 'no_visit')")
        return matched.withColumns(overrides).drop("known_at")

    def match_when_known(self, parsed: DataFrame) -> DataFrame:
        """Like :meth:`match`, but defer frames that arrived before any candidate was recorded.

        A deferred frame is matched as of the earliest time a match exists. That time is added as
        ``known_at``, which is null for all other frames. ``parsed`` is scanned several times.
        """
        matched = super().match(parsed).drop("previous_valid_from", "next_valid_from")
        # The full-history match was almost always recorded in time and needs no further lookup.
        is_late_visit = "status = 'ok' AND visible_from > received_at"
        lookups = materialize(
            matched.where(is_late_visit).select(*_LOOKUP_KEY).distinct()
        )
        size_bytes = size_in_bytes(lookups)
        if not size_bytes:
            return matched.withColumn("known_at", lit(None).cast("timestamp"))
        joined = _join_lookup_results(
            matched, self._answers(lookups, size_bytes), is_late_visit
        )
        overrides = {
            c: expr(f"IF({is_late_visit}, visit.{c}, {c})")
            for c in MATCHED_VISIT_COLUMNS
        }
        overrides["known_at"] = expr(f"IF({is_late_visit}, known_at, NULL)")
        return joined.withColumns(overrides).drop("visit")

    @cached_property
    def _candidates(self) -> DataFrame:
        return materialize(self._history.candidates(self._demand and self._demand.days))

    def _answers(self, lookups: DataFrame, size_bytes: int) -> DataFrame:
        """Return the matched ``visit`` and its ``known_at`` for each window and ``received_at``."""
        # Of the visits started and recorded before a bed's first lookup, only the latest can match.
        precedes_lookups = (
            "valid_from <= first_end AND nvl(visible_from <= first_asked, true)"
        )
        visits = self._within_reach(lookups, size_bytes).selectExpr(
            *_BED_KEY,
            "visit",
            f"IF({precedes_lookups}, NULL, valid_from) AS start",
            f"IF({precedes_lookups}, NULL, visible_from) AS at",
        )
        candidates = summarize(visits, [*_BED_KEY, "start", "at"], visit="max(visit)")
        visit_events = summarize(
            self._visit_blocks(candidates), [*_BED_BLOCK_KEY, "at"], visit="max(visit)"
        ).selectExpr("*", "false AS is_question")
        lookup_events = self._window_blocks(lookups).selectExpr(
            "*", "received_at AS at", "true AS is_question"
        )
        events = visit_events.unionByName(lookup_events, allowMissingColumns=True)
        ordered_events = OrderedGroups.of(events, _BED_BLOCK_KEY, ["at", "is_question"])
        first_recorded = group_min(
            f"IF(is_question, NULL, {_visit_priority_sql('at', 'visit')})"
        )
        block_matches = ordered_events.scan(
            known=max_before("visit"), first=first_recorded
        ).rows.where("is_question")
        best_match_sql = f"min(IF(known IS NULL, first, {_visit_priority_sql('timestamp(NULL)', 'known')}))"
        results = summarize(block_matches, _LOOKUP_KEY, best=best_match_sql)
        return results.select(*_LOOKUP_KEY, "best.known_at", "best.visit")

    def _within_reach(self, lookups: DataFrame, size_bytes: int) -> DataFrame:
        """Return visits that start within their bed's overall window range, with its bounds."""
        bed_bounds = summarize(
            lookups,
            _BED_KEY,
            opens="min(window_start)",
            ends="max(window_end)",
            first_end="min(window_end)",
            first_asked="min(received_at)",
        )
        # A bed's bounds row is less than twice the size of any one of its lookup rows.
        return (
            lookup_join(
                self._candidates, bed_bounds, _BED_KEY, most_bytes=2 * size_bytes
            )
            .where("valid_from BETWEEN opens AND ends")
            .selectExpr("*", f"{_VISIT_STRUCT_SQL} AS visit")
        )

    # Window bounds are whole seconds, so half-second ticks are precise enough for start times: an
    # even tick is a whole second, and an odd tick is the open interval between two seconds.
    @property
    def _window_ticks(self) -> int:
        return 2 * (to_micros(self.lookback) // MICROS_PER_SECOND) + 1

    def _visit_blocks(self, visits: DataFrame) -> DataFrame:
        start_col = "visit.valid_from"
        tick_sql = f"2 * unix_seconds({start_col}) + IF(unix_micros({start_col}) % {MICROS_PER_SECOND} = 0, 0, 1)"
        return explode_point_blocks(
            visits.withColumn("tick", expr(tick_sql)), "tick", self._window_ticks
        )

    def _window_blocks(self, windows: DataFrame) -> DataFrame:
        tick_ranges = windows.selectExpr(
            "*",
            "2 * unix_seconds(window_start) AS start_tick",
            "2 * unix_seconds(window_end) + 1 AS end_tick",
        )
        blocks = explode_range_blocks(
            tick_ranges, "start_tick", "end_tick", self._window_ticks
        )
        return blocks.drop("start_tick", "end_tick")


def _join_lookup_results(
    frames: DataFrame, results: DataFrame, needs_lookup: str
) -> DataFrame:
    """Left-join lookup results to frames, shuffling at most the frames that need a lookup."""
    results = materialize(results)
    size_bytes = size_in_bytes(results)

    def join_results(df: DataFrame) -> DataFrame:
        return lookup_join(df, results, _LOOKUP_KEY, "left", "message_id", size_bytes)

    if size_bytes <= BROADCAST_BYTES.of(frames.sparkSession):
        return join_results(frames)
    passthrough = frames.where(f"({needs_lookup}) IS NOT TRUE")
    return passthrough.unionByName(
        join_results(frames.where(needs_lookup)), allowMissingColumns=True
    )


def _visit_priority_sql(known_at: str, visit: str) -> str:
    """Build a SQL sort key: earliest ``known_at``, then latest start, then highest visit ID."""
    return f"""struct(
        {known_at} AS known_at,
        -unix_micros({visit}.valid_from) AS age,
        ~{visit}.hospital_visit_id AS rank,
        {visit} AS visit
    )"""
