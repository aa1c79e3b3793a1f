"""Match each frame to the most recent visit linked to its bed.

Matching uses the visit's start time, not bed occupancy. A patient who has left a bed, or arrives
only later, is still matched if theirs is the latest visit linked to it. **A signal can therefore
be attributed to the wrong patient.** ``linking.occupancy`` provides the stricter rule, and
``reports.attribution`` shows where the two disagree.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, struct

from pulseloom.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_timestamp,
    to_micros,
    shift_timestamp,
)
from pulseloom.linking.history import MATCHED_VISIT_COLUMNS, VisitHistory
from pulseloom.operators.columns import summarize
from pulseloom.operators.frames import (
    LABEL_FIELDS,
    extract_beds_and_times,
    parse_messages,
)
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.operators.sizes import GroupSizes, broadcast_if_small
from pulseloom.operators.timeline import Timeline
from pulseloom.options import DEFAULT_LOOKBACK
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

# Message metadata columns, excluding the body and samples.
HEADER_COLUMNS = (
    *("message_id", "received_at", "gateway", "body_digest", "status", *LABEL_FIELDS),
    *("sampling_rate", "observation_time", "observed_at", "sample_count"),
)

IS_UNMATCHED = "status IN ('unknown_location', 'no_visit')"
IS_VALID = f"(status = 'ok' OR {IS_UNMATCHED})"


def with_lookback_window(
    frames: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Add ``window_start`` and ``window_end``, ending at ``observed_at`` floored to the second."""
    with_end = frames.withColumn(
        "window_end", floor_timestamp("observed_at", MICROS_PER_SECOND)
    )
    return with_end.withColumn(
        "window_start", shift_timestamp("window_end", -to_micros(lookback))
    )


class _ProbeStats(NamedTuple):
    """Probe-side row counts per bed and day, and their distribution across beds."""

    counts: DataFrame
    per_bed: GroupSizes

    @classmethod
    def of(cls, probes: DataFrame, at: str) -> _ProbeStats:
        bed_days = probes.select(
            "location_string", floor_timestamp(at, MICROS_PER_DAY).alias("day")
        )
        counts = materialize(bed_days.groupBy("location_string", "day").count())
        return cls(counts, GroupSizes.of(counts, ["location_string"], weight="count"))

    @property
    def days(self) -> DataFrame:
        return broadcast_if_small(self.counts.drop("count"), self.per_bed.size_bytes)


class VisitMatcher:
    """Matches frames to visits, preparing the hospital tables lazily and reusing them.

    The frames are much larger than the history, so the aim is to broadcast the history and avoid
    shuffling frames. A history too large to broadcast is first pruned by :meth:`narrowed_to`.
    """

    def __init__(
        self,
        hospital: HospitalTables,
        lookback: timedelta = DEFAULT_LOOKBACK,
        history: VisitHistory | None = None,
        *,
        demand: _ProbeStats | None = None,
    ) -> None:
        self.hospital = hospital
        self.lookback = lookback
        self._history = history or VisitHistory(hospital)
        self._demand = demand

    def route(self, messages: DataFrame) -> DataFrame:
        """Parse and :meth:`match` stored messages.

        Pruning a large history takes an extra pass over the message bodies, which is cheaper than
        materializing their samples. If the samples are not needed, use :meth:`route_headers`.
        """
        matcher = (
            self.narrowed_to(extract_beds_and_times(messages))
            if self._is_large
            else self
        )
        return matcher.match(parse_messages(messages))

    def route_headers(self, messages: DataFrame) -> DataFrame:
        """Like :meth:`route`, but keep only :data:`HEADER_COLUMNS` and read each body once."""
        headers = parse_messages(messages).select(*HEADER_COLUMNS)
        headers = materialize(headers) if self.rereads_frames else headers
        return self.narrowed_to(headers).match(headers)

    def matched_frames(self, messages: DataFrame) -> DataFrame:
        """Return only the messages that :meth:`route` matches to a visit."""
        return self.route(messages).where("status = 'ok'")

    @property
    def rereads_frames(self) -> bool:
        """Whether pruning and matching together scan the frames more than once."""
        return self._is_large

    def narrowed_to(self, probes: DataFrame, at: str = "observed_at") -> Self:
        """Return a matcher guaranteed to be correct only for the beds and times in ``probes``.

        If the history is large, the probes are scanned once to find the beds and days to keep.
        This is selective because few beds have a monitor and the feed covers few of the days.
        """
        if not self._is_large:
            return self
        probe_stats = _ProbeStats.of(probes, at)
        pruned_tables = self.hospital.at_beds(probe_stats.days)
        return type(self)(
            pruned_tables, self.lookback, self._history, demand=probe_stats
        )

    def with_latest_visit(self, requests: DataFrame) -> DataFrame:
        """Add the newest visit at ``location_string`` from ``window_start`` to ``window_end``.

        Both bounds are inclusive, and a tie goes to the highest ``hospital_visit_id``. Without
        such a visit the :data:`WINNER_COLUMNS` are null. These are added too:

        * ``is_listed``: whether the hospital knows the bed.
        * ``visible_from``: when the last of the winner's stays at the bed was recorded.
        * ``previous_valid_from``: the last start before the window, if there is no winner.
        * ``next_valid_from``: the first start after the window.
        """
        extra_columns = (
            "true AS is_listed",
            "visible_from",
            "until AS next_valid_from",
        )
        latest = self._timeline.lookup(
            requests, "window_end", *MATCHED_VISIT_COLUMNS, *extra_columns
        )
        # Only the latest visit as of window_end can match. If it is too old, so are all the others.
        return latest.selectExpr(
            *requests.columns,
            *(
                f"IF(valid_from >= window_start, {name}, NULL) AS {name}"
                for name in MATCHED_VISIT_COLUMNS
            ),
            "is_listed IS NOT NULL AS is_listed",
            "visible_from",
            "IF(valid_from < window_start, valid_from, NULL) AS previous_valid_from",
            "next_valid_from",
        )

    def with_winner(self, frames: DataFrame) -> DataFrame:
        """Add each frame's lookback window and the latest visit within it."""
        return self.with_latest_visit(with_lookback_window(frames, self.lookback))

    def match(self, parsed: DataFrame) -> DataFrame:
        """Add the matched visit and update ``status``, returning one row per parsed message.

        A valid but unmatched frame becomes ``unknown_location`` or ``no_visit``, so ``ok`` now
        means matched, even if the visit's ``mrn`` and ``csn`` are null. ``parsed`` may be a
        streaming DataFrame.
        """
        status_sql = """
            CASE WHEN status != 'ok' OR hospital_visit_id IS NOT NULL THEN status
                 WHEN is_listed THEN 'no_visit'
                 ELSE 'unknown_location' END
        """
        return self.with_winner(parsed).withColumn("status", expr(status_sql))

    @property
    def _is_large(self) -> bool:
        return self._demand is None and self.hospital.is_large

    @cached_property
    def _candidates(self) -> DataFrame:
        return self._history.candidates(self._demand and self._demand.days)

    @cached_property
    def _timeline(self) -> Timeline:
        """The timeline of the latest visit at each bed, for as-of lookups."""
        # Every known bed starts with a period that has no visit, so the same lookup also
        # distinguishes a bed without visits from an unknown location.
        known_beds = self.hospital.locations.select("location_string").dropna()
        visit_sql = f"struct({', '.join(MATCHED_VISIT_COLUMNS)}, visible_from) AS visit"
        starts = self._candidates.selectExpr(
            "location_string", "valid_from AS since", visit_sql
        )
        periods = self._with_period(starts).unionByName(
            known_beds, allowMissingColumns=True
        )
        changes = _merge_starts(periods, "period").select(
            "location_string", "since", "visit.*"
        )
        ordered_changes = OrderedGroups.of(changes, ["location_string"], ["since"])
        return Timeline(ordered_changes, self._demand.per_bed if self._demand else None)

    def _with_period(self, starts: DataFrame) -> DataFrame:
        """Add a ``period`` key: one per start time, or one per run of days without probes.

        The timeline therefore grows with the number of probed days, not the length of the history.
        """
        if self._demand is None:
            return starts.selectExpr("*", "since AS period")
        bed_day_key = ["location_string", "day"]
        probed_flag = "true AS is_asked"
        flagged_starts = (
            starts.withColumn("day", floor_timestamp("since", MICROS_PER_DAY))
            .join(self._demand.days.selectExpr("*", probed_flag), bed_day_key, "left")
            .selectExpr("*", "IF(is_asked, since, NULL) AS own_period")
        )
        # Each window partition has at most one row per day, however busy the bed is.
        day_window = Window.partitionBy("location_string", "own_period").orderBy("day")
        return (
            _merge_starts(flagged_starts, "day", "own_period")
            .unionByName(
                self._demand.counts.selectExpr(*bed_day_key, probed_flag),
                allowMissingColumns=True,
            )
            .withColumn("days_asked", count("is_asked").over(day_window))
            .where("since IS NOT NULL")
            .withColumn("period", struct("own_period", "days_asked"))
        )


def _merge_starts(starts: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest start time and the latest visit, grouped by bed and ``keys``."""
    return summarize(
        starts, ["location_string", *keys], since="min(since)", visit="max(visit)"
    )
