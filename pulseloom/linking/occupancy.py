"""Look up the recorded occupants of a bed at the time of an observation.

A stay covers the half-open interval ``[admitted_at, discharged_at)``. Stays that were never closed
accumulate at a busy bed, so frames are not range-joined to stays. Instead, the stays are first
reduced to a timeline, and each frame looks up a single row in it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from pulseloom.functions.instants import END_OF_TIME_MICROS
from pulseloom.linking.history import bed_history
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import salted_join
from pulseloom.operators.ordered import OrderedGroups, row_index, sum_before
from pulseloom.operators.ranges import (
    BLOCK_KEYS,
    explode_point_blocks,
    explode_range_blocks,
)
from pulseloom.operators.spans import merge_spans
from pulseloom.operators.timeline import Timeline
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

_BED_KEY = ["location_string"]
_BED_VISIT_KEY = [*_BED_KEY, "hospital_visit_id"]
_BED_BLOCK_KEY = [*_BED_KEY, *BLOCK_KEYS]


def get_stay_intervals(hospital: HospitalTables) -> DataFrame:
    """Return non-empty stays as ``[span_start, span_end)``. Open stays get a sentinel end time."""
    return (
        bed_history(hospital)
        .selectExpr(
            *_BED_VISIT_KEY,
            "mrn",
            "csn",
            "admitted_at AS span_start",
            f"coalesce(discharged_at, timestamp_micros({END_OF_TIME_MICROS})) AS span_end",
        )
        .where("location_string IS NOT NULL AND span_start < span_end")
    )


def with_stay_steps(stays: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``step`` index of each stay's start and end as ``first_step`` and ``end_step``."""
    starts = steps.selectExpr(*_BED_KEY, "at AS span_start", "step AS first_step")
    ends = steps.selectExpr(*_BED_KEY, "at AS span_end", "step AS end_step")
    # All open stays at a bed share the same end time, which skews the join key.
    return salted_join(
        salted_join(stays, starts, [*_BED_KEY, "span_start"]),
        ends,
        [*_BED_KEY, "span_end"],
    )


class BedOccupancy:
    """Answers about the bed ``location_string`` at the instant ``observed_at`` of given frames."""

    def __init__(self, hospital: HospitalTables) -> None:
        self._stays = materialize(get_stay_intervals(hospital))

    def with_headcount(self, frames: DataFrame) -> DataFrame:
        """Add ``occupants``, the number of distinct visits occupying the bed."""
        with_counts = Timeline(self._movements).lookup(
            frames, "observed_at", "occupants"
        )
        return with_counts.fillna(0, "occupants")

    def with_latest_arrival(self, frames: DataFrame) -> DataFrame:
        """Add ``occupants`` and the visit ID, ``mrn`` and ``csn`` of the last admitted occupant.

        Ties are broken by the highest ``hospital_visit_id``. All three identifiers are null for an
        empty bed.
        """
        timeline = Timeline(OrderedGroups.of(self._latest_arrivals(), _BED_KEY, ["at"]))
        arrival_columns = ("arrival.hospital_visit_id", "arrival.mrn", "arrival.csn")
        return timeline.lookup(
            frames, "observed_at", "occupants", *arrival_columns
        ).fillna(0, "occupants")

    def with_presence(self, matched: DataFrame) -> DataFrame:
        """Add ``is_occupant``: whether the frame's ``hospital_visit_id`` occupied the bed."""
        timeline = Timeline(
            OrderedGroups.of(self._presences, _BED_VISIT_KEY, ["span_start"])
        )
        return (
            timeline.lookup(matched, "observed_at", "span_end AS left_at")
            .selectExpr("*", "coalesce(observed_at < left_at, false) AS is_occupant")
            .drop("left_at")
        )

    @cached_property
    def _presences(self) -> DataFrame:
        """Stay intervals merged per bed and visit, so that no visit is double-counted."""
        return merge_spans(self._stays, _BED_VISIT_KEY, 0).drop("gap_micros")

    @cached_property
    def _movements(self) -> OrderedGroups:
        """Every timestamp at which a stay starts or ends, with the running ``occupants`` count."""

        def to_boundary_events(spans: DataFrame, weight: int) -> DataFrame:
            stack_sql = (
                f"stack(2, span_start, {weight}, span_end, {-weight}) AS (at, change)"
            )
            return spans.selectExpr(*_BED_KEY, stack_sql)

        changes = to_boundary_events(self._presences, 1).union(
            to_boundary_events(self._stays, 0)
        )
        return (
            OrderedGroups.of(
                summarize(changes, [*_BED_KEY, "at"], change="sum(change)"),
                _BED_KEY,
                ["at"],
            )
            .scan(occupants=sum_before("change"))
            .derive(occupants="occupants + change")
        )

    def _latest_arrivals(self) -> DataFrame:
        """Return each stay boundary with ``arrival``, the most recently admitted active stay."""
        max_steps = self._movements.sizes.largest
        steps = materialize(self._movements.scan(step=row_index()).rows)
        latest_per_block = summarize(
            explode_range_blocks(
                with_stay_steps(self._stays, steps), "first_step", "end_step", max_steps
            ),
            _BED_BLOCK_KEY,
            arrival="max(struct(span_start, hospital_visit_id, mrn, csn))",
        )
        step_blocks = explode_point_blocks(steps, "step", max_steps)
        active_stays = salted_join(
            step_blocks, latest_per_block, _BED_BLOCK_KEY, "left"
        )
        return summarize(
            active_stays, [*_BED_KEY, "at", "occupants"], arrival="max(arrival)"
        )
