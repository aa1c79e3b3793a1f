"""Bulk lookups by bed and time range.

Each request has ``location_string`` and the inclusive bounds ``window_start`` and ``window_end``.
Requests with a null in any of these, or with reversed bounds, match nothing. Running totals per bed
reduce each range to two as-of lookups, so the cost does not depend on how much the ranges overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulseloom.functions.instants import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    shift_timestamp,
)
from pulseloom.linking.history import MATCHED_VISIT_COLUMNS, candidate_visits
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import salted_join
from pulseloom.operators.ordered import OrderedGroups, lead_value, sum_before
from pulseloom.operators.ranges import explode_range
from pulseloom.operators.timeline import Timeline
from pulseloom.session import shuffle_parallelism
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

_BED_KEY = ["location_string"]
_ROWS_PER_BUCKET = 256


def find_visit_candidates(
    requests_df: DataFrame, hospital: HospitalTables
) -> DataFrame:
    """Join each request to every bed history row whose ``valid_from`` falls within its range.

    ``candidate_no`` is a 1-based rank by ``valid_from``, then ``hospital_visit_id``, both
    descending. It is derived from each row's position in its bed's history, which avoids sorting
    the join output.
    """
    visits_df = summarize(
        candidate_visits(hospital),
        [*_BED_KEY, *MATCHED_VISIT_COLUMNS],
        copies="count(*)",
    )
    indexed_visits_df = (
        OrderedGroups.of(visits_df, _BED_KEY, ["valid_from", "hospital_visit_id"])
        .scan(first_place=sum_before("copies"))
        .derive(end_place="first_place + copies")
        .rows
    )
    offsets_df = summarize(
        indexed_visits_df, [*_BED_KEY, "valid_from"], end_place="max(end_place)"
    )
    timeline = Timeline(OrderedGroups.of(offsets_df, _BED_KEY, ["valid_from"]))
    bounds_df = timeline.lookup(
        _with_instant_before_range(requests_df), "eve", "end_place AS lowest"
    )
    bounds_df = timeline.lookup(bounds_df, "window_end", "end_place AS beyond").fillna(
        0, "lowest"
    )

    request_buckets_df = explode_range(
        materialize(bounds_df.where("eve IS NOT NULL AND lowest < beyond")),
        f"lowest DIV {_ROWS_PER_BUCKET}",
        f"(beyond - 1) DIV {_ROWS_PER_BUCKET}",
        "shelf",
    )
    history_df = explode_range(
        indexed_visits_df, "first_place", "end_place - 1", "place"
    )
    history_df = history_df.selectExpr("*", f"place DIV {_ROWS_PER_BUCKET} AS shelf")
    # Repartition explicitly: each small row fans out to a whole bucket, so input size
    # underestimates the cost of the join.
    repartitioned_df = request_buckets_df.repartition(
        shuffle_parallelism(requests_df.sparkSession), *requests_df.columns, "shelf"
    )
    return (
        salted_join(repartitioned_df, history_df, [*_BED_KEY, "shelf"])
        .where("place >= lowest AND place < beyond")
        .selectExpr(
            *requests_df.columns,
            "beyond - place AS candidate_no",
            *MATCHED_VISIT_COLUMNS,
        )
    )


class RecordingIndex:
    """Per-bed running totals of frames, used to compute aggregates over time ranges."""

    def __init__(self, frames: DataFrame) -> None:
        # The second grouping set adds a sentinel row before each bed's first frame. Its
        # contribution to the running totals cancels out, since only their differences are used.
        counts_df = (
            frames.where("location_string IS NOT NULL")
            .groupingSets(
                [[*_BED_KEY, "observed_at"], _BED_KEY], *_BED_KEY, "observed_at"
            )
            .agg(expr("count(*) AS frames"), expr("sum(sample_count) AS samples"))
        )
        minute_sql = f"floor(unix_seconds(observed_at) / {MICROS_PER_MINUTE // MICROS_PER_SECOND})"
        self._instants = OrderedGroups.of(counts_df, _BED_KEY, ["observed_at"])
        self._timeline = Timeline(
            self._instants.scan(next_minute=lead_value(minute_sql))
            .derive(ends_minute=f"IF(next_minute = {minute_sql}, 0L, 1L)")
            .scan(
                frames_before=sum_before("frames"),
                samples_before=sum_before("samples"),
                minutes_before=sum_before("ends_minute"),
            )
        )

    def beds(self) -> DataFrame:
        """Return the names of the beds with at least one frame."""
        return self._instants.rows.where("observed_at IS NULL").select(*_BED_KEY)

    def with_totals(self, requests_df: DataFrame) -> DataFrame:
        """Add aggregates of the frames recorded in each request's range.

        The columns added are ``frames``, ``sample_count``, ``recorded_minutes`` (distinct clock
        minutes with a frame), ``first_observed_at`` and ``last_observed_at``.
        """
        start_totals_df = self._timeline.lookup(
            _with_instant_before_range(requests_df),
            "eve",
            "frames_before + frames AS frames_skipped",
            "samples_before + samples AS samples_skipped",
            "minutes_before + ends_minute AS minutes_skipped",
            "until AS first_at",
        )
        range_totals_df = self._timeline.lookup(
            start_totals_df,
            "window_end",
            "frames_before + frames AS frames_reached",
            "samples_before + samples AS samples_reached",
            "minutes_before + 1 AS minutes_reached",
            "observed_at AS last_at",
        )
        return range_totals_df.selectExpr(
            *requests_df.columns,
            "IF(first_at <= last_at, frames_reached - frames_skipped, 0) AS frames",
            "IF(first_at <= last_at, samples_reached - samples_skipped, 0) AS sample_count",
            "IF(first_at <= last_at, minutes_reached - minutes_skipped, 0) AS recorded_minutes",
            "IF(first_at <= last_at, first_at, NULL) AS first_observed_at",
            "IF(first_at <= last_at, last_at, NULL) AS last_observed_at",
        )


def _with_instant_before_range(requests_df: DataFrame) -> DataFrame:
    """Add ``eve``, the timestamp immediately before ``window_start``, as an exclusive lower bound."""
    return requests_df.withColumn("eve", shift_timestamp("window_start", -1))
