"""Reports on how reliably the most-recent-visit rule attributes frames to the right patient.

``frames`` are valid frames, ``matched_frames`` are those with a visit (see ``linking.matching``),
and ``export_frames`` are matched frames with a ``file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil

from pulseloom.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_timestamp,
    micros_between,
)
from pulseloom.linking.history import candidate_visits
from pulseloom.linking.matching import VisitMatcher
from pulseloom.linking.occupancy import BedOccupancy
from pulseloom.operators.columns import summarize
from pulseloom.operators.ordered import OrderedGroups, lag_value
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

LOOKBACK_DAYS = (1, 7, 28, 91, 182, 364, 728)


def attribution_audit(export_frames: DataFrame, hospital: HospitalTables) -> DataFrame:
    """Compare each frame's matched visit with recorded bed occupancy, aggregated per export file.

    A frame is ``confirmed`` if its visit was the only occupant and ``contested`` if it was one of
    several. Otherwise it counts under ``other_visit``, or ``empty_bed`` if the bed was unoccupied.
    """
    required_columns = (
        "file_name",
        "location_string",
        "observed_at",
        "hospital_visit_id",
    )
    frames = materialize(export_frames.select(*required_columns))
    occupancy = BedOccupancy(hospital.at_beds(frames))
    return summarize(
        occupancy.with_headcount(occupancy.with_presence(frames)),
        ["file_name"],
        frames="count(*)",
        confirmed="count_if(is_occupant AND occupants = 1)",
        contested="count_if(is_occupant AND occupants > 1)",
        other_visit="count_if(NOT is_occupant AND occupants > 0)",
        empty_bed="count_if(occupants = 0)",
    )


def ambiguous_matches(matched_frames: DataFrame, hospital: HospitalTables) -> DataFrame:
    """Return the beds and visit start times where only the tie-break determined the match."""
    keys = ["location_string", "valid_from"]
    time_aggs = {
        "first_observed_at": "min(observed_at)",
        "last_observed_at": "max(observed_at)",
    }
    match_stats = materialize(
        summarize(matched_frames, keys, frames="count(*)", **time_aggs)
    )
    visits = candidate_visits(hospital.at_beds(match_stats))
    ties = summarize(
        visits.select(*keys, "hospital_visit_id", "mrn_id").distinct(),
        keys,
        tied_visits="count(*)",
        tied_patients="count(DISTINCT mrn_id)",
        chosen_visit_id="max(hospital_visit_id)",
    )
    return ties.where("tied_visits > 1").join(match_stats, keys)


def lookback_sensitivity(
    frames: DataFrame,
    hospital: HospitalTables,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """For each lookback, count the matched frames and how many of them match a bed occupant.

    The lookback only affects whether a match is accepted, not which visit is selected. Frames are
    therefore matched once with the longest lookback, then filtered by visit age for the others.
    """
    frames = materialize(frames.select("status", "location_string", "observed_at"))
    matcher = VisitMatcher(hospital, timedelta(days=max(lookback_days))).narrowed_to(
        frames
    )
    matched_frames = BedOccupancy(hospital.at_beds(frames)).with_presence(
        matcher.match(frames)
    )
    age_days = ceil(micros_between("valid_from", "window_end") / MICROS_PER_DAY)
    counts_by_age = summarize(
        matched_frames.withColumn("age_days", age_days),
        ["hospital_visit_id", "age_days"],
        frames="count(*)",
        occupant_frames="count_if(is_occupant)",
    )
    per_visit = summarize(
        counts_by_age,
        ["hospital_visit_id"],
        frames="sum(frames)",
        **{
            f"{metric}_{days}": f"sum(IF(age_days <= {days}, {metric}, 0))"
            for days in lookback_days
            for metric in ("frames", "occupant_frames")
        },
    )
    outcomes_sql = ", ".join(
        f"""struct({days} AS lookback_days, nvl(sum(frames_{days}), 0) AS matched_frames,
                   nvl(sum(frames - frames_{days}), 0) AS unmatched_frames,
                   count_if(frames_{days} > 0) AS visits,
                   nvl(sum(occupant_frames_{days}), 0) AS occupant_frames)"""
        for days in lookback_days
    )
    return per_visit.selectExpr(f"array({outcomes_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def encounter_bed_conflicts(matched_frames: DataFrame) -> DataFrame:
    """Return the minutes in which a visit was matched to frames from more than one bed."""
    keys = ["hospital_visit_id", "minute_start", "csn"]
    with_minute = matched_frames.withColumn(
        "minute_start", floor_timestamp("observed_at", MICROS_PER_MINUTE)
    )
    return summarize(
        summarize(with_minute, [*keys, "location_string"], frames="count(*)"),
        keys,
        beds="count(*)",
        frames="sum(frames)",
        first_bed="min(location_string)",
        last_bed="max(location_string)",
    ).where("beds > 1")


def bed_visit_periods(matched_frames: DataFrame) -> OrderedGroups:
    """Return each bed's matched visits in time order, with the previous visit's ID and end time.

    A visit is matched to a bed for one contiguous period, so its first and last frames define that
    period and the frames themselves do not need to be sorted.
    """
    per_visit = summarize(
        matched_frames,
        ["location_string", "hospital_visit_id"],
        first="min(struct(observed_at, message_id))",
        last_at="max(observed_at)",
    ).selectExpr("location_string", "hospital_visit_id", "first.*", "last_at")
    return OrderedGroups.of(per_visit, ["location_string"], ["observed_at"]).scan(
        from_visit_id=lag_value("hospital_visit_id"), previous_at=lag_value("last_at")
    )


def bed_handovers(matched_frames: DataFrame) -> DataFrame:
    """Return the frames where a bed's visit changes. A very short gap means a split recording."""
    return (
        bed_visit_periods(matched_frames)
        .rows.where("from_visit_id IS NOT NULL")
        .selectExpr(
            "message_id",
            "location_string",
            "observed_at",
            "from_visit_id",
            "hospital_visit_id AS to_visit_id",
            "unix_micros(observed_at) - unix_micros(previous_at) AS gap_micros",
        )
    )
