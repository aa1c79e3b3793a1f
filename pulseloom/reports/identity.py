"""Group linked patient records and linked encounters using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseloom.linking.occupancy import get_stay_intervals
from pulseloom.operators.columns import summarize
from pulseloom.operators.components import (
    connected_components,
    build_edges_by_shared_keys,
)
from pulseloom.operators.joins import salted_join
from pulseloom.operators.ordered import OrderedGroups, max_before
from pulseloom.operators.timeline import Timeline
from pulseloom.reports.attribution import bed_visit_periods
from pulseloom.sources.hospital import HospitalTables
from pulseloom.storage import materialize

_BED_KEYS = ["location_string"]


def patient_identity_groups(
    matched_frames: DataFrame, patients: DataFrame
) -> DataFrame:
    """Resolve each patient record to a person, with that person's record and matched frame counts.

    Records belong to the same person if they are transitively linked by a shared MRN or NHS number.
    Null and empty identifiers are ignored. ``person_id`` is the person's lowest ``mrn_id``.
    """
    identifiers = patients.unpivot("mrn_id", ["mrn", "nhs_number"], "kind", "number")
    edges = build_edges_by_shared_keys(
        identifiers.where("number != ''"), "mrn_id", ["kind", "number"]
    )
    components = connected_components(edges).withColumnRenamed("node", "mrn_id")
    records = materialize(
        patients.join(components, "mrn_id", "left")
        .join(
            summarize(matched_frames, ["mrn_id"], frames="count(*)"), "mrn_id", "left"
        )
        .selectExpr(
            "mrn_id", "nvl(component, mrn_id) AS person_id", "nvl(frames, 0) AS frames"
        )
    )
    person_totals = summarize(
        records, ["person_id"], records="count(*)", person_frames="sum(frames)"
    )
    return salted_join(records, person_totals, ["person_id"]).select(
        "mrn_id", *person_totals.columns
    )


def mixed_encounter_groups(
    export_frames: DataFrame, hospital: HospitalTables
) -> DataFrame:
    """Group the visits whose signals may have been attributed to one another.

    Two visits are linked if a frame was matched to one while the other occupied that bed, or if
    their frames share an export file. Each group is a connected component of the resulting graph.
    """
    required_columns = (
        "message_id",
        "file_name",
        "location_string",
        "observed_at",
        "hospital_visit_id",
    )
    frames = materialize(export_frames.select(*required_columns))
    file_visits = frames.select("file_name", "hospital_visit_id").distinct()
    file_edges = build_edges_by_shared_keys(
        file_visits, "hospital_visit_id", ["file_name"]
    )
    members = connected_components(
        file_edges.union(_build_occupancy_edges(frames, hospital))
    ).selectExpr("node AS hospital_visit_id", "component AS group_id")
    frame_counts = summarize(frames, ["hospital_visit_id"], frames="count(*)")
    group_sizes = summarize(members, ["group_id"], group_size="count(*)")
    return (
        salted_join(members, group_sizes, ["group_id"])
        .join(frame_counts, "hospital_visit_id", "left")
        .selectExpr(
            "hospital_visit_id", "group_id", "group_size", "nvl(frames, 0) AS frames"
        )
    )


def _build_occupancy_edges(frames: DataFrame, hospital: HospitalTables) -> DataFrame:
    """Build edges connecting each occupant to every visit matched to its bed during its stay.

    A bed's matched visits are consecutive, so it is enough to link each stay to the last of them,
    and to link consecutive visits wherever a single stay covers the handover between them. This
    produces one edge per stay and one per handover, rather than one per (stay, matched visit) pair.
    """
    stays = materialize(get_stay_intervals(hospital.at_beds(frames)).drop("mrn", "csn"))
    matched_visits = summarize(
        frames, [*_BED_KEYS, "observed_at"], winner="max(hospital_visit_id)"
    )
    last_frames = Timeline(
        OrderedGroups.of(matched_visits, _BED_KEYS, ["observed_at"])
    ).lookup(
        stays, "timestamp_micros(unix_micros(span_end) - 1)", "observed_at", "winner"
    )
    last_match_edges = last_frames.where("observed_at >= span_start").selectExpr(
        "hospital_visit_id AS node", "winner AS other"
    )

    admissions = summarize(stays, [*_BED_KEYS, "span_start"], span_end="max(span_end)")
    with_max_end = OrderedGroups.of(admissions, _BED_KEYS, ["span_start"]).scan(
        earlier=max_before("span_end")
    )
    handovers = Timeline(with_max_end).lookup(
        bed_visit_periods(frames).rows,
        "previous_at",
        "greatest(earlier, span_end) AS occupied_until",
    )
    covered_handovers = handovers.where("observed_at < occupied_until")
    return last_match_edges.union(
        covered_handovers.select("hospital_visit_id", "from_visit_id")
    )
