"""Expected results of the queries that match frames to patients."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from operator import attrgetter

from tests.brute_force.model import (
    NO_VISIT,
    distinct,
    groups,
    get_latest_visit,
    get_fields,
    get_time_range,
)
from tests.support import DAY, MINUTE

FRAME_COLUMNS = "message_id location_string observed_at"


def frame_match_asof(model):
    for frame in model.frames:
        visit = get_fields(
            frame.visit, "hospital_visit_id valid_from mrn nhs_number csn"
        )
        yield *get_fields(frame, f"{FRAME_COLUMNS} window_start window_end"), *visit


def frames_unmatched(model):
    for frame in model.frames:
        if frame.visit is NO_VISIT:
            starts = {row.valid_from for row in model.at_bed(frame.location_string)} - {
                None
            }
            prev_start = max(
                (start for start in starts if start < frame.window_start), default=None
            )
            next_start = min(
                (start for start in starts if start > frame.window_end), default=None
            )
            yield *get_fields(frame, FRAME_COLUMNS), model.outcome(
                frame
            ), prev_start, next_start


def frame_match_by_stay(model):
    for frame in model.frames:
        by_admission = attrgetter("admitted_at", "hospital_visit_id")
        latest = max(model.covering(frame), key=by_admission, default=NO_VISIT)
        occupant_count = len(model.occupants(frame))
        yield *get_fields(frame, FRAME_COLUMNS), occupant_count, *get_fields(
            latest, "hospital_visit_id mrn csn"
        )


def attribution_audit(model):
    def classify_match(frame):
        occupants = model.occupants(frame)
        if frame.visit.hospital_visit_id in occupants:
            return "confirmed" if len(occupants) == 1 else "contested"
        return "other" if occupants else "empty"

    for key, frames in groups(model.matched, "file_name").items():
        counts = Counter(map(classify_match, frames))
        yield *key, len(frames), *(
            counts[v] for v in ("confirmed", "contested", "other", "empty")
        )


def ambiguous_matches(model):
    for (bed, start), frames in groups(
        model.matched, "location_string visit.valid_from"
    ).items():
        tied_rows = [row for row in model.at_bed(bed) if row.valid_from == start]
        visit_ids = {row.hospital_visit_id for row in tied_rows}
        if len(visit_ids) > 1:
            patient_count = distinct(tied_rows, "mrn_id")
            yield bed, start, len(visit_ids), patient_count, max(visit_ids), len(
                frames
            ), *get_time_range(frames)


def lookback_sensitivity(model):
    occupants = [model.occupants(frame) for frame in model.frames]
    for days in (1, 7, 28, 91, 182, 364, 728):
        visit_ids = [
            get_latest_visit(
                model.candidates(frame, frame.window_end - days * DAY)
            ).hospital_visit_id
            for frame in model.frames
        ]
        unmatched_count = visit_ids.count(None)
        in_bed_count = sum(
            visit_id in occupant_ids
            for visit_id, occupant_ids in zip(visit_ids, occupants, strict=True)
        )
        yield days, len(visit_ids) - unmatched_count, unmatched_count, len(
            set(visit_ids) - {None}
        ), in_bed_count


def encounter_bed_conflicts(model):
    def get_visit_minute_key(frame):
        return (
            frame.visit.hospital_visit_id,
            frame.observed_at // MINUTE * MINUTE,
            frame.visit.csn,
        )

    for key, frames in groups(model.matched, get_visit_minute_key).items():
        beds = {frame.location_string for frame in frames}
        if len(beds) > 1:
            yield *key, len(beds), len(frames), min(beds), max(beds)


def bed_handovers(model):
    for frames in groups(model.matched, "location_string").values():
        for prev_frame, frame in pairwise(sorted(frames, key=lambda f: f.observed_at)):
            visit_ids = (
                prev_frame.visit.hospital_visit_id,
                frame.visit.hospital_visit_id,
            )
            if visit_ids[0] != visit_ids[1]:
                yield *get_fields(
                    frame, FRAME_COLUMNS
                ), *visit_ids, frame.observed_at - prev_frame.observed_at


def _normalize_location(name):
    return re.sub("[^A-Za-z0-9]", "", name).lower()


def _is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def unknown_location_suggestions(model):
    normalized_names = {
        name: _normalize_location(name)
        for name in model.listed
        if _normalize_location(name)
    }
    for (bed,), frames in groups(model.frames, "location_string").items():
        if bed is None or bed in model.listed:
            continue
        target = _normalize_location(bed)
        exact_matches = [
            name
            for name, normalized in normalized_names.items()
            if normalized == target
        ]
        suggestions = exact_matches or [
            n
            for n, normalized in normalized_names.items()
            if target and _is_one_edit_apart(normalized, target)
        ]
        distance = (0 if exact_matches else 1) if suggestions else None
        yield bed, len(frames), min(suggestions, default=None), distance, len(
            suggestions
        )


def stay_coverage(model):
    received_times = sorted(message.received_at for message in model.messages)
    for (bed,), frames in groups(model.frames, "location_string").items():
        stays = groups(model.at_bed(bed), "hospital_visit_id admitted_at discharged_at")
        for visit_id, admitted_at, discharged_at in stays:
            if admitted_at is None:
                continue
            start = max(admitted_at, received_times[0])
            end = (
                received_times[-1]
                if discharged_at is None
                else min(discharged_at, received_times[-1])
            )
            if start < end:
                minutes = [
                    f.observed_at // MINUTE
                    for f in frames
                    if start <= f.observed_at < end
                ]
                total_minutes = (end - 1) // MINUTE - start // MINUTE + 1
                yield visit_id, bed, admitted_at, discharged_at, total_minutes, len(
                    minutes
                ), len(set(minutes))


def find_connected_components(edges):
    """Yield the set of nodes in each connected component of an undirected graph."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
            component = component | frontier
        unvisited -= component
        yield component


def patient_identity_groups(model):
    edges = [(patient.mrn_id, patient.mrn_id) for patient in model.patients]
    for column in ("mrn", "nhs_number"):
        for (identifier,), patients in groups(model.patients, column).items():
            edges += pairwise(patient.mrn_id for patient in patients if identifier)
    frame_counts = Counter(frame.visit.mrn_id for frame in model.matched)
    for component in find_connected_components(edges):
        total_frames = sum(frame_counts[mrn_id] for mrn_id in component)
        yield from (
            (mrn_id, min(component), len(component), total_frames)
            for mrn_id in component
        )


def mixed_encounter_groups(model):
    edges = {
        (f.visit.hospital_visit_id, o)
        for f in model.matched
        for o in model.occupants(f)
    }
    for frames in groups(model.matched, "file_name").values():
        edges.update(pairwise(frame.visit.hospital_visit_id for frame in frames))
    frame_counts = Counter(frame.visit.hospital_visit_id for frame in model.matched)
    for component in find_connected_components(
        edge for edge in edges if edge[0] != edge[1]
    ):
        yield from (
            (visit_id, min(component), len(component), frame_counts[visit_id])
            for visit_id in component
        )
