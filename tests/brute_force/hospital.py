"""Expected results for the queries over the hospital tables."""

from collections import Counter
from operator import attrgetter

from tests.brute_force.model import (
    groups,
    get_latest_visit,
    get_fields,
    count_samples,
    get_time_range,
)
from tests.support import DAY

VISIT_COLUMNS = "hospital_visit_id valid_from csn mrn_id mrn nhs_number"
HISTORY_COLUMNS = f"location_string {VISIT_COLUMNS} admitted_at discharged_at"
LOOKUP_RESULT_COLUMNS = "hospital_visit_id valid_from mrn nhs_number csn"


def dimension_scan(model):
    dimension_tables = [
        ("patient_mrn", model.patients, "mrn_id mrn nhs_number"),
        (
            "hospital_visit",
            model.visits,
            "hospital_visit_id mrn_id encounter valid_from",
        ),
        ("location_visit", model.stays, "hospital_visit_id location_id"),
        ("bed_location", model.locations, "location_id location_string"),
    ]
    for table, rows, columns in dimension_tables:
        for column in columns.split():
            values = [getattr(row, column) for row in rows]
            yield table, column, len(values), values.count(None), len(
                set(values) - {None}
            )


def dimension_integrity(model):
    def get_values(rows, column):
        return [getattr(row, column) for row in rows]

    def flag_unmatched(left_rows, right_rows, join_key):
        right_keys = set(get_values(right_rows, join_key)) - {None}
        return [value not in right_keys for value in get_values(left_rows, join_key)]

    def flag_missing(rows, column):
        return [value in (None, "") for value in get_values(rows, column)]

    def flag_duplicates(rows, column):
        counts = Counter(get_values(rows, column))
        return [bool(value) and counts[value] > 1 for value in get_values(rows, column)]

    checks = {
        "visit_without_patient": flag_unmatched(model.visits, model.patients, "mrn_id"),
        "visit_without_start": flag_missing(model.visits, "valid_from"),
        "visit_without_csn": flag_missing(model.visits, "encounter"),
        "visit_shared_csn": flag_duplicates(model.visits, "encounter"),
        "visit_without_stay": flag_unmatched(
            model.visits, model.stays, "hospital_visit_id"
        ),
        "stay_without_visit": flag_unmatched(
            model.stays, model.visits, "hospital_visit_id"
        ),
        "stay_without_location": flag_unmatched(
            model.stays, model.locations, "location_id"
        ),
        "location_without_name": flag_missing(model.locations, "location_string"),
        "location_shared_name": flag_duplicates(model.locations, "location_string"),
        "patient_without_mrn": flag_missing(model.patients, "mrn"),
    }
    return [
        (name, len(failure_flags), sum(failure_flags))
        for name, failure_flags in checks.items()
    ]


def patient_visits(model):
    return [get_fields(row, VISIT_COLUMNS) for row in model.patient_visits]


def visit_stays(model):
    columns = f"location_id {VISIT_COLUMNS} admitted_at discharged_at"
    return [get_fields(row, columns) for row in model.visit_stays]


def bed_history(model):
    return [get_fields(row, HISTORY_COLUMNS) for row in model.history]


def visits_at_location(model):
    beds = {request.location_string for request in model.lookups}
    return [
        get_fields(row, HISTORY_COLUMNS) for bed in beds for row in model.at_bed(bed)
    ]


def visits_in_range(model):
    arrival_times = sorted(message.received_at for message in model.messages)
    rows_with_start = [
        row for row in model.history if arrival_times and row.valid_from is not None
    ]
    for row in rows_with_start:
        if arrival_times[0] - 364 * DAY <= row.valid_from <= arrival_times[-1]:
            yield get_fields(row, HISTORY_COLUMNS)


def visit_candidates(model):
    for request in model.lookups:
        candidates = sorted(
            model.candidates(request), key=attrgetter("valid_from", "hospital_visit_id")
        )
        for rank, row in enumerate(reversed(candidates), 1):
            yield request.lookup_id, rank, *get_fields(row, LOOKUP_RESULT_COLUMNS)


def latest_visit(model):
    return [
        (
            r.lookup_id,
            *get_fields(get_latest_visit(model.candidates(r)), LOOKUP_RESULT_COLUMNS),
        )
        for r in model.lookups
    ]


def lookup_frame_counts(model):
    frames_by_bed = groups(model.frames, "location_string")
    for request in model.lookups:
        bed, start, end = get_fields(request, "location_string window_start window_end")
        bed_frames = [] if None in (bed, start, end) else frames_by_bed[bed,]
        frames = [frame for frame in bed_frames if start <= frame.observed_at <= end]
        yield request.lookup_id, len(frames), count_samples(frames), *get_time_range(
            frames
        )


def bed_intervals_upsert(model):
    for bed in model.listed:
        visits_by_start = groups(
            [r for r in model.at_bed(bed) if r.valid_from is not None], "valid_from"
        )
        for (start,), tied_visits in visits_by_start.items():
            next_start = min(
                (
                    other_start
                    for (other_start,) in visits_by_start
                    if other_start > start
                ),
                default=None,
            )
            yield bed, start, next_start, *get_fields(
                get_latest_visit(tied_visits), "hospital_visit_id mrn csn"
            )
