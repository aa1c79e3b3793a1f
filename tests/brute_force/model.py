"""In-memory reference model that decodes every message and matches it using nested loops."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace as Row
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.support import DAY, SECOND, to_plain_records

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NO_VISIT = Row(
    hospital_visit_id=None,
    valid_from=None,
    mrn_id=None,
    mrn=None,
    nhs_number=None,
    csn=None,
)


def get_fields(row, names: str) -> tuple:
    return tuple(attrgetter(name)(row) for name in names.split())


def groups(rows, key) -> dict[tuple, list]:
    """Group rows by ``key``, either a function or space-separated attribute names."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[key(row) if callable(key) else get_fields(row, key)].append(row)
    return grouped


def distinct(rows, names: str) -> int:
    return len({get_fields(row, names) for row in rows})


def get_time_range(frames) -> tuple:
    times = [frame.observed_at for frame in frames]
    return min(times, default=None), max(times, default=None)


def count_samples(frames) -> int:
    return sum(frame.sample_count for frame in frames)


def to_local_date(timestamp: int, timezone: str = "UTC") -> date:
    return (
        (EPOCH + timedelta(microseconds=timestamp))
        .astimezone(ZoneInfo(timezone))
        .date()
    )


def seconds_to_micros(seconds: float) -> int:
    fraction, whole = math.modf(seconds)
    return int(whole) * SECOND + round(fraction * 1e6)


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def is_in_timestamp_range(seconds) -> bool:
    return -62_135_596_800 <= seconds < 253_402_300_800


def parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_validation_status(fields: dict | None) -> str:
    if fields is None:
        return "malformed_json"
    time = fields.get("observationTime")
    payload = fields.get("numericValues", {})
    if time is None:
        return "missing_time"
    if not (is_number(time) and is_in_timestamp_range(time)):
        return "bad_time"
    if time == 0:
        return "zero_time"
    if payload != "" and not isinstance(payload, dict):
        return "bad_payload"
    samples = payload.get("value") if payload else None
    if not isinstance(samples, list | None):
        return "bad_payload"
    numbers = [fields.get("samplingRate"), *(samples or [])]
    return "ok" if all(x is None or is_number(x) for x in numbers) else "bad_payload"


def decode(message) -> Row:
    fields = parse_json_object(message.body)
    frame = Row(**vars(message), fields=fields, status=get_validation_status(fields))
    if frame.status != "ok":
        return frame

    def get_string_field(key, default):
        value = fields.get(key, default)
        if isinstance(value, str | None):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    def to_double(value):
        return None if value is None else float(repr(value))

    samples = (fields.get("numericValues") or {}).get("value")
    rate = fields.get("samplingRate")
    frame.location_string = get_string_field("mappedLocationString", "unknown")
    frame.source_system = get_string_field("sourceSystem", None)
    frame.unit = get_string_field("unit", "")
    frame.sampling_rate = to_double(rate)
    frame.observation_time = to_double(fields["observationTime"])
    frame.observed_at = seconds_to_micros(frame.observation_time)
    frame.window_end = frame.observed_at // SECOND * SECOND
    frame.window_start = frame.window_end - 364 * DAY
    frame.samples = (
        None if samples is None else [to_double(sample) for sample in samples]
    )
    frame.sample_count = len(samples or [])
    frame.time_text, frame.rate_text, frame.samples_text = (
        "" if value is None else repr(value)
        for value in (fields["observationTime"], rate, samples)
    )
    return frame


def get_latest_visit(visits) -> Row:
    return max(
        visits, key=attrgetter("valid_from", "hospital_visit_id"), default=NO_VISIT
    )


def file_name(frame, visit, timezone: str = "UTC") -> str | None:
    if visit is NO_VISIT:
        return None
    parts = [
        to_local_date(frame.observed_at, timezone),
        visit.csn,
        frame.source_system,
        frame.unit,
        "csv",
    ]
    return ".".join(map(str, parts)).replace("/", "%2F").replace("\0", "%00")


def get_csv_fields(frame) -> tuple[str, ...]:
    fields = get_fields(
        frame, "visit.csn visit.mrn unit rate_text time_text samples_text"
    )
    return tuple(field or "" for field in fields)


def format_csv_line(fields) -> str:
    return ",".join(
        '"{}"'.format(field.replace('"', '""')) if set(field) & set(',"\r\n') else field
        for field in fields
    )


class ReferenceModel:
    """The input tables of a data folder, with the joins and matches derived from them."""

    def __init__(self, folder) -> None:
        def read_table(name):
            return [
                Row(**row)
                for row in to_plain_records(pq.read_table(f"{folder}/{name}.parquet"))
            ]

        self.folder = str(folder)
        self.patients = read_table("patient_mrn")
        self.visits = read_table("hospital_visit")
        self.stays = read_table("location_visit")
        self.locations = read_table("bed_location")
        self.lookups = read_table("bed_lookups")
        self.reviews = read_table("frame_reviews")
        self.prior = sorted(read_table("prior_exports"), key=attrgetter("line_id"))
        self.messages = sorted(
            map(decode, read_table("frame_messages")), key=attrgetter("message_id")
        )
        self.listed = {location.location_string for location in self.locations} - {None}
        self.frames = [message for message in self.messages if message.status == "ok"]
        for frame in self.frames:
            frame.visit = get_latest_visit(self.candidates(frame))
            frame.live_visit = get_latest_visit(self.known(frame, frame.received_at))
            frame.file_name = file_name(frame, frame.visit)
            frame.export_day = to_local_date(frame.observed_at)
            frame.line = format_csv_line(get_csv_fields(frame))
        self.matched = [frame for frame in self.frames if frame.visit is not NO_VISIT]

    @cached_property
    def patient_visits(self) -> list[Row]:
        patients_by_id = groups(self.patients, "mrn_id")
        return [
            Row(**{**vars(visit), **vars(patient)}, csn=visit.encounter)
            for visit in self.visits
            for patient in patients_by_id[visit.mrn_id,]
        ]

    @cached_property
    def visit_stays(self) -> list[Row]:
        visits_by_id = groups(self.patient_visits, "hospital_visit_id")
        return [
            Row(
                **(vars(stay) | vars(visit)),
                stored={stay.stored_from, visit.stored_from} - {None},
            )
            for stay in self.stays
            for visit in visits_by_id[stay.hospital_visit_id,]
        ]

    @cached_property
    def history(self) -> list[Row]:
        locations_by_id = groups(self.locations, "location_id")
        return [
            Row(**vars(stay), location_string=location.location_string)
            for stay in self.visit_stays
            for location in locations_by_id[stay.location_id,]
        ]

    @cached_property
    def _history_by_bed(self):
        return groups(self.history, "location_string")

    def at_bed(self, bed: str | None) -> list[Row]:
        return [] if bed is None else self._history_by_bed[bed,]

    def candidates(self, request, start: int | None = None) -> list[Row]:
        start, end = (
            request.window_start if start is None else start
        ), request.window_end
        return [
            row
            for row in self.at_bed(request.location_string)
            if None not in (start, row.valid_from, end)
            and start <= row.valid_from <= end
        ]

    def known(self, frame, as_of: int) -> list[Row]:
        return [
            row for row in self.candidates(frame) if all(t <= as_of for t in row.stored)
        ]

    def covering(self, frame) -> list[Row]:
        return [
            row
            for row in self.at_bed(frame.location_string)
            if row.admitted_at is not None
            and row.admitted_at <= frame.observed_at
            and (row.discharged_at is None or row.discharged_at > frame.observed_at)
        ]

    def occupants(self, frame) -> set[int]:
        return {row.hospital_visit_id for row in self.covering(frame)}

    def outcome(self, message, visit_attr: str = "visit") -> str:
        if message.status != "ok" or getattr(message, visit_attr) is not NO_VISIT:
            return message.status
        return (
            "no_visit" if message.location_string in self.listed else "unknown_location"
        )

    @staticmethod
    def first_copies(frames) -> list[Row]:
        return [duplicates[0] for duplicates in groups(frames, "body").values()]
