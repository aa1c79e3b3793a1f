"""Expected results for the queries that write, summarize or read back the export."""

import hashlib
import re
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace as Row

from tests.brute_force.model import (
    to_local_date,
    distinct,
    file_name,
    groups,
    is_in_timestamp_range,
    seconds_to_micros,
    is_finite,
    get_csv_fields,
    get_fields,
    count_samples,
    get_time_range,
)


def numbered_frames(frames):
    """Yield ``(line_number, frame)`` pairs, numbered from 1 within each file."""
    for file_frames in groups(frames, "file_name").values():
        yield from enumerate(file_frames, 1)


def size_and_hash(rows) -> tuple[int, str]:
    content = "".join(f"{row.line}\r\n" for row in rows).encode()
    return len(content), hashlib.sha256(content).hexdigest()


def export_file_name(model):
    return [
        get_fields(frame, "message_id export_day file_name") for frame in model.matched
    ]


def csv_lines(model):
    return [get_fields(frame, "message_id line") for frame in model.matched]


def csv_export(model):
    for line_number, frame in numbered_frames(model.matched):
        yield frame.file_name, line_number, frame.export_day, *get_csv_fields(frame)


def named_file_export(model):
    for key, frames in groups(model.matched, "file_name").items():
        yield *key, len(frames), *size_and_hash(frames)


def export_append_existing(model):
    existing = groups(model.prior, "file_name")
    appended = groups(model.matched, "file_name")
    for key in {*existing, *appended}:
        yield *key, len(existing[key]), len(appended[key]), *size_and_hash(
            existing[key] + appended[key]
        )


def frame_quarantine(model):
    for message in model.messages:
        if model.outcome(message) != "ok":
            yield *get_fields(
                message, "message_id received_at gateway body"
            ), model.outcome(message)


def export_rows(model):
    fields = "visit.csn visit.mrn unit sampling_rate observation_time samples"
    return [
        get_fields(frame, f"message_id export_day {fields}") for frame in model.matched
    ]


def export_groups(model):
    for key, frames in groups(model.matched, "file_name export_day").items():
        yield *key, len(frames), count_samples(frames), *get_time_range(frames)


def export_local_days(model, time_zone="Europe/London"):
    def get_local_file_key(frame):
        return file_name(frame, frame.visit, time_zone), to_local_date(
            frame.observed_at, time_zone
        )

    for (name, day), frames in groups(model.matched, get_local_file_key).items():
        day_mismatch_count = sum(frame.export_day != day for frame in frames)
        yield name, day, len(frames), day_mismatch_count, *get_time_range(frames)


def mixed_export_files(model):
    for key, frames in groups(model.matched, "file_name").items():
        distinct_counts = (
            distinct(frames, "visit.hospital_visit_id"),
            distinct(frames, "location_string"),
            distinct(frames, "source_system unit"),
            distinct(
                [f for f in frames if is_finite(f.sampling_rate)], "sampling_rate"
            ),
        )
        conflict_count = sum(
            distinct(group, "body") > 1
            for group in groups(frames, "observed_at").values()
        )
        if max(distinct_counts) > 1 or conflict_count:
            yield *key, len(frames), *distinct_counts, conflict_count


def export_reconciliation(model):
    deduplicated_ids = {
        message.message_id for message in model.first_copies(model.messages)
    }
    for key, group in groups(
        model.messages, lambda m: (to_local_date(m.received_at), m.gateway)
    ).items():
        counts = Counter(
            model.outcome(m) if m.status == "ok" else "invalid" for m in group
        )
        duplicate_count = sum(
            m.body is not None and m.message_id not in deduplicated_ids for m in group
        )
        outcome_counts = (
            counts[name] for name in ("ok", "invalid", "unknown_location", "no_visit")
        )
        yield *key, len(group), *outcome_counts, duplicate_count


def encounter_catalog(model):
    distinct_keys = ("location_string", "source_system unit", "file_name", "export_day")
    for key, frames in groups(
        model.matched, "visit.hospital_visit_id visit.csn visit.mrn"
    ).items():
        distinct_counts = (distinct(frames, columns) for columns in distinct_keys)
        yield *key, len(frames), count_samples(
            frames
        ), *distinct_counts, *get_time_range(frames)


def _parse_number(text):
    if not re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|nan|-?inf", text
    ):
        raise ValueError(text)
    return float(text)


def _split_csv_line(line):
    """Split a line on unquoted commas, raising ``ValueError`` on malformed quoting."""
    fields = [""]
    for token in line.split(","):
        fields[-1] += token
        if fields[-1].count('"') % 2:
            fields[-1] += ","
        else:
            fields.append("")
    if fields.pop():
        raise ValueError(line)
    for field in fields:
        if '"' not in field:
            yield field
        elif field[0] == field[-1] == '"' and '"' not in field[1:-1].replace('""', ""):
            yield field[1:-1].replace('""', '"')
        else:
            raise ValueError(field)


def _parse_line(line):
    try:
        csn, mrn, unit, rate, time, samples_text = _split_csv_line(line)
        if (
            not is_in_timestamp_range(_parse_number(time))
            or samples_text
            and samples_text[0] + samples_text[-1] != "[]"
        ):
            return None
        tokens = samples_text[1:-1].split(", ") if samples_text[1:-1] else []
        samples = (
            [None if token == "None" else _parse_number(token) for token in tokens]
            if samples_text
            else None
        )
        rate = _parse_number(rate) if rate else None
    except ValueError:
        return None
    return csn or None, mrn or None, unit or None, rate, _parse_number(time), samples


def _valid_lines(rows):
    return [
        Row(**vars(row), csn=parsed[0] or "", mrn=parsed[1] or "", time=parsed[4])
        for row in rows
        if (parsed := _parse_line(row.line))
    ]


def export_read_back(model):
    for row in model.prior:
        parsed = _parse_line(row.line)
        yield row.line_id, row.file_name, "ok" if parsed else "bad_line", *(
            parsed or [None] * 6
        )


def export_file_audit(model):
    known_visit_keys = {
        (visit.csn or "", visit.mrn or "") for visit in model.patient_visits
    }
    for (name,), rows in groups(model.prior, "file_name").items():
        valid_rows = _valid_lines(rows)
        yield (
            name,
            len(rows),
            len(rows) - len(valid_rows),
            len(valid_rows) - distinct(valid_rows, "line"),
            sum(curr.time < prev.time for prev, curr in pairwise(valid_rows)),
            sum(
                str(to_local_date(seconds_to_micros(row.time))) != name[:10]
                for row in valid_rows
            ),
            sum((row.csn, row.mrn) not in known_visit_keys for row in valid_rows),
        )


def export_compaction(model):
    for (name,), rows in groups(model.prior, "file_name").items():
        deduplicated = [
            duplicates[0] for duplicates in groups(_valid_lines(rows), "line").values()
        ]
        for line_number, row in enumerate(
            sorted(deduplicated, key=lambda row: row.time), 1
        ):
            yield name, line_number, row.line


def _extract_source_system(name, csn, unit):
    unit_pattern = "(?:None)?" if unit is None else re.escape(unit)
    pattern = rf"(?s).{{10}}\.{re.escape(csn or '')}\.(.*)\.{unit_pattern}\.csv"
    return (match := re.fullmatch(pattern, name.replace("%2F", "/"))) and match[1]


def encounter_records(model):
    fields = "visit.csn visit.mrn unit sampling_rate observation_time samples"
    frames = [
        (
            "export",
            row.line_id,
            row.line,
            _extract_source_system(row.file_name, parsed[0], parsed[2]),
            *parsed,
        )
        for row in model.prior
        if (parsed := _parse_line(row.line))
    ]
    frames += [
        ("message", *get_fields(f, f"message_id line source_system {fields}"))
        for f in model.matched
    ]
    deduplicated = {}
    for origin, origin_id, line, source, csn, mrn, unit, *numeric_fields in frames:
        source = None if source in ("", "None") else source
        if csn:
            record_key = csn, mrn or None, source, unit or None
            deduplicated.setdefault(
                (line, source), (origin, origin_id, record_key, numeric_fields)
            )
    for group in groups(deduplicated.values(), lambda frame: frame[2]).values():
        sorted_frames = sorted(group, key=lambda frame: frame[3][1])
        for row_number, (origin, origin_id, record_key, numeric_fields) in enumerate(
            sorted_frames, 1
        ):
            yield origin, origin_id, *record_key, row_number, *numeric_fields
