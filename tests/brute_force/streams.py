"""Expected final results of the streaming jobs."""

from collections import Counter
from types import SimpleNamespace as Row

from tests.brute_force.exports import numbered_frames, size_and_hash
from tests.brute_force.model import (
    NO_VISIT,
    format_csv_line,
    to_local_date,
    file_name,
    groups,
    get_csv_fields,
    get_latest_visit,
    get_fields,
    count_samples,
    get_time_range,
)
from tests.support import DAY, MINUTE, sha256


def stream_enrich(model):
    for line_number, frame in numbered_frames(model.matched):
        yield frame.file_name, line_number, frame.line


def stream_file_delivery(model):
    live_frames = (
        Row(**vars(frame) | {"visit": frame.live_visit}) for frame in model.frames
    )
    lines = [
        Row(
            file_name=file_name(frame, frame.visit),
            line=format_csv_line(get_csv_fields(frame)),
        )
        for frame in live_frames
        if frame.visit is not NO_VISIT
    ]
    prior_lines = groups(model.prior, "file_name")
    new_lines = groups(lines, "file_name")
    for key in {*prior_lines, *new_lines}:
        yield *key, len(prior_lines[key]), len(new_lines[key]), *size_and_hash(
            prior_lines[key] + new_lines[key]
        )


def stream_resume(model):
    for key, frames in groups(model.matched, "file_name").items():
        yield *key, len(frames), size_and_hash(frames)[1]
    for status, count in Counter(map(model.outcome, model.messages)).items():
        if status != "ok":
            yield f"quarantine/{status}", count, None


def stream_late_frames(model):
    for (name, day), frames in groups(model.matched, "file_name export_day").items():
        times = [frame.observed_at for frame in frames]
        late_count = sum(to_local_date(frame.received_at) > day for frame in frames)
        out_of_order_count = sum(
            time < max(times[: index + 1]) for index, time in enumerate(times)
        )
        yield name, day, len(frames), late_count, out_of_order_count, max(
            frame.received_at for frame in frames
        )


def stream_dimension_refresh(model):
    for frame in model.frames:
        status = model.outcome(frame, "live_visit")
        visit = frame.live_visit
        visit_fields = get_fields(visit, "hospital_visit_id mrn csn")
        yield frame.message_id, status, *visit_fields, file_name(frame, visit)


def quarantine_replay(model):
    for message in model.messages:
        initial_status = model.outcome(message, "live_visit")
        final_status = model.outcome(message)
        if initial_status != "ok" and final_status == "ok":
            match_fields = get_fields(message, "visit.hospital_visit_id file_name")
            yield message.message_id, initial_status, final_status, *match_fields
        elif initial_status != "ok":
            yield message.message_id, initial_status, final_status, None, None


def export_reattribution(model):
    for frame in model.frames:
        old_id, new_id = get_fields(
            frame, "live_visit.hospital_visit_id visit.hospital_visit_id"
        )
        if old_id != new_id:
            file_names = file_name(frame, frame.live_visit), frame.file_name
            yield frame.message_id, (
                "added" if old_id is None else "moved"
            ), old_id, new_id, *file_names


def stream_dedup_frames(model):
    for line_number, frame in numbered_frames(model.first_copies(model.matched)):
        yield frame.message_id, frame.file_name, line_number, frame.line


def stream_hold_unmatched(model):
    for frame in model.frames:
        if frame.live_visit is not NO_VISIT:
            continue
        deadline = frame.received_at + DAY
        matched_at = min(
            (max(row.stored) for row in model.known(frame, deadline)), default=None
        )
        if matched_at is None:
            yield frame.message_id, "expired", deadline, None, None
        else:
            visit = get_latest_visit(model.known(frame, matched_at))
            yield frame.message_id, "matched", matched_at, visit.hospital_visit_id, visit.csn


def frame_stream_scan(model):
    for message in model.messages:
        body = message.body
        body_stats = (
            (None, None)
            if body is None
            else (len(body.encode()), sha256(body.encode()))
        )
        day = to_local_date(message.received_at)
        yield message.message_id, message.received_at, day, message.gateway, *body_stats


def stream_feed_health(model):
    def get_window_key(message):
        return message.gateway, message.received_at - message.received_at % (5 * MINUTE)

    for key, messages in groups(model.messages, get_window_key).items():
        frames = [message for message in messages if message.status == "ok"]
        max_lag = max(
            (frame.received_at - frame.observed_at for frame in frames), default=None
        )
        yield *key, len(messages), len(messages) - len(frames), count_samples(
            frames
        ), max_lag


def stream_bed_sessions(model):
    for (bed,), frames in groups(model.frames, "location_string").items():
        if bed is None:
            continue
        sessions = []
        for frame in sorted(frames, key=lambda frame: frame.observed_at):
            if (
                not sessions
                or frame.observed_at - sessions[-1][-1].observed_at > MINUTE
            ):
                sessions.append([])
            sessions[-1].append(frame)
        for session, next_session in zip(sessions, [*sessions[1:], None], strict=True):
            gap = next_session and next_session[0].observed_at - session[-1].observed_at
            yield bed, *get_time_range(session), len(session), gap


def stream_bed_state(model):
    valid_frames = [
        frame
        for frame in model.frames
        if frame.location_string is not None
        and frame.observed_at - frame.received_at <= 5 * MINUTE
    ]
    for key, frames in groups(
        valid_frames, "location_string source_system unit"
    ).items():
        latest = max(
            frames, key=lambda frame: get_fields(frame, "observed_at message_id")
        )
        state = get_fields(
            latest, "message_id observed_at visit.hospital_visit_id visit.csn"
        )
        yield *key, *state, len(frames)
