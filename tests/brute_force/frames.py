"""Expected results for the queries that read only the messages table."""

from tests.brute_force.model import groups, get_fields

SCALAR_COLUMNS = (
    "message_id location_string source_system unit sampling_rate observation_time"
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def frame_validate(model):
    return [get_fields(message, "message_id status") for message in model.messages]


def frame_decode(model):
    return [
        get_fields(frame, f"{SCALAR_COLUMNS} observed_at samples")
        for frame in model.frames
    ]


def frame_fields(model):
    return [get_fields(frame, SCALAR_COLUMNS) for frame in model.frames]


def frame_samples(model):
    return [
        get_fields(frame, "message_id sample_count samples") for frame in model.frames
    ]


def observation_timestamp(model):
    return [
        get_fields(frame, "message_id observation_time observed_at")
        for frame in model.frames
    ]


def lookback_bounds(model):
    return [
        get_fields(frame, "message_id window_start window_end")
        for frame in model.frames
    ]


def export_day(model):
    return [get_fields(frame, "message_id export_day") for frame in model.frames]


def payload_text(model):
    return [
        get_fields(frame, "message_id time_text rate_text samples_text")
        for frame in model.frames
    ]


def frame_key_profile(model):
    occurrences = [
        (key, JSON_TYPES[type(value)], message)
        for message in model.messages
        for key, value in (message.fields or {}).items()
    ]
    for key, group in groups(occurrences, lambda occurrence: occurrence[:2]).items():
        arrival_times = [message.received_at for *_, message in group]
        gateways = {message.gateway for *_, message in group} - {None}
        yield *key, len(group), len(gateways), min(arrival_times), max(arrival_times)
