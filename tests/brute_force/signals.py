"""Expected results of the queries that analyse signal samples."""

import math
from fractions import Fraction
from statistics import mean, median_low

from tests.brute_force.model import groups, is_finite, get_fields, count_samples
from tests.support import MINUTE, SECOND

SIGNAL_KEY = "visit.hospital_visit_id source_system unit"
STEP_MICROS = 20_000
MAX_GAP_MICROS = 100_000
TIMESTAMP_UPPER_BOUND = 253_402_300_800 * SECOND


def get_valid_signal_frames(model):
    return [
        frame
        for frame in model.first_copies(model.matched)
        if frame.samples and is_finite(frame.sampling_rate) and frame.sampling_rate > 0
    ]


def _get_sample_timestamp(frame, index):
    timestamp = frame.observed_at + math.floor(
        min(index * 1e6 / frame.sampling_rate, 1e18)
    )
    return timestamp if timestamp < TIMESTAMP_UPPER_BOUND else math.inf


def _inf_to_none(timestamp):
    return None if timestamp == math.inf else timestamp


def _get_timestamped_samples(model):
    return [row for row in sample_series(model) if row[5] is not None]


def sample_series(model):
    for frame in get_valid_signal_frames(model):
        signal_key = get_fields(frame, SIGNAL_KEY)
        for index, value in enumerate(frame.samples):
            value = value if is_finite(value) else None
            yield frame.message_id, index, *signal_key, _inf_to_none(
                _get_sample_timestamp(frame, index)
            ), value


def signal_minute_trends(model):
    rows_by_minute = groups(
        _get_timestamped_samples(model),
        lambda row: (*row[2:5], row[5] // MINUTE * MINUTE),
    )
    for key, rows in rows_by_minute.items():
        values = [value for *_, value in rows if value is not None]
        aggregates = (
            f(values) if values else None for f in (min, max, mean, median_low)
        )
        yield *key, len(rows), len(rows) - len(values), *aggregates


def signal_resample(model):
    non_null_rows = (
        row for row in _get_timestamped_samples(model) if row[6] is not None
    )
    for signal_key, rows in groups(non_null_rows, lambda row: row[2:5]).items():
        points = sorted(
            (
                ts,
                (
                    mean(row[6] for row in rows_at_ts)
                    if rows_at_ts[1:]
                    else rows_at_ts[0][6]
                ),
            )
            for ts, rows_at_ts in groups(rows, lambda row: row[5]).items()
        )
        yield from (
            (*signal_key, ts, value) for ts, value in points if ts % STEP_MICROS == 0
        )
        for (start, start_value), (end, end_value) in zip(
            points, points[1:], strict=False
        ):
            if end - start <= MAX_GAP_MICROS:
                for ts in range(
                    start // STEP_MICROS * STEP_MICROS + STEP_MICROS, end, STEP_MICROS
                ):
                    delta = (
                        (Fraction(end_value) - Fraction(start_value))
                        * (ts - start)
                        / (end - start)
                    )
                    yield *signal_key, ts, float(Fraction(start_value) + delta)


def _merge_into_segments(frames):
    """Merge frames into contiguous segments, each returned as ``[start, end, frames]``."""
    segments = []
    for frame in sorted(frames, key=lambda frame: frame.observed_at):
        end = _get_sample_timestamp(frame, frame.sample_count)
        if not segments or frame.observed_at - segments[-1][1] > MAX_GAP_MICROS:
            segments.append([frame.observed_at, end, []])
        segments[-1][1] = max(segments[-1][1], end)
        segments[-1][2].append(frame)
    return segments


def recording_segments(model):
    for signal_key, frames in groups(
        get_valid_signal_frames(model), SIGNAL_KEY
    ).items():
        prev_end = None
        for start, end, segment_frames in _merge_into_segments(frames):
            gap = None if prev_end is None else start - prev_end
            yield *signal_key, start, _inf_to_none(end), len(
                segment_frames
            ), count_samples(segment_frames), gap
            prev_end = end


def flatline_episodes(model):
    flatline_frames = [
        frame
        for frame in get_valid_signal_frames(model)
        if frame.samples[1:]
        and is_finite(frame.samples[0])
        and len(set(frame.samples)) == 1
    ]
    for key, frames in groups(
        flatline_frames,
        lambda frame: (*get_fields(frame, SIGNAL_KEY), frame.samples[0]),
    ).items():
        for start, end, segment_frames in _merge_into_segments(frames):
            if end - start >= 2 * SECOND:
                yield *key, start, _inf_to_none(end), len(segment_frames)
