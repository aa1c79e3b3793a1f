"""Detect recording segments and flatline episodes by merging frame intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pulseloom.functions.instants import END_OF_TIME_MICROS, to_micros, micros_between
from pulseloom.functions.numbers import is_finite
from pulseloom.operators.columns import with_columns_once
from pulseloom.operators.frames import first_copies
from pulseloom.operators.spans import merge_spans
from pulseloom.signals.series import SIGNAL_KEYS

DEFAULT_MAX_GAP = timedelta(milliseconds=100)

# An out-of-range end timestamp is null. Substitute the maximum timestamp so that it sorts last.
_MAX_TIMESTAMP_SQL = f"timestamp_micros({END_OF_TIME_MICROS})"
_SPAN_EXPRS = (
    "observed_at AS span_start",
    f"nvl(frame_end, {_MAX_TIMESTAMP_SQL}) AS span_end",
    "1L AS frames",
)


def recording_segments(
    timed: DataFrame, max_gap: timedelta = DEFAULT_MAX_GAP
) -> DataFrame:
    """Return each signal's continuous recording segments, with the gap since the previous one."""
    spans = first_copies(timed).selectExpr(*SIGNAL_KEYS, *_SPAN_EXPRS, "sample_count")
    segments = _merge_frame_spans(spans, SIGNAL_KEYS, max_gap, "frames", "sample_count")
    return segments.withColumnsRenamed(
        {"span_start": "segment_start", "span_end": "segment_end"}
    )


def flatline_episodes(
    timed: DataFrame,
    max_gap: timedelta = DEFAULT_MAX_GAP,
    min_duration: timedelta = timedelta(seconds=2),
) -> DataFrame:
    """Return the intervals in which a signal is constant, which usually indicates a detached sensor.

    A frame is flat if it has two or more samples, all finite and equal. Other frames neither extend
    nor split an episode, because they may come from a second channel of the same signal.
    """
    constant_value = expr(
        "IF(size(array_remove(samples, samples[0])) = 0, samples[0] + 0D, NULL)"
    )
    frames = with_columns_once(
        timed.where("sample_count > 1"), {"flat_value": constant_value}
    )
    flat_frames = frames.where(is_finite(col("flat_value")))
    spans = first_copies(flat_frames).selectExpr(
        *SIGNAL_KEYS, "flat_value", *_SPAN_EXPRS
    )
    meets_min_duration = micros_between("span_start", "span_end") >= to_micros(
        min_duration
    )
    return (
        _merge_frame_spans(spans, [*SIGNAL_KEYS, "flat_value"], max_gap, "frames")
        .where(col("span_end").isNull() | meets_min_duration)
        .withColumnsRenamed({"span_start": "episode_start", "span_end": "episode_end"})
        .drop("gap_micros")
    )


def _merge_frame_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *sum_columns: str
) -> DataFrame:
    merged = merge_spans(spans, keys, to_micros(max_gap), sum_columns)
    return merged.withColumn(
        "span_end", expr(f"nullif(span_end, {_MAX_TIMESTAMP_SQL})")
    )
