"""Validate raw messages and decode them into typed frames.

A frame is a short run of samples from one bedside signal. Except for :func:`first_copies`, these
operators are plain projections: they work on both batch and streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    row_number,
    sha2,
    transform,
    unhex,
    when,
)

from pulseloom.functions import tagged_json as tagged
from pulseloom.functions.instants import from_epoch_seconds, is_valid_epoch_seconds
from pulseloom.functions.numbers import number_text
from pulseloom.operators import bodies
from pulseloom.operators.columns import with_columns_once

# Maps each text field of a frame to its JSON key and the default used when that key is missing.
LABEL_FIELDS = {
    "location_string": (bodies.BED_KEY, "unknown"),
    "source_system": (bodies.SOURCE_KEY, None),
    "unit": (bodies.UNIT_KEY, ""),
}
RAW_NUMBER_COLUMNS = ("time_json", "rate_json", "samples_json")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a ``status`` and the decoded fields to every message. Never fails on an invalid body.

    ``status`` is the first of the following that applies:

    * ``malformed_json``: the body is not exactly one JSON object. Bare ``NaN`` and infinities are
      allowed, and duplicate keys resolve to the last value.
    * ``missing_time``: the time is missing or null.
    * ``bad_time``: the time is not a number of epoch seconds within the years 1 to 9999.
    * ``zero_time``: the time is 0, which indicates an unset clock.
    * ``bad_payload``: the rate, the sample list or its wrapper has the wrong type.
    * ``ok``.

    The decoded fields are only meaningful for ``ok`` rows: ``location_string``, ``source_system``,
    ``unit``, ``sampling_rate``, ``observation_time`` (epoch seconds), ``observed_at``, ``samples``
    and ``sample_count``. The :data:`RAW_NUMBER_COLUMNS` preserve the original number text for
    output formatting. ``body_digest``, the SHA-256 of the body regardless of status, distinguishes
    exact duplicates from similar messages. Samples are converted and bodies hashed only if a
    downstream step uses the result.
    """
    number_cols, decoded_cols, derived_cols = _decoding_steps()
    parsed = with_columns_once(
        bodies.with_body_values(messages).withColumns(number_cols), decoded_cols
    )
    return parsed.withColumns(derived_cols).drop(*bodies.VALUE_COLUMNS, *number_cols)


def parse_valid_frames(messages: DataFrame) -> DataFrame:
    """Decode messages with :func:`parse_messages` and keep those with status ``ok``."""
    return parse_messages(messages).where("status = 'ok'")


def extract_beds_and_times(messages: DataFrame) -> DataFrame:
    """``location_string`` and ``observed_at`` of all valid frames, among those of other messages.

    Nothing else is checked, which makes this cheaper than :func:`parse_messages`.
    """
    scalars = bodies.with_scalar_values(messages)
    number_cols, decoded_cols, _ = _decoding_steps()
    output_cols = (
        decoded_cols[name].alias(name) for name in ("location_string", "observed_at")
    )
    return scalars.withColumns(number_cols).select(*output_cols)


def first_copies(frames: DataFrame) -> DataFrame:
    """Deduplicate frames by ``body_digest``, keeping the first to arrive.

    Spark also applies this rank limit before the shuffle, so a heavily duplicated body is reduced
    to one row per input split. Call this at the point where rows are narrowest.
    """
    window = Window.partitionBy("body_digest").orderBy("message_id")
    ranked = frames.withColumn("_copy", row_number().over(window))
    return ranked.where("_copy = 1").drop("_copy")


@cache
def _decoding_steps() -> tuple[dict[str, Column], ...]:
    number_cols = {
        "_time_json": tagged.as_number_text(col("_time")),
        "_rate_json": tagged.as_number_text(col("_rate")),
        "_seconds": tagged.as_number_text(col("_time")).try_cast("double"),
    }
    time_json, rate_json, seconds = map(col, number_cols)
    decoded_cols = {
        "status": _status(seconds, rate_json),
        **{name: _label(key, default) for name, (key, default) in LABEL_FIELDS.items()},
        "sampling_rate": rate_json.try_cast("double"),
        "observation_time": seconds,
        "observed_at": from_epoch_seconds(seconds),
        "time_json": time_json,
        "rate_json": rate_json,
        "samples_json": col("_list"),
        "sample_count": col("_length"),
    }
    derived_cols = {
        "samples": from_json("samples_json", "array<double>", tagged.READ_OPTIONS),
        "body_digest": unhex(sha2("body", 256)),
    }
    return number_cols, decoded_cols, derived_cols


def _is_present(value: Column) -> Column:
    return value.isNotNull() & (value != tagged.NULL)


def _status(seconds: Column, rate_json: Column) -> Column:
    wrapper = col("_wrapper")
    samples = col("_samples")
    bad_wrapper = ~wrapper.startswith("{") & (wrapper != tagged.EMPTY_STRING)
    bad_samples = _is_present(samples) & ~tagged.is_number_list(samples)
    bad_rate = _is_present(col("_rate")) & rate_json.isNull()
    return (
        when(~col("_is_object"), "malformed_json")
        .when(~_is_present(col("_time")), "missing_time")
        .when(seconds.isNull() | ~is_valid_epoch_seconds(seconds), "bad_time")
        .when(seconds == 0, "zero_time")
        .when(bad_wrapper | bad_samples | bad_rate, "bad_payload")
        .otherwise("ok")
    )


def _label(key: str, default: str | None) -> Column:
    """Return the bed, source or unit as text, serialising non-string values as compact JSON."""
    value = col(bodies.SCALAR_COLUMNS[key])
    compact_json = array_join(
        transform(tagged.tokenize_value(value), _format_token), ""
    )
    return (
        when(value.isNull(), default)
        .when(value.startswith(tagged.EMPTY_STRING), tagged.as_string(value))
        .when(value != tagged.NULL, compact_json)
    )


def _format_token(token: Column) -> Column:
    return when(token.rlike(r"^-?\d"), number_text(token)).otherwise(token)
