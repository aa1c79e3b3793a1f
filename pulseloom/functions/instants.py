"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    pmod,
    rint,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Epoch seconds for the start of year 1 (inclusive) and the end of year 9999 (exclusive).
MIN_EPOCH_SECONDS = -62_135_596_800
END_EPOCH_SECONDS = 253_402_300_800

# Sentinel later than any valid timestamp, in epoch microseconds.
END_OF_TIME_MICROS = END_EPOCH_SECONDS * MICROS_PER_SECOND


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999. False for NaN and infinities."""
    return (seconds >= MIN_EPOCH_SECONDS) & (seconds < END_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounding half to even; null if out of range.

    The fraction is scaled separately because a double cannot hold the full value in microseconds
    without losing precision.
    """
    whole_seconds = seconds.cast("long")
    fraction_micros = rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast("long")
    return when(
        is_valid_epoch_seconds(seconds),
        timestamp_micros(whole_seconds * MICROS_PER_SECOND + fraction_micros),
    )


def floor_timestamp(timestamp: Column | str, step_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_micros`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, step_micros))


def shift_timestamp(timestamp: Column | str, offset_micros: int) -> Column:
    """Shift a timestamp by a fixed duration, regardless of clock changes such as DST."""
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the local date of ``timestamp`` in ``time_zone``."""
    local_time = (
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )
    return date_from_unix_date(
        floor(unix_seconds(local_time) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )
