"""Queries that read only the frame messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.instants import to_local_date
from pulseloom.linking.matching import with_lookback_window
from pulseloom.operators.frames import parse_messages
from pulseloom.operators.records import with_payload_text
from pulseloom.plans.inputs import Inputs
from pulseloom.reports import feed

_SCALAR_FIELD_COLUMNS = (
    "location_string",
    "source_system",
    "unit",
    "sampling_rate",
    "observation_time",
)


def frame_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status: ``ok`` or the first failure reason."""
    return parse_messages(Inputs(spark, data_dir).messages).select(
        "message_id", "status"
    )


def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid frames with all fields parsed into typed columns."""
    frames_df = Inputs(spark, data_dir).frames
    return frames_df.select(
        "message_id", *_SCALAR_FIELD_COLUMNS, "observed_at", "samples"
    )


def frame_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame's scalar fields, avoiding the cost of decoding its samples."""
    return Inputs(spark, data_dir).frames.select("message_id", *_SCALAR_FIELD_COLUMNS)


def frame_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame's sample array. A missing array is null rather than empty."""
    return Inputs(spark, data_dir).frames.select(
        "message_id", "sample_count", "samples"
    )


def observation_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame's observation time as epoch seconds and as a timestamp."""
    return Inputs(spark, data_dir).frames.select(
        "message_id", "observation_time", "observed_at"
    )


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame's lookback window, within which a matching visit must start."""
    windows_df = with_lookback_window(Inputs(spark, data_dir).frames)
    return windows_df.select("message_id", "window_start", "window_end")


def export_day(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Return the export date of each valid frame in ``time_zone``."""
    day_col = to_local_date("observed_at", time_zone).alias("export_day")
    return Inputs(spark, data_dir).frames.select("message_id", day_col)


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid frame's time, rate and samples in the export's number format."""
    formatted_df = with_payload_text(Inputs(spark, data_dir).frames)
    return formatted_df.select("message_id", "time_text", "rate_text", "samples_text")


def frame_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that occur in message bodies."""
    return feed.profile_keys(Inputs(spark, data_dir).messages)


def approx_sample_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of sample values per source and unit."""
    return feed.sample_quantiles(Inputs(spark, data_dir).frames)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate frame arrival lag per gateway."""
    return feed.arrival_lag(Inputs(spark, data_dir).frames)
