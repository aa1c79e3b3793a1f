"""Queries that analyze the waveform samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs.channel_files import split_by_channel
from pulseloom.learning import labelling
from pulseloom.plans.inputs import Inputs
from pulseloom.signals import cycles, segments, series
from pulseloom.sources.schemas import FRAME_REVIEWS
from pulseloom.storage import scratch_folder


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the matched frames into one timestamped row per sample."""
    samples_df = series.sample_series(Inputs(spark, data_dir).timed)
    return samples_df.select(
        "message_id", "sample_index", *series.SIGNAL_KEYS, "sample_at", "sample_value"
    )


def signal_minute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each encounter's signals to one row per minute."""
    return series.minute_trends(Inputs(spark, data_dir).timed)


def signal_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every signal onto a common 20-millisecond grid."""
    return series.resample(Inputs(spark, data_dir).timed)


def recording_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's contiguous recording segments and the gaps between them."""
    return segments.recording_segments(Inputs(spark, data_dir).timed)


def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of at least two seconds in which a signal's value is constant."""
    return segments.flatline_episodes(Inputs(spark, data_dir).timed)


def cycle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart and respiratory rates per encounter, signal and minute."""
    return cycles.cycle_rates(Inputs(spark, data_dir).timed)


def channel_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export with one file per channel and return each frame's destination."""
    return split_by_channel(
        Inputs(spark, data_dir).matched, scratch_folder(spark, "channels")
    )


def unit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each frame's unit from its signal."""
    return labelling.infer_units(Inputs(spark, data_dir).messages)


def frame_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each frame's signal quality, using reviewed frames as training data."""
    inputs = Inputs(spark, data_dir)
    return labelling.predict_quality(inputs.messages, inputs.table(FRAME_REVIEWS))
