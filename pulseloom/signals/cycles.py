"""Estimate heart and breathing rates from the raw samples.

Spark downsamples each channel onto a fixed grid, which merges frames across their boundaries and
bounds the data per minute regardless of the input. Each minute's period is then the first strong
peak of its normalized autocorrelation (McLeod and Wyvill, "A Smarter Way to Find Pitch", 2005).
Gaps and artefacts are masked out, so they neither count as beats nor lengthen a cycle.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    create_map,
    lit,
    pandas_udf,
    size,
    timestamp_micros,
    when,
)

from pulseloom.functions.instants import MICROS_PER_MINUTE, MICROS_PER_SECOND
from pulseloom.operators.columns import summarize
from pulseloom.signals.channels import with_lanes
from pulseloom.signals.series import (
    PACKED_FRAME_COLUMNS,
    SIGNAL_KEYS,
    aggregate_by_time_window,
)
from pulseloom.storage import materialize

# Rhythm type by signal unit: ECG, arterial pressure and pulse oximetry are cardiac; impedance,
# airway flow, volume, pressure and capnography are respiratory.
RHYTHM_BY_UNIT = {
    "mV": "heart",
    "mmHg": "heart",
    "%": "heart",
    "Ohm": "breathing",
    "L/min": "breathing",
    "mL": "breathing",
    "cmH2O": "breathing",
    "kPa": "breathing",
}
# The (min, max) search range for each rhythm, in cycles per minute.
RATE_RANGES = {"heart": (25, 240), "breathing": (4, 80), None: (4, 240)}
# For other units, the rhythm is classified by comparing the estimated rate with this threshold.
SLOWEST_ASSUMED_HEART_RATE = 40
MIN_REGULARITY = 0.5

_CHANNEL_KEYS = (*SIGNAL_KEYS, "location_string", "channel")
_CELL_MICROS = 20_000
_CELLS_PER_MINUTE = MICROS_PER_MINUTE // _CELL_MICROS
# Low sampling rates leave empty cells. Samples up to this many cells apart are not treated as a gap.
_MAX_INTERPOLATED_CELLS = 10


def cycle_rates(timed: DataFrame) -> DataFrame:
    """Estimate the cycle rate for each signal, bed, channel and minute that has usable samples.

    ``rhythm`` is ``heart`` or ``breathing``. ``regularity``, at most 1, measures the similarity of
    successive cycles, and ``signal_seconds`` is the usable duration within the minute. ``rhythm``,
    ``cycles_per_minute`` and ``regularity`` are null if no plausible rhythm is detected, as in
    brain signals and very short recordings.
    """
    frames = materialize(
        timed.select(
            *SIGNAL_KEYS, "location_string", "sample_count", *PACKED_FRAME_COLUMNS
        )
    )
    with_channel = with_lanes(frames).withColumnRenamed("lane", "channel")
    non_flat_frames = with_channel.where(array_min("samples") != array_max("samples"))
    minutes = aggregate_by_time_window(
        non_flat_frames, _CHANNEL_KEYS, MICROS_PER_MINUTE, 0, _cells_by_minute
    )

    estimate_udf = pandas_udf(
        _estimate_rates, "cycles_per_minute double, regularity double"
    )
    rhythm_from_unit = create_map(*map(lit, chain(*RHYTHM_BY_UNIT.items())))[
        col("unit")
    ]
    estimates = minutes.withColumn(
        "found", estimate_udf("points.cell", "points.value", rhythm_from_unit)
    )
    rate = col("found.cycles_per_minute")
    rhythm_from_rate = when(rate >= SLOWEST_ASSUMED_HEART_RATE, "heart").otherwise(
        "breathing"
    )
    return estimates.select(
        *_CHANNEL_KEYS,
        timestamp_micros("stretch").alias("minute_start"),
        when(rate.isNotNull(), coalesce(rhythm_from_unit, rhythm_from_rate)).alias(
            "rhythm"
        ),
        "found.*",
        (size("points") * (_CELL_MICROS / MICROS_PER_SECOND)).alias("signal_seconds"),
    )


def _cells_by_minute(samples: DataFrame) -> DataFrame:
    keys = [*_CHANNEL_KEYS, "stretch"]
    binned = samples.selectExpr(
        "*", f"(unix_micros(sample_at) - stretch) DIV {_CELL_MICROS} AS cell"
    )
    cells = summarize(binned, [*keys, "cell"], value="avg(sample_value)")
    return summarize(cells, keys, points="collect_list(struct(cell, value))")


def _estimate_rates(
    cells: pd.Series, values: pd.Series, rhythms: pd.Series
) -> pd.DataFrame:
    minutes = zip(cells, values, rhythms, strict=True)
    estimates = [_estimate_rate(*minute) or (None, None) for minute in minutes]
    return pd.DataFrame(
        estimates, columns=["cycles_per_minute", "regularity"], dtype=float
    ).round(3)


def _estimate_rate(
    cells: np.ndarray, values: np.ndarray, rhythm: str | None
) -> tuple[float, float] | None:
    """Estimate one minute's rate and regularity from its non-empty cells and their values."""
    min_rate, max_rate = RATE_RANGES.get(rhythm, RATE_RANGES[None])
    low, high = np.quantile(values, [0.02, 0.98], method="nearest")
    if not 0 < high - low < 1e100:
        return None
    scaled = (values - low) / (high - low)
    is_inlier = np.abs(scaled - 0.5) <= 3
    signal, mask = _resample_to_grid(cells[is_inlier], np.clip(scaled[is_inlier], 0, 1))
    # Band-pass filter: widen narrow spikes and remove baseline wander, e.g. from breathing.
    max_period = _CELLS_PER_MINUTE // min_rate
    filtered = _moving_average(signal, mask, 5) - _moving_average(
        signal, mask, max_period // 3
    )
    autocorr = _autocorrelation(filtered * mask, mask, max_period + 2)

    interior = autocorr[1:-1]
    has_crossed_zero = np.minimum.accumulate(np.nan_to_num(interior, nan=1)) < 0
    peaks = 1 + np.flatnonzero(
        has_crossed_zero & (interior > autocorr[:-2]) & (interior >= autocorr[2:])
    )
    if len(peaks) == 0 or autocorr[peaks].max() < MIN_REGULARITY:
        return None
    # Every multiple of the period is also a peak, so take the first strong one.
    lag = peaks[np.argmax(autocorr[peaks] >= 0.75 * autocorr[peaks].max())]
    left, peak, right = autocorr[lag - 1 : lag + 2]
    rate = _CELLS_PER_MINUTE / (lag + (left - right) / (2 * (left - 2 * peak + right)))
    return (rate, peak) if min_rate <= rate <= max_rate else None


def _resample_to_grid(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate from the first to the last non-empty cell, with a mask (0 in gaps, else 1)."""
    order = np.argsort(cells)
    cells, values = cells[order], values[order]
    grid = np.arange(cells[0], cells[-1] + 1)
    gap_width = (
        cells[np.searchsorted(cells, grid)]
        - cells[np.searchsorted(cells, grid, "right") - 1]
    )
    return np.interp(grid, cells, values), (
        gap_width <= _MAX_INTERPOLATED_CELLS
    ).astype(float)


def _moving_average(signal: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Return the centred moving average over ``width`` cells, ignoring cells where the mask is 0."""
    centred = slice(width // 2, width // 2 + len(signal))
    total, count = (
        np.convolve(x, np.ones(width))[centred] for x in (signal * mask, mask)
    )
    return total / np.maximum(count, 1)


def _autocorrelation(signal: np.ndarray, mask: np.ndarray, num_lags: int) -> np.ndarray:
    """Return the normalized autocorrelation (-1 to 1) per lag; NaN where the overlap is too short."""
    fft_size = 2 ** (len(signal) + num_lags).bit_length()
    signal_fft, mask_fft, squared_fft = np.fft.rfft([signal, mask, signal**2], fft_size)
    product, overlap, energy = np.fft.irfft(
        [
            abs(signal_fft) ** 2,
            abs(mask_fft) ** 2,
            (squared_fft * mask_fft.conj()).real,
        ],
        fft_size,
    )[:, :num_lags]
    is_valid = (
        overlap
        > np.maximum(0.75 * np.arange(num_lags), MICROS_PER_SECOND / _CELL_MICROS)
    ) & (energy > 1e-6)
    return np.divide(product, energy, out=np.full(num_lags, np.nan), where=is_valid)
