"""Convert frames to timestamped samples, per-minute trends and resampled time series.

A signal is the set of frames that share a visit, source system and unit. Null is treated as a
distinct key value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from pulseloom.functions.instants import (
    MICROS_PER_MINUTE,
    END_OF_TIME_MICROS,
    MICROS_PER_SECOND,
    floor_timestamp,
    to_micros,
)
from pulseloom.functions.numbers import is_finite
from pulseloom.operators.columns import summarize, with_columns_once
from pulseloom.operators.frames import first_copies
from pulseloom.operators.ordered import OrderedGroups, sum_after, sum_before
from pulseloom.operators.sizes import GroupSizes
from pulseloom.session import task_slots
from pulseloom.storage import materialize
from pulseloom.tuning import SAMPLES_PER_TASK

SIGNAL_KEYS = ("hospital_visit_id", "source_system", "unit")
# Columns required to timestamp a frame's samples and to deduplicate frames by message body.
PACKED_FRAME_COLUMNS = (
    "message_id",
    "body_digest",
    "observed_at",
    "sampling_rate",
    "samples",
)

# Samples above this magnitude are scaled down and summed separately, so that a saturated sensor
# causes neither overflow nor loss of precision in the sum of normal values.
_LARGE_VALUE_THRESHOLD = 1e9
_DOWNSCALE = 2.0**64


def is_timed() -> Column:
    """Return whether a frame can be timestamped: it has samples and a finite, positive rate."""
    is_valid = is_finite(col("sampling_rate")) & expr(
        "sampling_rate > 0 AND sample_count > 0"
    )
    return coalesce(is_valid, lit(False))


def timed_frames(matched_frames: DataFrame) -> DataFrame:
    """Filter matched frames by :func:`is_timed` and add ``frame_end``.

    Duplicate message bodies are retained: each downstream analysis deduplicates them at the stage
    where it is cheapest.
    """
    return matched_frames.where(is_timed()).withColumn(
        "frame_end", sample_timestamp("sample_count")
    )


def sample_timestamp(index_sql: str) -> Column:
    """Return the timestamp of the sample at index ``index_sql``, or null after the year 9999."""
    return timestamp_micros(
        nullif(_sample_micros(expr(index_sql)), lit(END_OF_TIME_MICROS))
    )


def _sample_micros(index: Column) -> Column:
    start = unix_micros("observed_at")
    return start + least(
        floor(index * float(MICROS_PER_SECOND) / col("sampling_rate")),
        END_OF_TIME_MICROS - start,
    )


def sample_series(timed: DataFrame) -> DataFrame:
    """Deduplicate frames by body and return one row per sample. See :func:`explode_samples`."""
    return explode_samples(first_copies(timed))


def explode_samples(timed: DataFrame, index_offset_sql: str = "0") -> DataFrame:
    """Return one row per sample, adding ``sample_index``, ``sample_at`` and ``sample_value``.

    Null, NaN and infinite samples get a null value but keep their timestamp. ``index_offset_sql``
    is a SQL expression for the number of samples in the frame that precede the ``samples`` array.
    """
    # posexplode_outer stops Spark from converting each array two more times to check for emptiness.
    samples = timed.selectExpr(
        "*", "posexplode_outer(samples) AS (sample_index, sample_value)"
    )
    finite_value = when(is_finite(col("sample_value")), col("sample_value"))
    sample_at = sample_timestamp(f"{index_offset_sql} + sample_index")
    return with_columns_once(
        samples.withColumn("sample_value", finite_value), {"sample_at": sample_at}
    )


def aggregate_by_time_window(
    materialized_frames: DataFrame,
    keys: Sequence[str],
    length: int,
    overlap: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate_fn`` to the valid samples of deduplicated frames, by ``keys`` and window.

    Each time window (the ``stretch`` column) starts at a multiple of ``length`` microseconds and
    extends ``overlap`` microseconds past its end. Sample arrays are sliced at window boundaries
    and shuffled before being exploded, so ``aggregate_fn`` can group and sort within a window
    without another shuffle. Skewed windows that are too large for one task, e.g. due to a stuck
    clock, are not repartitioned and rely on the shuffles in ``aggregate_fn`` instead.

    ``materialized_frames`` must contain timed frames with the :data:`PACKED_FRAME_COLUMNS`, and is
    read more than once.
    """
    keys = [*keys, "stretch"]
    slices = _slice_frames_by_window(materialized_frames, length, overlap)
    group_sizes = GroupSizes.of(slices.select(*keys), keys)
    # Spark would size partitions by the packed arrays, which grow about 50x when exploded.
    spark, (total_samples,) = (
        materialized_frames.sparkSession,
        materialized_frames.selectExpr("nvl(sum(size(samples)), 0)").first(),
    )
    num_partitions = max(
        task_slots(spark), math.ceil(total_samples / SAMPLES_PER_TASK.of(spark))
    )

    def aggregate_slices(slices_df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*keys, "body_digest").orderBy("message_id")
        deduplicated = slices_df.withColumn(
            "_copy", row_number().over(dedup_window)
        ).where("_copy = 1")
        is_in_window = (
            f"unix_micros(sample_at) - stretch BETWEEN 0 AND {length + overlap - 1}"
        )
        return aggregate_fn(
            explode_samples(deduplicated, "skipped")
            .dropna(subset="sample_value")
            .where(is_in_window)
        )

    unskewed_result = aggregate_slices(
        slices.where(~group_sizes.is_crowded).repartition(num_partitions, *keys)
    )
    return (
        unskewed_result.union(aggregate_slices(slices.where(group_sizes.is_crowded)))
        if group_sizes.crowded
        else unskewed_result
    )


def _slice_frames_by_window(timed: DataFrame, length: int, overlap: int) -> DataFrame:
    """Return one row per frame and time window, with the samples that may fall in that window.

    ``stretch`` is the window start and ``skipped`` is the slice's offset in the original array.
    """
    sample_count = size("samples")
    sampling_rate = col("sampling_rate")

    def get_window_starts(first_index: Column, last_index: Column) -> Column:
        start = _sample_micros(first_index) - overlap
        end = _sample_micros(last_index)
        return sequence(start - pmod(start, length), end, lit(length).cast("bigint"))

    def get_sample_index(offset_micros: int, margin: int) -> Column:
        index = (
            (col("stretch") + offset_micros - unix_micros("observed_at"))
            / MICROS_PER_SECOND
            * sampling_rate
        )
        return greatest(least(index + margin, sample_count), lit(0)).cast("int")

    # Very low sampling rates skip windows, so list windows per sample to avoid the empty ones.
    per_sample_windows = flatten(
        transform("samples", lambda _, index: get_window_starts(index, index))
    )
    contiguous_windows = when(
        sampling_rate * length >= MICROS_PER_SECOND,
        get_window_starts(lit(0), sample_count - 1),
    )
    slice_length = get_sample_index(length + overlap, 2) - col("skipped")
    return (
        timed.withColumn(
            "stretch",
            explode(contiguous_windows.otherwise(array_distinct(per_sample_windows))),
        )
        .withColumn("skipped", get_sample_index(0, -1))
        .withColumn("samples", F.slice("samples", col("skipped") + 1, slice_length))
    )


def _weighted_mean_sql(value: str, weight: str = "1") -> str:
    is_large = f"abs({value}) > {_LARGE_VALUE_THRESHOLD}D"
    total_weight = f"sum(IF({value} IS NULL, NULL, {weight}))"
    normal_term = f"sum(IF({is_large}, 0, {value}) * {weight}) / {total_weight}"
    large_term = f"sum(IF({is_large}, {value} / {_DOWNSCALE}D, 0) * {weight}) / {total_weight} * {_DOWNSCALE}D"
    return f"{normal_term} + {large_term}"


def minute_trends(timed: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and median of each signal per minute.

    The median is exact and uses the lower middle value for an even count. It is computed from
    cumulative counts over the distinct values, which have low cardinality for a sensor, so a
    minute's samples are never collected.
    """
    keys = [*SIGNAL_KEYS, "minute_start"]
    # Co-locate each minute's frames before exploding, so partial aggregation merges equal values.
    frames = first_copies(timed).withColumn(
        "minute_start", floor_timestamp("observed_at", MICROS_PER_MINUTE)
    )
    samples = (
        explode_samples(frames.hint("rebalance", *keys))
        .where("sample_at IS NOT NULL")
        .withColumn("minute_start", floor_timestamp("sample_at", MICROS_PER_MINUTE))
    )
    histogram = summarize(samples, [*keys, "sample_value"], n="count(*)")
    cumulative_counts = (
        OrderedGroups.of(histogram, keys, ["sample_value"])
        .derive(present="IF(sample_value IS NULL, 0, n)")
        .scan(below=sum_before("present"), above=sum_after("present"))
    )
    return summarize(
        cumulative_counts.rows,
        keys,
        sample_count="sum(n)",
        missing_count="sum(n - present)",
        min_value="min(sample_value)",
        max_value="max(sample_value)",
        mean_value=_weighted_mean_sql("sample_value", "n"),
        median_value="min(IF(below + present >= above, sample_value, NULL))",
    )


def resample(
    timed: DataFrame,
    step: timedelta = timedelta(milliseconds=20),
    max_gap: timedelta = timedelta(milliseconds=100),
) -> DataFrame:
    """Resample each signal to a ``grid_value`` at every multiple of ``step`` in its time range.

    Samples with the same timestamp are averaged into one point. Values are linearly interpolated
    between points at most ``max_gap`` apart, including across frames. Longer gaps are not filled.
    """
    step_micros = to_micros(step)
    max_gap_micros = to_micros(max_gap)
    if step_micros <= 0:
        raise ValueError(f"step must be positive, not {step}")
    # Windows overlap so that the next point needed for interpolation is in the same window.
    window_micros = max(10 * MICROS_PER_SECOND, 10 * max_gap_micros)
    frames = materialize(timed.select(*SIGNAL_KEYS, *PACKED_FRAME_COLUMNS))
    return aggregate_by_time_window(
        frames,
        SIGNAL_KEYS,
        window_micros,
        max_gap_micros,
        partial(_interpolate, step_micros, max_gap_micros, window_micros),
    )


def _interpolate(grid: int, reach: int, length: int, samples: DataFrame) -> DataFrame:
    points = summarize(
        _drop_redundant_samples(samples, grid).selectExpr(
            "*", "unix_micros(sample_at) AS at"
        ),
        [*SIGNAL_KEYS, "stretch", "at"],
        value=_weighted_mean_sql("sample_value"),
    )
    window_spec = Window.partitionBy("stretch", *SIGNAL_KEYS).orderBy("at")
    line_segments = (
        points.withColumns(
            {f"next_{c}": lead(c).over(window_spec) for c in ("at", "value")}
        )
        .selectExpr(
            "*",
            f"at + pmod(-at, {grid}) AS first_tick",
            f"IF(next_at - at <= {reach}, next_at - 1, at) AS line_end",
        )
        .where(f"at - stretch < {length} AND first_tick <= line_end")
    )
    return (
        line_segments.selectExpr(
            "*", f"explode(sequence(first_tick, line_end, {grid})) AS tick"
        )
        .selectExpr("*", "(tick - at) / (next_at - at) AS share")
        .selectExpr(
            *SIGNAL_KEYS,
            "timestamp_micros(tick) AS grid_at",
            "IF(tick = at, value, value * (1 - share) + next_value * share) AS grid_value",
        )
    )


def _drop_redundant_samples(samples: DataFrame, grid: int) -> DataFrame:
    """Drop samples that interpolation never uses: those between valid neighbours in one grid step."""
    index = expr("skipped + sample_index")
    prev_micros = _sample_micros(greatest(index - 1, lit(0)))
    next_micros = _sample_micros(index + 1)
    with_neighbour_times = samples.withColumns(
        {"before": prev_micros, "after": next_micros}
    )
    is_neighbour_finite = [
        is_finite(expr(f"get(samples, sample_index {sign} 1)")) for sign in "-+"
    ]
    is_between = expr(
        "before < unix_micros(sample_at) AND unix_micros(sample_at) < after"
    )
    in_same_step = expr(
        f"after < least(before - pmod(before, {grid}) + {grid}, {END_OF_TIME_MICROS})"
    )
    is_redundant = coalesce(
        is_neighbour_finite[0] & is_neighbour_finite[1] & is_between & in_same_step,
        lit(False),
    )
    return with_columns_once(with_neighbour_times, {"is_enclosed": is_redundant}).where(
        "NOT is_enclosed"
    )
