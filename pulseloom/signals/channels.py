"""Separate two channels that share a bed, source and unit, and are thus interleaved in one file.

Messages have no channel ID and arrive in either order, so the channel is inferred from the signal:

1. Two frames that overlap in time must be on different channels.
2. At each frame boundary, the outgoing and incoming frames can be paired in two ways. The typical
   jump (discontinuity) across a boundary is estimated per recording, and a pairing is accepted only
   if it beats the alternative by a multiple of that. Accepted pairings chain frames into runs with
   two lanes each.
3. The differences between lanes across all runs give the combination of level and spread that
   distinguishes the recording's channels. The lane that is higher on that axis is the first channel.

Each frame is compared only with its neighbours in time. At most two simultaneous channels can be
separated. Channels with similar level and spread are separated consistently only within each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pulseloom.functions.numbers import is_finite
from pulseloom.operators.columns import summarize
from pulseloom.operators.frames import first_copies
from pulseloom.operators.joins import lookup_join, salted_join
from pulseloom.operators.ordered import OrderedGroups, lead_value, lag_value, sum_before
from pulseloom.signals.series import SIGNAL_KEYS, is_timed, sample_timestamp
from pulseloom.storage import materialize

# Frames that differ in any of these columns are already known to be on different channels.
RECORDING_KEYS = (*SIGNAL_KEYS, "location_string", "sampling_rate")
_FRAME_SUMMARY_COLUMNS = (
    "message_id",
    "body_digest",
    *RECORDING_KEYS,
    "observed_at",
    "level",
    "spread",
    "this",
)

# A recording has two channels if both the count and the fraction of frames that overlap the
# previous frame reach these thresholds. Fewer overlaps are treated as clock errors.
MIN_OVERLAPS = 3
MIN_OVERLAP_SHARE = 0.1
DECISIVE_JUMP_THRESHOLD = 4.0


def with_lanes(frames: DataFrame) -> DataFrame:
    """Add ``lane``: 2 for the frames of a recording's second channel, and 1 for all others.

    ``frames`` must be timed frames and is read more than once. Duplicates get the same lane as
    their first occurrence.
    """
    return _join_lanes(frames, summarize_frames(frames))


def separate_channels(frame_summaries: DataFrame) -> DataFrame:
    """Add ``channel``, the number of ``channels`` in the file, and ``channel_file_name``.

    ``frame_summaries`` comes from :func:`summarize_frames`, must include ``file_name``, and is read
    more than once. Channels are numbered from 1; frames without valid timing get channel 0. A file
    with at most one channel keeps its name, and the parts of a split file end in
    ``.ch<channel>.csv``.
    """
    channel_keys = ["file_name", "is_timed", *RECORDING_KEYS, "lane"]
    with_lane = _join_lanes(frame_summaries, frame_summaries)
    channels = with_lane.where("is_timed").select(*channel_keys).distinct()
    channel_numbers = OrderedGroups.of(
        channels, channel_keys[:1], channel_keys[1:]
    ).numbered("channel")
    channel_counts = summarize(channel_numbers, ["file_name"], channels="max(channel)")
    split_name_sql = (
        "concat(left(file_name, length(file_name) - 4), '.ch', channel, '.csv')"
    )
    return (
        lookup_join(
            lookup_join(with_lane, channel_numbers, channel_keys, "left"),
            channel_counts,
            ["file_name"],
            "left",
        )
        .fillna(0, ["channel", "channels"])
        .withColumn(
            "channel_file_name", expr(f"IF(channels > 1, {split_name_sql}, file_name)")
        )
    )


def _join_lanes(frames: DataFrame, frame_summaries: DataFrame) -> DataFrame:
    deduplicated = first_copies(
        frame_summaries.where("is_timed").select(*_FRAME_SUMMARY_COLUMNS)
    )
    boundaries = materialize(_compare_neighbours(deduplicated))
    interleaved_recordings = summarize(
        boundaries,
        RECORDING_KEYS,
        overlap_count="count_if(is_overlap)",
        overlap_share="avg(int(is_overlap))",
        usual_jump="exp(avg(ln(least(jump_if_same, jump_if_other))))",
        mid_level="avg(level)",
        mid_spread="avg(spread)",
    ).where(f"overlap_count >= {MIN_OVERLAPS} AND overlap_share >= {MIN_OVERLAP_SHARE}")
    run_frames = materialize(
        _assign_runs(lookup_join(boundaries, interleaved_recordings, RECORDING_KEYS))
    )
    oriented = salted_join(
        run_frames, _orient_runs(run_frames), [*RECORDING_KEYS, "run"]
    )
    second_lane = oriented.where("side != first_side").selectExpr(
        "body_digest", "2 AS lane"
    )
    return lookup_join(frames, second_lane, ["body_digest"], "left").fillna(1, "lane")


def summarize_frames(frames: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize each frame by its time range, level, spread, and value and slope at each end."""
    frame_end = when(is_timed(), sample_timestamp("sample_count"))
    # Array filters are interpreted and slow, so skip them when all samples are finite. A null
    # element makes these checks null, which also falls through to the filter.
    non_finite_checks = (
        f"array_contains(samples, double('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    when_all_finite = when(~expr(" OR ".join(non_finite_checks)), col("samples"))
    finite_samples = when_all_finite.otherwise(F.filter("samples", is_finite))
    cleaned = frames.withColumns(
        {"is_timed": is_timed(), "frame_end": frame_end, "v": finite_samples}
    )
    with_sorted_samples = cleaned.selectExpr(
        "*", "size(v) AS n", "sort_array(v) AS ranked"
    )
    p02_sql = "get(ranked, int(n / 50))"
    p98_sql = "get(ranked, n - 1 - int(n / 50))"
    return with_sorted_samples.selectExpr(
        "message_id",
        "body_digest",
        "is_timed",
        *extra_columns,
        *RECORDING_KEYS,
        "observed_at",
        f"{p98_sql} / 2 + {p02_sql} / 2 AS level",
        f"{p98_sql} / 2 - {p02_sql} / 2 AS spread",
        """struct(
            unix_micros(observed_at) AS starts, unix_micros(frame_end) AS ends,
            get(v, 0) AS head, nvl(get(v, 1) - get(v, 0), 0) AS head_slope,
            get(v, n - 1) AS tail, nvl(get(v, n - 1) - get(v, n - 2), 0) AS tail_slope
        ) AS this""",
    )


def _tolerance_sql(earlier: str, later: str) -> str:
    """Return SQL for the clock tolerance between two frames: a quarter of the shorter duration."""
    return (
        f"least({earlier}.ends - {earlier}.starts, {later}.ends - {later}.starts) / 4"
    )


def _overlap_sql(earlier: str, later: str) -> str:
    return f"nvl({earlier}.ends - {later}.starts > {_tolerance_sql(earlier, later)}, false)"


def _jump_sql(earlier: str, later: str) -> str:
    """Return SQL for the discontinuity between two frames; null unless they are contiguous."""
    expected_step = f"({earlier}.tail_slope + {later}.head_slope) / 2"
    return f"""IF(abs({later}.starts - {earlier}.ends) <= {_tolerance_sql(earlier, later)},
                  abs({later}.head - {earlier}.tail - {expected_step})
                  + abs({later}.head_slope - {earlier}.tail_slope) / 2, NULL)"""


def _compare_neighbours(frame_summaries: DataFrame) -> DataFrame:
    """Compute each frame's mean jump if it is on the previous frame's channel, and if it is not."""

    def null_safe_mean_sql(first: str, second: str) -> str:
        return f"coalesce(({first} + {second}) / 2, {first}, {second})"

    return (
        OrderedGroups.of(frame_summaries, RECORDING_KEYS, ["observed_at", "message_id"])
        .scan(last=lag_value("this"), twin=lead_value("this"))
        .scan(last_twin=lag_value("last"))
        .derive(
            twin=f"IF({_overlap_sql('this', 'twin')}, twin, NULL)",
            last_twin=f"IF({_overlap_sql('last_twin', 'last')}, last_twin, NULL)",
        )
        .derive(
            is_overlap=_overlap_sql("last", "this"),
            straight=_jump_sql("last", "this"),
            twins_straight=_jump_sql("last_twin", "twin"),
            crossed=_jump_sql("last_twin", "this"),
            twins_crossed=_jump_sql("last", "twin"),
        )
        .rows.selectExpr(
            *frame_summaries.drop("this").columns,
            "is_overlap",
            f"{null_safe_mean_sql('straight', 'twins_straight')} AS jump_if_same",
            f"{null_safe_mean_sql('crossed', 'twins_crossed')} AS jump_if_other",
        )
    )


def _assign_runs(boundaries: DataFrame) -> DataFrame:
    """Add ``run``, incremented at each ambiguous boundary, and ``side``, 0 or 1 within a run."""
    margin_sql = f"{DECISIVE_JUMP_THRESHOLD} * nvl(usual_jump, 0)"
    switches_sql = f"""
        CASE WHEN is_overlap OR jump_if_same > 2 * jump_if_other + {margin_sql} THEN 1L
             WHEN jump_if_other > 2 * jump_if_same + {margin_sql} THEN 0L END
    """
    return (
        OrderedGroups.of(boundaries, RECORDING_KEYS, ["observed_at", "message_id"])
        .derive(switches=switches_sql)
        .derive(doubts="IF(switches IS NULL, 1L, 0L)")
        .scan(side=sum_before("switches"), run=sum_before("doubts"))
        .derive(side="(side + nvl(switches, 0)) % 2", run="run + doubts")
        .rows
    )


def _orient_runs(run_frames: DataFrame) -> DataFrame:
    """Return each run's ``first_side``: the side that belongs to the recording's first channel."""
    runs = summarize(
        run_frames,
        [*RECORDING_KEYS, "run"],
        frames="count(*)",
        level="avg((1 - 2 * side) * (level - mid_level))",
        spread="avg((1 - 2 * side) * (spread - mid_spread))",
    )
    # Use the principal axis of the per-run differences, which is invariant to their unknown signs.
    principal_axes = summarize(
        runs,
        RECORDING_KEYS,
        angle="""atan2(2 * sum(frames * level * spread),
                       sum(frames * (level * level - spread * spread))) / 2""",
    )
    return salted_join(runs, principal_axes, RECORDING_KEYS).selectExpr(
        *RECORDING_KEYS,
        "run",
        "IF(level * cos(angle) + spread * sin(angle) < 0, 1, 0) AS first_side",
    )
