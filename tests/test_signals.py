"""Test rate estimation and channel separation on synthetic signals with known ground truth."""

import math
import random

import pytest

from pulseloom import tuning
from pulseloom.jobs.channel_files import split_by_channel
from pulseloom.linking.matching import VisitMatcher
from pulseloom.plans import signals
from pulseloom.plans.inputs import Inputs
from pulseloom.signals.cycles import cycle_rates
from pulseloom.signals.segments import flatline_episodes, recording_segments
from pulseloom.signals.series import resample, sample_series, timed_frames
from tests.brute_force import signals as brute_force
from tests.brute_force.model import ReferenceModel
from tests.support import (
    assert_rows_equal,
    body,
    read_files,
    make_message_rows,
    messages,
    get_query_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)

NOON = 1704196800


def make_heartbeat_signal(beats_per_minute, height=1.0):
    """Return an ECG-like function of time with a narrow spike and a broad, low wave per cycle."""

    def amplitude_at(seconds):
        phase = seconds * beats_per_minute / 60 % 1
        spike = (phase - 0.3) / 0.03
        wave = (phase - 0.6) / 0.08
        return height * (math.exp(-(spike**2)) + 0.3 * math.exp(-(wave**2)))

    return amplitude_at


def make_respiration_signal(breaths_per_minute):
    return lambda seconds: math.sin(2 * math.pi * seconds * breaths_per_minute / 60)


def make_recording(signal, offsets, unit="mV", rate=100):
    """Return a one-second frame body for each offset, with a little Gaussian noise added."""
    rng = random.Random(unit)

    def make_samples(start):
        return [
            round(signal(start + n / rate) + rng.gauss(0, 0.005), 3)
            for n in range(rate)
        ]

    return [
        body("A", NOON + t, make_samples(t), unit=unit, samplingRate=rate)
        for t in offsets
    ]


def timed(spark, ward, bodies):
    return timed_frames(VisitMatcher(ward).matched_frames(messages(spark, bodies)))


def test_resamples_overlapping_high_rate_frames_with_missing_samples(
    spark, ward_tables, tmp_path
):
    rng = random.Random(9)

    def make_random_frame():
        samples = [rng.choice([None, math.nan, *range(9)]) for _ in range(40)]
        start = NOON + 9.5 + rng.randrange(1000) / 1000
        return body("A", start, samples, samplingRate=rng.choice([250, 1000, 3e6]))

    rows = make_message_rows([make_random_frame() for _ in range(40)])
    model = ReferenceModel(write_tables(tmp_path, frame_messages=rows, **ward_tables))
    result_df = signals.signal_resample(spark, model.folder)
    assert_rows_equal(result_df, brute_force.signal_resample(model), tolerance=1e-10)


def test_estimates_rates_across_frames_gaps_and_artefacts(spark, ward):
    rng = random.Random(7)
    bodies = [
        *make_recording(
            make_heartbeat_signal(73), [*range(15), *range(22, 30), *range(36, 60)]
        ),
        *make_recording(lambda _: 0, range(30, 35)),
        body("A", NOON + 35, [3.4e38, None, math.nan, 0.1], samplingRate=100),
        *make_recording(make_heartbeat_signal(151, height=40), range(20), "mmHg") * 2,
        *make_recording(
            lambda t: make_heartbeat_signal(64)(t) + make_respiration_signal(16)(t),
            range(30),
            "%",
        ),
        *make_recording(make_respiration_signal(11.5), range(60), "Ohm"),
        *make_recording(make_respiration_signal(17), range(20), "kPa", rate=25),
        *make_recording(lambda _: rng.random(), range(60), "µV"),
    ]
    rates_df = cycle_rates(timed(spark, ward, rng.sample(bodies, len(bodies))))
    assert_rows_equal(
        rates_df.select("unit", "rhythm", "cycles_per_minute"),
        [
            ("mV", "heart", 73.0),
            ("mmHg", "heart", 151.0),
            ("%", "heart", 64.0),
            ("Ohm", "breathing", 11.5),
            ("kPa", "breathing", 17.0),
            ("µV", None, None),
        ],
        tolerance=0.01,
    )


@pytest.mark.parametrize("second_height", [0.6, -1.0])
def test_separates_interleaved_channels(spark, ward, tmp_path, second_height):
    rng = random.Random(8)
    lead_frames = [
        (lead, text)
        for lead, height in enumerate([1.0, second_height])
        for text in make_recording(
            make_heartbeat_signal(70, height), [*range(40), *range(100, 140)]
        )
        if rng.random() > 0.05
    ]
    rng.shuffle(lead_frames)
    bodies = [text for _, text in lead_frames] + make_recording(
        make_respiration_signal(12), range(20), "Ohm"
    )
    matched_df = VisitMatcher(ward).matched_frames(messages(spark, bodies))
    result = (
        split_by_channel(matched_df, str(tmp_path)).toPandas().sort_values("message_id")
    )

    lead_files = set(
        zip((lead for lead, _ in lead_frames), result.channel_file_name, strict=False)
    )
    assert len(lead_files) == 2
    assert {name for _, name in lead_files} == {
        f"2024-01-02.002.monitor.mV.ch{n}.csv" for n in (1, 2)
    }
    assert set(result.channel_file_name[len(lead_frames) :]) == {
        "2024-01-02.002.monitor.Ohm.csv"
    }


def test_channel_files_contain_exactly_the_exported_lines(spark, any_tables, tmp_path):
    result_df = split_by_channel(
        Inputs(spark, any_tables.folder).matched, str(tmp_path)
    )
    rows_by_id = {
        row.message_id: row for row in result_df.drop("observed_at").collect()
    }
    assert len(rows_by_id) == result_df.count() == len(any_tables.matched)
    channel_by_body = {
        f.body: rows_by_id[f.message_id].channel
        for f in brute_force.get_valid_signal_frames(any_tables)
    }
    expected_files = {}
    for frame in any_tables.matched:
        row = rows_by_id[frame.message_id]
        assert row.file_name == frame.file_name
        assert row.channels >= row.channel == channel_by_body.get(frame.body, 0)
        expected_files.setdefault(row.channel_file_name, []).append(
            f"{frame.line}\r\n".encode()
        )
    assert 0 not in channel_by_body.values()
    assert sorted(read_files(tmp_path / "files").values()) == sorted(
        map(b"".join, expected_files.values())
    )


def test_out_of_range_timestamps_are_null_or_dropped(spark, ward):
    frames_df = timed(
        spark, ward, [body(time=NOON, samples=[1, 1, 1], samplingRate=1e-12)]
    )
    expected_times = [(0, NOON * 10**6), (1, None), (2, None)]
    assert_rows_equal(
        sample_series(frames_df).select("sample_index", "sample_at"), expected_times
    )
    assert_rows_equal(resample(frames_df).select("grid_at"), [(NOON * 10**6,)])
    assert_rows_equal(recording_segments(frames_df).select("segment_end"), [(None,)])
    assert_rows_equal(flatline_episodes(frames_df).select("episode_end"), [(None,)])


@pytest.mark.parametrize("analysis", [resample, cycle_rates])
def test_samples_are_shuffled_once_before_explode(spark, ward, analysis):
    post_shuffle, pre_shuffle = get_query_plan(
        analysis(timed(spark, ward, [body()]))
    ).split("Exchange hash")
    assert "posexplode" in post_shuffle and "posexplode" not in pre_shuffle


@pytest.mark.parametrize("analysis", [resample, cycle_rates])
def test_partition_count_scales_with_sample_count(spark, ward, analysis):
    frames_df = timed(
        spark, ward, make_recording(make_respiration_signal(12), range(120))
    )
    with settings(spark, {tuning.SAMPLES_PER_TASK.key: "1000"}):
        assert analysis(frames_df).rdd.getNumPartitions() == 12


def test_rates_are_plausible_or_null(spark, any_tables):
    rows = collect_sorted_rows(signals.cycle_rates(spark, any_tables.folder))
    assert len({row[:6] for row in rows}) == len(rows)
    for *_, rhythm, rate, regularity, seconds in rows:
        assert 0 < seconds <= 60
        assert (rhythm, rate, regularity) == (None,) * 3 or (
            4 <= rate <= 240 and regularity <= 1
        )
