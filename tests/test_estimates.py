"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from pulseloom.plans import exports, frames, streams
from pulseloom.reports.exports import daily_distinct_counts
from pulseloom.streaming.monitors import BusiestBeds
from pulseloom.streaming.replay import replay
from tests.brute_force.model import distinct, groups, is_finite
from tests.support import body, messages, collect_sorted_rows


def assert_quantiles(sorted_values, estimates, probabilities):
    rank_tolerance = len(sorted_values) / 500 + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_sample_quantiles(spark, any_tables):
    rows = collect_sorted_rows(frames.approx_sample_quantiles(spark, any_tables.folder))
    result = {row[:2]: row[2:] for row in rows}
    for signal, signal_frames in groups(
        any_tables.frames, "source_system unit"
    ).items():
        values = sorted(
            x for frame in signal_frames for x in frame.samples or [] if is_finite(x)
        )
        if values:
            count, min_value, max_value, *estimates = result.pop(signal)
            assert (count, min_value, max_value) == (len(values), values[0], values[-1])
            assert_quantiles(values, estimates, (0.01, 0.5, 0.99))
    assert not result


def test_arrival_lag(spark, any_tables):
    rows = collect_sorted_rows(frames.approx_arrival_lag(spark, any_tables.folder))
    result = {row[:1]: row[1:] for row in rows}
    for gateway, gateway_frames in groups(any_tables.frames, "gateway").items():
        lags = sorted(frame.received_at - frame.observed_at for frame in gateway_frames)
        count, max_lag, *estimates = result.pop(gateway)
        assert (count, max_lag) == (len(lags), lags[-1])
        assert_quantiles(lags, estimates, (0.5, 0.95, 0.99))
    assert not result


def test_daily_distinct_counts(spark, any_tables):
    rows = collect_sorted_rows(exports.approx_daily_distincts(spark, any_tables.folder))
    frames_by_day = {
        **groups(any_tables.matched, "export_day"),
        (None,): any_tables.matched,
    }
    assert sorted(frames_by_day, key=str) == sorted((row[:1] for row in rows), key=str)
    distinct_fields = (
        "visit.mrn_id",
        "visit.hospital_visit_id",
        "location_string",
        "body",
    )
    for day, count, *estimates in rows:
        assert count == len(frames_by_day[day,])
        for estimate, field in zip(estimates, distinct_fields, strict=True):
            assert estimate == pytest.approx(
                distinct(frames_by_day[day,], field), rel=0.05, abs=2
            )


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    records_df = spark.range(400_000).selectExpr(
        "date_from_unix_date(int(id / 200000)) AS export_day",
        "id % 100000 AS mrn_id",
        "id AS hospital_visit_id",
        "'' AS location_string",
        "binary(string(id % 300000)) AS body_digest",
    )
    ((_, *totals),) = collect_sorted_rows(
        daily_distinct_counts(records_df).where("export_day IS NULL")
    )
    assert totals == pytest.approx([400_000, 100_000, 400_000, 1, 300_000], rel=0.05)


def test_busiest_beds(spark, any_tables):
    counts = Counter(frame.location_string for frame in any_tables.frames)
    del counts[None]
    total = counts.total()
    rows = collect_sorted_rows(streams.approx_busiest_beds(spark, any_tables.folder))
    assert {bed for bed, count in counts.items() if count >= total / 100} <= {
        r[0] for r in rows
    }
    for bed, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[bed] >= total / 200
        assert abs(estimate - counts[bed]) <= total / 500


def test_heavy_hitter_is_retained_when_beds_outnumber_counters(spark, tmp_path):
    beds = ["busy" if n % 4 == 0 else f"bed {n // 8}" for n in range(1200)]
    monitor = BusiestBeds(spark, str(tmp_path), counters=10)
    replay(monitor, messages(spark, map(body, beds)), min_deliveries=3)
    ((bed, estimate, total),) = collect_sorted_rows(monitor.read(min_share=0.25))
    assert (bed, total) == ("busy", 1200)
    assert 300 - 1200 / 11 <= estimate < 300
