"""Tests for edge cases in matching frames to visits."""

from datetime import timedelta

import pytest

from pulseloom.linking.matching import VisitMatcher
from pulseloom.linking.visibility import PointInTimeMatcher
from pulseloom.operators.frames import parse_messages
from pulseloom.options import ExportOptions
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import stream_messages
from tests.support import (
    assert_rows_equal,
    body,
    parse_timestamp,
    write_landing_file,
    make_message_rows,
    messages,
    write_tables,
)

NOON = 1704196800

CASES = {
    "a future visit is ignored": ("A", NOON - 1, "001"),
    "the upper bound is inclusive, and a repeated stay counts once": ("A", NOON, "002"),
    "before the first visit": ("A", 1704067199, "no_visit"),
    "the lower bound is inclusive": ("B", NOON, "003"),
    "the lower bound is a whole second": ("B", NOON + 0.9, "003"),
    "one second too old": ("B", NOON + 1, "no_visit"),
    "the upper bound is a whole second": ("C", NOON + 0.9, "no_visit"),
    "rounding to microseconds comes first": ("C", NOON + 0.9999996, "004"),
    "a tie goes to the higher id": ("D", NOON, "006"),
    "a visit without a start": ("E", NOON, "no_visit"),
    "a bed without stays": ("F", NOON, "no_visit"),
    "one visit can win two beds at once": ("G", NOON - 1, "001"),
    "case matters": ("a", NOON, "unknown_location"),
    "a null bed": (None, NOON, "unknown_location"),
    "an invalid frame keeps its status": ("A", 0, "zero_time"),
}
BODIES = [body(bed, time) for bed, time, _ in CASES.values()]
EXPECTED_OUTCOMES = list(enumerate(outcome for *_, outcome in CASES.values()))


def select_outcomes(routed_df):
    return routed_df.selectExpr(
        "message_id", "IF(status = 'ok', csn, status) AS outcome"
    )


def test_matching_edge_cases(spark, ward, either_scale):
    routed_df = VisitMatcher(ward).route(messages(spark, BODIES))
    assert_rows_equal(select_outcomes(routed_df), EXPECTED_OUTCOMES)


def test_matcher_accepts_a_streaming_dataframe(spark, ward, tmp_path):
    write_landing_file(tmp_path / "in", make_message_rows(BODIES))
    routed_df = VisitMatcher(ward).match(
        parse_messages(stream_messages(spark, f"{tmp_path}/in"))
    )
    writer = select_outcomes(routed_df).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), EXPECTED_OUTCOMES)


@pytest.mark.parametrize(("hours", "outcome"), [(11, "no_visit"), (12, "006")])
def test_lookback_is_configurable(spark, ward, hours, outcome):
    messages_df = messages(spark, [body("D", NOON)])
    assert_rows_equal(
        select_outcomes(VisitMatcher(ward, timedelta(hours=hours)).route(messages_df)),
        [(0, outcome)],
    )


def test_point_in_time_match_falls_back_to_the_latest_known_visit(
    spark, tmp_path, ward_tables
):
    received_at = parse_timestamp("2024-01-02T12:00:05")
    ward_tables["hospital_visit"] += [
        (8, 8, "008", parse_timestamp("2024-01-02T12:00:01"), received_at),
        (9, 9, "009", parse_timestamp("2024-01-02T12:00:02"), received_at + 1),
    ]
    ward_tables["location_visit"] += [(8, ord("A")), (9, ord("A")), (9, ord("F"))]
    tables = HospitalTables.read(spark, write_tables(tmp_path, **ward_tables))
    messages_df = messages(spark, [body("A", NOON + 3), body("F", NOON + 3)])
    assert_rows_equal(
        select_outcomes(PointInTimeMatcher(tables).route(messages_df)),
        [(0, "008"), (1, "no_visit")],
    )
    assert_rows_equal(
        select_outcomes(VisitMatcher(tables).route(messages_df)),
        [(0, "009"), (1, "009")],
    )


@pytest.mark.parametrize(
    "choice", [{"lookback": timedelta(days=-1)}, {"time_zone": "Mars/Base"}]
)
def test_rejects_invalid_options(choice):
    with pytest.raises(ValueError):
        ExportOptions(**choice)
