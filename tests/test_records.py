"""Golden tests for export file names and CSV lines."""

from datetime import date

from pulseloom.linking.matching import VisitMatcher
from pulseloom.operators.records import build_export_records
from tests.support import assert_rows_equal, body, messages

DEFAULT_FILE_NAME = "2024-01-02.002.monitor.mV.csv"
NEXT_DAY_FILE_NAME = "2024-01-03.002.monitor.mV.csv"
DEFAULT_LINE_SUFFIX = '300,1704196800.5,"[1.0, -2.5]"'

GOLDEN_CASES = [
    (body(), DEFAULT_FILE_NAME, f"002,M2,mV,{DEFAULT_LINE_SUFFIX}"),
    (body(samples=[1.5]), DEFAULT_FILE_NAME, "002,M2,mV,300,1704196800.5,[1.5]"),
    (body(samples=[]), DEFAULT_FILE_NAME, "002,M2,mV,300,1704196800.5,[]"),
    (
        body(samples=[1, 1e-4, None]),
        DEFAULT_FILE_NAME,
        '002,M2,mV,300,1704196800.5,"[1, 0.0001, None]"',
    ),
    (body(numericValues={}), DEFAULT_FILE_NAME, "002,M2,mV,300,1704196800.5,"),
    (body(numericValues=""), DEFAULT_FILE_NAME, "002,M2,mV,300,1704196800.5,"),
    (
        body(without=["numericValues", "samplingRate"]),
        DEFAULT_FILE_NAME,
        "002,M2,mV,,1704196800.5,",
    ),
    (
        body(without=["sourceSystem"]),
        "2024-01-02.002.None.mV.csv",
        f"002,M2,mV,{DEFAULT_LINE_SUFFIX}",
    ),
    (
        body(without=["unit"]),
        "2024-01-02.002.monitor..csv",
        f"002,M2,,{DEFAULT_LINE_SUFFIX}",
    ),
    (
        body(unit=None),
        "2024-01-02.002.monitor.None.csv",
        f"002,M2,,{DEFAULT_LINE_SUFFIX}",
    ),
    (
        body(unit='a"b'),
        '2024-01-02.002.monitor.a"b.csv',
        f'002,M2,"a""b",{DEFAULT_LINE_SUFFIX}',
    ),
    (
        body(unit="L/min"),
        "2024-01-02.002.monitor.L%2Fmin.csv",
        f"002,M2,L/min,{DEFAULT_LINE_SUFFIX}",
    ),
    (
        body(time=1704239999.999, samples=[]),
        DEFAULT_FILE_NAME,
        "002,M2,mV,300,1704239999.999,[]",
    ),
    (
        body(time=1704240000, samples=[]),
        NEXT_DAY_FILE_NAME,
        "002,M2,mV,300,1704240000,[]",
    ),
]


def matched(spark, tables, bodies):
    return VisitMatcher(tables).matched_frames(messages(spark, bodies))


def test_file_names_and_lines_match_golden_cases(spark, ward):
    records_df = build_export_records(
        matched(spark, ward, [text for text, _, _ in GOLDEN_CASES])
    )
    assert_rows_equal(records_df.select("body", "file_name", "line"), GOLDEN_CASES)


def test_time_zone_changes_export_day_but_not_matched_visit(spark, ward):
    frames_df = matched(spark, ward, [body(time=1717284600)])
    for time_zone, day in {"UTC": 1, "Europe/London": 2}.items():
        records_df = build_export_records(frames_df, time_zone)
        assert_rows_equal(
            records_df.select("export_day", "csn"), [(date(2024, 6, day), "002")]
        )
