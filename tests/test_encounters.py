"""Tests that per-encounter records are built with a single shuffle of their samples."""

from pulseloom.jobs.encounters import write_encounter_records
from pulseloom.sinks.tables import Table
from tests.support import assert_rows_equal, body, messages, get_query_plan


def test_only_duplicate_frames_are_compared(spark, ward, tmp_path, monkeypatch):
    plans, original_write = {}, Table.write

    def capture_plan_and_write(table, df, **options):
        plans[table.name] = get_query_plan(df)
        return original_write(table, df, **options)

    monkeypatch.setattr(Table, "write", capture_plan_and_write)
    line = (1, "2024-01-02.002.monitor.mV.csv", "002,M2,mV,300,1704196800.5,[1]")
    prior_exports_df = spark.createDataFrame(
        [line], "line_id long, file_name string, line string"
    )
    messages_df = messages(spark, [body(samples=[n]) for n in (1, 2, 2, 3)])
    records, _ = write_encounter_records(
        prior_exports_df, messages_df, ward, str(tmp_path)
    )
    assert_rows_equal(
        records.read().select("origin", "origin_id", "frame_no"),
        [("export", 1, 1), ("message", 1, 2), ("message", 3, 3)],
    )
    # The first branch of the union holds the frames that have no duplicates.
    branch = plans["records"].partition("Union")[2].partition("FileScan")[0]
    assert "LeftAnti" in branch and "Exchange" not in branch
