"""Tests for the correction jobs that update previously stored output."""

from dataclasses import replace
from datetime import date

import pytest

from pulseloom import tuning
from pulseloom.jobs import corrections
from pulseloom.jobs.bed_intervals import BedIntervals
from pulseloom.linking.visibility import PointInTimeMatcher
from pulseloom.operators.frames import parse_messages
from pulseloom.options import ExportOptions
from pulseloom.sinks.named_files import NamedFiles
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import stream_messages
from pulseloom.storage import materialize
from pulseloom.streaming.export import LiveExport
from tests.brute_force import exports, hospital, streams
from tests.brute_force.model import get_fields
from tests.support import (
    assert_rows_equal,
    body,
    parse_timestamp,
    write_landing_file,
    messages,
    collect_sorted_rows,
    settings,
    count_shuffles_with_column,
    write_tables,
)


@pytest.fixture
def live(spark, awkward, tmp_path):
    """Return a function that exports a batch with point-in-time matching and returns the log."""
    job = LiveExport(
        spark, awkward.folder, f"{tmp_path}/out", ExportOptions(as_received=True)
    )

    def export_batch(batch):
        write_landing_file(
            tmp_path / "in",
            [get_fields(m, "message_id received_at gateway body") for m in batch],
        )
        job.catch_up(stream_messages(spark, f"{tmp_path}/in"))
        return job.log

    return export_batch


def test_quarantine_replay_stores_each_message_exactly_once(spark, awkward, live):
    log = live(awkward.messages)
    tables = HospitalTables.read(spark, awkward.folder)
    first_replay_df = corrections.replay_quarantine(log, tables)
    assert not first_replay_df.where("final_status = 'ok'").isEmpty()
    export = log.current()
    all_ids_df = (
        export.lines()
        .select("message_id")
        .union(export.quarantine().select("message_id"))
    )
    assert_rows_equal(
        all_ids_df, [(message.message_id,) for message in awkward.messages]
    )

    assert (
        corrections.replay_quarantine(log, tables)
        .where("final_status = 'ok'")
        .isEmpty()
    )
    assert log.current().revision == export.revision


def test_reattribution_between_batches_matches_backfill(spark, awkward, live, tmp_path):
    tables = HospitalTables.read(spark, awkward.folder)
    for batch in (awkward.messages[:350], awkward.messages[350:]):
        corrections.reattribute(log := live(batch), tables)
    export = log.current()
    expected = [
        get_fields(frame, "message_id file_name line") for frame in awkward.matched
    ]
    assert_rows_equal(
        export.lines().select("message_id", "file_name", "line"), expected
    )
    assert_rows_equal(export.quarantine(), exports.frame_quarantine(awkward))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles_with_column("line", export.lines()) == 0

    affected_files = {
        name for change in streams.export_reattribution(awkward) for name in change[-2:]
    }
    rewritten_files = {
        name
        for (name,) in collect_sorted_rows(log.revised_lines.read().select("file_name"))
    }
    assert rewritten_files <= affected_files

    assert corrections.reattribute(log, tables).isEmpty()
    assert log.current().revision == export.revision

    published_df = corrections.publish(
        log, NamedFiles(spark, f"{tmp_path}/day"), date(2024, 10, 26)
    )
    expected_files = exports.named_file_export(awkward)
    assert_rows_equal(
        published_df,
        [file for file in expected_files if file[0].startswith("2024-10-26")],
    )


def test_only_frames_received_before_their_visit_record_are_shuffled(
    spark, tmp_path, ward_tables
):
    ward_tables["hospital_visit"][1] += (parse_timestamp("2024-01-03T00:00:00"),)
    tables = HospitalTables.read(spark, write_tables(tmp_path, **ward_tables))
    bodies = [body(bed, 1704196800 + n) for n in range(100) for bed in "AD"]
    parsed_df = parse_messages(messages(spark, bodies).repartition(4))
    frames_df = materialize(parsed_df.selectExpr("*", "spark_partition_id() AS origin"))
    conf = {
        tuning.BROADCAST_BYTES.key: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        routed_df = PointInTimeMatcher(tables).match(frames_df)
        rows = collect_sorted_rows(
            routed_df.selectExpr("csn", "origin = spark_partition_id() AS stayed")
        )
    assert [csn for csn, _ in rows] == ["001"] * 100 + ["006"] * 100
    assert rows[100:] == [("006", True)] * 100


def test_interval_upserts_are_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    tables = HospitalTables.read(spark, awkward.folder)
    intervals = BedIntervals(spark, str(tmp_path))
    for parity in (0, 1, 0):
        visits_df = tables.visits.where(f"hospital_visit_id % 2 = {parity}")
        stays_df = tables.stays.where(f"pmod(hash(admitted_at), 2) = {parity}")
        intervals.merge(replace(tables, visits=visits_df, stays=stays_df))
    assert_rows_equal(intervals.read(), hospital.bed_intervals_upsert(awkward))
