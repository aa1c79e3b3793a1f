"""Test streaming jobs across restarts, crashes, late data and micro-batch boundaries."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulseloom import storage
from pulseloom.sources.messages import read_messages, stream_messages
from pulseloom.sources.namespaces import SourceError
from pulseloom.streaming import monitors
from pulseloom.streaming.archive import MessageArchive
from pulseloom.streaming.export import DeduplicatingExport, LiveExport
from pulseloom.streaming.holding import HoldingExport
from pulseloom.streaming.replay import replay
from tests.brute_force import streams as brute_force
from tests.brute_force.model import get_fields
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    body,
    read_files,
    parse_timestamp,
    write_landing_file,
    make_message_rows,
    get_modification_times,
    collect_sorted_rows,
)

NOON = 1704196800


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes rows to the landing folder and runs a job until caught up.

    The job resumes from its checkpoint.
    """

    def run_job(job, rows=None):
        if rows is not None:
            write_landing_file(tmp_path / "landing", rows)
        job.catch_up(stream_messages(spark, f"{tmp_path}/landing"))

    return run_job


@pytest.fixture
def admit_to_empty_bed(ward_folder, ward_tables):
    """Return a helper that adds visit 8 at bed F to the hospital tables."""

    def add_visit(stored_from=None):
        visit = (8, 8, "008", parse_timestamp("2024-01-02T11:00:00"), stored_from)
        for name, row in {
            "hospital_visit": visit,
            "location_visit": (8, ord("F")),
        }.items():
            table = make_arrow_table(name, [*ward_tables[name], row])
            pq.write_table(table, f"{ward_folder}/{name}.parquet")

    return add_visit


def exported(job):
    return job.log.current().lines().select("message_id", "csn")


def quarantined(job):
    return job.log.current().quarantine().select("message_id", "status")


def test_appends_in_arrival_order_without_dropping_late_data(
    spark, ward_folder, tmp_path, feed
):
    job = LiveExport(
        spark, ward_folder, f"{tmp_path}/out", deliver_to=f"{tmp_path}/files"
    )
    later, earlier, far_future = (
        body(time=NOON + s, samples=[]) for s in (5, 1, 30 * 86_400)
    )
    feed(job, make_message_rows([later, far_future, "{bad"]))
    feed(job, make_message_rows([earlier, later], first_id=3))

    def make_expected_lines(*offsets):
        return b"".join(b"002,M2,mV,300,%d,[]\r\n" % (NOON + s) for s in offsets)

    assert read_files(tmp_path / "files") == {
        "2024-01-02.002.monitor.mV.csv": make_expected_lines(5, 1, 5),
        "2024-02-01.002.monitor.mV.csv": make_expected_lines(30 * 86_400),
    }
    assert_rows_equal(quarantined(job), [(2, "malformed_json")])


@pytest.mark.parametrize("step", ["_store", "_deliver"])
def test_export_is_exactly_once_after_crash(
    spark, ward_folder, tmp_path, feed, admit_to_empty_bed, step
):
    def create_job():
        return LiveExport(
            spark, ward_folder, f"{tmp_path}/out", deliver_to=f"{tmp_path}/files"
        )

    feed(create_job(), make_message_rows([body()]))
    first_batch_mtimes = get_modification_times(
        tmp_path / "out" / "messages" / "batch=0"
    )

    failing_job = create_job()
    original_step = getattr(failing_job, step)

    def run_step_and_crash(*args):
        original_step(*args)
        raise OSError("made-up crash")

    setattr(failing_job, step, run_step_and_crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        feed(failing_job, make_message_rows([body(), body("F")], first_id=1))
    admit_to_empty_bed()
    feed(job := create_job())

    assert_rows_equal(exported(job), [(0, "002"), (1, "002")])
    assert_rows_equal(quarantined(job), [(2, "no_visit")])
    assert [text.count(b"\n") for text in read_files(tmp_path / "files").values()] == [
        2
    ]
    assert (
        get_modification_times(tmp_path / "out" / "messages" / "batch=0")
        == first_batch_mtimes
    )

    mtimes_before = get_modification_times(tmp_path)
    feed(create_job())
    assert get_modification_times(tmp_path) == mtimes_before


def test_picks_up_new_hospital_rows_without_restart(
    spark, ward_folder, tmp_path, admit_to_empty_bed, either_scale
):
    job = LiveExport(spark, ward_folder, f"{tmp_path}/out")
    write_landing_file(tmp_path / "landing", make_message_rows([body("F")]))
    query = job.start(stream_messages(spark, f"{tmp_path}/landing"), every="0 seconds")
    try:
        query.processAllAvailable()
        admit_to_empty_bed()
        write_landing_file(
            tmp_path / "landing", make_message_rows([body("F")], first_id=1)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(quarantined(job), [(0, "no_visit")])
    assert_rows_equal(exported(job), [(1, "008")])


def test_startup_fails_on_missing_table(spark, tmp_path, feed):
    with pytest.raises(SourceError, match="patient_mrn is missing"):
        feed(
            LiveExport(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out"),
            make_message_rows([body()]),
        )


def test_startup_fails_on_missing_checkpoint(spark, ward_folder, tmp_path, feed):
    job = LiveExport(spark, ward_folder, f"{tmp_path}/out")
    feed(job, make_message_rows([body()]))
    Path(job.output, "progress").rename(tmp_path / "mislaid")
    with pytest.raises(SourceError, match="progress"):
        feed(job, make_message_rows([body()], first_id=1))


def test_deduplicates_across_restarts(spark, ward_folder, tmp_path, feed):
    batches = [
        [body(), body(), "{bad"],
        [body("D"), "{bad"],
        [body(), body() + " ", body("D")],
    ]
    for batch_id, bodies in enumerate(batches):
        job = DeduplicatingExport(spark, ward_folder, f"{tmp_path}/out")
        feed(job, make_message_rows(bodies, first_id=10 * batch_id))
    assert_rows_equal(exported(job), [(0, "002"), (10, "006"), (21, "002")])
    assert quarantined(job).count() == 2


def test_pending_frames_survive_restarts(
    spark, ward_folder, tmp_path, feed, admit_to_empty_bed
):
    def create_job():
        options = {"deliver_to": f"{tmp_path}/files", "patience": timedelta(hours=3)}
        return HoldingExport(spark, ward_folder, f"{tmp_path}/out", **options)

    feed(
        job := create_job(),
        make_message_rows([body("F"), body("E")], received="2024-01-02T12:00:00"),
    )
    assert job.waiting().count() == 2
    assert quarantined(job).isEmpty()

    admit_to_empty_bed(stored_from=parse_timestamp("2024-01-02T13:00:00"))
    feed(
        job := create_job(),
        make_message_rows([body()], first_id=2, received="2024-01-02T14:00:00"),
    )
    assert_rows_equal(exported(job), [(0, "008"), (2, "002")])
    assert job.waiting().count() == 1

    job.settle(now=datetime(2024, 1, 2, 15, tzinfo=UTC))
    assert_rows_equal(quarantined(job), [(1, "no_visit")])
    assert_rows_equal(
        job.decisions(),
        [
            (0, "matched", parse_timestamp("2024-01-02T13:00:00"), 8, "008"),
            (1, "expired", parse_timestamp("2024-01-02T15:00:00"), None, None),
        ],
    )
    assert [text.count(b"\n") for text in read_files(tmp_path / "files").values()] == [
        1,
        1,
    ]


def test_running_export_rematches_pending_frames_when_tables_change(
    spark, ward_folder, tmp_path, feed, admit_to_empty_bed
):
    job = HoldingExport(spark, ward_folder, f"{tmp_path}/out")
    feed(job, make_message_rows([body("F")], received="2024-01-02T12:00:00"))
    admit_to_empty_bed(stored_from=parse_timestamp("2024-01-02T15:00:00"))
    feed(job, make_message_rows([body()], first_id=1, received="2024-01-02T14:00:00"))
    assert_rows_equal(exported(job), [(1, "002")])
    feed(job, make_message_rows([body()], first_id=2, received="2024-01-02T15:00:00"))
    assert_rows_equal(exported(job), [(0, "008"), (1, "002"), (2, "002")])


@pytest.mark.parametrize(
    "step", ["export_log.ExportLog.append", "named_files.NamedFiles.spool"]
)
def test_stream_completes_interrupted_settle_call(
    spark, ward_folder, tmp_path, feed, admit_to_empty_bed, monkeypatch, step
):
    def create_job():
        return HoldingExport(
            spark, ward_folder, f"{tmp_path}/out", deliver_to=f"{tmp_path}/files"
        )

    feed(create_job(), make_message_rows([body("F")]))
    admit_to_empty_bed(stored_from=parse_timestamp("2024-01-02T13:00:00"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(f"pulseloom.sinks.{step}", lambda *_, **__: 1 / 0)
        create_job().settle()
    feed(
        job := create_job(),
        make_message_rows([body()], first_id=1, received="2024-01-02T14:00:00"),
    )
    assert_rows_equal(exported(job), [(0, "008"), (1, "002")])
    assert_rows_equal(
        job.decisions(),
        [(0, "matched", parse_timestamp("2024-01-02T13:00:00"), 8, "008")],
    )
    assert [text.count(b"\n") for text in read_files(tmp_path / "files").values()] == [
        1,
        1,
    ]


@pytest.mark.parametrize("kind", [LiveExport, DeduplicatingExport, HoldingExport])
def test_micro_batch_does_not_list_previous_batch_directories(
    spark, ward_folder, tmp_path, feed, monkeypatch, kind
):
    job = kind(spark, ward_folder, f"{tmp_path}/out", deliver_to=f"{tmp_path}/files")
    listed_batch_ids = []
    original_numbered_children = storage.numbered_children

    def spy_numbered_children(spark, folder, prefix):
        child_ids = original_numbered_children(spark, folder, prefix)
        listed_batch_ids.extend(child_ids if prefix == "batch=" else [])
        return child_ids

    monkeypatch.setattr(storage, "numbered_children", spy_numbered_children)
    for batch_id in range(2):
        feed(job, make_message_rows([body(time=NOON + batch_id)], first_id=batch_id))
    assert not listed_batch_ids
    assert [text.count(b"\n") for text in read_files(tmp_path / "files").values()] == [
        2
    ]


def test_archive_can_be_filtered_by_day_and_reingested(spark, tmp_path, feed):
    archive = MessageArchive(spark, f"{tmp_path}/out")
    day1_rows = make_message_rows([None, ""])
    day2_rows = make_message_rows(["{bad"], 2, "2024-01-03T00:00:00")
    for rows in (day1_rows, day2_rows, None):
        feed(archive, rows)
    assert_rows_equal(archive.read(date(2024, 1, 3)).drop("received_day"), day2_rows)
    assert_rows_equal(
        read_messages(spark, f"{tmp_path}/out/messages"), day1_rows + day2_rows
    )


@pytest.mark.parametrize("kind", ["feed_health", "bed_sessions", "bed_state"])
def test_monitors_do_not_depend_on_arrival_order(spark, awkward, tmp_path, feed, kind):
    output = f"{tmp_path}/out"
    monitor = {
        "feed_health": monitors.FeedHealth(spark, output),
        "bed_sessions": monitors.BedSessions(spark, output),
        "bed_state": monitors.BedState(spark, awkward.folder, output),
    }[kind]
    rows = [
        get_fields(message, "message_id received_at gateway body")
        for message in awkward.messages
    ]
    random.Random(4).shuffle(rows)
    for batch in (rows[:1], rows[1:400], [], rows[400:]):
        feed(monitor, batch)
    assert_rows_equal(monitor.read(), getattr(brute_force, f"stream_{kind}")(awkward))


def test_replay_batches_messages_in_contiguous_id_ranges(spark, awkward, tmp_path):
    job = LiveExport(spark, awkward.folder, str(tmp_path))
    replay(
        job,
        read_messages(spark, f"{awkward.folder}/frame_messages.parquet"),
        min_deliveries=3,
    )
    stored_df = job.log.batches.read().select("message_id", "batch")
    batch_ids = [batch_id for _, batch_id in collect_sorted_rows(stored_df)]
    assert len(batch_ids) == len(awkward.messages)
    assert batch_ids == sorted(batch_ids)
    assert set(batch_ids) == {0, 1, 2}


def test_holding_export_persists_each_batch_once(
    spark, ward_folder, tmp_path, feed, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    persisted_dfs = []
    original_persist = dataframe_cls.persist
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: persisted_dfs.append(df) or original_persist(df),
    )
    job = HoldingExport(spark, ward_folder, f"{tmp_path}/out")
    feed(job, make_message_rows([body("A"), body("F")]))
    assert len(persisted_dfs) == 1
    assert_rows_equal(job.log.current().lines().select("message_id"), [(0,)])
    assert_rows_equal(job.waiting().select("message_id"), [(1,)])
