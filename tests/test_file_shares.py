"""Tests that export reads and writes scale by adding tasks while partition sizes stay bounded."""

import uuid

import pytest

from pulseloom import tuning
from pulseloom.plans import exports, streams
from pulseloom.sinks import file_tasks
from tests.support import body, make_message_rows, settings, sha256, write_tables

# One synthetic frame per day, so each line goes to its own file and all lines have equal length.
OBSERVATION_TIMES = [1704196800.5 + day * 86400 for day in range(128)]
LINES = [f"001,M1,mV,300,{time},[1]" for time in OBSERVATION_TIMES]
LINE_HASHES = [sha256(f"{line}\r\n".encode()) for line in LINES]
LINES_PER_TASK = 4
# Files are hash-partitioned across tasks, so allow for some skew.
MAX_LINES_PER_TASK = 3 * LINES_PER_TASK


@pytest.fixture(autouse=True)
def small_shares(spark):
    size_bytes = LINES_PER_TASK * len(f"{LINES[0]}\r\n")
    with settings(spark, {tuning.LINE_BYTES_PER_TASK.key: str(size_bytes)}):
        yield


@pytest.fixture
def tables(ward_tables):
    bodies = [body("G", time, samples=[1]) for time in OBSERVATION_TIMES]
    return {**ward_tables, "frame_messages": make_message_rows(bodies)}


@pytest.fixture
def watch(tmp_path, monkeypatch):
    """Return a function that spies on a file task and returns a getter for per-call row counts."""

    def spy_on(task_name):
        original_task = getattr(file_tasks, task_name)
        counts_dir = tmp_path / task_name
        counts_dir.mkdir()

        def record_row_count(batches, **kwargs):
            batches = list(batches)
            (counts_dir / uuid.uuid4().hex).write_text(str(sum(map(len, batches))))
            return original_task(iter(batches), **kwargs)

        monkeypatch.setattr(file_tasks, task_name, record_row_count)
        return lambda: [
            int(count_file.read_text()) for count_file in counts_dir.iterdir()
        ]

    return spy_on


def assert_share_sizes_bounded(row_counts, copies=1):
    assert sum(row_counts) == copies * len(LINES)
    assert max(row_counts) <= MAX_LINES_PER_TASK


def test_batch_is_sorted_in_bounded_partitions(spark, tmp_path, tables, watch):
    get_row_counts = watch("spool_lines")
    outcomes = streams.stream_dimension_refresh(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert [row.status for row in outcomes] == ["ok"] * len(LINES)
    assert_share_sizes_bounded(get_row_counts())


def test_lines_are_read_back_in_bounded_partitions(spark, tmp_path, tables, watch):
    get_row_counts = watch("read_ranges")
    lines = streams.stream_enrich(spark, write_tables(tmp_path, **tables)).collect()
    assert sorted((row.line_no, row.line) for row in lines) == [
        (1, line) for line in LINES
    ]
    assert_share_sizes_bounded(get_row_counts())


@pytest.mark.parametrize(
    ("task", "unsplit_bytes"), [("join_pieces", 1000), ("place_pieces", 1)]
)
def test_batch_is_copied_in_bounded_partitions(
    spark, tmp_path, tables, watch, task, unsplit_bytes
):
    get_row_counts = watch(task)
    with settings(spark, {tuning.MAX_UNSPLIT_FILE_BYTES.key: str(unsplit_bytes)}):
        files = streams.stream_late_frames(
            spark, write_tables(tmp_path, **tables)
        ).collect()
    assert [row.frames for row in files] == [1] * len(LINES)
    assert_share_sizes_bounded(get_row_counts())


@pytest.mark.parametrize(
    "query", [streams.stream_file_delivery, exports.export_append_existing]
)
def test_append_to_existing_export_uses_bounded_partitions(
    spark, tmp_path, tables, watch, query
):
    prior_rows = [
        (line_id, f"{line_id}.csv", line) for line_id, line in enumerate(LINES)
    ]
    get_spool_counts = watch("spool_lines")
    get_measure_counts = watch("measure_files")
    files = query(
        spark, write_tables(tmp_path, prior_exports=prior_rows, **tables)
    ).collect()
    assert sorted(row.content_sha256 for row in files) == sorted(2 * LINE_HASHES)
    assert_share_sizes_bounded(get_spool_counts(), copies=2)
    assert_share_sizes_bounded(get_measure_counts(), copies=2)


@pytest.mark.parametrize("query", [streams.stream_resume, exports.named_file_export])
def test_new_files_are_hashed_in_bounded_partitions(
    spark, tmp_path, tables, watch, query
):
    get_spool_counts = watch("spool_lines")
    get_measure_counts = watch("measure_files")
    files = query(spark, write_tables(tmp_path, **tables)).collect()
    assert sorted(row.content_sha256 for row in files) == sorted(LINE_HASHES)
    assert_share_sizes_bounded(get_spool_counts())
    assert_share_sizes_bounded(get_measure_counts())
