"""Test sink output, including idempotent reruns and crash recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from pulseloom.jobs import backfill, earlier_exports, typed_copies
from pulseloom.jobs.encounters import write_encounter_records
from pulseloom.linking.matching import VisitMatcher
from pulseloom.sinks.file_tasks import StorageFolder
from pulseloom.sinks.named_files import FileAppender, NamedFiles
from pulseloom.sinks.tables import BatchTable, LogStructuredTable, StateTable, Table
from pulseloom.sources.export_folder import read_export_folder
from pulseloom.sources.hospital import HospitalTables
from pulseloom.sources.messages import read_messages
from pulseloom.sources.namespaces import SourceError
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    body,
    read_files,
    messages,
    get_modification_times,
    sha256,
    write_tables,
)

NEXT_DAY = 1704283200
BODIES = [
    body(samples=[1]),
    "{bad",
    body("D"),
    body(samples=[2]),
    body("F"),
    body(time=NEXT_DAY),
]
NAME = "2024-01-02.002.monitor.mV.csv"


def line(sample: int) -> bytes:
    return b"002,M2,mV,300,1704196800.5,[%d]\r\n" % sample


def records(spark, rows):
    return spark.createDataFrame(
        rows, "message_id bigint, file_name string, line string"
    )


def crash(*_):
    raise OSError("made-up crash")


def test_named_file_export_is_idempotent(spark, ward, tmp_path):
    for _ in range(2):
        backfill.export_named_files(messages(spark, BODIES), ward, str(tmp_path))
        files = read_files(tmp_path / "files")
        assert len(files) == 3
        assert files[NAME] == line(1) + line(2)
        quarantine_df = read_messages(spark, f"{tmp_path}/quarantine")
        assert_rows_equal(
            quarantine_df.select("message_id", "body"), [(1, BODIES[1]), (4, BODIES[4])]
        )


def test_rerun_after_late_arriving_visit_matches_fresh_export(
    spark, ward, ward_tables, tmp_path
):
    backfill.export_named_files(messages(spark, BODIES), ward, f"{tmp_path}/out")
    folder = tmp_path / "out" / "files"
    (folder / "notes.txt").write_bytes(b"not ours")
    original_files = read_files(folder)
    mtimes = get_modification_times(folder)

    ward_tables["location_visit"].append((2, ord("D")))
    updated_ward = HospitalTables.read(
        spark, write_tables(tmp_path / "later", **ward_tables)
    )
    for output in ("out", "fresh"):
        backfill.export_named_files(
            messages(spark, BODIES), updated_ward, f"{tmp_path}/{output}"
        )
    assert read_files(folder) == read_files(tmp_path / "fresh" / "files") | {
        "notes.txt": b"not ours"
    }
    stale_name = "2024-01-02.006.monitor.mV.csv"
    unaffected_path = folder / "2024-01-03.002.monitor.mV.csv"
    assert read_files(tmp_path / "out" / "withdrawn" / "run=1") == {
        stale_name: original_files[stale_name]
    }
    assert get_modification_times(folder)[unaffected_path] == mtimes[unaffected_path]

    mtimes = get_modification_times(folder)
    backfill.export_named_files(
        messages(spark, BODIES), updated_ward, f"{tmp_path}/out"
    )
    assert get_modification_times(folder) == mtimes


def test_quarantine_can_be_reprocessed_but_not_in_place(spark, ward, tmp_path):
    first_quarantine = backfill.quarantine_messages(
        messages(spark, BODIES), ward, f"{tmp_path}/first"
    )
    rejected_df = read_messages(spark, first_quarantine.path)
    with pytest.raises(SourceError, match="its own input"):
        backfill.export_named_files(rejected_df, ward, f"{tmp_path}/first")
    second_quarantine = backfill.quarantine_messages(
        rejected_df, ward, f"{tmp_path}/second"
    )
    assert_rows_equal(second_quarantine.read().select("message_id"), [(1,), (4,)])


def test_unsafe_file_names_are_hashed_to_prevent_path_traversal(spark, tmp_path):
    names = ["../escaped", "..", "", "a/b", "x" * 300, ".hidden"]
    NamedFiles(spark, f"{tmp_path}/files").write(
        records(spark, [(n, name, "text") for n, name in enumerate(names)]),
        "message_id",
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["files"]
    assert set(read_files(tmp_path / "files")) == {
        f"~{sha256(n.encode())}.csv" for n in names
    }


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, as_if_huge):
    rows = [(n, "one.csv", str(n)) for n in reversed(range(500))]
    chunks_df = NamedFiles(spark, str(tmp_path)).write(
        records(spark, rows), "message_id"
    )
    assert chunks_df.select("spool").distinct().count() > 1
    assert read_files(tmp_path) == {
        "one.csv": b"".join(b"%d\r\n" % n for n in range(500))
    }


def test_failed_write_preserves_existing_file(tmp_path):
    (tmp_path / "a.csv").write_bytes(b"old")
    with pytest.raises(OSError, match="made-up"):
        StorageFolder(f"file:{tmp_path}").publish("a.csv", map(crash, [b"new"]))
    assert read_files(tmp_path) == {"a.csv": b"old"}


@pytest.mark.parametrize("found", [b"old", b"oldn", b"oldnew"])
def test_extend_resumes_partial_append(tmp_path, found):
    (tmp_path / "a.csv").write_bytes(found)
    StorageFolder(f"file:{tmp_path}").extend("a.csv", 3, 3, [b"ne", b"w"])
    assert read_files(tmp_path) == {"a.csv": b"oldnew"}


@pytest.mark.parametrize("found", [b"ol", b"old and much more"])
def test_extend_rejects_file_modified_by_another_writer(tmp_path, found):
    (tmp_path / "a.csv").write_bytes(found)
    with pytest.raises(OSError, match="another writer"):
        StorageFolder(f"file:{tmp_path}").extend("a.csv", 3, 3, [b"new"])
    assert read_files(tmp_path) == {"a.csv": found}


class FakeRemoteStore:
    """Fake remote (unmounted) filesystem that counts the bytes read from it."""

    def __init__(self, can_append):
        self.can_append = can_append
        self.bytes_read = 0
        self._local = fs.LocalFileSystem()

    def __getattr__(self, name):
        return getattr(self._local, name)

    def open_input_file(self, path):
        self.bytes_read += self.get_file_info(path).size
        return self._local.open_input_file(path)

    def open_append_stream(self, path, **options):
        if not self.can_append:
            raise NotImplementedError
        return self._local.open_append_stream(path, **options)


@pytest.mark.parametrize("can_append", [True, False])
def test_remote_files_are_copied_only_if_append_is_unsupported(
    tmp_path, monkeypatch, can_append
):
    store = FakeRemoteStore(can_append)
    monkeypatch.setattr(
        fs, "FileSystem", SimpleNamespace(from_uri=lambda _: (store, str(tmp_path)))
    )
    folder = StorageFolder("hdfs://cluster/export")
    for index in range(50):
        folder.extend("a.csv", 3 * index, 3, [b"a", b"bc"])
    with (tmp_path / "a.csv").open("ab") as partial_file:
        partial_file.write(b"ab")
    for _ in range(2):
        folder.extend("a.csv", 150, 3, [b"a", b"bc"])
    assert read_files(tmp_path) == {"a.csv": b"abc" * 51}
    assert (store.bytes_read == 0) == can_append


def test_parallel_append_leaves_no_gaps_in_file(
    spark, tmp_path, monkeypatch, as_if_huge
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_bytes(old_content := b"old\r\n" * 200)
    appender = FileAppender(
        NamedFiles(spark, f"{tmp_path}/files"), f"{tmp_path}/journal"
    )
    records_df = records(spark, [(n, "a.csv", "new") for n in range(600)])
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="ZeroDivisionError"
    ):
        patch.setattr("pulseloom.sinks.file_tasks.reveal_files", lambda *_, **__: 1 / 0)
        appender.append(records_df, 0)
    assert read_files(tmp_path / "files")["a.csv"] == old_content
    appender.append(records_df, 0)
    assert read_files(tmp_path / "files") == {"a.csv": old_content + b"new\r\n" * 600}


def test_append_writes_each_message_once_and_leaves_other_files_untouched(
    spark, ward, tmp_path
):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / NAME).write_bytes(b"torn\r\n")
    (folder / "other.csv").write_bytes(b"other\r\n")
    original_mtime = (folder / "other.csv").stat().st_mtime_ns

    sink = NamedFiles(spark, str(folder))
    for count in (2, 2, 5):
        backfill.append_to_named_files(
            messages(spark, BODIES[:count]), ward, sink, str(tmp_path)
        )
    assert read_files(folder)[NAME] == b"torn\r\n" + line(1) + line(2)
    assert (folder / "other.csv").stat().st_mtime_ns == original_mtime
    assert not list((tmp_path / "journal" / "spool").iterdir())
    rejected_df = backfill.get_append_quarantine(spark, str(tmp_path)).read()
    assert_rows_equal(
        rejected_df.select("message_id", "status"),
        [(1, "malformed_json"), (4, "no_visit")],
    )


@pytest.mark.parametrize(
    "step", ["sinks.named_files.NamedFiles.assemble", "storage.leave_marker"]
)
def test_interrupted_append_completes_on_next_run(
    spark, tmp_path, monkeypatch, either_scale, step
):
    appender = FileAppender(
        NamedFiles(spark, f"{tmp_path}/files"), f"{tmp_path}/journal"
    )
    rows = [(n, "a.csv", str(n)) for n in range(600)]
    appender.append_new(records(spark, rows[:200]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(f"pulseloom.{step}", crash)
        appender.append_new(records(spark, rows[:400]))
    appender.append_new(records(spark, rows))
    assert read_files(tmp_path / "files") == {
        "a.csv": b"".join(b"%d\r\n" % n for n in range(600))
    }


@pytest.mark.parametrize("key_digits", [1, 64])
def test_csv_dataset_can_be_filtered_by_day_and_destination(
    spark, ward, tmp_path, key_digits
):
    for _ in range(2):
        dataset = backfill.export_csv_dataset(
            messages(spark, BODIES), ward, str(tmp_path), key_digits=key_digits
        )
    assert dataset.read().count() == 4
    assert key_digits == 1 or len(list(tmp_path.glob("csv/*/destination=*"))) == 3
    assert_rows_equal(dataset.read(day=date(2024, 1, 3)).select("message_id"), [(5,)])

    # Corrupt the other partitions to verify that reading one destination prunes them.
    for part in Path(dataset.path).rglob("part-*"):
        if not sha256(NAME.encode()).startswith(
            part.parent.name.removeprefix("destination=")
        ):
            part.write_text("spoilt")
    assert_rows_equal(
        dataset.read(file_name=NAME).select("samples"), [("[1]",), ("[2]",)]
    )


def test_large_destination_is_split_into_ordered_part_files(
    spark, ward, tmp_path, as_if_huge
):
    backfill.export_csv_dataset(messages(spark, BODIES[:1] * 400), ward, str(tmp_path))
    parts = sorted(tmp_path.glob("csv/*/*/part-*"))
    ordering_keys = [
        text.split(",")[1:3] for part in parts for text in part.read_text().splitlines()
    ]
    assert len(parts) > 2
    assert ordering_keys == [[str(n + 1), str(n)] for n in range(400)]


def test_csv_export_writes_one_file_per_destination_and_removes_stale_files(
    spark, ward, tmp_path
):
    for bodies, num_destinations in [(BODIES, 3), (BODIES[:1], 1)]:
        dataset = backfill.export_csv_dataset(
            messages(spark, bodies), ward, str(tmp_path)
        )
        assert len(list(tmp_path.glob("csv/*/*/*"))) == num_destinations
        assert (tmp_path / "csv" / "_SUCCESS").exists()
    assert_rows_equal(dataset.read().select("message_id"), [(0,)])


def test_typed_rows_are_partitioned_by_day(spark, ward, tmp_path):
    matched_df = VisitMatcher(ward).matched_frames(messages(spark, BODIES))
    for _ in range(2):
        table = typed_copies.write_export_rows(matched_df, str(tmp_path))
    assert table.read().count() == 4
    assert spark.read.parquet(f"{table.path}/export_day=2024-01-03").count() == 1


def test_compaction_is_idempotent(spark, tmp_path):
    late_line = b"7,M,mV,5,20.5,[1]\r\n"
    early_line = b'7,M,mV,5,3,"[1, 2]"\r\n'
    original_files = {
        "a.csv": late_line + early_line + b"7,M,m\r\n" + late_line,
        "b.csv": b"\r\n",
    }
    (tmp_path / "0" / "files").mkdir(parents=True)
    for name, content in original_files.items():
        (tmp_path / "0" / "files" / name).write_bytes(content)
    for step in (1, 2):
        lines_df = read_export_folder(spark, f"{tmp_path}/{step - 1}/files")
        earlier_exports.compact_exports(lines_df, f"{tmp_path}/{step}")
        assert read_files(tmp_path / str(step) / "files") == {
            "a.csv": early_line + late_line
        }
    assert read_files(tmp_path / "0" / "files") == original_files


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(Table(spark, str(tmp_path), "t", "id bigint"))
    for batch_id in (0, 1):
        table.batch(batch_id).write(spark.range(1))
    (tmp_path / "t" / "batch=1" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(0, 0)])


def test_state_version_can_be_recomputed_from_previous_version(spark, tmp_path):
    state = StateTable(Table(spark, str(tmp_path), "t", "id bigint"))
    state.write(spark.range(1), 0)
    for version in (1, 1, 2):
        state.write(state.read(before=version).selectExpr("id + 1 AS id"), version)
    assert_rows_equal(state.read(), [(2,)])


def test_log_structured_table_compacts_batches_without_data_loss(spark, tmp_path):
    table = LogStructuredTable(Table(spark, str(tmp_path), "t", "id bigint"))
    for batch_id in (0, 1, 1, 2, 3, 3, *range(4, 11)):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(11), [(batch_id,) for batch_id in range(11)])
    assert len(list((tmp_path / "t").iterdir())) == 4


def test_encounter_records_report_rejected_rows_with_reasons(spark, ward, tmp_path):
    csv_lines = [line(1).decode().strip(), "torn", ",M2,mV,300,5,[1]"]
    prior_rows = [(n, NAME, text) for n, text in enumerate(csv_lines)]
    lines_df = spark.createDataFrame(make_arrow_table("prior_exports", prior_rows))
    for _ in range(2):
        records_table, rejected_table = write_encounter_records(
            lines_df, messages(spark, BODIES), ward, str(tmp_path)
        )
    encounter_df = (
        records_table.read()
        .where("csn = '002'")
        .select("frame_no", "origin", "origin_id")
    )
    assert_rows_equal(
        encounter_df, [(1, "export", 0), (2, "message", 3), (3, "message", 5)]
    )
    expected_reasons = [
        (1, "bad_line"),
        (2, "no_csn"),
        (1, "malformed_json"),
        (4, "no_visit"),
    ]
    assert_rows_equal(rejected_table.read().drop("origin"), expected_reasons)
