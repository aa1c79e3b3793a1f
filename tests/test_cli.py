"""End-to-end tests for each CLI subcommand, from argument parsing to written or printed output."""

import shlex

import pytest

from pulseloom.cli import main
from tests.support import (
    body,
    read_files,
    write_landing_file,
    make_message_rows,
    get_modification_times,
    write_tables,
)

NAME = "2024-01-02.002.monitor.mV.csv"
EXPECTED_LINE = b'002,M2,mV,300,1704196800.5,"[1.0, -2.5]"\r\n'
INPUT_ARGS = "--messages ~/in --hospital ~/ward"


@pytest.fixture
def run(spark, tmp_path, ward_folder):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``."""
    write_landing_file(
        tmp_path / "in", make_message_rows([body(), body(), "{bad", body("F")])
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_stream_correct_and_publish(run, tmp_path, ward_tables, capsys):
    assert (
        run(
            f"stream {INPUT_ARGS} --output ~/out --deliver-to ~/files --drop-repeats --once"
        )
        == 0
    )
    assert read_files(tmp_path / "files") == {NAME: EXPECTED_LINE}

    ward_tables["location_visit"].append((1, ord("F")))
    write_tables(tmp_path / "ward", **ward_tables)
    run("correct --hospital ~/ward --output ~/out")
    assert "added" in capsys.readouterr().out
    run("publish --output ~/out --files ~/corrected --day 2024-01-02")
    assert set(read_files(tmp_path / "corrected")) == {
        NAME,
        "2024-01-02.001.monitor.mV.csv",
    }


def test_correct_is_idempotent_and_default_folder_matches_backfill(
    run, tmp_path, ward_tables
):
    write_landing_file(
        tmp_path / "in", make_message_rows([body("D"), body("G")], first_id=9)
    )
    run(f"stream {INPUT_ARGS} --output ~/out --once")
    folder = tmp_path / "out" / "files"
    unaffected_file = folder / "2024-01-02.001.monitor.mV.csv"
    mtimes = get_modification_times(folder)

    ward_tables["location_visit"].append((2, ord("D")))
    write_tables(tmp_path / "ward", **ward_tables)
    run("correct --hospital ~/ward --output ~/out")
    assert get_modification_times(folder)[unaffected_file] == mtimes[unaffected_file]
    mtimes = get_modification_times(tmp_path / "out")
    run("correct --hospital ~/ward --output ~/out")
    assert get_modification_times(tmp_path / "out") == mtimes

    write_landing_file(
        tmp_path / "in", make_message_rows([body("D", samples=[3])], first_id=20)
    )
    run(f"stream {INPUT_ARGS} --output ~/out --once")
    run(f"backfill {INPUT_ARGS} --output ~/fresh")
    assert read_files(folder) == read_files(tmp_path / "fresh" / "files")


def test_channels_and_encounters(spark, run, tmp_path):
    run(f"channels {INPUT_ARGS} --output ~/split")
    assert read_files(tmp_path / "split" / "files") == {NAME: EXPECTED_LINE * 2}
    run(f"encounters {INPUT_ARGS} --files ~/split/files --output ~/merged")
    assert spark.read.parquet(f"{tmp_path}/merged/records").count() == 1


def test_backfill_append_compact_and_load(spark, run, tmp_path):
    run(f"backfill {INPUT_ARGS} --output ~/out")
    run(f"append {INPUT_ARGS} --files ~/out/files --output ~/appends")
    assert read_files(tmp_path / "out" / "files") == {NAME: EXPECTED_LINE * 4}
    run("compact --files ~/out/files --output ~/compact")
    assert read_files(tmp_path / "compact" / "files") == {NAME: EXPECTED_LINE}
    run("load --files ~/out/files --output ~/loaded")
    assert spark.read.parquet(f"{tmp_path}/loaded/frames").count() == 4


def test_lookback_and_time_zone_options_are_passed_to_job(run, tmp_path):
    write_landing_file(tmp_path / "in", make_message_rows([body("D")], first_id=9))
    run(
        f"backfill {INPUT_ARGS} --output ~/out --lookback-days 0 --time-zone Pacific/Kiritimati"
    )
    assert set(read_files(tmp_path / "out" / "files")) == {
        "2024-01-03.002.monitor.mV.csv"
    }


def test_research_copy_from_snapshot(spark, run, tmp_path):
    (tmp_path / "key").write_text("made up for the test\n")
    run("snapshot --hospital ~/ward --output ~/copy")
    run(
        "typed-copy --messages ~/in --hospital ~/copy/hospital --output ~/out --secret-file ~/key"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/research").select("csn_token").count() == 2
    )


def test_archive_and_monitors(spark, run, tmp_path, capsys):
    run("archive --messages ~/in --output ~/archive --once")
    assert spark.read.parquet(f"{tmp_path}/archive/messages").count() == 4
    run("monitor health --messages ~/in --output ~/health --once")
    assert "gateway" in capsys.readouterr().out
    run(f"bed-state {INPUT_ARGS} --output ~/state --once")
    assert "002" in capsys.readouterr().out


def test_query(spark, run, tmp_path):
    run("query bed_history --data ~/ward --save-as ~/history")
    assert spark.read.parquet(f"{tmp_path}/history").count() == 9


def test_missing_table_exits_with_clear_error_message(run, capsys):
    assert run(f"backfill {INPUT_ARGS} --output ~/out --table bed_location=beds") == 1
    assert "pulseloom: Table bed_location is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "mistake", ["--time-zone Mars", "--lookback-days -1", "--table beds=x"]
)
def test_rejects_invalid_arguments(run, mistake):
    with pytest.raises(SystemExit):
        run(f"backfill {INPUT_ARGS} --output ~/out {mistake}")
