"""Deduplication drops duplicate rows without shuffling the unique ones."""

from pulseloom.operators.copies import deduplicate
from pulseloom.sources.messages import stream_messages
from pulseloom.storage import materialize
from pulseloom.streaming.export import DeduplicatingExport
from tests.support import (
    assert_rows_equal,
    body,
    write_landing_file,
    make_message_rows,
    collect_sorted_rows,
)


def test_keeps_first_row_per_key(spark, either_scale):
    rows = [
        (2, "a", None),
        (1, "a", None),
        (3, None, "a"),
        (4, "b", "b"),
        (4, "b", "b"),
    ]
    df = spark.createDataFrame([*rows, (5, None, None)], "id long, x string, y string")
    assert_rows_equal(
        deduplicate(df, ["x", "y"], ["id"]), [*rows[1:4], (5, None, None)]
    )


def test_unique_rows_stay_in_their_partition(spark):
    ids_df = spark.range(400, numPartitions=4)
    df = materialize(
        ids_df.selectExpr("id", "id % 390 AS key", "spark_partition_id() AS origin")
    )
    deduplicated_df = deduplicate(df, ["key"], ["id"])
    rows = collect_sorted_rows(
        deduplicated_df.selectExpr("id", "origin = spark_partition_id() AS stayed")
    )
    assert [row_id for row_id, _ in rows] == list(range(390))
    assert all(same_partition for _, same_partition in rows[10:])


def test_new_frames_are_written_to_delivery_log_without_shuffle(
    spark, ward_folder, tmp_path
):
    for first_id in (0, 10):
        bodies = [body(samples=[n]) for n in range(first_id, first_id + 10)]
        write_landing_file(tmp_path / "in", make_message_rows(bodies, first_id))
    job = DeduplicatingExport(
        spark, ward_folder, f"{tmp_path}/out", deliver_to=f"{tmp_path}/files"
    )
    job.catch_up(stream_messages(spark, f"{tmp_path}/in"))
    logged_df = job.log.lines_of_batch(0).selectExpr(
        "message_id DIV 10", "input_file_name()"
    )
    rows = collect_sorted_rows(logged_df)
    assert len(rows) == 20
    assert len(set(rows)) == len({part_file for _, part_file in rows}) == 2
