"""Tests that a large visit history is pruned to the rows that the frames can match."""

from pulseloom import tuning
from pulseloom.linking.matching import VisitMatcher
from pulseloom.sources.hospital import HospitalTables
from tests.support import (
    DAY,
    HOUR,
    SECOND,
    assert_rows_equal,
    body,
    parse_timestamp,
    messages,
    collect_sorted_rows,
    settings,
    count_shuffles_with_column,
    write_tables,
)


def test_pruning_days_without_frames_keeps_history_broadcastable(spark, tmp_path):
    start = parse_timestamp("2023-01-01T00:00:00")
    folder = write_tables(
        tmp_path,
        patient_mrn=[(1, "M1")],
        hospital_visit=[(n, 1, str(n), start + n * 9 * HOUR) for n in range(1000)],
        location_visit=[(n, 1) for n in range(1000)],
        bed_location=[(1, "A")],
    )
    day_offsets = (-5, 0, 100.01, 100.6, 101.2, 300.99, 400, 900)
    messages_df = messages(
        spark, [body("A", (start + offset * DAY) / SECOND) for offset in day_offsets]
    )
    columns = (
        "message_id status csn previous_valid_from next_valid_from samples".split()
    )

    def route_messages():
        return (
            VisitMatcher(HospitalTables.read(spark, folder))
            .route(messages_df)
            .select(*columns)
        )

    full_history_rows = collect_sorted_rows(route_messages())
    conf = {tuning.MAX_FULL_HISTORY_STAYS.key: "0", tuning.BROADCAST_BYTES.key: "5000"}
    with settings(spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        routed_df = route_messages()
        assert count_shuffles_with_column("samples", routed_df) == 0
        assert_rows_equal(routed_df, full_history_rows)
