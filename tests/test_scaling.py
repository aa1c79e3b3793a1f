"""Tests for query plan scalability: shuffles, column pruning, predicate pushdown and skew."""

import re
from collections import Counter

import pytest

from pulseloom import storage, tuning
from pulseloom.linking import history, occupancy
from pulseloom.linking.matching import VisitMatcher
from pulseloom.linking.visibility import PointInTimeMatcher
from pulseloom.operators.frames import parse_messages
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.options import DEFAULT_OPTIONS
from pulseloom.plans import exports, frames, hospital, matching, signals
from pulseloom.sources.hospital import HospitalTables
from pulseloom.streaming.refresh import MatcherCache
from tests.support import (
    LARGE_SCALE_CONF,
    body,
    parse_timestamp,
    messages,
    get_query_plan,
    settings,
    write_tables,
)

# Appears in a query plan once for each time the message bodies are decoded.
DECODE_PLAN_MARKER = r"\A\{"


@pytest.fixture(autouse=True)
def many_splits(spark):
    """Read the sample files in many splits to simulate a large input, and avoid plan truncation."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def get_message_scan_branch(plan: str) -> str:
    """Return the plan text from the root down to the scan of the messages table."""
    return plan[: plan.index("frame_messages.parquet")]


@pytest.mark.parametrize("history_limit", ["0", "1000000"])
def test_csv_lines_avoids_frame_shuffles_and_python_udfs(spark, sample, history_limit):
    with settings(spark, {tuning.MAX_FULL_HISTORY_STAYS.key: history_limit}):
        plan = get_query_plan(exports.csv_lines(spark, sample.folder))
    assert "Exchange" not in get_message_scan_branch(plan)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "query", [frames.frame_decode, matching.frames_unmatched, signals.sample_series]
)
def test_filters_do_not_repeat_the_decoding(spark, sample, query):
    assert get_query_plan(query(spark, sample.folder)).count(DECODE_PLAN_MARKER) == 1


def test_unused_columns_and_conversions_are_pruned(spark, sample):
    plan = get_query_plan(matching.frame_match_asof(spark, sample.folder))
    assert "ReadSchema: struct<message_id:bigint,body:string>" in plan
    assert "ArrayType(DoubleType" not in plan
    assert "sha2" not in plan


def test_time_range_filter_is_pushed_down(spark, sample):
    plan = get_query_plan(hospital.visits_in_range(spark, sample.folder))
    assert "GreaterThanOrEqual(valid_from" in plan


@pytest.mark.parametrize("narrowed", [False, True])
def test_history_over_broadcast_limit_is_shuffled_and_hot_bed_is_split(
    spark, ward, narrowed
):
    skewed_df = messages(spark, [body()] * 3000).repartition(16)
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16"}):
        matcher = VisitMatcher(ward)
        routed_df = (
            matcher.route(skewed_df)
            if narrowed
            else matcher.match(parse_messages(skewed_df))
        )
        result = routed_df.selectExpr("csn", "spark_partition_id() AS task").toPandas()
        assert "Broadcast" not in get_query_plan(routed_df)
    assert list(result.csn) == ["002"] * 3000
    assert result.task.value_counts().max() < 1000


def test_matching_against_a_large_history_reads_each_body_once(spark, ward, as_if_huge):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages_df = messages(spark, [body()] * 30)
    routed_df = VisitMatcher(ward).route_headers(
        messages_df.mapInArrow(count_rows, messages_df.schema)
    )
    assert [row.csn for row in routed_df.collect()] == ["002"] * 30
    assert rows_read.value == 30


def test_stream_joins_unchanged_history_only_once(
    spark, ward_folder, monkeypatch, as_if_huge
):
    calls = []
    original_join = history.candidate_visits
    monkeypatch.setattr(
        history,
        "candidate_visits",
        lambda tables: calls.append(tables) or original_join(tables),
    )
    matcher_cache = MatcherCache(spark, ward_folder, DEFAULT_OPTIONS)
    for bed, csn in [("A", "002"), ("unlisted", None), ("D", "006"), ("A", "002")]:
        batch_df = parse_messages(messages(spark, [body(bed)]))
        assert (
            matcher_cache.current().narrowed_to(batch_df).match(batch_df).first().csn
            == csn
        )
    assert len(calls) == 1


@pytest.fixture
def sixteen_tasks(spark):
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16"}):
        yield


def assert_no_partition_skew(df, expected_count):
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == expected_count
    assert max(Counter(partition_ids).values()) < expected_count / 5


def test_duplicate_timestamps_do_not_skew_row_numbering(spark, sixteen_tasks):
    df = spark.range(6000).selectExpr(
        "id", "'bed' AS bed", "timestamp_micros(IF(id < 2000, 1, id)) AS at"
    )
    numbered_df = OrderedGroups.of(df, ["bed"], ["at", "id"]).numbered("number")
    assert numbered_df.where("number != id + 1").isEmpty()
    assert_no_partition_skew(numbered_df, 6000)


def test_hot_join_keys_do_not_skew_history_joins(spark, sixteen_tasks):
    ids_df = spark.range(6000, numPartitions=16).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id) AS hot",
        "string(id) AS name",
        "timestamp(NULL) AS stored_from",
    )
    tables = HospitalTables(
        patients=ids_df.selectExpr("id AS mrn_id"),
        visits=ids_df.selectExpr(
            "id AS hospital_visit_id", "hot AS mrn_id", "stored_from"
        ),
        stays=ids_df.selectExpr(
            "hot AS hospital_visit_id", "hot AS location_id", "stored_from"
        ),
        locations=ids_df.selectExpr("id AS location_id", "name AS location_string"),
    )
    assert_no_partition_skew(history.patient_visits(tables), 6000)
    assert_no_partition_skew(history.bed_history(tables), 6000)


def test_open_stays_of_one_bed_do_not_cause_skew(spark, sixteen_tasks):
    ids_df = spark.range(6001, numPartitions=16).selectExpr(
        "id", "'bed' AS location_string"
    )
    stays_df = ids_df.where("id < 6000").selectExpr(
        "location_string",
        "id AS span_start",
        "IF(id % 3 = 0, 6000, id + 1) AS span_end",
    )
    steps_df = ids_df.selectExpr("location_string", "id AS at", "id AS step")
    stay_steps_df = occupancy.with_stay_steps(stays_df, steps_df)
    assert stay_steps_df.where(
        "first_step != span_start OR end_step != span_end"
    ).isEmpty()
    assert_no_partition_skew(stay_steps_df, 6000)


def test_frames_for_one_late_arriving_visit_do_not_cause_skew(
    spark, tmp_path, ward_tables, sixteen_tasks
):
    ward_tables["hospital_visit"][1] += (parse_timestamp("2024-01-03T00:00:00"),)
    tables = HospitalTables.read(spark, write_tables(tmp_path, **ward_tables))
    routed_df = PointInTimeMatcher(tables).route(
        messages(spark, [body()] * 3000).repartition(48)
    )
    assert [row.csn for row in routed_df.select("csn").distinct().collect()] == ["001"]
    assert_no_partition_skew(routed_df.select("csn"), 3000)


def test_scratch_folder_is_under_the_shared_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert storage.scratch_folder(spark, "trial").startswith(checkpoint_dir)
