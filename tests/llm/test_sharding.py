"""Shards are balanced, contiguously numbered and ordered by key, regardless of data skew."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from pulseloom.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
)
from tests.support import get_query_plan


def assert_contiguous_positions(positions):
    slots_by_shard = defaultdict(list)
    for shard, slot in positions:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_hot_key_is_split_across_shards_and_small_groups_are_not(spark, either_scale):
    texts = [
        generate_text(0, 30) if n % 3 == 0 else generate_text(n // 3, 5 + n // 3 % 60)
        for n in range(3000)
    ]
    rows = extract_document_rows(
        shard_documents(documents(spark, enumerate(texts)), 8), ["shard", "slot"]
    )
    assert_contiguous_positions(row[4:] for row in rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, _, _, shard, _ in rows:
        shard_sizes[shard] += len(text.encode()) + 1
        shards_by_text[text].add(shard)
    assert sorted(shard_sizes) == list(range(8))
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.04
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]


def test_positions_follow_sort_key_regardless_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "id", "IF(id % 50 = 0, NULL, md5(string(id % 90))) AS name"
    )
    sort_key = col("name"), col("id"), col("id") % 7
    first, second = (
        assign_shards(df.repartition(num_partitions), 5, *sort_key)
        .orderBy("shard", "slot")
        .collect()
        for num_partitions in (1, 7)
    )
    assert first == second == sorted(first, key=lambda row: (row.name or "", row.id))


def test_edge_case_rows_each_get_one_position(spark):
    rows = extract_document_rows(
        shard_documents(documents(spark, make_edge_case_rows()), 16), ["shard", "slot"]
    )
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert all(0 <= row[4] < 16 for row in rows)
    assert_contiguous_positions(row[4:] for row in rows)


def test_empty_input_with_existing_shard_column(spark):
    sharded_df = shard_documents(
        documents(spark, []).withColumn("shard", lit("old")), 4
    )
    assert extract_document_rows(sharded_df, ["shard", "slot"]) == []
    assert dict(sharded_df.dtypes)["shard"] == "int"


def test_shards_are_written_with_one_shuffle_and_no_python_udfs(spark, tmp_path):
    sharded_df = shard_documents(
        spark.range(200).selectExpr("id AS doc_id", "string(id) AS text"), 3
    )
    plan = get_query_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 200
