"""Tests for the built-in corpus queries, run against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import queries, sql
from tests.llm import test_personal_data, test_secret_scan, test_simhash
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def paired(spark, folder):
    """Return a function that runs a query and pairs each document with its single result row."""
    input_docs = (
        pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    )

    def run_query(query):
        rows = query(spark, folder).orderBy("doc_id").collect()
        assert [row.doc_id for row in rows] == [
            document["doc_id"] for document in input_docs
        ]
        return list(zip(input_docs, rows))

    return run_query


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_shard_manifest(paired):
    shard_sizes = Counter()
    for document, row in paired(queries.shard_manifest):
        content = document["text"].encode()
        assert row[1:4] == (len(content) + 1, zlib.crc32(content), "bytes")
        shard_sizes[row.shard] += row.size
    assert [shard_sizes[n] for n in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.15
    )


def test_toxicity_scores_match_held_out_labels(paired, folder):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    held_out_labels = {
        label["doc_id"]: label["toxic"]
        for label in labels
        if is_held_out(label["doc_id"])
    }
    rows = [row for _, row in paired(queries.toxicity_scores)]
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    num_errors = sum(
        row.predicted != held_out_labels[row.doc_id]
        for row in rows
        if row.doc_id in held_out_labels
    )
    assert num_errors <= sum(held_out_labels.values()) / 4


def test_language_predictions_match_held_out_labels(paired):
    pairs = paired(queries.language_predictions)
    is_correct = [
        row.lang_pred == document["lang"] for document, row in pairs if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_simhash_groups_format_fingerprints_as_unsigned_hex(paired):
    for document, row in paired(queries.simhash_groups)[:100]:
        assert (
            row.fingerprint
            == f"{test_simhash.fingerprint(document['text']) % 2**64:016x}"
        )


def test_repeated_passages_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.REPEATED_PASSAGES).fetchall()
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.personal_data_report, test_personal_data.plain_spans),
        (queries.secret_report, test_secret_scan.plain_spans),
    ],
)
def test_span_report_counts_and_digests_match_reference_patterns(
    paired, query, plain_spans
):
    for document, row in paired(query):
        spans = sorted(plain_spans(document["text"]), key=lambda span: span[1])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end, *_ in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        counts = {
            name[2:]: n
            for name, n in row.asDict().items()
            if name.startswith("n_") and n
        }
        assert counts == Counter(span[0] for span in spans)


def test_source_mix_meets_targets_within_tolerance(paired):
    sampled_sizes = Counter()
    targets = {}
    total_size = 0
    for document, row in paired(queries.source_mix):
        assert (
            row.size == len(document["text"].encode().split())
            and row.taken <= 2 * row.size
        )
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
        total_size += row.size
    assert sum(targets.values()) == pytest.approx(1.5 * total_size)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.1)
