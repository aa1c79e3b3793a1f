"""Each pipeline stage removes exactly the test rows that it is meant to filter out."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pulseloom.storage import write_table
from tests.llm.corpus import (
    make_document_table,
    documents,
    generate_toxic_text,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(7000, 30)
CLEAN_ROWS = [(n, generate_text(n, 80), "aa", f"source{n % 3}") for n in range(300)]
TOXIC_ROWS = [(n, generate_toxic_text(n, 80), "aa", "web") for n in range(300, 380)]
DUPLICATE_ROWS = [
    (400 + n, CLEAN_ROWS[n % 5][1].upper(), "aa", "web") for n in range(20)
]
CONTAMINATED_ROWS = [(500, f"{generate_text(500, 3000)} {BENCHMARK_ITEM}", "aa", "web")]


def write_data_folder(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    labels = {"doc_id": list(range(380)), "toxic": [0] * 300 + [1] * 80}
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + make_edge_case_rows()
    )
    folder = write_data_folder(tmp_path, rows)
    docs_df = documents(spark, rows)
    stage_rows = [Counter(rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(stage(spark, docs_df, folder), f"{folder}/{name}")
        results = extract_document_rows(
            docs_df, ["shard", "slot"] if name == "sharding" else []
        )
        stage_rows.append(Counter(row[:4] for row in results))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = stage_rows

    assert raw - non_toxic == Counter(TOXIC_ROWS)
    blank_or_duplicate_rows = [make_edge_case_rows()[index] for index in (1, 2, 9, 13)]
    assert non_toxic - deduplicated == Counter(DUPLICATE_ROWS + blank_or_duplicate_rows)
    assert deduplicated - decontaminated == Counter(CONTAMINATED_ROWS)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed
    assert len({row[4:] for row in results}) == len(results)


@pytest.mark.parametrize("rows", [CLEAN_ROWS, []], ids=["clean", "none"])
def test_end_to_end_run_upsamples_corpus_by_50_percent(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_data_folder(tmp_path, rows)).collect()
    assert len(result) == pytest.approx(1.5 * len(rows), abs=2)
    assert len({row.shard for row in result}) == (16 if rows else 0)
