"""Test the containment search against a brute-force comparison of all item-document pairs."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pulseloom.llm import contamination
from pulseloom.llm.contamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
)
from tests.support import get_query_plan

BENCHMARK_ITEMS = [
    *(
        (n, generate_text(500 + n, num_words))
        for n, num_words in enumerate([5, 9, 14, 14, 30, 60, 200, 900])
    ),
    (3, generate_text(503, 14)),
    (None, generate_text(9009, 40)),
    (20, "Word"),
    (21, ""),
    (22, None),
    (23, "?!"),
]


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force(rows, items=BENCHMARK_ITEMS):
    for row in rows:
        doc_shingles = shingles(row[1])
        for item_id, text in set(items):
            item_shingles = shingles(text)
            if item_shingles and 5 * len(doc_shingles & item_shingles) >= 4 * len(
                item_shingles
            ):
                yield row, item_id, len(doc_shingles & item_shingles), len(
                    item_shingles
                )


def make_contaminated_rows():
    texts = []
    for seed, (_, item) in enumerate(BENCHMARK_ITEMS[:8]):
        words = item.split()
        for fraction in (1.0, 0.9, 0.86, 0.8, 0.75, 0.4):
            prefix = " ".join(words[: round(fraction * len(words))])
            texts += [
                prefix,
                f"{generate_text(seed, 2000)} {prefix} {generate_text(seed + 50, 300)}",
            ]
        middle = len(words) // 2
        texts.append(
            " ".join([*words[middle:], generate_text(seed, 500), *words[:middle]])
        )
        texts.append(",\n ".join(words).upper())
    return [
        (n, text, None, None) for n, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


def test_find_contamination_matches_brute_force(spark, benchmark, either_scale):
    rows = make_contaminated_rows()
    expected = [
        (row[0], item_id, overlap, size, overlap / size)
        for row, item_id, overlap, size in brute_force(rows)
    ]
    assert 0.8 in {pair[-1] for pair in expected} and len(expected) < len(rows)
    actual = find_contamination(documents(spark, rows), benchmark).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_drops_only_contaminated_rows_with_duplicate_ids(spark, benchmark):
    rows = [
        *make_edge_case_rows(),
        (9010, BENCHMARK_ITEMS[4][1], None, None),
        (None, BENCHMARK_ITEMS[5][1], None, None),
    ]
    contaminated_rows = {row for row, *_ in brute_force(rows)}
    clean_df = drop_contaminated(documents(spark, rows), benchmark)
    assert "Python" not in get_query_plan(clean_df) and "Arrow" not in get_query_plan(
        clean_df
    )
    assert Counter(extract_document_rows(clean_df)) == Counter(
        row for row in rows if row not in contaminated_rows
    )


def test_shared_template_does_not_cause_candidate_explosion(spark, monkeypatch):
    template = generate_text(1, 30, "bb")
    items = [(n, f"{template} q{n} {generate_text(n, 12)}") for n in range(60)]
    items.append((60, f"{template} briefly"))
    rows = [(n, f"{template} {generate_text(n, 200, 'cc')}") for n in range(90)]
    rows += [
        (100 + n, f"{generate_text(n, 200, 'cc')} {text}") for n, text in items[:10]
    ]
    rows += [(200 + n, " ".join(items[n][1].split()[:-n])) for n in range(1, 12)]

    candidate_dfs = []
    original_candidates = contamination._candidates
    monkeypatch.setattr(
        contamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    actual_df = find_contamination(documents(spark, rows), benchmark).select(
        "doc_id", "item_id"
    )
    expected = [(row[0], item_id) for row, item_id, *_ in brute_force(rows, items)]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
    assert candidate_dfs[0].select(F.sum(F.size("items"))).first()[0] <= 2 * len(rows)


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, "word")]), benchmark.limit(0)).count()
        == 1
    )


def test_longer_items_need_shorter_document_signatures(spark):
    depths = (
        ContainmentConfig().document_depth(lit(40), lit(item_size))
        for item_size in (10, 20, 30)
    )
    short_item_depth, medium_item_depth, long_item_depth = (
        spark.range(1).select(*depths).first()
    )
    assert short_item_depth > 3 * medium_item_depth > 9 * long_item_depth > 0
