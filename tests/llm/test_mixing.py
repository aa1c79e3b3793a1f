"""Source mixing meets its targets exactly as a full sort would, and mixes nest across budgets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from pulseloom.llm.columns import draw
from pulseloom.llm.mixing import plan_mixes, assign_cyclic_weights
from tests.llm.corpus import documents, make_edge_case_rows, extract_document_rows
from tests.support import get_query_plan


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_thresholds_select_closest_prefix_and_nest_across_budgets(spark, either_scale):
    corpus = spark.range(9000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', concat('s', id % 4)) AS source",
        "id % 41 AS tokens",
    )
    weights = make_weights_df(spark, hot=1.0, s0=1.0, s1=2.0, s2=30.0)
    previous_copies = Counter()
    budgets = [0.1, 0.5, 1.2]
    for budget, mix in zip(
        budgets, plan_mixes(corpus, weights, budgets, 2.5, col("tokens"))
    ):
        rows = mix.with_copies(corpus).orderBy(draw("doc_id")).collect()
        targets = {row.source: row.target for row in rows}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(row.tokens for row in rows)
        )
        assert targets["s3"] == 0 and targets["hot"] == pytest.approx(targets["s0"])
        for source, target in targets.items():
            source_rows = [row for row in rows if row.source == source]
            assert target <= 2.5 * source_rows[0].source_size
            prefix_sums = accumulate((row.tokens for row in source_rows * 3), initial=0)
            sampled_tokens = sum(row.tokens * row.copies for row in source_rows)
            assert abs(sampled_tokens - target) == min(
                abs(total - target) for total in prefix_sums
            )
        current_copies = Counter({row.doc_id: row.copies for row in rows})
        assert previous_copies <= current_copies
        previous_copies = current_copies


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    corpus = documents(
        spark, [(n, "w", None, s) for n, s in enumerate("a" * 5 + "b" * 25 + "c" * 70)]
    )
    feasible_mix, capped_mix = plan_mixes(
        corpus, make_weights_df(spark, a=1.0, b=1.0, c=1.0), [1.2, 5.0]
    )
    assert {q.source: q.target for q in feasible_mix.quotas.collect()} == {
        "a": 10,
        "b": 50,
        "c": 60,
    }
    assert capped_mix.apply(corpus).count() == 200


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    corpus = documents(
        spark, [(n, "w", None, s) for n, s in enumerate([None, "é", "b", "B", "", "b"])]
    )
    weights = dict(assign_cyclic_weights(corpus, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [], make_edge_case_rows()[:3]],
    ids=["odd", "none", "blank"],
)
def test_apply_replicates_rows_unchanged_without_sorting(spark, rows):
    corpus = documents(spark, rows)
    (mix,) = plan_mixes(corpus, assign_cyclic_weights(corpus, (3, 1, 2)), [1.5])
    expected = Counter()
    for *row, _, _, copies in extract_document_rows(
        mix.with_copies(corpus), ["source_size", "target", "copies"]
    ):
        assert 0 <= copies <= 2
        expected[tuple(row)] += copies
    assert expected.keys() == set(rows)
    mixed_df = mix.apply(corpus)
    assert "Sort" not in get_query_plan(mixed_df)
    assert Counter(extract_document_rows(mixed_df)) == expected
