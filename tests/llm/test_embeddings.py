"""Test multi-index cell ranking, and embedding deduplication against an exact all-pairs search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pulseloom.llm.embeddings import CosineSearchConfig, find_embedding_duplicates
from pulseloom.llm.multi_index import MultiIndex, l2_normalise
from pulseloom.llm.sketches import Sketcher
from tests.llm.corpus import CONFLICTING_COLUMNS, compute_component_ids


def collect_embedding_groups(spark, ids, vectors, config=CosineSearchConfig()):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"])).repartition(
        3
    )
    df = df.select(
        "*", *(lit(0).alias(name) for name in (*CONFLICTING_COLUMNS, "kept", "n_links"))
    )
    return find_embedding_duplicates(df, config).orderBy("vec_id").collect()


def compute_exact_adjacency(vectors):
    unit_vectors = l2_normalise(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_traversal_visits_cells_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    ranking = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    for count in (1, 3, 25):
        assert (index.nearest_cells(vectors, count) == ranking[:, :count]).all()
    assert index.visits_to_reach(vectors[0], ranking[0]).tolist() == list(range(1, 26))


def apply_sketch_filter(vectors, bits):
    sketcher = Sketcher(vectors.shape[1], bits)
    return sketcher.may_reach(
        sketcher.encode(l2_normalise(vectors)), np.arange(len(vectors)), 0.95
    )


@pytest.mark.parametrize("bits", [2, 3, 4, 8])
@pytest.mark.parametrize("dimension", [1, 2, 7, 64, 769])
def test_sketch_filter_has_no_false_negatives(dimension, bits):
    rng = np.random.default_rng(dimension)
    shape = (150, dimension)
    originals = l2_normalise(
        np.vstack([rng.normal(size=shape), rng.standard_cauchy(shape)])
    )
    perturbed = originals + 0.32 * l2_normalise(rng.normal(size=originals.shape))
    vectors = np.vstack([originals, perturbed])
    adjacency = compute_exact_adjacency(vectors)
    assert adjacency.sum() > 200 and apply_sketch_filter(vectors, bits)[adjacency].all()


def test_sketches_are_compact_and_prune_unrelated_vectors():
    vectors = np.random.default_rng(3).normal(size=(500, 64))
    assert (apply_sketch_filter(vectors, 4) == np.eye(500, dtype=bool)).all()
    assert len(Sketcher(64, 4).encode(l2_normalise(vectors))[0].as_py()) == 33


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 32))
    vectors = np.concatenate(
        [originals, originals + rng.normal(0, 0.31, originals.shape)]
    )
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert 500 < expected.sum() < 2500
    rows = collect_embedding_groups(spark, range(3000), list(vectors))
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert rows[0].measured_recall >= 0.97


def test_counts_are_exact_for_skewed_input_with_dense_cluster(spark, either_scale):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=16)
    cluster = centroid + rng.normal(size=(150, 16)) * rng.uniform(0.02, 0.3, (150, 1))
    background = rng.normal(size=(240, 16))
    vectors = np.concatenate(
        [background, cluster, cluster[:20], 3 * background[:20], background[:20]]
    )
    adjacency = compute_exact_adjacency(vectors)
    ids = list(range(len(vectors)))
    config = CosineSearchConfig(target_recall=1.0, block_rows=40)
    component_ids = compute_component_ids(ids, lambda i, j: adjacency[i, j])
    assert [
        tuple(row)
        for row in collect_embedding_groups(spark, ids, list(vectors), config)
    ] == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n, 1.0)
        for n in ids
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-300, 0]),
        (22, [0, 1.0]),
    ]
    rows = collect_embedding_groups(
        spark, *zip(*enumerate(invalid_vectors), *valid_rows)
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 22)]
    duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert Counter(row[:4] for row in rows) == Counter(singletons + duplicates)


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_empty_and_single_row_inputs(spark, vectors):
    rows = collect_embedding_groups(spark, range(len(vectors)), vectors)
    assert [row[:4] for row in rows] == [(0, 0, 0, True)] * len(vectors)
