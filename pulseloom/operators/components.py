"""Connected components of a graph whose nodes are 64-bit ids.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each iteration shortens all paths by a constant factor and never
increases the edge count. Neighbours are only ever aggregated to their minimum, so nodes with
millions of them are not a bottleneck. Between iterations, each task also contracts the edges in its
own partition, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import salted_join
from pulseloom.storage import materialize
from pulseloom.tuning import LINKS_PER_TASK


def build_edges_by_shared_keys(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with equal ``keys``. Null keys produce no edges.

    Each node is linked only to the minimum id in its group, which gives the same connectivity as
    linking all pairs.
    """
    id_bounds = summarize(
        df, keys, other=f"min({node_col})", highest=f"max({node_col})"
    )
    return (
        salted_join(df, id_bounds.dropna().where("other < highest"), keys)
        .where(f"{node_col} != other")
        .selectExpr(f"{node_col} AS node", "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum id in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Nodes with only self-loops are omitted.
    """
    oriented_edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    star_edges = _contract_within_partitions(oriented_edges)
    while not _has_converged(star_edges):
        star_edges = _contract_within_partitions(_small_star(_large_star(star_edges)))
    roots = star_edges.selectExpr("other AS node", "other").distinct()
    return star_edges.union(roots).withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["node"], lowest="min(other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = salted_join(edges, min_neighbours, ["other"], "left")
    return joined.selectExpr("node", "nvl(lowest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    return salted_join(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr("stack(2, node, 1, 0, other, 0, 1) AS (id, down, up)")
    return (
        summarize(endpoints, ["id"], ways="sum(down) + max(up)")
        .where("ways > 1")
        .isEmpty()
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract the edges of each partition into stars.

    Larger partitions contract further, so they are first coalesced up to the per-task edge limit.
    """
    max_edges = LINKS_PER_TASK.of(edges.sparkSession)
    edges = materialize(edges.distinct())
    coalesced = edges.coalesce(edges.count() // max_edges + 1)
    return materialize(
        coalesced.mapInArrow(
            partial(_contract_in_chunks, max_edges), "node bigint, other bigint"
        )
    )


def _contract_in_chunks(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return star edges with the same connectivity as ``edges``, using vectorised union-find."""
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = ids != ids[root]
    return pa.record_batch({"node": ids[is_leaf], "other": ids[root][is_leaf]})
