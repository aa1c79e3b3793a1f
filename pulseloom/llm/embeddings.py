"""Cluster near-duplicate embeddings using an inverted multi-index.

Each distinct vector is assigned to one home cell and probes its nearest cells. The number of probes
is tuned against a brute-force search to reach the target recall. Most probes find no match, so they
are prefiltered with a compact sketch. The full vector is shuffled only to the cells where its
sketch could not rule out a link, and is compared exactly with the vectors assigned to those cells.

Matching pairs are never materialized. Each task returns a link count per vector and just enough
edges to preserve the connected components. Large cells are split into blocks, and each pair of
blocks (a tile) is one task. Dense clusters of near duplicates need no internal comparisons: vectors
within half the threshold angle of the centroid are all linked to each other, so they are only
counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from pulseloom.llm.columns import chance
from pulseloom.llm.multi_index import MultiIndex, l2_normalise, to_unit_vectors
from pulseloom.llm.sketches import Sketcher
from pulseloom.operators.columns import summarize
from pulseloom.operators.components import connected_components
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize, scratch_folder, write_table

_LINK_SCHEMA = "node bigint, other bigint, links bigint"
_NO_CLUSTER = 0
_CLUMP_SAMPLE, _SMALLEST_CLUMP = 2000, 20
_BATCH_ROWS = 2048
_FLOAT_BITS = 32


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the approximate neighbour search.

    Attributes:
        threshold: minimum cosine similarity for two vectors to be linked.
        target_recall: fraction of all true links that the search should find.
        cell_rows: target number of vectors per cell, used to size the index.
        sample_rows: maximum number of vectors used to fit the codebooks.
        recall_queries: number of sampled vectors used as brute-force queries to measure recall.
        block_rows: approximate maximum number of vectors on each side of a comparison.
        sketch_bits: bits per component in a sketch. Does not affect results. Higher values help
            when even unrelated vectors score within about 0.1 of the threshold.
    """

    threshold: float = 0.95
    target_recall: float = 0.97
    cell_rows: int = 32
    sample_rows: int = 20_000
    recall_queries: int = 1000
    block_rows: int = 1024
    sketch_bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        has_valid_ratios = 0 < self.threshold < 1 and 0 < self.target_recall <= 1
        if not has_valid_ratios or not 2 <= self.sketch_bits <= 8:
            raise ValueError(f"unusable settings: {self}")


@dataclass(frozen=True)
class _SearchPlan:
    """A fitted index, dense cluster centroids, the probe count (``visits``) and its recall."""

    index: MultiIndex
    dimension: int
    centres: np.ndarray
    visits: int
    recall: float


def find_embedding_duplicates(
    embeddings_df: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Find near duplicates, returning one row per row of ``embeddings_df(vec_id, embedding)``.

    ``n_links`` is the number of other rows found with cosine similarity at or above the threshold,
    ``component_id`` is the minimum ``vec_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. ``measured_recall`` is the same in every row. It counts only
    matches found by the sampled queries' own probes, and is 1 if brute force found no links.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A row with a null id is
    linked as usual, but is never kept or used as the minimum id. Empty input gives an empty result.
    """
    vector = col("embedding")
    # Use two hashes, since a single 64-bit hash would have collisions among billions of vectors.
    digest = struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b"))
    hashed_df = embeddings_df.select(
        "vec_id", vector, when(_is_valid_vector(vector), digest).alias("digest")
    )
    distinct_df = _write_scratch_table(
        summarize(
            hashed_df.where("digest IS NOT NULL"),
            ["digest", "embedding"],
            copies="count(*)",
            first_id="min(vec_id)",
        ).withColumn("node", monotonically_increasing_id())
    )
    plan = _plan_search(distinct_df, config)
    if plan is None:
        links_df = distinct_df.selectExpr("node", "node AS other", "0L AS links")
    else:
        links_df = materialize(_find_links(distinct_df, plan, config))
    joined_df = lookup_join(
        hashed_df.drop("embedding"),
        _summarise_components(distinct_df, links_df),
        ["digest"],
        "left",
    )
    return joined_df.withColumn(
        "component_id", expr("bigint(nvl(smallest, vec_id))")
    ).select(
        "vec_id",
        expr("nvl(n_links, 0) AS n_links"),
        "component_id",
        expr("nvl(vec_id = component_id, false) AS kept"),
        lit(plan.recall if plan else 1.0).alias("measured_recall"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return is_finite & exists(vector, lambda x: x != 0)


def _write_scratch_table(df: DataFrame) -> DataFrame:
    return write_table(df, scratch_folder(df.sparkSession, "embeddings"))


def _summarise_components(distinct_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component's ``smallest`` id for each linked ``digest``."""
    linked_df = materialize(
        distinct_df.drop("embedding")
        .join(summarize(links_df, ["node"], links="sum(links)"), "node", "left")
        .join(connected_components(links_df), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + nvl(links, 0) AS n_links",
            "nvl(component, node) AS component",
        )
        .where("n_links > 0")
    )
    min_ids_df = summarize(linked_df, ["component"], smallest="min(first_id)")
    return lookup_join(linked_df, min_ids_df, ["component"]).select(
        "digest", "n_links", "smallest"
    )


def _plan_search(
    distinct_df: DataFrame, config: CosineSearchConfig
) -> _SearchPlan | None:
    """Fit the index and find the minimum number of probes that reaches the target recall.

    The target must be met both for the queries' true neighbours and for synthetic neighbours at
    exactly the threshold, which are the hardest to find and may be too rare to occur in the sample.
    """
    count, dimension = distinct_df.selectExpr(
        "count(*)", "max(size(embedding))"
    ).first()
    if not count:
        return None
    sample_key = chance("digest", seed=config.seed)
    sampled_rows = distinct_df.where(sample_key <= config.sample_rows / count).orderBy(
        sample_key
    )
    sampled_rows = (
        sampled_rows.limit(config.sample_rows).select("node", "embedding").toArrow()
    )
    sample = to_unit_vectors(sampled_rows["embedding"], dimension)
    rng = np.random.default_rng(config.seed)
    index = MultiIndex.fit(sample, math.ceil(math.sqrt(count / config.cell_rows)), rng)

    queries = sample[: config.recall_queries]
    query_nodes = sampled_rows["node"].to_numpy()[: len(queries)]
    brute_force = partial(
        _count_exact_neighbours, index, queries, query_nodes, config.threshold
    )
    neighbour_counts = distinct_df.mapInArrow(
        brute_force, "query bigint, visits bigint, pairs bigint"
    )
    neighbour_counts = (
        summarize(neighbour_counts, ["query", "visits"], pairs="sum(pairs)")
        .toArrow()
        .sort_by("visits")
    )
    query_ids, probes_needed, pair_counts = (
        column.to_numpy() for column in neighbour_counts.columns
    )

    threshold_probes = _probes_needed_at_threshold(
        index, queries, config.threshold, rng
    )
    num_probes = int(
        np.quantile(threshold_probes, config.target_recall, method="higher")
    )
    recall = 1.0
    if len(pair_counts):
        # Weight queries equally, or one large group of near duplicates would mask all misses.
        weights = pair_counts / np.bincount(query_ids, pair_counts)[query_ids]
        min_probes = np.quantile(
            probes_needed, config.target_recall, weights=weights, method="inverted_cdf"
        )
        num_probes = max(num_probes, int(min_probes))
        recall = float(np.average(probes_needed <= num_probes, weights=weights))
    return _SearchPlan(
        index,
        dimension,
        _find_cluster_centroids(sample, config.threshold),
        num_probes,
        recall,
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _BATCH_ROWS)
            for offset in range(0, len(batch), _BATCH_ROWS)
        )


def _count_exact_neighbours(
    index: MultiIndex,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each query's exact neighbours, grouped by the number of probes needed to find them."""
    for batch in _split_batches(batches):
        vectors = to_unit_vectors(batch["embedding"], queries.shape[1])
        is_other_node = query_nodes[:, None] != batch["node"].to_numpy()
        is_neighbour = (queries @ vectors.T >= threshold) & is_other_node
        home_cells = index.nearest_cells(vectors, 1)[:, 0]
        for query_id in np.flatnonzero(is_neighbour.any(axis=1)):
            cells, pair_counts = np.unique(
                home_cells[is_neighbour[query_id]], return_counts=True
            )
            probes_needed = index.visits_to_reach(queries[query_id], cells)
            columns = {
                "query": np.full(len(cells), query_id),
                "visits": probes_needed,
                "pairs": pair_counts,
            }
            yield pa.record_batch(columns)


def _probes_needed_at_threshold(
    index: MultiIndex, queries: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the probes needed to match each query with a synthetic neighbour at the threshold.

    Either vector can find the other, so the minimum over both directions is used.
    """
    noise = rng.normal(size=queries.shape)
    orthogonal = l2_normalise(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal

    def count_probes(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        home_cells = index.nearest_cells(targets, 1)
        return np.concatenate(
            [index.visits_to_reach(*pair) for pair in zip(sources, home_cells)]
        )

    return np.minimum(
        count_probes(queries, neighbours), count_probes(neighbours, queries)
    )


def _find_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit-length centroids of the dense near-duplicate clusters in a sample."""
    sample = sample[:_CLUMP_SAMPLE]
    is_neighbour = sample @ sample.T >= threshold
    centroids = []
    while (sizes := is_neighbour.sum(axis=1)).max() >= _SMALLEST_CLUMP:
        members = np.flatnonzero(is_neighbour[sizes.argmax()])
        centroids.append(l2_normalise(sample[members].mean(axis=0)))
        is_neighbour[:, members] = False
    return np.reshape(centroids, (len(centroids), sample.shape[1]))


def _find_links(
    distinct_df: DataFrame, plan: _SearchPlan, config: CosineSearchConfig
) -> DataFrame:
    """Return edges from ``node`` to ``other``, whose ``links`` sum to each node's link count."""
    vectors_df = distinct_df.select("node", "copies", "embedding")
    sketcher = Sketcher(plan.dimension, config.sketch_bits)
    schema = (
        f"{vectors_df.schema.toDDL()}, cells array<bigint>, clump int, sketch binary"
    )
    index_vectors = partial(_place, plan, sketcher, config.threshold)
    indexed_df = _write_scratch_table(vectors_df.mapInArrow(index_vectors, schema))

    members_df = indexed_df.where(col("clump") != _NO_CLUSTER).select(
        "node", "copies", "clump"
    )
    clusters_df = summarize(
        members_df, ["clump"], other="min(node)", total="sum(copies)"
    )
    cluster_links_df = lookup_join(members_df, clusters_df, ["clump"]).selectExpr(
        "node", "other", "total - copies AS links"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, plan.dimension, config.threshold)

    # Use enough passes that the sketches shuffled in each are no larger than the full vectors.
    num_passes = math.ceil(plan.visits * config.sketch_bits / _FLOAT_BITS)
    tiles = _group_into_tiles(
        _find_candidate_probes(indexed_df, sketcher, config, num_passes),
        config.block_rows,
    )
    return tiles.applyInArrow(compare, _LINK_SCHEMA).union(cluster_links_df)


def _find_candidate_probes(
    indexed_df: DataFrame,
    sketcher: Sketcher,
    config: CosineSearchConfig,
    num_passes: int,
) -> DataFrame:
    """Return one row per vector and ``cell`` in which its sketch has a candidate match.

    Cells are prefiltered in ``num_passes`` passes, each of which frees its disk space for the next.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        home_rows, pair_mask = _split_tile_sides(tile)
        is_candidate_pair = pair_mask & sketcher.may_reach(
            tile["sketch"], home_rows, config.threshold
        )
        is_candidate = is_candidate_pair.any(axis=0)
        is_candidate[home_rows] |= is_candidate_pair.any(axis=1)
        return tile.select(["node", "cell"]).filter(is_candidate)

    pass_dfs = []
    for pass_index in range(num_passes):
        probes_df = _visits(
            indexed_df,
            f"filter(cells, cell -> cell % {num_passes} = {pass_index})",
            "sketch",
        )
        tiles = _group_into_tiles(probes_df, config.block_rows)
        pass_dfs.append(
            _write_scratch_table(
                tiles.applyInArrow(filter_candidates, "node bigint, cell bigint")
            )
        )
    candidate_cells_df = summarize(
        reduce(DataFrame.union, pass_dfs), ["node"], promising="collect_set(cell)"
    )
    candidates_df = materialize(
        lookup_join(indexed_df.drop("sketch"), candidate_cells_df, ["node"])
    )
    return _visits(candidates_df, "promising", "copies", "cells", "embedding")


def _visits(indexed_df: DataFrame, cells_expr: str, *extra_cols: str) -> DataFrame:
    """Explode the SQL array ``cells_expr`` into one row per ``cell``, keeping ``extra_cols``."""
    probes_df = indexed_df.withColumn("cell", explode(expr(cells_expr)))
    return probes_df.selectExpr(
        "node", "clump", "cell", "cell = cells[0] AS is_home", *extra_cols
    )


def _place(
    plan: _SearchPlan,
    sketcher: Sketcher,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Cosine of half the threshold angle, plus a small margin for rounding error.
    cluster_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in _split_batches(batches):
        vectors = to_unit_vectors(batch["embedding"], plan.dimension)
        cells = plan.index.nearest_cells(vectors, plan.visits)
        matching_ids = (vectors @ plan.centres.T >= cluster_threshold) * np.arange(
            1, len(plan.centres) + 1
        )
        cluster_ids = matching_ids.max(axis=1, initial=_NO_CLUSTER)
        batch = batch.append_column(
            "cells", pa.array(list(cells), pa.list_(pa.int64()))
        )
        batch = batch.append_column("clump", pa.array(cluster_ids, pa.int32()))
        yield batch.append_column("sketch", sketcher.encode(vectors))


def _group_into_tiles(probes_df: DataFrame, block_rows: int) -> GroupedData:
    """Split each cell's probes into blocks and group them by the block pairs to be compared."""
    block_counts_df = summarize(
        probes_df, ["cell", "clump"], parts=f"int(ceil(count(*) / {block_rows}))"
    )
    layouts_df = summarize(
        block_counts_df,
        ["cell"],
        layout="collect_list(struct(clump, parts))",
        is_plain=f"bool_and(clump = {_NO_CLUSTER} AND parts = 1)",
    )
    non_default_layouts_df = layouts_df.where("NOT is_plain").select("cell", "layout")
    layout_expr = f"nvl(layout, array(struct({_NO_CLUSTER} AS clump, 1 AS parts)))"
    block_expr = "array(clump, pmod(hash(node), map_from_entries(layout)[clump]))"
    partners_expr = f"""flatten(transform(
        filter(layout, kind -> clump = {_NO_CLUSTER} OR kind.clump != clump),
        kind -> transform(sequence(0, kind.parts - 1), part -> array(kind.clump, part))
    ))"""
    return (
        lookup_join(probes_df, non_default_layouts_df, ["cell"], "left")
        .withColumn("layout", expr(layout_expr))
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            *probes_df.drop("clump").columns,
            "least(block, partner) AS lower_block",
            "greatest(block, partner) AS upper_block",
            "CASE WHEN block < partner THEN -1 WHEN block > partner THEN 1 ELSE 0 END AS side",
        )
        .groupBy("cell", "lower_block", "upper_block")
    )


def _split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in their home cell, and a mask of the rows to compare each with.

    Each is compared with all rows of the opposite block, or all other rows in a single-block tile.
    """
    side = tile["side"].to_numpy()
    home_rows = np.flatnonzero(tile["is_home"].to_numpy())
    pair_mask = side[home_rows, None] == -side
    pair_mask[np.arange(len(home_rows)), home_rows] = False
    return home_rows, pair_mask


def _compare_tile(tile: pa.Table, dimension: int, threshold: float) -> pa.Table:
    """Compare a tile's vector pairs by exact cosine similarity and return edges and link counts."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    vectors = to_unit_vectors(tile["embedding"], dimension)
    home_cells = cells[:, 0]
    home_rows, pair_mask = _split_tile_sides(tile)
    is_link = pair_mask & (vectors[home_rows] @ vectors.T >= threshold)

    link_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for i in np.flatnonzero(is_link.any(axis=1)):
        home_row = home_rows[i]
        neighbours = np.flatnonzero(is_link[i])
        # Vectors that probe each other's home cells are compared twice. Count the pair only in
        # the home cell of the larger node id.
        is_mutual = np.isin(home_cells[neighbours], cells[home_row])
        neighbours = neighbours[~is_mutual | (nodes[neighbours] < nodes[home_row])]
        link_counts[home_row] += copies[neighbours].sum()
        link_counts[neighbours] += copies[home_row]
        components[np.isin(components, components[neighbours])] = components[home_row]
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "other": nodes[components[linked_rows]],
            "links": link_counts[linked_rows],
        }
    )
