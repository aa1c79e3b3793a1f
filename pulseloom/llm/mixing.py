"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each document has a sampling hash of its id, the ``draw`` column. A source is repeated for as many
full epochs as fit in its target, and documents whose hash is below the source's threshold are
included once more. Thresholds come from a histogram of sizes by source and hash prefix. Only the
bucket containing the target is refined with further bits, until it holds a single document.

Hashes do not depend on the budget, so mixes are nested: a smaller budget selects a subset of what a
larger one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from pulseloom.llm.columns import (
    SAMPLING_HASH_BITS,
    pack_row,
    draw,
    text_or_empty,
    unpack_row,
    word_count,
)
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import join_null_safe, lookup_join
from pulseloom.operators.ordered import OrderedGroups
from pulseloom.storage import materialize

_BUCKET_BITS = 10
_BUCKET_AGGREGATES = {
    "size": "sum(size)",
    "lowest": "min(draw)",
    "highest": "max(draw)",
}


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for one budget.

    Attributes:
        quotas: one row per ``source``, with its ``source_size``, ``target``, number of full
            ``epochs``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    quotas: DataFrame
    seed: int

    def with_copies(self, documents_df: DataFrame) -> DataFrame:
        """Add or replace the ``copies``, ``source_size`` and ``target`` columns."""
        return unpack_row(
            self._counted(documents_df), "source_size", "target", "copies"
        )

    def apply(self, documents_df: DataFrame) -> DataFrame:
        """Return each row, unchanged, once for each of its copies in the mix."""
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return unpack_row(self._counted(documents_df).select("row", repeats))

    def _counted(self, documents_df: DataFrame) -> DataFrame:
        hashed_df = pack_row(
            documents_df, source=col("source"), draw=draw("doc_id", seed=self.seed)
        )
        copies = expr("nvl(epochs + IF(draw < threshold, 1, 0), 0)")
        return lookup_join(hashed_df, self.quotas, ["source"], "left").withColumn(
            "copies", copies
        )


def plan_mixes(
    documents_df: DataFrame,
    weights_df: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> list[MixPlan]:
    """Build one :class:`MixPlan` per budget in a single pass over ``documents_df``.

    The sampled size of each source is within half a document of its target. A null source is
    treated as its own source. Within a source, rows with the same ``doc_id`` (including null) get
    the same number of copies and count as one document. A null text or size counts as size 0.
    Empty input gives empty mixes.

    Args:
        weights_df: ``source`` and ``weight``. Sources without a positive weight are excluded.
        budgets: mix sizes, as multiples of the total size of all documents.
        max_epochs: cap on each target, as a multiple of its source's size. The excess is
            redistributed among the other sources by weight.
        size: token count of a document. Defaults to its word count.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError("give budgets of 0 or more, and a positive max_epochs")
    size = word_count(text_or_empty()) if size is None else size
    doc_sizes_df = materialize(
        documents_df.select(
            "source",
            draw("doc_id", seed=seed).alias("draw"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
        )
    )
    source_sizes_df = summarize(doc_sizes_df, ["source"], source_size="sum(size)")
    source_weights_df = summarize(weights_df, ["source"], weight="sum(double(weight))")
    sources_df = materialize(
        join_null_safe(
            source_sizes_df, source_weights_df, ["source"], "left"
        ).withColumns(
            {
                "weight": expr("greatest(weight, 0D)"),
                "cap": col("source_size") * max_epochs,
            }
        )
    )
    allocation_dfs = (
        _allocate_budget(sources_df, budget).withColumn("budget", lit(index))
        for index, budget in enumerate(budgets)
    )
    targets_df = reduce(DataFrame.unionByName, allocation_dfs)
    quotas_df = join_null_safe(
        targets_df,
        _find_sampling_thresholds(doc_sizes_df, targets_df),
        ["source", "budget"],
        "left",
    )
    columns = (
        "source",
        "source_size",
        "target",
        "epochs",
        "nvl(threshold, 0) AS threshold",
    )
    return [
        MixPlan(quotas_df.where(col("budget") == index).selectExpr(*columns), seed)
        for index in range(len(budgets))
    ]


def assign_cyclic_weights(
    documents_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    sources_df = documents_df.selectExpr(
        "0 AS all", "int(source IS NULL) AS is_last", "source"
    )
    ranked_df = OrderedGroups.of(
        sources_df.distinct(), ["all"], ["is_last", "source"]
    ).numbered("rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source", get(lit(list(map(float, weights))), weight_index).alias("weight")
    )


def _allocate_budget(sources_df: DataFrame, budget: float) -> DataFrame:
    """Allocate a budget by weight. ``wanted`` is the remainder of a target after full epochs."""
    target = least("cap", col("weight") * _solve_size_per_weight(sources_df, budget))
    return (
        sources_df.select("source", "source_size", target.alias("target"))
        .withColumn("epochs", expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .withColumn("wanted", expr("target - epochs * source_size"))
    )


def _solve_size_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Increase the size allocated per unit of weight until no further source reaches its cap."""
    size_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to ``wanted``."""
    doc_sizes_df = doc_sizes_df.where("size > 0")
    remainders_df = targets_df.where("wanted > 0")
    boundaries_df = remainders_df.selectExpr(
        "source", "budget", "0L AS bucket", "wanted"
    )
    for shift in range(SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries_df = materialize(
            _refine_boundary_buckets(doc_sizes_df, boundaries_df, shift)
        )
        if not boundaries_df.where("lowest < highest").count():
            break
    return boundaries_df.selectExpr(
        "source", "budget", "lowest + IF(2 * wanted > size, 1, 0) AS threshold"
    )


def _refine_boundary_buckets(
    doc_sizes_df: DataFrame, boundaries_df: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the child where the running size exceeds ``wanted``."""
    parents_df = boundaries_df.selectExpr(
        "source", "budget", "bucket AS parent", "wanted"
    )
    bucket = shiftright("draw", shift)
    bucketed_df = doc_sizes_df.withColumns(
        {"bucket": bucket, "parent": shiftright(bucket, _BUCKET_BITS)}
    )
    boundary_docs_df = lookup_join(bucketed_df, parents_df, ["source", "parent"])
    histogram_df = summarize(
        boundary_docs_df, ["source", "budget", "wanted", "bucket"], **_BUCKET_AGGREGATES
    )
    running_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remaining_df = histogram_df.withColumn(
        "wanted", col("wanted") - (running_size - col("size"))
    )
    return remaining_df.where("wanted >= 0 AND wanted < size")
