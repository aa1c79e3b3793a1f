"""Find benchmark items inside documents by MinHash containment, with built-in functions only.

A signature is the smallest hashes of a text's shingles, the single-permutation form of MinHash. An
item that lies wholly inside a long document has a Jaccard similarity near zero with it, so no one
signature length suits all sizes. As in Zhu et al., "LSH Ensemble" (2016), items and documents are
therefore partitioned by size, and the bounds of two partitions turn the containment threshold into
the depth to which signatures are compared. A document and an item whose signatures share a hash
within that depth are a candidate, and the shingles themselves decide.

The smallest hash that a true pair shares is what finds it. Half of the permitted miss rate goes to
its not being in the item's signature, and half to its lying too deep in the document's.

Items made from one template share its shingles, which would pair each of them with every document
that has the template. Such stock shingles are taken as present and left out of the signatures, so
the search is for the rest that a document needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from pulseloom.functions.evaluation import let
from pulseloom.llm.columns import pack_row, text_or_empty, unpack_row
from pulseloom.operators.columns import summarize, with_columns_once
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize

# Case and punctuation are ignored, since they rarely survive copying.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sizes within one partition differ by less than this factor.
_PARTITION_RATIO = 1.25


@dataclass(frozen=True)
class ContainmentConfig:
    """When a document counts as containing an item.

    Attributes:
        shingle_words: the words in a shingle. A shorter text is one shingle.
        threshold: the least share of an item's distinct shingles that the document must have.
        miss_rate: the most that the chance of overlooking such a pair may be.
        stock_items: a shingle that more items share is stock. The miss rate holds for any value.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    stock_items: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"unusable settings: {self}")

    def required(self, item_size: Column) -> Column:
        """How many shingles of an item of this size a document must have."""
        return greatest(ceil(item_size * self.threshold - 1e-9), lit(1))

    def item_depth(self, item_size: Column, needed: Column) -> Column:
        """The length of an item's signature: so long that not all of it is likely to be absent."""
        absent = greatest(1 - needed / item_size, lit(self.miss_rate / 2))
        likely_enough = ceil(math.log(self.miss_rate / 2) / ln(absent))
        return least(item_size - needed + 1, likely_enough).cast("int")

    def document_depth(
        self, document_partition: Column, item_partition: Column
    ) -> Column:
        """How deep into a document's signature the smallest shared hash may lie."""
        most_shingles = F.pow(_PARTITION_RATIO, document_partition + 1)
        fewest_shared = ceil(F.pow(_PARTITION_RATIO, item_partition))
        share = 1 - F.pow(self.miss_rate / 2, 1 / fewest_shared)
        return ceil(most_shingles * share).cast("int")

    def shingles(self) -> Column:
        """The distinct shingles of ``text``."""
        return self._distinct(partial(concat_ws, " "))

    def sorted_hashes(self) -> Column:
        """Their hashes, smallest first."""
        return sort_array(self._distinct(xxhash64))

    def _distinct(self, combine: Callable[..., Column]) -> Column:
        def of_words(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(F.size(words) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts, lambda at: combine(*(get(words, at + n) for n in offsets))
            )

        words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
        return array_distinct(let(words, of_words))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """One row for each document and each item of ``benchmark(item_id, text)`` that it contains.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and
    ``containment``. Texts that are null or have no word neither contain nor are contained. Ids may
    be null. A repeated document is reported each time and a repeated item once. If either table is
    empty, so is the result.
    """
    return _find_verified_pairs(documents, benchmark, search).drop("document")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """The rows of ``documents``, unchanged, that :func:`find_contamination` does not report."""
    found = (
        _find_verified_pairs(documents, benchmark, search)
        .select("doc_id", "document")
        .distinct()
    )
    keyed = pack_row(documents, doc_id=col("doc_id"), document=_document_key())
    return unpack_row(lookup_join(keyed, found, ["doc_id", "document"], "left_anti"))


def _document_key() -> Column:
    """Tells apart rows that share an id, and spreads copies of one text over tasks."""
    return xxhash64("doc_id", "text")


def _size_partition(size: Column) -> Column:
    return floor(log(_PARTITION_RATIO, size)).cast("int")


def _shingle_benchmark_items(
    benchmark: DataFrame, search: ContainmentConfig
) -> DataFrame:
    return materialize(
        benchmark.where(text_or_empty().rlike(_WORD_PATTERN))
        .select("item_id", "text")
        .distinct()
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            search.shingles().alias("wanted"),
            search.sorted_hashes().alias("hashes"),
        )
    )


def _find_verified_pairs(
    documents: DataFrame, benchmark: DataFrame, search: ContainmentConfig
) -> DataFrame:
    items = _shingle_benchmark_items(benchmark, search)
    texts = documents.select("doc_id", "text", _document_key().alias("document"))
    suspects = lookup_join(texts, _candidates(texts, items, search), ["document"])
    pairs = suspects.select(
        "doc_id", "document", "items", search.shingles().alias("held")
    ).select("doc_id", "document", "held", explode("items").alias("item"))
    compared = with_columns_once(
        lookup_join(pairs, items.drop("hashes"), ["item"]),
        {
            "shared_shingles": F.size(array_intersect("held", "wanted")),
            "item_shingles": F.size("wanted"),
        },
    )
    contained = compared.where(
        col("shared_shingles") >= search.required(col("item_shingles"))
    )
    return contained.selectExpr(
        "document",
        "doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def _build_item_index(items: DataFrame, search: ContainmentConfig) -> DataFrame:
    """Each ``hash`` of each item's signature, partitioned by how many shingles must be shared."""
    held = items.select("item", explode("hashes").alias("hash"))
    holders = summarize(held, ["hash"], holders="count(*)")
    stock = summarize(
        lookup_join(held, holders.where(col("holders") > search.stock_items), ["hash"]),
        ["item"],
        stock="sort_array(collect_list(struct(holders, hash)), false).hash",
    )
    size, needed = F.size("hashes"), col("needed")
    # One shingle at least must be left to search for, so the commonest are granted first.
    granted = F.slice(
        expr("nvl(stock, array())"), 1, (search.required(size) - 1).cast("int")
    )
    sought = items.join(stock, "item", "left").select(
        "item",
        (search.required(size) - F.size(granted)).alias("needed"),
        sort_array(array_except("hashes", granted)).alias("hashes"),
    )
    return sought.select(
        "item",
        _size_partition(needed).alias("item_partition"),
        explode(F.slice("hashes", 1, search.item_depth(size, needed))).alias("hash"),
    )


def _candidates(
    texts: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """The ``items`` whose signatures meet that of each ``document``."""
    index = materialize(_build_item_index(items, search))
    size = F.size("hashes")
    (shortest,) = index.selectExpr("nvl(min(item_partition), 0)").first()
    hashed = texts.select("document", search.sorted_hashes().alias("hashes"))
    signature = F.slice(
        "hashes", 1, search.document_depth(col("partition"), lit(shortest))
    )
    probes = hashed.withColumn("partition", _size_partition(size)).select(
        "document", "partition", posexplode(signature).alias("depth", "hash")
    )
    is_within_depth = col("depth") < search.document_depth(
        col("partition"), col("item_partition")
    )
    meetings = lookup_join(probes, index, ["hash"]).where(is_within_depth)
    return summarize(meetings, ["document"], items="collect_set(item)")
