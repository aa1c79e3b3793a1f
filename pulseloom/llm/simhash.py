"""Group near-duplicate documents by their SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi et al., 2012). Two fingerprints within a small
Hamming distance are closer still in at least one segment, so each fingerprint probes a small
Hamming ball around every segment, and the candidates are verified against the full distance.

Fingerprints are deduplicated before the search. In oversized buckets, pairwise comparison is
replaced by linking fingerprints through shared midpoints in Hamming space. This is still exact, and
its cost is linear in the bucket size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from pulseloom.llm.columns import pack_row, unpack_row
from pulseloom.llm.texts import map_bytes
from pulseloom.operators.columns import summarize
from pulseloom.operators.components import connected_components
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
# Maximum number of hashes whose bits can be summed without overflowing 16-bit counters.
_MAX_ACCUMULATOR_ROWS = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        max_distance: maximum Hamming distance between linked fingerprints.
        segments: number of hash tables. Each segment should have roughly log2(document count)
            bits.
        bucket_limit: maximum bucket size for pairwise comparison. Only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    bucket_limit: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= _FINGERPRINT_BITS
        ):
            raise ValueError(f"unusable settings: {self}")

    def fingerprint(self, text: Column) -> Column:
        """Compute the SimHash: a bitwise majority vote over the XXH64 hashes of the shingles.

        Repeated shingles count each time, and tied bits are zero. Text is split on ASCII whitespace
        and only A-Z are lowercased. A text with no words has fingerprint zero.
        """
        return map_bytes(
            text, lambda texts: list(map(self._fingerprint_of, texts)), "bigint"
        )

    def _fingerprint_of(self, text: bytes) -> int:
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _MAX_ACCUMULATOR_ROWS):
            bits = np.unpackbits(
                hashes[start : start + _MAX_ACCUMULATOR_ROWS].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return a ``(segment_mask, flip_mask)`` pair for each bucket to probe."""
        radius, remainder = divmod(self.max_distance, self.segments)
        probes = []
        for segment in range(self.segments):
            bits = range(
                _FINGERPRINT_BITS * segment // self.segments,
                _FINGERPRINT_BITS * (segment + 1) // self.segments,
            )
            # Pigeonhole principle: a pair outside every segment's radius exceeds max_distance.
            flip_masks = _hamming_ball_masks(
                bits, radius if segment <= remainder else radius - 1
            )
            probes += [(_bit_mask(bits), flip_mask) for flip_mask in flip_masks]
        return probes


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its IDs are null. Null and empty texts have fingerprint zero and are matched like any other
    text. Rows that share an ID are each grouped by their own text. Empty input returns an empty
    result.
    """
    return _assign_components(documents, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, with the smallest ``doc_id``."""
    key_columns = ["doc_id", "text_hash"]
    group_members = _assign_components(documents, config).where("group_size > 1")
    dedup_decisions = materialize(
        summarize(
            group_members,
            key_columns,
            stays="bool_or(doc_id <=> component_id AND text_hash = first_hash)",
            repeats="count(*)",
        )
    )
    keyed = pack_row(documents, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    excluded_keys = dedup_decisions.where("NOT stays OR repeats > 1").select(
        *key_columns
    )
    deduplicated = lookup_join(keyed, excluded_keys, key_columns, "left_anti")
    repeated_keys = dedup_decisions.where("stays AND repeats > 1").select(*key_columns)
    if repeated_keys.count():
        representatives = lookup_join(
            keyed, repeated_keys, key_columns, "left_semi"
        ).dropDuplicates(key_columns)
        deduplicated = deduplicated.union(representatives)
    return unpack_row(deduplicated)


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(node, other)`` edges between ``fingerprint`` values within ``max_distance``.

    The edges may omit some matching pairs, but yield the same connected components as the full set.
    """
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    probes_sql = ", ".join(
        f"struct({segment_mask}L, {flip_mask}L)"
        for segment_mask, flip_mask in config.probes()
    )
    probes = (
        distinct_fingerprints.selectExpr(
            "fingerprint", f"inline(array({probes_sql})) AS (mask, flip)"
        )
        # Matching is symmetric, so each pair only needs to be probed in one direction.
        .where("((fingerprint & mask) ^ flip) <= (fingerprint & mask)").selectExpr(
            "fingerprint",
            "(fingerprint & mask) ^ flip AS bucket",
            "flip = 0 AS is_entry",
        )
    )
    bucket_stats = summarize(
        probes, ["bucket"], load="count(*)", is_filled="bool_or(is_entry)"
    )
    candidate_buckets = bucket_stats.where("is_filled AND load > 1").select(
        "bucket", "load"
    )
    candidates = materialize(lookup_join(probes, candidate_buckets, ["bucket"]))
    is_oversized = col("load") > config.bucket_limit
    pairwise_edges = _link_within_buckets(
        candidates.where(~is_oversized), config.max_distance
    )
    return pairwise_edges.union(
        _link_via_midpoints(candidates.where(is_oversized), config.max_distance)
    )


def _link_within_buckets(candidates: DataFrame, max_distance: int) -> DataFrame:
    buckets = summarize(
        candidates,
        ["bucket"],
        entries="collect_list(IF(is_entry, fingerprint, NULL))",
        seekers="collect_list(fingerprint)",
    )
    neighbours_sql = f"filter(entries, entry -> bit_count(entry ^ node) BETWEEN 1 AND {max_distance})"
    queries = buckets.selectExpr("explode(seekers) AS node", "entries")
    return queries.selectExpr("node", f"explode({neighbours_sql}) AS other")


def _link_via_midpoints(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within half of ``max_distance`` of a midpoint to one of them, the hub."""
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks_sql = ", ".join(
        f"{flip_mask}L"
        for flip_mask in _hamming_ball_masks(range(_FINGERPRINT_BITS), outer_radius)
    )
    midpoints = (
        candidates.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"explode(array({flip_masks_sql})) AS flip")
        .withColumn("midpoint", expr("fingerprint ^ flip"))
    )
    midpoint_groups = summarize(
        midpoints,
        ["midpoint"],
        hub=f"min(IF(bit_count(flip) <= {inner_radius}, fingerprint, NULL))",
        nodes="collect_list(fingerprint)",
    )
    return midpoint_groups.selectExpr(
        "explode(array_remove(nodes, hub)) AS node", "hub AS other"
    )


def _assign_components(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprints = materialize(
        documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            config.fingerprint(col("text")).alias("fingerprint"),
        )
    )
    components = connected_components(link_fingerprints(fingerprints, config))
    with_components = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    ).withColumn("component", coalesce("component", "fingerprint"))
    groups = summarize(
        with_components,
        ["component"],
        group_size="count(*)",
        first="min(struct(doc_id IS NULL, doc_id, text_hash))",
    )
    duplicate_groups = groups.where("group_size > 1").selectExpr(
        "component",
        "group_size",
        "first.doc_id AS first_id",
        "first.text_hash AS first_hash",
    )
    with_groups = lookup_join(with_components, duplicate_groups, ["component"], "left")
    return with_groups.withColumn("component_id", coalesce("first_id", "doc_id"))


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return [
        _bit_mask(flipped_bits)
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    ]
