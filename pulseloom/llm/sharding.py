"""Range-partition records into shards of near-equal size, using only built-in functions.

Keys are sampled with probability proportional to their size, and the sample quantiles become the
boundaries of many small ranges. Exact range sizes are then computed, and oversized ranges are
resampled and split again. Consecutive ranges form a shard. Sorting only happens within a range, so
a shard can be far larger than a single task could handle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pulseloom.llm.columns import pack_row, chance, text_or_empty, unpack_row
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.operators.ordered import slice_index
from pulseloom.storage import materialize

_SAMPLES_PER_RANGE = 12


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus one separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Shuffle documents by text hash with :func:`assign_shards`, keeping equal texts together."""
    return assign_shards(
        documents, num_shards, xxhash64("text"), col("doc_id"), stored_size()
    )


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column,
    tie_breaker: Column,
    size: Column,
    tolerance: float = 0.02,
    max_range_size: int = 1 << 30,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the contiguous 0-based index within the shard.

    Shards and slots are ordered by ``key`` and then ``tie_breaker``, both integers or strings, with
    nulls first. Records with the same key stay in one shard unless their total size exceeds both
    the range size limit and the largest record. Records that also share ``tie_breaker`` always stay
    together and get consecutive slots. A size that is null or below 1 counts as 1. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input returns an empty result.

    Args:
        tolerance: allowed deviation from the mean shard size, as a fraction of the mean, in
            addition to the size of any group of records that cannot be split.
        max_range_size: approximate upper bound on the size of a range, the unit of sorting. The
            boundaries and sample collected to the driver scale with the number of ranges, not the
            number of records.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    keyed = pack_row(
        records,
        key=struct(key.alias("major"), tie_breaker.alias("minor")),
        size=greatest(size.cast("bigint"), lit(1)),
    )
    sizes = materialize(keyed.select("key.*", "size"))
    total_size, max_record_size = sizes.selectExpr(
        "nvl(sum(size), 1)", "nvl(max(size), 1)"
    ).first()
    size_limit = min(tolerance * total_size / num_shards, max_range_size)
    boundaries, range_stats = _split_into_ranges(
        _build_atomic_units(sizes, max(size_limit, max_record_size)), size_limit
    )
    shard_ids, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, num_shards, total_size
    )

    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded = _with_range(keyed, boundaries).withColumns(
        {
            "shard": _lookup_by_range(shard_ids).cast("int"),
            "slot": _lookup_by_range(slot_offsets) + index_in_range,
        }
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_atomic_units(sizes: DataFrame, skew_threshold: float) -> DataFrame:
    """Aggregate to one row per key, or one per tie-breaker value for keys above the threshold."""
    skewed_keys = summarize(sizes, ["major"], weight="sum(size)").where(
        col("weight") > skew_threshold
    )
    units = lookup_join(sizes, skewed_keys, ["major"], "left").selectExpr(
        "struct(major, IF(weight IS NULL, NULL, minor) AS minor) AS key", "size"
    )
    return materialize(summarize(units, ["key"], size="sum(size)", records="count(*)"))


def _split_into_ranges(
    units: DataFrame, size_limit: float
) -> tuple[list[str], list[Row]]:
    """Split until no range is oversized, then return the JSON boundaries and range statistics."""
    boundaries: list[str] = []
    for attempt in count():
        ranged_units = _with_range(units, boundaries)
        aggregations = {
            "total": "sum(size)",
            "heaviest": "max(size)",
            "records": "sum(records)",
        }
        range_stats = sorted(
            summarize(ranged_units, ["range"], **aggregations).collect()
        )
        oversized = [
            row.range for row in range_stats if row.total - row.heaviest > size_limit
        ]
        if not oversized:
            break
        split_points = _sample_split_points(
            ranged_units.where(col("range").isin(oversized)), size_limit / 2, attempt
        )
        for range_id, upper_boundary in enumerate(boundaries):
            split_points[range_id].append(upper_boundary)
        boundaries = [
            point
            for range_id in sorted(split_points)
            for point in split_points[range_id]
        ]
    return boundaries, range_stats


def _sample_split_points(
    units: DataFrame, target_size: float, seed: int
) -> dict[int, list[str]]:
    """Use a size-weighted sample to pick keys that split each range into ``target_size`` parts."""
    sampling_interval = target_size / _SAMPLES_PER_RANGE
    sample = (
        units.where(chance("key", seed=seed) * sampling_interval < col("size"))
        .orderBy("key")
        .select("range", to_json("key").alias("cut"), "size")
    )
    split_points = defaultdict(list)
    running_sizes = defaultdict(float)
    for range_id, key_json, size in sample.collect():
        # Upweight small keys to account for similar keys that were not sampled.
        weight = max(size, sampling_interval)
        if running_sizes[range_id] and running_sizes[range_id] + weight > target_size:
            split_points[range_id].append(key_json)
            running_sizes[range_id] = 0.0
        running_sizes[range_id] += weight
    return split_points


def _with_range(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    return df.withColumn("range", slice_index(df, "key", boundaries))


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int, total_size: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint. Return shard IDs and slot offsets."""
    shard_ids = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    record_counts = [0] * num_shards
    cumulative_size = 0
    for row in range_stats:
        shard = (2 * cumulative_size + row.total) * num_shards // (2 * total_size)
        shard_ids[row.range], slot_offsets[row.range] = shard, record_counts[shard]
        record_counts[shard] += row.records
        cumulative_size += row.total
    return shard_ids, slot_offsets


def _lookup_by_range(values: Sequence[int]) -> Column:
    return get(from_json(lit(json.dumps(values)), "array<bigint>"), col("range"))
