"""Skew-tolerant joins, for data in which one key may hold a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no
downstream step relies on their partitioning. Joining a DataFrame to its own aggregate meets neither
condition, so this module detects skewed keys by counting rows and salts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from pulseloom.operators.sizes import GroupSizes, size_in_bytes
from pulseloom.storage import materialize
from pulseloom.tuning import BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named ``keys`` using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti :func:`join_null_safe`, salting any skewed keys.

    ``rows`` is read twice, and ``side`` must have few rows per key. Salts are assigned per row if a
    ``row_id`` column is given, and otherwise per partition, which distributes rows less evenly.
    """
    sizes = GroupSizes.of(rows.select(*keys), keys)
    if not sizes.crowded:
        return join_null_safe(rows, side, keys, how)
    salted = with_salt(rows, side, sizes, row_id=row_id)
    return join_null_safe(*salted, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
    most_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``side`` is small enough, and :func:`salted_join` otherwise.

    ``side`` is eagerly materialized and measured unless ``most_bytes``, an upper bound on its size,
    is given.
    """
    if most_bytes is None:
        side = materialize(side)
        most_bytes = size_in_bytes(side)
    if most_bytes <= BROADCAST_BYTES.of(rows.sparkSession):
        return join_null_safe(rows, broadcast(side), keys, how)
    return salted_join(rows, side, keys, how, row_id)


def with_salt(
    rows: DataFrame,
    side: DataFrame,
    sizes: GroupSizes,
    side_rows_per_key: int = 1,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join, replicating the ``side`` rows of skewed keys.

    The number of salts is capped so that the replicated rows never outnumber the rows they join to.
    """
    num_salts = max(
        1,
        min(sizes.parts_for(sizes.largest), sizes.largest // max(1, side_rows_per_key)),
    )
    # Equal keys must hash identically on both sides, which requires matching data types.
    side = side.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in sizes.keys}
    )
    max_salt = when(sizes.is_crowded, num_salts - 1).otherwise(0)
    # A retried task must assign each row the same salt, regardless of row order.
    salt_source = F.hash(row_id) if row_id else spark_partition_id()
    return (
        rows.withColumn("_salt", pmod(salt_source, max_salt + 1)),
        side.withColumn("_salt", explode(sequence(lit(0), max_salt))),
    )
