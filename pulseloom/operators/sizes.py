"""Measure DataFrame sizes so that broadcast and skew handling use actual sizes, not estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pulseloom.session import shuffle_parallelism
from pulseloom.storage import materialize
from pulseloom.tuning import BROADCAST_BYTES, MAX_UNSPLIT_GROUP_ROWS

# Splits are hash-partitioned, so each must be well below the per-task row limit to balance load.
_PARTS_PER_SHARE = 4


@dataclass(frozen=True)
class GroupSizes:
    """Size and skew statistics for a DataFrame grouped by ``keys``.

    Attributes:
        size_bytes: the total in-memory size of the rows.
        largest: an upper bound on the row count of any one group.
        fair_share: the maximum number of rows that one task should process.
        crowded: the row count of each skewed group (one above ``fair_share``), by key hash.
    """

    keys: tuple[str, ...]
    size_bytes: int
    largest: int
    fair_share: float
    crowded: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], weight: str = "1L") -> GroupSizes:
        """Eagerly measure ``df``. ``weight`` is SQL for the number of rows each row represents."""
        num_partitions = shuffle_parallelism(df.sparkSession)
        metrics = (expr(f"{weight} AS n"), expr(f"{_row_size_sql(df.schema)} AS bytes"))
        # At most `num_partitions` groups can exceed the per-task limit, so collect only the largest.
        group_stats = (
            df.select(xxhash64(*keys).alias("group"), *metrics)
            .rollup("group")
            .agg(expr("sum(n) AS n"), expr("sum(bytes) AS bytes"))
            .orderBy(desc("n"))
            .take(num_partitions + 1)
        )
        total_rows = max((row.n for row in group_stats), default=0)
        size_bytes = max((row.bytes for row in group_stats), default=0)
        counts = {row.group: row.n for row in group_stats if row.group is not None}
        max_task_rows = max(
            MAX_UNSPLIT_GROUP_ROWS.of(df.sparkSession), total_rows / num_partitions
        )
        skewed = {
            group: count for group, count in counts.items() if count > max_task_rows
        }
        return cls(
            tuple(keys),
            size_bytes,
            max(counts.values(), default=0),
            max_task_rows,
            skewed,
        )

    @property
    def is_crowded(self) -> Column:
        """A boolean column that is true for rows in a skewed group."""
        return xxhash64(*self.keys).isin(*self.crowded)

    def parts_for(self, row_count: int) -> int:
        """Return the number of splits needed for ``row_count`` rows."""
        return math.ceil(_PARTS_PER_SHARE * row_count / self.fair_share)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    df = materialize(df)
    return broadcast_if_small(df, size_in_bytes(df))


def size_in_bytes(df: DataFrame) -> int:
    """Return the total in-memory size of ``df``. Triggers a Spark job."""
    return df.selectExpr(f"nvl(sum({_row_size_sql(df.schema)}), 0)").first()[0]


def broadcast_if_small(df: DataFrame, size_bytes: float) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold; else return ``df`` as is."""
    return broadcast(df) if size_bytes <= BROADCAST_BYTES.of(df.sparkSession) else df


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for the size of a row in Spark's binary format."""
    field_sizes = (
        _value_size_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join(["16L", *field_sizes])


def _value_size_sql(col_name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _row_size_sql(data_type, f"{col_name}.")
    if isinstance(data_type, ArrayType):
        item_size = _value_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({col_name}, 24L, (bytes, item) -> bytes + {item_size}), 8)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({col_name}), 0)"
    return "8"
