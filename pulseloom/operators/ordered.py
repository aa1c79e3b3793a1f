"""Skew-tolerant window functions: running totals, running maxima, lag and lead.

A window function sorts each group in a single task, which fails when one bed or file holds a third
of all rows. :class:`OrderedGroups` measures the group sizes first. Normal groups use a plain
window. Skewed groups are split into slices at quantiles of their sort order, and each slice is
padded at both ends with a boundary row that carries the aggregate of the other slices.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from pulseloom.operators.sizes import GroupSizes
from pulseloom.storage import materialize

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowScan:
    """A window computation that derives each row's value from the other rows in its group.

    Attributes:
        value: SQL expression for each row's input value.
        gather: window function that combines the values of the preceding or following rows.
        condense: reduces a slice's values, given their sort order, to one partial aggregate.
    """

    value: str
    gather: Callable[[str, WindowSpec], Column]
    condense: Callable[[str, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole_partition_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: str) -> WindowScan:
    """Sum ``value`` over all preceding rows. The first row gets 0."""
    return WindowScan(
        value,
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_rows_frame(window)), lit(0)
        ),
        lambda name, sort_key: F.sum(name),
    )


def sum_after(value: str) -> WindowScan:
    """Sum ``value``, which must not be null, over all following rows. The last row gets 0."""

    def sum_following(name: str, window: WindowSpec) -> Column:
        # Subtract the running total, because Spark recomputes a shrinking frame for every row.
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(name).over(_whole_partition_frame(window)) - F.sum(name).over(
            running_frame
        )

    return WindowScan(value, sum_following, lambda name, sort_key: F.sum(name))


def row_index() -> WindowScan:
    """Compute each row's zero-based position within its group."""
    return sum_before("1L")


def max_before(value: str) -> WindowScan:
    """Compute the maximum non-null ``value`` over all preceding rows."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        lambda name, sort_key: F.max(name),
    )


def group_min(value: str) -> WindowScan:
    """Compute the minimum non-null ``value`` over the whole group."""

    def min_over_partition(name: str, window: WindowSpec) -> Column:
        return F.min(name).over(_whole_partition_frame(window))

    return WindowScan(value, min_over_partition, lambda name, sort_key: F.min(name))


def lag_value(value: str) -> WindowScan:
    """Get ``value`` from the previous row."""
    return WindowScan(value, lambda name, window: lag(name).over(window), max_by)


def lead_value(value: str) -> WindowScan:
    """Get ``value`` from the next row."""
    return WindowScan(value, lambda name, window: lead(name).over(window), min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted by ``order`` ascending, nulls first."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    sizes: GroupSizes
    _rows: DataFrame
    _in_ranges: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        stored: bool = False,
    ) -> OrderedGroups:
        """Measure the group sizes and split skewed groups into slices.

        ``df`` is materialized first, unless ``stored`` indicates that it already is. Rows that tie
        on every ``order_by`` column stay in the same slice.
        """
        df = df if stored else materialize(df)
        sizes = GroupSizes.of(df, keys)
        if sizes.crowded:
            df = _slice_skewed_groups(df, [*keys, *order_by], sizes)
        return cls(tuple(keys), tuple(order_by), sizes, df)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including every column added so far."""
        return self._rows.drop("_slice")

    def in_ranges(self) -> OrderedGroups:
        """Range-partition scans so each task holds consecutive rows, which costs an extra read."""
        return replace(self, _in_ranges=True)

    def derive(self, **columns: str) -> OrderedGroups:
        """Add or replace columns, each given as a row-level SQL expression."""
        exprs = {name: expr(sql) for name, sql in columns.items()}
        return replace(self, _rows=self._rows.withColumns(exprs))

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column for each scan."""
        df = self._rows.withColumns(
            {name: expr(scan.value) for name, scan in scans.items()}
        )

        def apply_scans(source: DataFrame, window: WindowSpec) -> DataFrame:
            return source.withColumns(
                {name: s.gather(name, window) for name, s in scans.items()}
            )

        def maybe_repartition(source: DataFrame, *keys: str) -> DataFrame:
            return source.repartitionByRange(*keys) if self._in_ranges else source

        if not self.sizes.crowded:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self, _rows=apply_scans(maybe_repartition(df, *self.keys), window)
            )

        sort_key = struct(*self.order)
        slice_aggregates = (
            df.where("_slice IS NOT NULL")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    scan.condense(name, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        boundary_rows = apply_scans(
            slice_aggregates, Window.partitionBy(*self.keys).orderBy("_slice")
        )
        padded = df.selectExpr("*", "0 AS _end").unionByName(
            boundary_rows.selectExpr("*", "explode(array(-1, 1)) AS _end"),
            allowMissingColumns=True,
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy("_end", *self.order)
        scanned = apply_scans(maybe_repartition(padded, *self.keys, "_slice"), window)
        return replace(self, _rows=scanned.where("_end = 0").drop("_end"))

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with a one-based row number within each group."""
        return (
            self.scan(**{output_col: row_index()})
            .derive(**{output_col: f"{output_col} + 1"})
            .rows
        )


def _slice_skewed_groups(
    df: DataFrame, order_by: Sequence[str], sizes: GroupSizes
) -> DataFrame:
    """Assign a ``_slice`` to the rows of skewed groups, using boundaries from a sorted sample."""
    skewed_row_count = sum(sizes.crowded.values())
    fraction = min(
        1.0, _SAMPLES_PER_SLICE * sizes.parts_for(skewed_row_count) / skewed_row_count
    )
    dtypes = dict(df.dtypes)
    lossless_cols = (
        unix_micros(c).alias(c) if dtypes[c] == "timestamp" else col(c)
        for c in order_by
    )
    keyed = df.withColumn("_place", struct(*lossless_cols))
    sample = keyed.where(sizes.is_crowded).sample(fraction, seed=0).orderBy("_place")
    bounds = [
        bound
        for (bound,) in sample.select(to_json("_place")).collect()[::_SAMPLES_PER_SLICE]
    ]
    slice_number = when(sizes.is_crowded, slice_index(keyed, "_place", bounds))
    return keyed.withColumn("_slice", slice_number).drop("_place")


def slice_index(df: DataFrame, struct_col: str, bounds: Sequence[str]) -> Column:
    """Count the ascending, JSON-encoded ``bounds`` at or below ``struct_col`` by binary search."""
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(df.schema[struct_col].dataType)
    )
    step_sizes = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        is_at_or_above_bound = get(bounds_array, index + step - 1) <= col(struct_col)
        return when(is_at_or_above_bound, index + step).otherwise(index)

    return aggregate(step_sizes, lit(0), advance)


def with_quantile_slices(
    df: DataFrame, order_col: str, num_slices: int, output_col: str
) -> DataFrame:
    """Add the quantile bucket of the numeric ``order_col``, from 0 to ``num_slices - 1``.

    The slices hold roughly equal numbers of rows, with nulls in slice 0.
    """
    keyed = df.withColumn(
        "_place", coalesce(col(order_col).cast("double"), lit(-math.inf))
    )
    probabilities = [index / num_slices for index in range(1, num_slices)]
    quantiles = (
        keyed.approxQuantile("_place", probabilities, 0.1 / num_slices)
        if probabilities
        else []
    )
    # Bucketizer requires an interior split. The largest double is safe, as no value exceeds it.
    splits = sorted({-math.inf, *quantiles, sys.float_info.max, math.inf})
    sliced = Bucketizer(
        splits=splits, inputCol="_place", outputCol=output_col
    ).transform(keyed)
    return sliced.withColumn(output_col, col(output_col).cast("int")).drop("_place")
