"""Range join helpers that match points to their containing ranges without listing every pair.

The integers are divided into aligned (dyadic) blocks of length 1, 2, 4 and so on. A point lies in
one block of each length, and a range is the disjoint union of at most two blocks of each length. A
point is inside a range if and only if they share a block. Either side can therefore be aggregated
per block first and then equi-joined on the block, which takes O(n log n) work instead of O(n^2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BLOCK_KEYS = ("level", "block")

_CHUNK_SIZE = 4096


def explode_point_blocks(
    df: DataFrame, point_col: str, max_range_length: int
) -> DataFrame:
    """Explode each row into one row per block that contains the integer ``point_col``."""
    return _with_levels(df, max_range_length).selectExpr(
        "*", f"shiftright({point_col}, level) AS block"
    )


def explode_range_blocks(
    df: DataFrame, start: str, end: str, max_range_length: int
) -> DataFrame:
    """Explode each row into one row per block of its half-open range ``[start, end)``."""
    # Among the blocks fully inside the range, only the first and last can lack the sibling needed
    # to merge into a block at the next level.
    first = f"(-shiftright(-{start}, level))"
    stop = f"shiftright({end}, level)"
    unpaired_blocks = f"array(IF({first} & 1 = 1, {first}, NULL), IF({stop} & 1 = 1, {stop} - 1, NULL))"
    return (
        _with_levels(df, max_range_length)
        .where(f"{first} < {stop}")
        .selectExpr("*", f"explode({unpaired_blocks}) AS block")
        .where("block IS NOT NULL")
    )


def _with_levels(df: DataFrame, max_range_length: int) -> DataFrame:
    max_level = max(max_range_length, 1).bit_length() - 1
    return df.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")


def explode_range(df: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Both bounds are SQL expressions. The range is exploded in two steps, so a long range never has
    to fit in memory as a single array.
    """
    chunk_end = f"least(_chunk + {_CHUNK_SIZE - 1}, {last})"
    return (
        df.where(f"{first} <= {last}")
        .selectExpr("*", f"explode(sequence({first}, {last}, {_CHUNK_SIZE})) AS _chunk")
        .selectExpr("*", f"explode(sequence(_chunk, {chunk_end})) AS {output_col}")
        .drop("_chunk")
    )
