"""Small helpers for building query plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so they are evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. A generator blocks this predicate pushdown, even if it yields a single row.
    """
    temp_columns = {f"_once_{name}": column for name, column in columns.items()}
    fields = ", ".join(f"_once_{name} AS {name}" for name in columns)
    projected = df.withColumns(temp_columns).selectExpr(
        "*", f"inline(array(struct({fields})))"
    )
    return projected.drop(*temp_columns)


def summarize(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
