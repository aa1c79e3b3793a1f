"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def draw(*cols: Column | str, seed: int = 0) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom integer in ``[0, 2 ** SAMPLING_HASH_BITS)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - SAMPLING_HASH_BITS)


def chance(*cols: Column | str, seed: int = 0) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom fraction between 0 and 1."""
    return draw(*cols, seed=seed) / lit(float(1 << SAMPLING_HASH_BITS))


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`pack_row`, keeping ``result_columns``, which replace fields of the same name."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
