"""Expressions for building and sanitising export file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    octet_length,
    replace,
    sha2,
    when,
)

MAX_NAME_BYTES = 255


def export_file_name(
    day: Column, csn: Column, source_system: Column, unit: Column
) -> Column:
    """Build ``<day>.<csn>.<source>.<unit>.csv``, using ``None`` for null components.

    Slashes and NULs are escaped to prevent path traversal. Components may contain dots, so a name
    cannot be parsed back into its components, and different inputs can produce the same name.
    """
    parts = (coalesce(part, lit("None")) for part in (csn, source_system, unit))
    name = concat_ws(".", day.cast("string"), *parts, lit("csv"))
    return replace(replace(name, lit("/"), lit("%2F")), lit("\0"), lit("%00"))


def safe_file_name(name: Column) -> Column:
    """Return ``name`` if it is a valid file name, otherwise ``~<SHA-256 of the name>.csv``.

    Names starting with a tilde or a dot are also hashed, since they could collide with a hashed
    name or an in-progress file.
    """
    is_valid = name.rlike(r"\A[^~./\x00][^/\x00]*\z") & (
        octet_length(name) <= MAX_NAME_BYTES
    )
    return when(is_valid, name).otherwise(format_string("~%s.csv", sha2(name, 256)))
