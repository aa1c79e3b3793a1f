"""Helpers that control how, and how often, Spark evaluates subexpressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced.

    Spark interprets ``func`` instead of generating code for it, and never hoists its subexpressions
    out of a conditional branch. This is also useful for large expressions that few rows reach.
    """
    return get(transform(array(value), func), 0)
