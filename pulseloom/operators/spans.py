"""Merge time intervals that overlap or are separated by a small gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseloom.operators.columns import summarize
from pulseloom.operators.ordered import OrderedGroups, max_before


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap_micros: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans into contiguous intervals (gaps and islands).

    ``spans_df`` must have the timestamp columns ``span_start`` and ``span_end``. A span begins a
    new interval if it starts more than ``max_gap_micros`` after the latest end of all prior spans.

    The result has the same two columns, the sum of each of ``sum_cols``, and ``gap_micros``, the
    gap since the key's previous interval. The merge is associative: merging partial results is
    equivalent to merging all of their spans at once.
    """
    agg_exprs = {
        "span_end": "max(span_end)",
        **{name: f"sum({name})" for name in sum_cols},
    }
    by_start_df = summarize(spans_df, [*keys, "span_start"], **agg_exprs)
    sessionized = (
        OrderedGroups.of(by_start_df, keys, ["span_start"])
        .scan(reach=max_before("span_end"))
        .derive(gap="unix_micros(span_start) - unix_micros(reach)")
        .derive(opens=f"gap IS NULL OR gap > {max_gap_micros}")
        .scan(opened_at=max_before("IF(opens, span_start, NULL)"))
        .derive(span_start="IF(opens, span_start, opened_at)")
    )
    return summarize(
        sessionized.rows,
        [*keys, "span_start"],
        **agg_exprs,
        gap_micros="max(IF(opens, gap, NULL))",
    )
