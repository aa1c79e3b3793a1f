"""Types and helpers for sorting and redacting the text spans detected by scanners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, found_by: string>>"


def sort_spans(
    kinds: Sequence[str], **spans_by_detector: Iterable[Span]
) -> list[tuple[str, int, int, str]]:
    """Return all spans with their detector name as ``SPANS_TYPE``, sorted by start, then kind."""
    all_spans = [
        (*span, detector)
        for detector, spans in spans_by_detector.items()
        for span in spans
    ]
    return sorted(all_spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<kind>``. Overlapping spans share one placeholder."""

    def merge_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], preceding_text, lit("<"), span["kind"], lit(">"))
        return struct(
            when(span["start"] >= acc["end"], redacted)
            .otherwise(acc["text"])
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial_value = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(spans, initial_value, merge_span, append_remaining_text)
