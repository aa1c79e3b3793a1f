"""Bounded, deterministic samples. Models fitted on the driver train only on these documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from pulseloom.llm.columns import chance, text_or_empty


@dataclass(frozen=True)
class SampleLimit:
    """The maximum document count and total text bytes of a sample."""

    documents: int
    text_bytes: int


def sample_rows(documents: DataFrame, limit: SampleLimit, *columns: str) -> list[Row]:
    """Collect the full ``text`` and ``columns`` of a uniform sample, independent of partitioning.

    Empty texts and texts larger than a quarter of the byte limit are excluded.
    """
    text_size = octet_length(text_or_empty())
    eligible_df = documents.where(text_size.between(1, limit.text_bytes // 4)).select(
        "text",
        *columns,
        text_size.alias("size"),
        chance("doc_id", "text").alias("chance"),
    )
    count, total_bytes = eligible_df.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return []
    fraction = min(limit.documents / count, limit.text_bytes / total_bytes)
    rows, remaining_bytes = [], limit.text_bytes
    for row in (
        eligible_df.where(col("chance") <= fraction)
        .orderBy("chance")
        .take(limit.documents)
    ):
        if row.size <= remaining_bytes:
            rows.append(row)
            remaining_bytes -= row.size
    return rows


def sample_texts(documents: DataFrame, limit: SampleLimit) -> list[str]:
    """Return only the texts from :func:`sample_rows`."""
    return [row.text for row in sample_rows(documents, limit)]
