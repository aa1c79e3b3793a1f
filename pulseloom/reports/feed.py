"""Profiling reports for the bedside device feed, independent of patient attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    inline,
    reverse,
    size,
    when,
)

from pulseloom.functions import tagged_json as tagged
from pulseloom.functions.instants import micros_between
from pulseloom.functions.numbers import is_finite
from pulseloom.operators.columns import summarize, with_columns_once

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def profile_keys(messages: DataFrame) -> DataFrame:
    """Return message and gateway counts and first/last seen times per top-level key and JSON type.

    Messages have no declared schema, so this report is how schema drift is detected.
    """
    parsed = with_columns_once(messages, {"entries": tagged.parse_entries(col("body"))})
    entries = parsed.select(
        "gateway", "received_at", inline(_keep_last_per_key(col("entries")))
    )
    typed_entries = entries.withColumns(
        {
            "key_name": tagged.as_string(col("key")),
            "json_type": tagged.json_type(col("value")),
        }
    )
    keys = ["key_name", "json_type"]
    per_gateway = summarize(
        typed_entries,
        [*keys, "gateway"],
        n="count(*)",
        first="min(received_at)",
        last="max(received_at)",
    )
    return summarize(
        per_gateway,
        keys,
        messages="sum(n)",
        gateways="count(gateway)",
        first_received_at="min(first)",
        last_received_at="max(last)",
    )


def _keep_last_per_key(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(entries) - index

    has_duplicates = size(array_distinct(keys)) < size(entries)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def sample_quantiles(frames: DataFrame) -> DataFrame:
    """Compute quantiles of the finite samples per source and unit, for plausibility limits."""
    samples = frames.selectExpr(
        "source_system", "unit", "explode_outer(samples) AS value"
    )
    sample_stats = summarize(
        samples.where(is_finite(col("value"))),
        ["source_system", "unit"],
        sample_count="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        p=f"percentile_approx(value, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})",
    )
    return sample_stats.selectExpr(
        "*", "p[0] AS p01", "p[1] AS p50", "p[2] AS p99"
    ).drop("p")


def arrival_lag(frames: DataFrame) -> DataFrame:
    """Compute arrival lag quantiles per gateway, which indicate when a day's files are complete."""
    lag_stats = summarize(
        frames.withColumn("lag", micros_between("observed_at", "received_at")),
        ["gateway"],
        frames="count(*)",
        max_lag_micros="max(lag)",
        p=f"percentile_approx(lag, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = ("p[0] AS p50_micros", "p[1] AS p95_micros", "p[2] AS p99_micros")
    return lag_stats.selectExpr("*", *quantile_exprs).drop("p")
