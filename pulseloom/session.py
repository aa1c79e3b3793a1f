"""Build and configure a Spark session tuned for this package's jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # High-volume beds skew joins on bed; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming checkpoints small tables in every micro-batch; let Spark clean up unused ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches repeat the same plans, so cache their generated code, even across query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    app_name: str = "pulseloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The settings affect performance only, never results."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a built-in Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the file split size at ``max_bytes``, keeping any smaller session value."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return setting(spark, _SPLIT_SETTING, min(current_bytes, max_bytes))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
