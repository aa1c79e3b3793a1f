"""Deduplicate rows without shuffling the majority that are already unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from pulseloom.operators.sizes import size_in_bytes
from pulseloom.storage import materialize
from pulseloom.tuning import BROADCAST_BYTES


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row by ``order_by`` for each value of ``keys``, treating nulls as equal.

    Key hashes are counted first, and only rows with a duplicate hash are shuffled and compared. If
    there are too many duplicate hashes to broadcast, all rows are shuffled. ``df`` is read several
    times, so it should already be materialized.
    """

    def keep_first(candidates: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return (
            candidates.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")
        )

    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    if size_in_bytes(duplicate_hashes) > BROADCAST_BYTES.of(df.sparkSession):
        return keep_first(df)
    unique, duplicates = (
        hashed.join(broadcast(duplicate_hashes), "_hash", how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(keep_first(duplicates)).drop("_hash")
