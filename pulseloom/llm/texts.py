"""Process texts in size-bounded chunks on Python workers, and represent a chunk as one array."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def chunk_by_size(sizes: np.ndarray, lot_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive chunks of at most ``lot_bytes``, not counting the last row."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // lot_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def map_bytes(
    text: Column,
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    lot_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 encoded texts in an Arrow UDF, passing nulls as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk].to_pylist()), arrow_type)
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy() + 1, lot_bytes
            )
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply_in_chunks(coalesce(text.cast("string"), lit("")).cast("binary"))


def map_texts(
    text: Column,
    func: Callable[[list[str]], Sequence],
    result_type: str,
    lot_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like :func:`map_bytes`, but on strings. Invalid UTF-8 decodes to replacement characters."""

    def decode_and_apply(texts: list[bytes]) -> Sequence:
        return func([raw.decode(errors="replace") for raw in texts])

    return map_bytes(text, decode_and_apply, result_type, lot_bytes)


@dataclass(frozen=True)
class CodePointArray:
    """The code points of a batch of texts in one flat array, with a newline after each text.

    Attributes:
        starts: start offset of each text, followed by the total array length.
    """

    points: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> CodePointArray:
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(np.frombuffer(encoded, np.uint32).astype(np.intp), starts)

    def translated(self, encode_char: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``encode_char``, calling it once per distinct character."""
        counts = np.bincount(self.points)
        distinct_points = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_points] = [
            encode_char(chr(point)) for point in distinct_points.tolist()
        ]
        return lookup_table.take(self.points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
