"""Extract character n-grams and count them over a corpus.

Each n-gram is encoded by packing its symbols into a 64-bit integer, with the last symbol in the
lowest bits. Its context can then be read with a bit shift and its suffix with a bit mask, in both
Spark and NumPy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulseloom.llm.texts import CodePointArray, chunk_by_size
from pulseloom.operators.columns import summarize

# Symbol 0 is reserved for padding before the start of a text.
_GAP, _FIRST_LETTER = 1, 2
_MAX_BUFFERED_COUNTS = 600_000


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts n-grams, lowercasing letters and collapsing non-letter runs into one separator."""

    order: int = 4

    @property
    def bits(self) -> int:
        """Bit width of one symbol. Code points that do not fit collide with other symbols."""
        return min(21, 63 // self.order)

    def mask(self, num_symbols: int) -> int:
        """Return the bit mask that selects the last ``num_symbols`` symbols of an n-gram."""
        return (1 << self.bits * num_symbols) - 1

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, and each text's start offset in that array.

        Every text produces at least one n-gram.
        """
        code_points = CodePointArray.of(texts)
        symbols = code_points.translated(self._symbol, np.int32)
        keep_mask = symbols != _GAP
        keep_mask[1:] |= symbols[:-1] != _GAP
        keep_mask[code_points.starts[:-1]] = True
        kept_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(kept_indices, code_points.starts)
        symbols = symbols[kept_indices].astype(np.int64)
        ngrams = symbols.copy()
        for lag in range(1, self.order):
            ngrams[lag:] |= symbols[:-lag] << self.bits * lag
        # The first n-grams of a text must not include symbols from the previous text.
        for prefix_length in range(1, self.order):
            positions = offsets[:-1] + prefix_length - 1
            ngrams[positions[positions < offsets[1:]]] &= self.mask(prefix_length)
        return ngrams, offsets

    def _symbol(self, character: str) -> int:
        if unicodedata.category(character)[0] not in "LM":
            return _GAP
        return _FIRST_LETTER + ord(character.lower()[0]) % (
            self.mask(1) + 1 - _FIRST_LETTER
        )


def count_ngrams(labelled_df: DataFrame, grams: NgramExtractor) -> DataFrame:
    """Count each ``gram`` per ``lang`` and ``fold``. The ``text`` column must be non-null."""
    texts_df = labelled_df.selectExpr("string(lang)", "int(fold)", "binary(text)")
    schema = "lang string, fold int, gram bigint, n bigint"
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition_ngrams, grams), schema
    )
    return summarize(partial_counts_df, ["lang", "fold", "gram"], n="sum(n)")


def _count_partition_ngrams(
    grams: NgramExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing as needed to bound memory use."""
    buffer: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
    empty = np.empty(0, np.int64)
    for group_key, texts in _iter_chunks_by_group(batches):
        chunk_counts = pc.value_counts(pa.array(grams.of(texts)[0])).flatten()
        keys, counts = map(
            np.concatenate, zip(buffer.get(group_key, (empty, empty)), chunk_counts)
        )
        encoded = pc.dictionary_encode(pa.array(keys))
        totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
        buffer[group_key] = encoded.dictionary.to_numpy(), totals
        if sum(len(keys) for keys, _ in buffer.values()) > _MAX_BUFFERED_COUNTS:
            yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _iter_chunks_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[str]]]:
    for batch in batches:
        indexed = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        groups = indexed.group_by(["lang", "fold"], use_threads=False).aggregate(
            [("row", "list")]
        )
        for group in groups.to_pylist():
            texts = batch["text"].take(group["row_list"])
            for chunk in chunk_by_size(pc.binary_length(texts).to_numpy() + 1):
                decoded = [
                    raw.decode(errors="replace") for raw in texts[chunk].to_pylist()
                ]
                yield (group["lang"], group["fold"]), decoded


def _flush_counts(buffer: dict) -> Iterator[pa.RecordBatch]:
    while buffer:
        (language, fold), (keys, counts) = buffer.popitem()
        group_cols = pa.repeat(language, len(keys)), np.full(len(keys), fold, np.int32)
        yield pa.record_batch(
            [*group_cols, keys, counts], names=["lang", "fold", "gram", "n"]
        )
