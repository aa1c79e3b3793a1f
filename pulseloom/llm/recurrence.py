"""Find the passages that each document shares with a document that has a smaller ID.

Every sliding window of words gets a 64-bit fingerprint, and equal fingerprints are shuffled to the
same bucket. Each later occurrence is paired with the first, and pairs that are consecutive in both
documents are merged into a passage. There is one occurrence per word of the corpus, so occurrences
are packed into binary arrays for the shuffle.

Any earlier document is a valid source for a passage, so each task first pairs its own occurrences
map-side and emits each fingerprint only once. This prevents bucket skew when, for example, a third
of all documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pulseloom.llm.texts import chunk_by_size, splitmix64
from pulseloom.session import shuffle_parallelism

# Bit layout of ``place``: word index in bits 0-30, standalone flag in 31, ``text_hash`` in 32-63.
_INDEX_MASK = (1 << 31) - 1
_STANDS_ALONE = 1 << 31
_TAG_SHIFT = 32
_OCCURRENCE_DTYPE = np.dtype([("print", "<u8"), ("place", "<i8"), ("doc", "<i8")])
_PAIR_DTYPE = np.dtype(
    [("place", "<i8"), ("doc", "<i8"), ("source_place", "<i8"), ("source", "<i8")]
)
_PASSAGE_SCHEMA = (
    "doc_id bigint, source_id bigint, source_tag int, start int, words int"
)
_TASK_CHUNK_BYTES = 4 << 20
_MAX_RUN_LENGTH = 256


@dataclass(frozen=True)
class WindowConfig:
    """Window size and partitioning settings for duplicate passage detection.

    Attributes:
        words: the window length in words.
        passes: the number of sequential passes to shuffle fingerprints in, to limit disk usage.
        bucket_bytes: the bytes of text whose occurrences one task sorts at a time.
    """

    words: int = 13
    passes: int = 2
    bucket_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.words, self.passes, self.bucket_bytes) < 1:
            raise ValueError(f"unusable settings: {self}")

    def buckets_for(self, texts: DataFrame) -> int:
        """Measure ``texts`` and return the bucket count per pass, a multiple of the task count."""
        (total_bytes,) = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()
        num_tasks = shuffle_parallelism(texts.sparkSession)
        return num_tasks * (
            total_bytes // (self.bucket_bytes * self.passes * num_tasks) + 1
        )


def text_hash() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text")


def find_duplicate_windows(
    texts: DataFrame, windows: WindowConfig, buckets: int, part: int
) -> DataFrame:
    """Pair each duplicate window with an earlier occurrence, for the fingerprints in ``part``."""
    hashed_df = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        text_hash().alias("tag"),
        col("text").cast("binary"),
    )
    # Map-side pairing depends on row order, so sort to keep task retries deterministic.
    occurrences_df = hashed_df.sortWithinPartitions("doc_id", "tag").mapInArrow(
        partial(_emit_window_occurrences, windows, buckets, part),
        "bucket int, paired boolean, packed binary",
    )

    def pair_occurrences(bucket: pa.Table) -> pa.Table:
        _, pairs = _pair_with_first_occurrences(
            _unpack_records(bucket.filter(~pc.field("paired")), _OCCURRENCE_DTYPE)
        )
        pairs = np.concatenate(
            [pairs, _unpack_records(bucket.filter(pc.field("paired")), _PAIR_DTYPE)]
        )
        return pa.table({field: pairs[field] for field in _PAIR_DTYPE.names})

    schema = ", ".join(f"{field} bigint" for field in _PAIR_DTYPE.names)
    return _group_by_bucket(occurrences_df).applyInArrow(pair_occurrences, schema)


def merge_windows_into_passages(
    pairs_df: DataFrame, windows: WindowConfig, buckets: int
) -> DataFrame:
    """Merge consecutive duplicate windows into passages.

    Each row means that ``doc_id`` contains the ``words`` words at offset ``start`` of an earlier
    text. A document's passages together cover every window it shares with an earlier document. A
    window that repeats within the document becomes its own passage, so that a search for passages
    finds all of its occurrences.
    """

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc", "ascending"), ("place", "ascending")])
        pairs = np.rec.fromarrays(
            [bucket[field].to_numpy() for field in _PAIR_DTYPE.names], _PAIR_DTYPE
        )
        is_standalone = pairs["place"] & _STANDS_ALONE > 0
        continues_run = ~is_standalone & (pairs["source_place"] % _MAX_RUN_LENGTH > 0)
        for field, step in (
            ("doc", 0),
            ("source", 0),
            ("place", 1),
            ("source_place", 1),
        ):
            continues_run[1:] &= np.diff(pairs[field]) == step
        continues_run[0] = False
        run_starts = pairs[~continues_run]
        run_lengths = np.diff(np.flatnonzero(~continues_run), append=len(pairs))
        return pa.table(
            {
                "doc_id": run_starts["doc"],
                "source_id": run_starts["source"],
                "source_tag": (run_starts["source_place"] >> _TAG_SHIFT).astype(
                    np.int32
                ),
                "start": (run_starts["source_place"] & _INDEX_MASK).astype(np.int32),
                "words": (run_lengths + windows.words - 1).astype(np.int32),
            }
        )

    bucketed_df = pairs_df.withColumn(
        "bucket", pmod(F.hash("doc"), lit(buckets * windows.passes))
    )
    return _group_by_bucket(bucketed_df).applyInArrow(merge_bucket, _PASSAGE_SCHEMA)


def _group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin to avoid hash partition skew."""
    return df.repartitionById(shuffle_parallelism(df.sparkSession), "bucket").groupBy(
        "bucket"
    )


def _emit_window_occurrences(
    windows: WindowConfig, buckets: int, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, _TASK_CHUNK_BYTES
        ):
            unpaired, pairs = _pair_with_first_occurrences(
                _fingerprint_windows(batch[chunk], windows, part)
            )
            yield _pack_records(
                unpaired, (unpaired["print"] >> np.uint64(24)) % buckets, paired=False
            )
            yield _pack_records(pairs, pairs["doc"] % buckets, paired=True)


def _fingerprint_windows(
    batch: pa.RecordBatch, windows: WindowConfig, part: int
) -> np.ndarray:
    hashes_per_doc = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    lengths = np.array([len(h) for h in hashes_per_doc])
    word_hashes = np.concatenate(hashes_per_doc)
    fingerprints = np.zeros_like(word_hashes)
    for offset, factor in enumerate(
        splitmix64(np.arange(1, windows.words + 1, dtype=np.uint64))
    ):
        fingerprints[: max(0, len(word_hashes) - offset)] += word_hashes[offset:] * (
            factor | np.uint64(1)
        )

    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    word_idx = np.arange(len(word_hashes)) - (np.cumsum(lengths) - lengths)[row_idx]
    mask = (word_idx <= lengths[row_idx] - windows.words) & (
        fingerprints % windows.passes == part
    )
    row_idx = row_idx[mask]
    occurrences = np.empty(len(row_idx), _OCCURRENCE_DTYPE)
    occurrences["print"] = fingerprints[mask]
    occurrences["place"] = (
        batch["tag"].to_numpy().astype(np.int64)[row_idx] << _TAG_SHIFT | word_idx[mask]
    )
    occurrences["doc"] = batch["doc_id"].to_numpy()[row_idx]
    return occurrences


def _pair_with_first_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's occurrences in its earliest document, and a pair for each later text."""
    fingerprints = occurrences["print"].copy()
    order = np.argsort(fingerprints)
    is_repeat = _equals_previous(fingerprints[order])
    is_duplicate = np.zeros(len(fingerprints), bool)
    is_duplicate[order[is_repeat | np.roll(is_repeat, -1)]] = True
    duplicates = occurrences.compress(is_duplicate)
    duplicates = duplicates.take(
        np.lexsort((duplicates["place"], duplicates["doc"], duplicates["print"]))
    )

    in_same_text = _equals_previous(
        duplicates["print"], duplicates["doc"], duplicates["place"] >> _TAG_SHIFT
    )
    duplicates["place"][np.roll(in_same_text, -1)] |= _STANDS_ALONE
    duplicates = duplicates.compress(~in_same_text)

    is_earliest = ~_equals_previous(duplicates["print"])
    earliest = duplicates.compress(is_earliest).take(np.cumsum(is_earliest) - 1)
    is_later = duplicates["doc"] > earliest["doc"]
    pairs = np.empty(is_later.sum(), _PAIR_DTYPE)
    pairs["place"], pairs["doc"] = (
        duplicates["place"][is_later],
        duplicates["doc"][is_later],
    )
    pairs["source_place"] = earliest["place"][is_later] & ~_STANDS_ALONE
    pairs["source"] = earliest["doc"][is_later]
    return (
        np.concatenate(
            [occurrences.compress(~is_duplicate), duplicates.compress(~is_later)]
        ),
        pairs,
    )


def _equals_previous(*columns: np.ndarray) -> np.ndarray:
    is_equal = np.arange(len(columns[0])) > 0
    for values in columns:
        is_equal[1:] &= values[1:] == values[:-1]
    return is_equal


def _pack_records(
    records: np.ndarray, bucket_ids: np.ndarray, paired: bool
) -> pa.RecordBatch:
    """Serialise records into one row per bucket, preserving their order for better compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    records = records.take(order)
    offsets = np.flatnonzero(~_equals_previous(bucket_ids))
    packed = [
        records[start:stop].tobytes()
        for start, stop in pairwise([*offsets, len(records)])
    ]
    return pa.record_batch(
        [
            bucket_ids[offsets],
            np.full(len(offsets), paired),
            pa.array(packed, pa.binary()),
        ],
        names=["bucket", "paired", "packed"],
    )


def _unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["packed"].to_pylist()), dtype)
