"""Remove passages duplicated from earlier documents, using Aho-Corasick automata.

Fingerprints identify candidate passages, and each is verified by extracting its words from the
earlier document. A single global automaton would grow with the corpus, and sharding it would make
every document scan a growing number of shards. Phrases are therefore co-partitioned with the
documents: each shard builds an automaton from the candidate phrases of its own documents and
streams those documents through it. Only exact word-for-word matches are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom.llm.columns import WORD_PATTERN, text_or_empty
from pulseloom.llm.recurrence import (
    WindowConfig,
    merge_windows_into_passages,
    find_duplicate_windows,
    text_hash,
)
from pulseloom.llm.texts import chunk_by_size
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import salted_join
from pulseloom.operators.sizes import materialize_join_side
from pulseloom.storage import passing_folder, scratch_folder, working_root, write_table

# An automaton uses about 60 bytes of memory per phrase character.
_SHARD_BYTES = 1 << 18
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove each word inside a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns
    one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed`` (the removed spans as end-exclusive word offsets).

    Null text is treated as empty. Rows that share an ID are not deduplicated against each other,
    and rows with a null ID are excluded from matching on both sides. Empty input returns an empty
    result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    phrases = _find_repeated_phrases(texts, config)
    texts_with_phrases = texts.join(phrases, "doc_id", "left").withColumn(
        "text", col("text").cast("binary")
    )
    deduplicated = texts_with_phrases.mapInArrow(
        _deduplicate_shards, from_arrow_schema(_RESULT_SCHEMA)
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_repeated_phrases(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the candidate ``phrases`` for each ``doc_id``, each with its source document ID."""
    spark = texts.sparkSession
    num_buckets = config.buckets_for(texts)
    with passing_folder(spark, working_root(spark)) as temp_dir:
        pairs_by_pass = (
            write_table(
                find_duplicate_windows(texts, config, num_buckets, pass_index),
                f"{temp_dir}/pairs-{pass_index}",
            )
            for pass_index in range(config.passes)
        )
        passages = merge_windows_into_passages(
            reduce(DataFrame.union, pairs_by_pass), config, num_buckets
        )
        passages = write_table(passages, f"{temp_dir}/passages")
        join_keys = ["source_id", "source_tag", "start", "words"]
        passages_with_phrases = salted_join(
            passages, _extract_source_phrases(texts, passages), join_keys
        )
        phrases = summarize(
            passages_with_phrases,
            ["doc_id"],
            phrases="collect_list(struct(source_id, phrase))",
        )
        return write_table(phrases, scratch_folder(spark, "phrases"))


def _extract_source_phrases(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract the ``phrase`` of each distinct passage, tokenising each source document once."""
    source_keys = ["source_id", "source_tag"]
    spans_by_source = summarize(
        passages, source_keys, cuts="collect_set(struct(start, words))"
    )
    sources = (
        texts.select(
            col("doc_id").alias("source_id"), text_hash().alias("source_tag"), "text"
        )
        .join(
            materialize_join_side(passages.select(*source_keys).distinct()),
            source_keys,
            "left_semi",
        )
        .dropDuplicates(source_keys)
        .join(spans_by_source, source_keys)
        .select(
            *source_keys,
            "cuts",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("all_words"),
        )
    )
    return sources.selectExpr(*source_keys, "all_words", "inline(cuts)").selectExpr(
        *source_keys,
        "start",
        "words",
        "binary(array_join(slice(all_words, start + 1, words), ' ')) AS phrase",
    )


def _deduplicate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, _SHARD_BYTES
        ):
            shard = batch[chunk]
            automaton = _build_phrase_automaton(shard["phrases"].flatten())
            documents = zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist())
            rows = [
                _remove_matched_phrases(automaton, doc_id, text)
                for doc_id, text in documents
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)


def _encode_words(words: bytes) -> str:
    """Map each byte to one character and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_phrase_automaton(phrases: pa.StructArray) -> ahocorasick.Automaton:
    """Build an automaton that maps each phrase to its word count and smallest known source ID."""
    automaton = ahocorasick.Automaton()
    for source_id, phrase in sorted(
        zip(*(field.to_pylist() for field in phrases.flatten())), reverse=True
    ):
        automaton.add_word(_encode_words(phrase), (phrase.count(b" ") + 1, source_id))
    automaton.make_automaton()
    return automaton


def _remove_matched_phrases(
    automaton: ahocorasick.Automaton, doc_id: int | None, text: bytes
) -> tuple:
    words = text.split()
    text = b" ".join(words)
    matches = (
        automaton.iter(_encode_words(text))
        if len(automaton) and doc_id is not None
        else ()
    )
    duplicates = [
        (end_offset, word_count)
        for end_offset, (word_count, source_id) in matches
        if source_id < doc_id
    ]
    if not duplicates:
        return doc_id, text, len(words), 0, []

    end_offsets, word_counts = np.array(duplicates).T
    span_ends = (
        np.searchsorted(np.cumsum([len(word) + 1 for word in words]), end_offsets) + 1
    )
    num_positions = len(words) + 1
    coverage = np.cumsum(
        np.bincount(span_ends - word_counts, minlength=num_positions)
        - np.bincount(span_ends, None, num_positions)
    )
    merged_spans = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2)
    remaining_words = [
        word for word, match_count in zip(words, coverage.tolist()) if not match_count
    ]
    removed_spans = list(map(tuple, merged_spans.tolist()))
    return (
        doc_id,
        b" ".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        removed_spans,
    )
