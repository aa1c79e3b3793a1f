"""Run each corpus operator with its production settings on a folder of ``<table>.parquet`` files.

The queries return compact reports with digests, which are cheap to store and to compare between
runs. The underlying operators return the full texts and spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, xxhash64

from pulseloom.llm.columns import text_or_empty, word_count
from pulseloom.llm.contamination import find_contamination
from pulseloom.llm.embeddings import find_embedding_duplicates
from pulseloom.llm.languages import identify_languages, train_language_identifier
from pulseloom.llm.mixing import MixPlan, plan_mixes, assign_cyclic_weights
from pulseloom.llm.personal_data import PII_KINDS, find_pii, train_pii_tagger
from pulseloom.llm.secret_scan import find_secrets
from pulseloom.llm.sharding import assign_shards, stored_size
from pulseloom.llm.simhash import find_near_duplicate_groups
from pulseloom.llm.substrings import remove_repeated_passages
from pulseloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from pulseloom.storage import materialize

NUM_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the fold excluded from training. Null IDs are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def train_production_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labels, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return train_toxicity_model(read_table(spark, folder, "documents"), labels)


def plan_production_mix(
    documents: DataFrame, size_col: Column | None = None
) -> MixPlan:
    """Plan a mix of 150% of all words, with cyclic source weights 3, 1, 2 and a two-epoch cap."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mixes(documents, weights, [MIX_BUDGET], MAX_EPOCHS, size_col)[0]


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, for 16 shards balanced by bytes.

    ``grown_shard`` is null because balancing by bytes gives no guarantees for other shard counts.
    """
    entries = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        materialize(entries), NUM_SHARDS, col("text_hash"), col("doc_id"), col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the spans that contribute to it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(
        documents, train_production_toxicity_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        expr("int(toxicity.score >= 0.5) AS predicted"),
        "toxicity.spans",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine threshold of 0.95."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group at a Hamming distance of two."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report word counts and a text digest after removing 13-grams seen in earlier documents."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _build_span_report(
        find_pii(documents, train_pii_tagger(documents)), PII_KINDS
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets detected in each document."""
    scanned_df = find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return _build_span_report(scanned_df, ("assign", "access", "hex"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most likely language and whether it was rejected as a poor fit."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    identifier = train_language_identifier(documents.where(~is_held_out()))
    return identify_languages(documents, identifier).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.cross_entropy",
        "language.rejected",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    documents = read_table(spark, folder, "documents")
    sizes_df = materialize(
        documents.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    copies_df = plan_production_mix(sizes_df, col("size")).with_copies(sizes_df)
    return copies_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing 80% of a benchmark item's five-word shingles, with the item."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def _build_span_report(
    scanned_df: DataFrame, counted_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, plus all spans as a string."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = scanned_df.selectExpr(
        "*", "filter(spans, s -> s.found_by = 'pattern') AS base"
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in counted_kinds
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
