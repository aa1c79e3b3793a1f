"""Interpolated Kneser-Ney character models, smoothed in Spark and stored in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from pulseloom.llm.grams import NgramExtractor
from pulseloom.llm.model_table import ModelTable
from pulseloom.llm.texts import splitmix64
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize


@dataclass(frozen=True)
class SortedHashMap:
    """A read-only map that looks up values by binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashMap:
        hashes = splitmix64(keys.view(np.uint64))
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or ``default`` where the key is missing."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = splitmix64(keys.view(np.uint64))
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """The parameters for one n-gram order of one language's model.

    Attributes:
        direct: the discounted probability of each n-gram given its context.
        backoff: each context's backoff weight, the probability mass left for the next lower order.
    """

    direct: SortedHashMap
    backoff: SortedHashMap

    @classmethod
    def of(
        cls, keys: np.ndarray, discounted_probs: np.ndarray, extractor: NgramExtractor
    ) -> NgramLevel:
        contexts, context_indices = np.unique(
            keys >> extractor.bits, return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs)
        return cls(
            SortedHashMap.of(keys, discounted_probs),
            SortedHashMap.of(contexts, backoff_weights),
        )


@dataclass(frozen=True)
class CharacterModels:
    """One in-memory n-gram model for each of ``languages``, with levels from unigrams up."""

    grams: NgramExtractor
    languages: tuple[str, ...]
    levels: tuple[tuple[NgramLevel, ...], ...]

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each text and language, and the symbol count of each text."""
        keys, offsets = self.grams.of(texts)
        encoded = pc.dictionary_encode(pa.array(keys))
        surprisals = -np.log2(
            self.probabilities(encoded.dictionary.to_numpy(), self.grams.order)
        )
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets)
        total_bits = [
            np.add.reduceat(row.take(indices), offsets[:-1]) for row in surprisals
        ]
        return np.column_stack(total_bits) / lengths[:, None], lengths

    def probabilities(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Return P(last symbol | context) for each language and n-gram."""
        if not order:
            return np.full((len(self.languages), len(keys)), 0.5**self.grams.bits)
        suffixes, suffix_indices = np.unique(
            keys & self.grams.mask(order - 1), return_inverse=True
        )
        contexts, context_indices = np.unique(
            keys >> self.grams.bits, return_inverse=True
        )
        probs = self.probabilities(suffixes, order - 1).take(suffix_indices, axis=1)
        for row, levels in zip(probs, self.levels):
            row *= levels[order - 1].backoff.get(contexts, 1.0)[context_indices]
            row += levels[order - 1].direct.get(keys, 0.0)
        return probs


def fit_character_models(
    counts: DataFrame, extractor: NgramExtractor, max_ngrams: int
) -> CharacterModels | ModelTable:
    """Fit Kneser-Ney models to the output of ``count_ngrams``, using all folds and no pruning.

    Models with up to ``max_ngrams`` n-grams in total are collected into arrays. Larger ones stay
    in a table, which gives the same cross-entropies.
    """
    counts_by_order = [materialize(summarize(counts, ["lang", "gram"], n="sum(n)"))]
    for order in range(extractor.order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct symbols preceding the n-gram.
        suffixes = counts_by_order[0].selectExpr(
            "lang", f"gram & {extractor.mask(order)}L AS gram"
        )
        counts_by_order.insert(0, summarize(suffixes, ["lang", "gram"], n="count(*)"))
    level_dfs = (
        df.withColumn("level", lit(level)) for level, df in enumerate(counts_by_order)
    )
    all_counts = reduce(DataFrame.union, level_dfs)
    level_stats = materialize(
        summarize(
            all_counts,
            ["lang", "level"],
            kinds="count(*)",
            discount="(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2)",
        )
    )
    model_sizes = dict(summarize(level_stats, ["lang"], kinds="sum(kinds)").collect())
    languages = tuple(sorted(model_sizes))
    context_window = Window.partitionBy(
        "lang", "level", shiftright("gram", extractor.bits)
    )
    discounted_prob = (col("n") - col("discount")) / F.sum("n").over(context_window)
    probs_df = lookup_join(all_counts, level_stats, ["lang", "level"]).select(
        "lang", "level", "gram", discounted_prob.alias("share")
    )
    if sum(model_sizes.values()) > max_ngrams:
        return ModelTable.of(probs_df, extractor, languages)
    arrow_table = probs_df.toArrow()

    def build_level(language: str, level: int) -> NgramLevel:
        level_rows = arrow_table.filter(
            (pc.field("lang") == language) & (pc.field("level") == level)
        )
        return NgramLevel.of(
            level_rows["gram"].to_numpy(), level_rows["share"].to_numpy(), extractor
        )

    levels = (
        tuple(build_level(lang, level) for level in range(extractor.order))
        for lang in languages
    )
    return CharacterModels(extractor, languages, tuple(levels))
