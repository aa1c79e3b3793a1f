"""Join-based scoring for character models that are too large to fit on one executor.

Each probability starts from the uniform distribution and is updated in two steps per n-gram order:
the even step multiplies it by the context's back-off weight, and the odd step adds the n-gram's
discounted probability. The table has one row per step and key. Each distinct n-gram is scored only
once, regardless of how many texts contain it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from pulseloom.llm.grams import NgramExtractor
from pulseloom.llm.texts import chunk_by_size
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize, scratch_folder, staged, write_table


@dataclass(frozen=True)
class ModelTable:
    """Character models for ``languages``, stored as a DataFrame.

    Attributes:
        entries: ``step``, ``key``, and that step's ``operands``, one per language.
    """

    grams: NgramExtractor
    languages: tuple[str, ...]
    entries: DataFrame

    @classmethod
    def of(
        cls, probs_df: DataFrame, grams: NgramExtractor, languages: tuple[str, ...]
    ) -> ModelTable:
        """Build from discounted probabilities (``share``) per ``lang``, ``level`` and ``gram``."""
        ngram_probs_df = probs_df.selectExpr(
            "lang", "2 * level + 1 AS step", "gram AS key", "share AS value"
        )
        contexts_df = probs_df.selectExpr(
            "lang",
            "2 * level AS step",
            f"shiftright(gram, {grams.bits}) AS key",
            "share",
        )
        backoff_df = summarize(
            contexts_df, ["lang", "step", "key"], value="1 - sum(share)"
        )
        values_by_lang_df = summarize(
            ngram_probs_df.union(backoff_df),
            ["step", "key"],
            known="map_from_entries(collect_list(struct(lang, value)))",
        )
        identity_operand = 1 - col("step") % 2
        operands = transform(
            lit(list(languages)),
            lambda language: coalesce(col("known")[language], identity_operand),
        )
        entries_df = values_by_lang_df.select(
            "step", "key", operands.cast("array<float>").alias("operands")
        )
        return cls(grams, languages, materialize(entries_df))

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language bits per symbol, and symbol counts, for a small batch of texts."""
        texts_table = pa.table(
            {"id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
        )
        scored_df = self.scores(self.entries.sparkSession.createDataFrame(texts_table))
        results = scored_df.toArrow().sort_by("id")
        return np.array(results["entropies"].to_pylist()), results["length"].to_numpy()

    def scores(self, texts_df: DataFrame) -> DataFrame:
        """Return ``entropies`` and ``length`` per ``id``. Each id must map to one non-null text."""
        texts_df = texts_df.selectExpr("id", "binary(text) AS text")
        schema = f"{texts_df.select('id').schema.toDDL()}, length bigint, gram bigint, n bigint"
        entropy_exprs = (
            f"sum(n * costs[{i}]) / sum(n)" for i in range(len(self.languages))
        )
        with staged(
            texts_df.mapInArrow(partial(_count_ngrams_per_text, self.grams), schema)
        ) as counts_df:
            costs_df = lookup_join(
                counts_df, self._costs(counts_df.select("gram").distinct()), ["gram"]
            )
            scored_df = summarize(
                costs_df,
                ["id", "length"],
                entropies=f"array({', '.join(entropy_exprs)})",
            )
            return write_table(
                scored_df, scratch_folder(texts_df.sparkSession, "entropies")
            )

    def _costs(self, ngrams_df: DataFrame) -> DataFrame:
        """Return ``costs``, the negative log2 probability of each ``gram`` in each language."""
        suffix_exprs = (
            f"gram & {self.grams.mask(n)}L" for n in range(1, self.grams.order + 1)
        )
        keys_expr = ", ".join(
            f"shiftright({suffix}, {self.grams.bits}), {suffix}"
            for suffix in suffix_exprs
        )
        steps_df = materialize(ngrams_df).selectExpr(
            "gram", f"posexplode(array({keys_expr})) AS (step, key)"
        )
        operands_df = summarize(
            lookup_join(steps_df, self.entries, ["step", "key"], row_id="gram"),
            ["gram"],
            steps="sort_array(collect_list(struct(step, operands)))",
        )
        probs_expr = f"""aggregate(
            steps,
            array_repeat(pow(0.5, {self.grams.bits}), {len(self.languages)}),
            (so_far, next) ->
                zip_with(so_far, next.operands, (p, x) -> IF(next.step % 2 = 0, p * x, p + x))
        )"""
        return operands_df.selectExpr(
            "gram", f"transform({probs_expr}, p -> -log2(p)) AS costs"
        )


def _count_ngrams_per_text(
    grams: NgramExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each n-gram in each text."""
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch["text"]).to_numpy() + 1):
            texts = [
                raw.decode(errors="replace") for raw in batch["text"][chunk].to_pylist()
            ]
            ngrams, offsets = grams.of(texts)
            lengths = np.diff(offsets)
            occurrences = pa.table(
                {"row": np.repeat(np.arange(len(texts)), lengths), "gram": ngrams}
            )
            grouped = occurrences.group_by(["row", "gram"], use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            row_indices = counts["row"].to_numpy()
            text_cols = {
                "id": batch["id"][chunk].take(row_indices),
                "length": lengths[row_indices],
            }
            result = pa.table(
                {**text_cols, "gram": counts["gram"], "n": counts["count_all"]}
            )
            yield from result.to_batches()
