"""Identify the language of each text by the character model with the lowest cross-entropy.

Two things are calibrated on held-out labelled texts: how a cross-entropy margin maps to a
probability, and how far a text may exceed its language's median cross-entropy before it is rejected
as an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulseloom.llm.character_models import CharacterModels, fit_character_models
from pulseloom.llm.columns import pack_row, draw, text_or_empty, unpack_row
from pulseloom.llm.grams import NgramExtractor, count_ngrams
from pulseloom.llm.model_table import ModelTable
from pulseloom.llm.sampling import SampleLimit, sample_rows
from pulseloom.llm.texts import map_texts
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, rejected boolean"
Prediction = tuple[str, float, float | None, bool]
_NO_PREDICTION = (UNDETERMINED, 0.0, None, True)
_CALIBRATION_FOLDS = 10
_EXCERPT_LENGTHS = (6, 12, 25, 50, 200)
_SHARPNESS_GRID = np.geomspace(0.1, 10, 25)
# Beyond this many symbols, cross-entropy varies with topic rather than with sampling noise.
_MAX_EFFECTIVE_LENGTH = 200


@dataclass(frozen=True)
class Calibration:
    """Parameters that convert cross-entropies into probabilities and rejection decisions.

    Attributes:
        sharpness: log odds per bit of cross-entropy margin, per square root of the text length.
        usual: median cross-entropy of each language on its own texts.
        max_excess: maximum allowed excess over that median, also scaled by the root of the length.
    """

    sharpness: float
    usual: dict[str, float]
    max_excess: float

    @classmethod
    def fit(
        cls,
        models: CharacterModels | ModelTable,
        holdout: Sequence[tuple[str, str]],
        rejection_rate: float,
    ) -> Calibration:
        """Calibrate on held-out (text, language) pairs. Excerpts simulate short, hard inputs."""
        examples = [
            (excerpt, models.languages.index(language))
            for text, language in holdout
            if language in models.languages
            for excerpt in (
                text,
                *(text[len(text) // 2 :][:length] for length in _EXCERPT_LENGTHS),
            )
        ]
        if not examples:
            return cls(1.0, {}, np.inf)
        entropies, lengths = models.cross_entropies(
            [excerpt for excerpt, _ in examples]
        )
        labels = np.array([label for _, label in examples])
        label_mask = labels[:, None] == np.arange(len(models.languages))
        sharpness = max(
            _SHARPNESS_GRID,
            key=lambda candidate: _log_posteriors(entropies, lengths, candidate)[
                label_mask
            ].sum(),
        )
        label_entropies = entropies[label_mask]
        medians = {
            label: float(np.median(label_entropies[labels == label]))
            for label in np.unique(labels)
        }
        excess = _excess_entropy(
            label_entropies, np.array([medians[label] for label in labels]), lengths
        )
        return cls(
            float(sharpness),
            {models.languages[label]: median for label, median in medians.items()},
            float(np.quantile(excess, 1 - rejection_rate)),
        )

    def judge(
        self,
        languages: Sequence[str],
        texts: Iterable[str],
        entropies: np.ndarray,
        lengths: np.ndarray,
    ) -> list[Prediction]:
        """Return a ``PREDICTION_SCHEMA`` tuple per text from its per-language cross-entropies."""
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        scores = np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1))
        best_languages = [languages[index] for index in best_indices]
        medians = np.array(
            [self.usual.get(language, np.inf) for language in best_languages]
        )
        rejected = (
            _excess_entropy(min_entropies, medians, lengths) > self.max_excess
        ) | (scores < 0.5)
        predictions = zip(
            best_languages, scores.tolist(), min_entropies.tolist(), rejected.tolist()
        )
        return [
            pred if any(map(str.isalpha, text)) else _NO_PREDICTION
            for text, pred in zip(texts, predictions)
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with their calibration."""

    models: CharacterModels | ModelTable
    calibration: Calibration

    def guess(self, texts: Sequence[str]) -> list[Prediction]:
        """Predict the language of each text as a ``PREDICTION_SCHEMA`` tuple."""
        languages = self.models.languages
        if not languages:
            return [_NO_PREDICTION] * len(texts)
        return self.calibration.judge(
            languages, texts, *self.models.cross_entropies(texts)
        )


def train_language_identifier(
    documents_df: DataFrame,
    extractor: NgramExtractor = NgramExtractor(),
    max_grams: int = 4_000_000,
    calibration_limit: SampleLimit = SampleLimit(1000, 1_000_000),
    rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train and calibrate n-gram models on all documents with a non-null ``text`` and ``lang``.

    Args:
        max_grams: maximum number of n-grams to broadcast to executors, at up to 24 bytes each.
            Larger models are joined to the texts instead, so this does not affect results.
        calibration_limit: size limit for the calibration sample, drawn from a 10% holdout.
        rejection_rate: fraction of texts in a known language that may be rejected as outliers.
    """
    is_holdout = draw("text") % _CALIBRATION_FOLDS == 0
    labelled_df = documents_df.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", "text", "lang", is_holdout.cast("int").alias("fold")
    )
    counts_df = materialize(count_ngrams(labelled_df, extractor))
    holdout_rows = sample_rows(labelled_df.where("fold = 1"), calibration_limit, "lang")
    calibration = Calibration.fit(
        fit_character_models(counts_df.where("fold = 0"), extractor, max_grams),
        [(row.text, row.lang) for row in holdout_rows],
        rejection_rate,
    )
    return LanguageIdentifier(
        fit_character_models(counts_df, extractor, max_grams), calibration
    )


def identify_languages(
    documents_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add or replace the ``language`` struct column, predicted from each row's full ``text``.

    The struct holds the most likely ``lang`` (ties broken by code point order), its probability
    ``score``, its ``cross_entropy`` and a ``rejected`` flag. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if no language was trained. Rows are scored
    independently, so duplicate rows get identical results and empty input gives empty output.
    """
    if isinstance(identifier.models, ModelTable):
        return _identify_by_joins(
            documents_df, identifier.models, identifier.calibration
        )
    return documents_df.withColumn(
        "language", map_texts(col("text"), identifier.guess, PREDICTION_SCHEMA)
    )


def _identify_by_joins(
    documents_df: DataFrame, models: ModelTable, calibration: Calibration
) -> DataFrame:
    languages = models.languages
    prediction_type = DataType.fromDDL(PREDICTION_SCHEMA)

    @arrow_udf(prediction_type)
    def predict_language(
        texts: pa.Array, entropies: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        decoded = (raw.as_py().decode(errors="replace") for raw in texts)
        entropy_matrix = entropies.flatten().to_numpy().reshape(-1, len(languages))
        predictions = calibration.judge(
            languages, decoded, entropy_matrix, lengths.to_numpy()
        )
        return pa.array(predictions, to_arrow_type(prediction_type))

    keyed_df = pack_row(documents_df, id=unhex(sha2(text_or_empty(), 256)))
    text = text_or_empty("row.text").cast("binary")
    scored_df = lookup_join(
        keyed_df, models.scores(keyed_df.select("id", text.alias("text"))), ["id"]
    )
    return unpack_row(
        scored_df.withColumn("language", predict_language(text, "entropies", "length")),
        "language",
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _excess_entropy(
    entropies: np.ndarray, medians: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - medians) * np.sqrt(np.minimum(lengths, _MAX_EFFECTIVE_LENGTH))
