"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents.

The CRF is trained on labelled tokens. Annotations are usually document-level, so token labels can
also be derived by weak supervision: a token in a toxic document is labelled toxic if its word or
one of its prefixes is associated with toxic documents far more strongly than chance would explain.

The forward-backward algorithm gives each token's marginal probability of being toxic. Consecutive
high-probability tokens form the toxic spans. The document score is computed from sums of these
probabilities and the text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pulseloom.llm.binary_chain import Posterior
from pulseloom.llm.columns import draw
from pulseloom.llm.fitting import fit_logistic, minimise, sigmoid
from pulseloom.llm.sampling import SampleLimit, sample_texts
from pulseloom.llm.texts import map_texts
from pulseloom.llm.tokens import Tokens
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize

TOXICITY_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)
_FEATURE_HASH_BITS = 22
# A cue is a feature that occurs in several toxic texts and is strongly associated with that class.
_CUE_MIN_TEXTS = 3
_CUE_LOG_ODDS = 8.0
_CUE_PURITY = 0.9
_CRF_PENALTY = 0.3
_CRF_MAX_STEPS = 40
_MIN_SPAN_MARGINAL = 0.05
_SCORE_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the logistic regression that maps its marginals to document scores.

    Attributes:
        weights: token feature weights, indexed by the high bits of the feature hash.
        chain: the bias, start-of-text and toxic-to-toxic transition weights of the toxic tag.
    """

    weights: np.ndarray
    chain: np.ndarray
    calibration: np.ndarray

    @classmethod
    def from_tokens(
        cls, tokens: Tokens, is_toxic_token: np.ndarray, is_toxic_text: np.ndarray
    ) -> ToxicityModel:
        """Fit the CRF on token labels and calibrate the scores on document labels."""
        weights, chain = _fit_crf(tokens, is_toxic_token)
        features = _summary(tokens, _compute_marginals(tokens, weights, chain))
        if is_toxic_token.any() and not is_toxic_text.all():
            return cls(
                weights, chain, fit_logistic(features, is_toxic_text, _SCORE_PENALTY)
            )
        # Nothing separates the classes, so use a constant low score that rejects no documents.
        return cls(weights, chain, np.array([-3.0, 0.0, 0.0]))

    @classmethod
    def from_verdicts(cls, toxic: Sequence[str], clean: Sequence[str]) -> ToxicityModel:
        """Fit a model from document-level labels only."""
        toxic = _drop_near_duplicates(toxic)
        clean = _drop_near_duplicates(clean)
        tokens = Tokens.of([*toxic, *clean])
        is_toxic_text = np.arange(tokens.text_count) < len(toxic)
        return cls.from_tokens(
            tokens, _label_tokens(tokens, is_toxic_text), is_toxic_text
        )

    def judge(
        self, texts: Sequence[str]
    ) -> list[tuple[float, list[tuple[int, int, float]]]]:
        """Return each text's score and toxic spans, with the maximum token probability per span."""
        tokens = Tokens.of(texts)
        marginals = _compute_marginals(tokens, self.weights, self.chain)
        scores = sigmoid(_summary(tokens, marginals) @ self.calibration)
        toxic_indices = np.flatnonzero(marginals > 0.5)
        is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | tokens.is_first[
            toxic_indices
        ]
        spans = [[] for _ in texts]
        for run in np.split(toxic_indices, np.flatnonzero(is_span_start))[1:]:
            span = (
                int(tokens.start[run[0]]),
                int(tokens.end[run[-1]]),
                float(marginals[run].max()),
            )
            spans[tokens.text[run[0]]].append(span)
        return list(zip(scores.tolist(), spans))

    def verdict(self, text: Column) -> Column:
        """Apply :meth:`judge` to a text column, returning a ``TOXICITY_SCHEMA`` struct."""
        return map_texts(text, self.judge, TOXICITY_SCHEMA, lot_bytes=1 << 18)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    class_limit: SampleLimit = SampleLimit(1500, 2_500_000),
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled 1 or 0 in ``labels(doc_id, toxic)``.

    ``class_limit`` caps the sample size per class. Labels that are null or match no document are
    ignored. Unless both classes have examples, the model predicts a constant score below 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).dropna()
    toxic_ids, clean_ids = (
        valid_labels.where(col("toxic") == label)
        .orderBy(draw("doc_id"))
        .limit(class_limit.documents)
        for label in (1, 0)
    )
    texts = documents.select("doc_id", "text")
    examples = materialize(lookup_join(texts, toxic_ids.union(clean_ids), ["doc_id"]))
    return ToxicityModel.from_verdicts(
        *(
            sample_texts(examples.where(col("toxic") == label), class_limit)
            for label in (1, 0)
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` struct column, computed from each row's full ``text``.

    The struct holds a ``score`` from 0 to 1 and ``spans`` as end-exclusive code point offsets. Null
    and empty texts have no spans and score the same as a text without words. Rows are scored
    independently, so duplicate rows get identical results and empty input gives empty output.
    """
    return documents.withColumn("toxicity", model.verdict(col("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return documents.where(model.verdict(col("text"))["score"] < threshold)


def _hash_buckets(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)


def _compute_marginals(
    tokens: Tokens, weights: np.ndarray, chain: np.ndarray
) -> np.ndarray:
    (bias, start_weight, transition_weight), is_first = chain, tokens.is_first
    unary = (
        sum(weights.take(_hash_buckets(row)) for row in tokens.features)
        + bias
        + start_weight * is_first
    )
    return Posterior.of(unary, transition_weight, is_first).marginals()


def _summary(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build each text's scoring features: intercept, distinct toxic word count and density."""
    candidates = np.flatnonzero(marginals > _MIN_SPAN_MARGINAL)
    candidates = candidates[np.argsort(-marginals[candidates])]
    top_per_word = candidates[np.unique(tokens.uses[candidates], return_index=True)[1]]
    distinct_count = np.bincount(
        tokens.text[top_per_word], marginals[top_per_word], tokens.text_count
    )
    toxic_pct = (
        100 * tokens.total_by_text(marginals) / np.maximum(tokens.total_by_text(), 1)
    )
    return np.column_stack(
        [np.ones(len(distinct_count)), np.log1p(distinct_count), np.log1p(toxic_pct)]
    )


def _fit_crf(tokens: Tokens, is_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the CRF weights by maximising the L2-regularised log-likelihood of the token labels."""
    _, first_indices, word_ids = np.unique(
        tokens.features[0], return_index=True, return_inverse=True
    )
    buckets = _hash_buckets(tokens.features[:, first_indices])
    # Weights are only needed for toxic words and for clean words that share a feature with them.
    active_buckets = np.unique(
        buckets[:, np.isin(buckets, buckets[:, word_ids[is_toxic]]).any(axis=0)]
    )
    bucket_to_index = np.full(1 << _FEATURE_HASH_BITS, len(active_buckets), np.int32)
    bucket_to_index[active_buckets] = np.arange(len(active_buckets))
    word_features = bucket_to_index[buckets]
    is_first = tokens.is_first
    toxic_transitions = np.sum(is_toxic[:-1] & is_toxic[1:] & ~is_first[1:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, start_weight, transition_weight = params[:3]
        word_scores = np.append(params[3:], 0.0)[word_features].sum(axis=0)
        unary = word_scores[word_ids] + bias + start_weight * is_first
        posterior = Posterior.of(unary, transition_weight, is_first)
        gold_score = (
            np.log(posterior.evidence[is_toxic]).sum()
            + transition_weight * toxic_transitions
        )
        residuals = posterior.marginals() - is_toxic
        word_grad = np.bincount(word_ids, residuals)
        feature_grad = sum(
            np.bincount(row, word_grad, len(active_buckets) + 1)
            for row in word_features
        )
        chain_grad = (
            residuals.sum(),
            residuals @ is_first,
            posterior.expected_neighbours() - toxic_transitions,
        )
        return (
            posterior.log_partition() - gold_score + _CRF_PENALTY * params @ params / 2,
            np.concatenate([chain_grad, feature_grad[:-1]]) + _CRF_PENALTY * params,
        )

    initial_params = np.zeros(3 + len(active_buckets))
    initial_params[0] = np.log((is_toxic.sum() + 1) / (len(is_toxic) + 1))
    fitted_params = minimise(objective, initial_params, _CRF_MAX_STEPS)
    weights = np.zeros(1 << _FEATURE_HASH_BITS, np.float32)
    weights[active_buckets] = fitted_params[3:]
    return weights, fitted_params[:3]


def _label_tokens(tokens: Tokens, is_toxic_text: np.ndarray) -> np.ndarray:
    """Label the tokens in toxic texts that have a cue feature, counting each word once per text.

    A cue is overridden if a longer prefix, or the whole word, is common in clean texts.
    """
    in_toxic_text = is_toxic_text[tokens.text]
    _, first_indices = np.unique(tokens.uses, return_index=True)
    base_rate = (in_toxic_text[first_indices].sum() + 1) / (len(first_indices) + 2)
    purity = base_rate + _CUE_PURITY * (1 - base_rate)
    log_ratios = np.where(
        in_toxic_text[first_indices],
        np.log(purity / base_rate),
        np.log((1 - purity) / (1 - base_rate)),
    )
    has_cue = np.zeros(len(in_toxic_text), bool)
    words, *prefixes = tokens.features
    for hashes in (*prefixes, words):
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        log_odds = np.bincount(inverse[first_indices], log_ratios, len(unique_hashes))[
            inverse
        ]
        has_cue &= log_odds > 0
        candidates = np.flatnonzero((log_odds >= _CUE_LOG_ODDS) & in_toxic_text)
        hash_text_pairs = np.unique(
            [hashes[candidates], tokens.text[candidates].astype(np.uint64)], axis=1
        )
        cue_hashes, text_counts = np.unique(hash_text_pairs[0], return_counts=True)
        has_cue[candidates] |= np.isin(
            hashes[candidates], cue_hashes[text_counts >= _CUE_MIN_TEXTS]
        )
    return has_cue


def _drop_near_duplicates(texts: Sequence[str]) -> list[str]:
    """Drop near-duplicate texts using a bottom-k MinHash sketch of their word trigrams.

    Otherwise, many variants of one toxic text would make all of its rare words look like cues.
    """
    seen_hashes: set[int] = set()
    unique_texts = []
    for text in texts:
        words = text.encode().split()
        trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
        sketch = sorted(set(map(xxhash.xxh3_64_intdigest, trigrams)))[:16]
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_texts.append(text)
        seen_hashes.update(sketch)
    return unique_texts
