"""Test the character models against reference Kneser-Ney, and language identification on unseen texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulseloom.llm.character_models import fit_character_models
from pulseloom.llm.grams import NgramExtractor, count_ngrams
from pulseloom.llm.languages import identify_languages, train_language_identifier
from pulseloom.llm.model_table import ModelTable
from pulseloom.llm.sampling import SampleLimit, sample_texts
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
)

TRIGRAMS = NgramExtractor(3)
TRAINING_TEXTS = [generate_text(n, 12, "cc") for n in range(20)] + ["", "A", "12, ab!"]


def extract_trigrams(text):
    padded = "^^" + re.sub(r"[\W\d]+", " ", f"{text.lower()} ")
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney_probability(counts, ngram):
    lower_order_prob = (
        kneser_ney_probability(Counter(g[1:] for g in counts), ngram[1:])
        if ngram[1:]
        else 0.5**TRIGRAMS.bits
    )
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def make_labelled_rows(seeds, num_words):
    return [
        (n, generate_text(n, num_words, language), language)
        for n in seeds
        for language in SYLLABLES
    ]


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(n, text, "cc") for n, text in enumerate(TRAINING_TEXTS)]
    return count_ngrams(
        documents(spark, rows).withColumn("fold", col("doc_id") % 2), TRIGRAMS
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        documents(spark, make_labelled_rows(range(200), 50) + make_edge_case_rows())
    )


@pytest.mark.parametrize("max_grams", [10**6, 150])
def test_cross_entropies_match_reference_kneser_ney(counts, max_grams):
    trigram_counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_trigrams(text)
    )
    texts = [generate_text(99, 8, "cc").upper(), "", "x", "... unknown signs"]
    expected = [
        np.mean(
            [
                -math.log2(kneser_ney_probability(trigram_counts, g))
                for g in extract_trigrams(text)
            ]
        )
        for text in texts
    ]
    entropies, _ = fit_character_models(counts, TRIGRAMS, max_grams).cross_entropies(
        texts
    )
    assert entropies[:, 0] == pytest.approx(expected, rel=1e-5)


def test_model_loads_only_if_all_ngrams_fit_and_probabilities_sum_to_one(counts):
    ngrams = {
        ngram[offset:]
        for text in TRAINING_TEXTS
        for ngram in extract_trigrams(text)
        for offset in range(3)
    }
    assert isinstance(
        fit_character_models(counts, TRIGRAMS, len(ngrams) - 1), ModelTable
    )
    models = fit_character_models(counts, TRIGRAMS, len(ngrams))
    assert sum(len(level.direct.hashes) for level in models.levels[0]) == len(ngrams)
    context = TRIGRAMS.of(["men"])[0][2] >> TRIGRAMS.bits << TRIGRAMS.bits
    assert models.probabilities(
        context + np.arange(2**TRIGRAMS.bits), 3
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    unknown_language_rows = [
        (1, "привет это совсем другой язык " * 3),
        (2, "why would sixty jovial dwarfs fly"),
    ]
    predictions_df = identify_languages(
        documents(
            spark, make_labelled_rows(range(500, 560), 12) + unknown_language_rows
        ),
        identifier,
    )
    rows = extract_document_rows(predictions_df, ["language"])
    labelled = [(lang, prediction) for _, _, lang, _, prediction in rows if lang]
    assert all(
        prediction.lang == lang and 0.9 < prediction.score <= 1
        for lang, prediction in labelled
    )
    assert sum(prediction.rejected for _, prediction in labelled) <= 0.05 * len(
        labelled
    )
    assert [prediction.rejected for _, _, lang, _, prediction in rows if not lang] == [
        True,
        True,
    ]


def test_handles_edge_case_rows(spark, identifier):
    rows = extract_document_rows(
        identify_languages(documents(spark, make_edge_case_rows()), identifier),
        ["language"],
    )
    assert len(rows) == len(make_edge_case_rows())
    for _, text, _, _, prediction in rows:
        assert prediction.lang in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= prediction.score <= 1


@pytest.fixture(scope="module")
def joining_identifier(spark):
    corpus_df = documents(
        spark, make_labelled_rows(range(200), 50) + make_edge_case_rows()
    )
    return train_language_identifier(corpus_df, max_grams=100)


def test_join_based_model_matches_in_memory_model(
    spark, identifier, joining_identifier, either_scale
):
    duplicates = [(n, generate_text(7, 30, "bb")) for n in range(600, 660)]
    corpus_df = documents(
        spark,
        make_labelled_rows(range(500, 530), 3) + make_edge_case_rows() + duplicates,
    )
    join_rows, in_memory_rows = (
        sorted(
            extract_document_rows(identify_languages(corpus_df, model), ["language"]),
            key=lambda r: str(r[:4]),
        )
        for model in (joining_identifier, identifier)
    )
    assert [row[:4] for row in join_rows] == [row[:4] for row in in_memory_rows]
    assert [tuple(row[4]) for row in join_rows] == [
        pytest.approx(tuple(row[4])) for row in in_memory_rows
    ]


def test_join_based_model_handles_empty_input(spark, joining_identifier):
    assert not extract_document_rows(
        identify_languages(documents(spark, []), joining_identifier), ["language"]
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_predicts_undetermined_without_labelled_data(spark, rows):
    corpus_df = documents(spark, rows)
    predictions_df = identify_languages(corpus_df, train_language_identifier(corpus_df))
    assert [row.language.lang for row in predictions_df.collect()] == ["und"] * len(
        rows
    )


@pytest.mark.parametrize("bound", [SampleLimit(20, 10**6), SampleLimit(500, 5000)])
def test_sampling_respects_limits_and_is_independent_of_partitioning(spark, bound):
    rows = make_labelled_rows(range(100), 30)
    first, second = (
        sample_texts(documents(spark, rows, num_partitions), bound)
        for num_partitions in (1, 5)
    )
    assert first == second
    assert 5 < len(first) <= bound.documents
    assert sum(len(text.encode()) for text in first) <= bound.text_bytes
