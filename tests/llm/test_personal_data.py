"""Tests for PII detection: BiLSTM-CRF, windowing and regexes. All PII values are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pulseloom.llm.network import BiLstmCrf, viterbi
from pulseloom.llm.personal_data import (
    find_pii,
    find_pattern_spans,
    train_pii_tagger,
)
from pulseloom.llm.spans import redact_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
    insert_words,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-+ (0é",
    "a@b.c",
    "1.2.3",
    "256",
    "007",
    "+1 (555) ",
    "555-0100",
    "4111 1111 1111 1111",
]


def plain_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def generate_pii_value(seed):
    randrange = random.Random(seed).randrange
    return [
        f"{generate_text(seed, 1)}.{randrange(99)}@mail{randrange(9)}.example.com",
        f"10.{randrange(256)}.{randrange(256)}.{randrange(256)}",
        str(randrange(10**15, 10**16)),
        f"+1 ({randrange(200, 999)}) 555-01{randrange(10, 99)}",
        f"version {randrange(9)}.{randrange(20)} of {randrange(1900, 2100)}",
    ][seed % 5]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        insert_words(generate_text(n, 40), [generate_pii_value(n)], n)
        for n in range(300)
    ]
    return train_pii_tagger(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = BiLstmCrf.random(rng.normal(size=(6, 3)), 4, 3, rng)
    return BiLstmCrf(
        *(param + rng.normal(0, 0.5, param.shape) for param in vars(untrained).values())
    )


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == list(plain_spans(text))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 6, (7, 5)), rng.integers(0, 3, (7, 5))
    loss, gradients = network.loss_and_gradients(*batch)
    for (name, param), gradient in zip(vars(network).items(), gradients):
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _ = replace(
            network, **{name: param + delta}
        ).loss_and_gradients(*batch)
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = scores[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    assert (viterbi(scores, transitions).T == paths[path_scores.argmax(axis=0)]).all()


def test_decode_early_exit_matches_full_viterbi(network):
    symbols = np.random.default_rng(3).integers(0, 6, (6, 500))
    tagged_fractions = []
    for _ in range(30):
        network.output[:, 0, -1] += 0.1
        tags = network.decode(symbols)
        assert (tags == viterbi(network.scores(symbols), network.transitions)).all()
        tagged_fractions.append(tags.any(axis=0).mean())
    assert any(0 < fraction < 1 for fraction in tagged_fractions)


def test_model_detects_unseen_spans_without_patterns(tagger):
    texts = [
        insert_words(generate_text(n, 80), [generate_pii_value(n)], n)
        for n in range(1000, 1200)
    ]
    predictions = tagger.spans(texts)
    num_correct = sum(
        spans == find_pattern_spans(text, check_cards=False)
        for text, spans in zip(texts, predictions)
    )
    assert num_correct >= 190


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone = "+1 (415) 555-0133"
    starts = range(tagger.stride - 20, tagger.stride + 3)
    texts = [
        f"{generate_text(1, 200)[: start - 1]} {phone} {generate_text(2, 20)}"
        for start in starts
    ]
    assert tagger.spans(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_model_spans_supplement_pattern_spans_and_are_redacted(spark, tagger):
    text = "kalo 10.0.0.1 mita (415) 555-0133 nesu 4111 1111 1111 1112 ripo version 2.0 kalo"
    scanned_df = find_pii(documents(spark, [(1, text)]), tagger)
    redacted_col = redact_spans(col("text"), col("spans"))
    detectors, redacted_text = scanned_df.select("spans.found_by", redacted_col).first()
    assert detectors == ["pattern", "model", "model"]
    assert redacted_text == "kalo <ip> mita <phone> nesu <card> ripo version 2.0 kalo"


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{'a' * 200_000} {'1' * 200_000} 😀 a@example.org"
    rows = extract_document_rows(
        find_pii(documents(spark, [*make_edge_case_rows(), (1, long_text)]), tagger),
        ["spans"],
    )
    assert len(rows) == len(make_edge_case_rows()) + 1
    matches = [
        row[1][s.start : s.end]
        for row in rows
        for s in row[-1]
        if s.found_by == "pattern"
    ]
    assert matches == ["a@example.org"]
    assert not any(row[-1] for row in rows if row[0] != 1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "page 12")]])
def test_falls_back_to_patterns_without_training_examples(spark, rows):
    corpus = documents(spark, rows)
    assert train_pii_tagger(corpus) is None
    assert [row.spans for row in find_pii(corpus, None).collect()] == [[]] * len(rows)
