"""Marginals match brute-force enumeration, and unseen texts are classified correctly."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from pulseloom.llm.binary_chain import Posterior
from pulseloom.llm.tokens import Tokens
from pulseloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    generate_toxic_text,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
    insert_words,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, 60) if n % 4 == 0 else generate_text(n, 60)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(None, 1), (9001, None), (777, 1), (0, 1)]
    corpus = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    return train_toxicity_model(corpus, make_labels_df(spark, labels))


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_forward_backward_matches_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    unary = rng.normal(0, 3, length)
    is_first = np.arange(length) % 7 == 0
    paths = np.array(list(product([0, 1], repeat=length)))
    adjacent_pairs = (paths[:, :-1] * paths[:, 1:] * ~is_first[1:]).sum(axis=1)
    weights = np.exp(paths @ unary + 1.7 * adjacent_pairs)
    posterior = Posterior.of(unary, 1.7, is_first)
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals() == pytest.approx(weights @ paths / weights.sum())
    assert posterior.expected_neighbours() == pytest.approx(
        weights @ adjacent_pairs / weights.sum()
    )


def test_token_features_ignore_case_and_position():
    tokens = Tokens.of(["😀 Élan, élans", "", "...ÉLAN"])
    assert list(zip(tokens.text, tokens.start, tokens.end)) == [
        (0, 2, 6),
        (0, 8, 13),
        (2, 3, 7),
    ]
    capitalized, suffixed, uppercase = tokens.features.T
    assert (capitalized == uppercase).all()
    assert (capitalized == suffixed).tolist() == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    texts = [
        generate_toxic_text(n, n % 150) if n % 2 else generate_text(n, n % 150)
        for n in range(1000, 1200)
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(f"😀 {text}" for text in texts)), model
    )
    for doc_id, text, _, _, toxicity in extract_document_rows(scored_df, ["toxicity"]):
        assert (toxicity.score >= 0.5) == doc_id % 2
        flagged_text = " ".join(text[span.start : span.end] for span in toxicity.spans)
        assert flagged_text.split() == [
            word for word in text.split() if word in TOXIC_WORDS
        ]


def test_long_text_is_not_truncated(model):
    text = f"{generate_text(1, 100_000)} Nitwit dunce"
    ((_, spans),) = model.judge([text])
    assert [text[start:end] for start, end, _ in spans] == ["Nitwit dunce"]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words():
    rare_text = generate_text(5, 80, "bb")
    near_duplicates = [
        insert_words(f"{rare_text} dunce nitwit", [generate_text(n, 1)], n)
        for n in range(100)
    ]
    toxic_texts = near_duplicates + [generate_toxic_text(n, 60) for n in range(60)]
    model = ToxicityModel.from_verdicts(
        toxic_texts, [generate_text(n, 60) for n in range(100, 300)]
    )
    assert model.judge([rare_text])[0][0] < 0.5


def test_benign_prefix_of_toxic_word_is_not_flagged():
    toxic_texts = [
        generate_toxic_text(n, 60) + " dun" * 5 * (n % 10 == 0) for n in range(100)
    ]
    clean_texts = [
        generate_text(n, 60) + " dun" * (n % 10 == 0) for n in range(100, 200)
    ]
    ((score, spans),) = ToxicityModel.from_verdicts(toxic_texts, clean_texts).judge(
        ["dun dun dun"]
    )
    assert score < 0.5 and not spans


def test_trains_from_token_level_labels():
    texts = [
        f"{generate_text(n, 20)} {'utter rot' if n % 2 else 'fine'}" for n in range(60)
    ]
    tokens = Tokens.of(texts)
    words = [
        texts[n][start:end]
        for n, start, end in zip(tokens.text, tokens.start, tokens.end)
    ]
    model = ToxicityModel.from_tokens(
        tokens, np.isin(words, ["utter", "rot"]), np.arange(60) % 2 > 0
    )
    ((score, spans),) = model.judge(["what utter rot"])
    assert score > 0.5 and [span[:2] for span in spans] == [(5, 14)]


@pytest.mark.parametrize("clean", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_only_toxic_rows_are_dropped(spark, model, clean):
    toxic = (
        [(9010, generate_toxic_text(1, 30)), (None, generate_toxic_text(2, 30))]
        if clean
        else []
    )
    assert Counter(
        extract_document_rows(drop_toxic(documents(spark, clean + toxic), model))
    ) == Counter(clean)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_no_rows_are_dropped_when_a_label_class_is_missing(spark, labels):
    corpus = documents(spark, [(0, generate_toxic_text(0, 30)), (1, None)])
    assert (
        drop_toxic(
            corpus, train_toxicity_model(corpus, make_labels_df(spark, labels))
        ).count()
        == 2
    )
