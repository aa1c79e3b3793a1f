"""Tests for the unit inference and frame quality models, evaluated on held-out frames."""

import random
from collections import Counter

import pytest

from pulseloom.learning.labelling import infer_units, predict_quality
from pulseloom.plans import signals
from pulseloom.plans.inputs import Inputs
from pulseloom.sources.schemas import FRAME_REVIEWS
from tests.brute_force.model import is_finite
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    body,
    messages,
    collect_sorted_rows,
)


def own_units(model):
    return {frame.message_id: frame.unit for frame in model.frames}


def latest_verdicts(model):
    sorted_reviews = sorted(model.reviews, key=lambda review: review.review_id)
    return {
        review.message_id: review.label
        for review in sorted_reviews
        if review.label is not None
    }


@pytest.mark.parametrize(
    ("query", "known", "blanks"),
    [
        (signals.unit_inference, own_units, {None, ""}),
        (signals.frame_quality_model, latest_verdicts, {None}),
    ],
)
def test_every_usable_frame_gets_a_split_and_a_known_label(
    spark, awkward, query, known, blanks
):
    labels, expected = known(awkward), []
    for frame in awkward.first_copies(awkward.frames):
        if sum(map(is_finite, frame.samples or [])) > 1:
            label = labels.get(frame.message_id)
            split = "train" if frame.message_id % 5 else "test"
            expected.append(
                (frame.message_id, "unlabelled" if label in blanks else split, label)
            )

    result = query(spark, awkward.folder).toArrow()
    assert_rows_equal(result.select([0, 1, 2]), expected)
    train_labels = {label for _, split, label in expected if split == "train"}
    assert all(
        prediction in train_labels and 0 <= confidence <= 1
        for *_, prediction, confidence in collect_sorted_rows(result)
    )


@pytest.mark.parametrize(
    ("query", "allowed_share"),
    [(signals.unit_inference, 1 / 4), (signals.frame_quality_model, 1 / 2)],
)
def test_models_beat_the_majority_class_baseline(
    spark, data_root, query, allowed_share
):
    assert_error_rate_within(
        collect_sorted_rows(query(spark, str(data_root / "sf0.1"))), allowed_share
    )


@pytest.mark.parametrize("max_examples", [2000, 100_000])
def test_models_learn_hundreds_of_classes(spark, max_examples):
    rng = random.Random(0)
    class_ids = [n // 20 for n in range(6000)]
    bodies = [
        body(
            samples=[10 * class_id + rng.random() for _ in range(8)],
            unit=f"unit{class_id}",
        )
        for class_id in class_ids
    ]
    review_rows = [(n, n, f"verdict{class_id}") for n, class_id in enumerate(class_ids)]
    reviews_df = spark.createDataFrame(make_arrow_table("frame_reviews", review_rows))
    for predictions_df in (
        infer_units(messages(spark, bodies), max_examples),
        predict_quality(messages(spark, bodies), reviews_df, max_examples),
    ):
        rows = collect_sorted_rows(predictions_df)
        assert len({prediction for *_, prediction, _ in rows}) == 300
        assert_error_rate_within(rows, 0.05)


def assert_error_rate_within(rows, max_error_ratio):
    ((majority_label, _),) = Counter(
        row[2] for row in rows if row[1] == "train"
    ).most_common(1)
    held_out = [
        (label, prediction)
        for _, split, label, prediction, _ in rows
        if split == "test"
    ]
    error_count = sum(label != prediction for label, prediction in held_out)
    assert len(held_out) >= 500
    assert error_count <= max_error_ratio * sum(
        label != majority_label for label, _ in held_out
    )


def test_predictions_are_independent_of_partitioning_and_held_out_labels(spark, sample):
    inputs = Inputs(spark, sample.folder)
    reviews_df = inputs.table(FRAME_REVIEWS)
    baseline_df = predict_quality(inputs.messages, reviews_df)
    variant_df = predict_quality(
        inputs.messages.repartition(7), reviews_df.where("message_id % 5 != 0")
    )
    assert_rows_equal(
        baseline_df.drop("role", "label"),
        collect_sorted_rows(variant_df.drop("role", "label")),
    )


def test_predictions_are_null_without_training_rows(spark):
    predictions_df = infer_units(messages(spark, [body(), body(unit="")]))
    assert_rows_equal(
        predictions_df,
        [(0, "test", "mV", None, None), (1, "unlabelled", "", None, None)],
    )
