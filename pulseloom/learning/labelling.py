"""Predict each frame's unit or signal quality using a model trained on the labelled frames.

Both jobs deduplicate by message body to prevent training data from leaking into the test set.
Each result row has a ``role``: ``train``, ``test`` (labelled but held out) or ``unlabelled``.
``max_examples`` limits only the size of the training sample; all frames are scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseloom.learning.classifier import DEFAULT_MAX_EXAMPLES, FrameClassifier
from pulseloom.learning.features import with_shape_features
from pulseloom.operators.columns import summarize
from pulseloom.operators.frames import first_copies, parse_valid_frames
from pulseloom.storage import materialize

HOLDOUT_MODULUS = 5


def infer_units(
    messages_df: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> DataFrame:
    """Predict each frame's unit from its samples, sampling rate and source system."""
    features_df = _extract_frame_features(messages_df)
    return _train_and_predict(
        features_df, "unit", "unit != ''", ["source_system"], max_examples
    )


def predict_quality(
    messages_df: DataFrame,
    reviews_df: DataFrame,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
) -> DataFrame:
    """Predict each frame's quality label, training on the latest label of each reviewed frame."""
    latest_labels_df = summarize(
        reviews_df.where("label IS NOT NULL"),
        ["message_id"],
        label="max_by(label, review_id)",
    )
    features_df = _extract_frame_features(messages_df).join(
        latest_labels_df, "message_id", "left"
    )
    categorical_columns = ["source_system", "unit"]
    return _train_and_predict(
        features_df, "label", "label IS NOT NULL", categorical_columns, max_examples
    )


def _extract_frame_features(messages_df: DataFrame) -> DataFrame:
    frames_df = first_copies(with_shape_features(parse_valid_frames(messages_df)))
    return frames_df.select("message_id", "source_system", "unit", "shape")


def _train_and_predict(
    features_df: DataFrame,
    label_column: str,
    is_labelled_sql: str,
    categorical_columns: Sequence[str],
    max_examples: int,
) -> DataFrame:
    role_sql = f"""
        CASE WHEN ({is_labelled_sql}) IS NOT TRUE THEN 'unlabelled'
             WHEN message_id % {HOLDOUT_MODULUS} = 0 THEN 'test'
             ELSE 'train' END AS role
    """
    features_df = materialize(features_df.selectExpr("*", role_sql))
    train_df = features_df.where("role = 'train'")
    prediction_column = f"predicted_{label_column}"
    if train_df.isEmpty():
        null_predictions = (
            f"string(NULL) AS {prediction_column}",
            "double(NULL) AS confidence",
        )
        predictions_df = features_df.selectExpr("*", *null_predictions)
    else:
        model = FrameClassifier.train(
            train_df, label_column, categorical_columns, max_examples
        )
        predictions_df = model.predict(features_df, prediction_column)
    return predictions_df.select(
        "message_id", "role", label_column, prediction_column, "confidence"
    )
