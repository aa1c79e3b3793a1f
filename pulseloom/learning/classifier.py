"""Multiclass classification of frames from their ``shape`` features and categorical columns.

The model is a forest of extremely randomised trees (Geurts et al., 2006). Each leaf stores a single
label instead of per-class counts, so training cost and model size do not scale with the number of
classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    desc,
    expr,
    row_number,
    xxhash64,
)

from pulseloom.learning.trees import Tree
from pulseloom.operators.columns import summarize
from pulseloom.operators.joins import lookup_join
from pulseloom.storage import materialize

DEFAULT_MAX_EXAMPLES = 100_000
_NUM_TREES = 15


@dataclass(frozen=True)
class FrameClassifier:
    """A trained forest, the class labels indexed by its leaves, and its categorical input columns."""

    trees: Sequence[Tree]
    labels: pa.Array
    inputs: Sequence[str]

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        label_column: str,
        categorical_columns: Sequence[str],
        max_examples: int = DEFAULT_MAX_EXAMPLES,
    ) -> FrameClassifier:
        """Train a model to predict ``label_column``. ``train_df`` must be non-empty and is read twice.

        The model is fitted on a stratified sample of at most ``max_examples`` rows, with an equal
        quota per label. Training is deterministic regardless of how the input is partitioned.
        """
        sampled_df = _sample_per_label(train_df, label_column, max_examples)
        arrow_table = sampled_df.select(
            label_column, _build_feature_vector(categorical_columns).alias("features")
        ).toArrow()
        labels = arrow_table[label_column].combine_chunks().dictionary_encode()
        features = _to_matrix(arrow_table["features"])
        rng = np.random.default_rng(0)
        trees = [
            Tree.grow(features, labels.indices.to_numpy(), rng)
            for _ in range(_NUM_TREES)
        ]
        return cls(trees, labels.dictionary, categorical_columns)

    def predict(self, frames_df: DataFrame, prediction_column: str) -> DataFrame:
        """Add the majority-vote label as ``prediction_column`` and its vote share as ``confidence``."""

        @arrow_udf(f"{prediction_column} string, confidence double")
        def predict_batch(feature_vectors: pa.Array) -> pa.Array:
            features = _to_matrix(feature_vectors)
            votes = np.array([tree.predict(features) for tree in self.trees])
            vote_shares = (votes[:, None] == votes).mean(axis=1)
            label_indices = votes[vote_shares.argmax(axis=0), np.arange(len(features))]
            columns = [self.labels.take(label_indices), vote_shares.max(axis=0)]
            return pa.StructArray.from_arrays(
                columns, [prediction_column, "confidence"]
            )

        predictions_df = frames_df.withColumn(
            "_vote", predict_batch(_build_feature_vector(self.inputs))
        )
        return predictions_df.select(*frames_df.columns, "_vote.*")


def _sample_per_label(
    train_df: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    label_counts_df = materialize(
        summarize(train_df, [label_column], available="count(*)")
    )
    label_quota = max(1, max_examples // label_counts_df.count())
    # Downsample first so that one task does not have to rank every row of a frequent label.
    # The threshold leaves enough rows to fill the quota.
    downsampled_df = (
        lookup_join(train_df, label_counts_df, [label_column])
        .withColumn("luck", expr("xxhash64(message_id) / pow(2, 64) + 0.5"))
        .where(f"luck * available <= {2 * label_quota + 30}")
    )
    rank = row_number().over(
        Window.partitionBy(label_column).orderBy("luck", "message_id")
    )
    ranked_df = downsampled_df.withColumn("rank", rank).where(f"rank <= {label_quota}")
    return ranked_df.orderBy(desc("available"), label_column, "rank").limit(
        max_examples
    )


def _build_feature_vector(categorical_columns: Sequence[str]) -> Column:
    return concat(
        "shape", array(*(xxhash64(name).cast("double") for name in categorical_columns))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
