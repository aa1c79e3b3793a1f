"""A randomised decision tree, grown breadth-first, one level at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_CANDIDATE_SPLITS = 16
_MIN_SAMPLES_SPLIT = 3
# A node becomes a leaf after this many consecutive attempts fail to find a valid split.
_MAX_SPLIT_ATTEMPTS = 8


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays indexed by node.

    A row goes to ``child + 1`` if its ``feature`` value exceeds ``threshold``, otherwise to
    ``child``. Leaves are marked by ``child == 0``, the index of the root.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    label: np.ndarray

    @classmethod
    def grow(
        cls, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> Tree:
        """Fit a tree, splitting until each node is pure, too small, or yields no valid split."""
        max_nodes = 2 * len(labels)
        num_classes = int(labels.max()) + 1
        tree = cls(*(np.zeros(max_nodes, dtype) for dtype in (int, float, int, int)))
        active_rows = np.arange(len(labels))
        node_ids = np.zeros(len(labels), int)
        failed_attempts, num_nodes = np.zeros(max_nodes, int), 1
        while len(active_rows):
            level = _TreeLevel(
                active_rows,
                node_ids[active_rows] * num_classes + labels[active_rows],
                num_classes,
            )
            tree.label[level.nodes] = level.commonest_labels()
            feature, threshold, has_valid_split = level.best_cuts(features, rng)
            is_splittable = level.is_mixed & (level.sizes >= _MIN_SAMPLES_SPLIT)
            split_mask = is_splittable & has_valid_split
            split_nodes = level.nodes[split_mask]
            tree.feature[split_nodes], tree.threshold[split_nodes] = (
                feature[split_mask],
                threshold[split_mask],
            )
            tree.child[split_nodes] = num_nodes + 2 * np.arange(len(split_nodes))
            num_nodes += 2 * len(split_nodes)
            failed_attempts[level.nodes] += ~has_valid_split
            active_rows = level.rows[
                np.repeat(
                    is_splittable
                    & (failed_attempts[level.nodes] < _MAX_SPLIT_ATTEMPTS),
                    level.sizes,
                )
            ]
            node_ids[active_rows] = tree._step(
                features, active_rows, node_ids[active_rows]
            )
        return cls(*(values[:num_nodes].copy() for values in vars(tree).values()))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the label of the leaf that each row reaches."""
        node_ids = np.zeros(len(features), int)
        while len(active_rows := np.flatnonzero(self.child[node_ids])):
            node_ids[active_rows] = self._step(
                features, active_rows, node_ids[active_rows]
            )
        return self.label[node_ids]

    def _step(
        self, features: np.ndarray, row_indices: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        is_above = (
            features[row_indices, self.feature[node_ids]] > self.threshold[node_ids]
        )
        return np.where(
            self.child[node_ids] > 0, self.child[node_ids] + is_above, node_ids
        )


class _TreeLevel:
    """The rows of all active nodes, sorted into contiguous runs by node and label."""

    def __init__(
        self, row_indices: np.ndarray, node_label_keys: np.ndarray, num_classes: int
    ) -> None:
        self.rows = row_indices[np.argsort(node_label_keys, kind="stable")]
        run_keys, self._run_sizes = np.unique(node_label_keys, return_counts=True)
        self._run_nodes, self._run_labels = np.divmod(run_keys, num_classes)
        self.nodes, self._first_runs = np.unique(self._run_nodes, return_index=True)
        self.sizes = self._by_node(self._run_sizes)
        self.is_mixed = np.diff(self._first_runs, append=len(run_keys)) > 1

    def commonest_labels(self) -> np.ndarray:
        return self._run_labels[
            np.lexsort((-self._run_sizes, self._run_nodes))[self._first_runs]
        ]

    def best_cuts(
        self, features: np.ndarray, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Return the feature, threshold and validity of each node's best random candidate split.

        Each candidate threshold is the midpoint between the values of two randomly sampled rows.
        """
        candidate_shape = (_NUM_CANDIDATE_SPLITS, len(self.nodes))
        feature = rng.integers(features.shape[1], size=candidate_shape)
        sampled_positions = (
            np.cumsum(self.sizes)
            - 1
            - rng.integers(self.sizes, size=(2, *candidate_shape))
        )
        threshold = features[self.rows[sampled_positions], feature].mean(axis=0)
        entropy = np.array(
            [self._disorder(features, *split) for split in zip(feature, threshold)]
        )
        best_index = entropy.argmin(axis=0), np.arange(len(self.nodes))
        return [
            feature[best_index],
            threshold[best_index],
            np.isfinite(entropy[best_index]),
        ]

    def _disorder(
        self, features: np.ndarray, feature: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        """Return the size-weighted label entropy of each node's split, or inf if a side is empty."""
        is_above = features[self.rows, np.repeat(feature, self.sizes)] > np.repeat(
            threshold, self.sizes
        )
        counts_above = np.add.reduceat(
            is_above, np.cumsum(self._run_sizes) - self._run_sizes, dtype=int
        )
        entropy = np.zeros(len(self.nodes))
        for class_counts in (counts_above, self._run_sizes - counts_above):
            child_sizes = self._by_node(class_counts)
            entropy += np.where(
                child_sizes > 0,
                _n_log_n(child_sizes) - self._by_node(_n_log_n(class_counts)),
                np.inf,
            )
        return entropy

    def _by_node(self, run_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(run_values, self._first_runs)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
