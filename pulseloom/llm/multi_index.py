"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector is quantised with its own codebook. The codeword pairs form a grid with many
cells that are cheap to rank, since the distance to a cell is the sum of the two half distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LLOYD_STEPS = 8
_MAX_DISTANCES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Codewords ``i`` and ``j`` map to cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Fit a k-means codebook of at most ``codebook_size`` codewords to each vector half."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(_k_means(half, min(codebook_size, len(sample)), rng) for half in halves)
        )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells, starting with the one containing it.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, the visited cells
        form a prefix of each grid row, so the next nearest cell is always the first unvisited cell
        of some row.
        """
        blocks = _split_into_blocks(vectors, len(self.first))
        return np.concatenate([self._traverse(block, num_cells) for block in blocks])

    def _traverse(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        row_dists, column_dists = self._distances(vectors)
        row_order, column_order = (
            np.argsort(d, axis=1, kind="stable")[:, :num_cells]
            for d in (row_dists, column_dists)
        )
        row_dists = np.take_along_axis(row_dists, row_order, 1)
        column_dists = np.take_along_axis(column_dists, column_order, 1)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        visit_counts = np.zeros_like(row_order)
        frontier = row_dists + column_dists[:, :1]
        idx, cells = np.arange(len(vectors)), []
        for _ in range(num_cells):
            row = frontier.argmin(axis=1)
            column = visit_counts[idx, row]
            cells.append(
                row_order[idx, row] * len(self.second) + column_order[idx, column]
            )
            visit_counts[idx, row] += 1
            frontier[idx, row] = row_dists[idx, row] + column_dists[idx, column + 1]
        return np.column_stack(cells)

    def visits_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cells probed from ``vector`` to reach each of ``cells``."""
        (row_dists,), (column_dists,) = self._distances(vector[None])
        rows, columns = np.divmod(cells, len(self.second))
        max_column_dists = (row_dists[rows] + column_dists[columns] + 1e-12)[
            :, None
        ] - row_dists
        return np.searchsorted(np.sort(column_dists), max_column_dists, "right").sum(
            axis=1
        )

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _distances(first_half, self.first), _distances(second_half, self.second)


def to_unit_vectors(
    list_array: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert finite, non-zero lists to L2-normalised rows, zero-padded to ``dimension``."""
    lengths = pc.list_value_length(list_array).to_numpy()
    vectors = np.zeros((len(list_array), dimension))
    vectors[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        list_array
    ).to_numpy()
    return l2_normalise(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length along the last axis. Zero vectors are unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def _split_into_blocks(points: np.ndarray, num_codewords: int) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * num_codewords // _MAX_DISTANCES_PER_BLOCK + 1
    )


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codewords = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        blocks = _split_into_blocks(points, k)
        nearest = np.concatenate(
            [_distances(block, codewords).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codewords)
        counts = np.bincount(nearest, minlength=k)[:, None]
        np.add.at(sums, nearest, points)
        codewords = np.where(counts > 0, sums / np.maximum(counts, 1), codewords)
    return codewords
