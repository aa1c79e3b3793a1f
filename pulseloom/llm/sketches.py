"""Scalar-quantised sketches of unit vectors, used to prune dissimilar pairs.

A sketch stores a few bits per component, plus the angular error introduced by quantisation. By the
triangle inequality, the angle between two vectors is at least the angle between their sketches
minus both errors. Pruning on this lower bound never produces a false negative.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pulseloom.llm.multi_index import l2_normalise

# The error is stored in one byte. It is below pi/2 because quantisation never flips a sign.
_ANGLE_STEP = math.pi / 2 / 254
# Well above the float32 rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Sketcher:
    """Encodes and compares sketches of ``dimension`` components with ``bits`` (2-8) bits each."""

    dimension: int
    bits: int

    def encode(self, vectors: np.ndarray) -> pa.BinaryArray:
        """Encode each unit vector as a binary sketch."""
        quantised = np.rint(
            self._top_level * vectors / np.abs(vectors).max(axis=1, keepdims=True)
        )
        angular_error = np.arccos(
            np.minimum((l2_normalise(quantised) * vectors).sum(axis=1), 1)
        )
        codes = (quantised + self._top_level).astype(np.uint8)
        bit_planes = np.hstack([codes >> bit & 1 for bit in range(self.bits)])
        error_steps = np.ceil(angular_error / _ANGLE_STEP).astype(np.uint8)
        packed = np.column_stack([error_steps, np.packbits(bit_planes, axis=1)])
        return pa.array(map(bytes, packed), pa.binary())

    def may_reach(
        self, sketches: pa.ChunkedArray, query_rows: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a query-by-sketch mask of pairs whose similarity may reach ``min_cosine``."""
        directions, angular_error = self._decode(sketches)
        max_angle = np.minimum(
            math.acos(min_cosine) + angular_error[query_rows, None] + angular_error,
            math.pi,
        )
        return (
            directions[query_rows] @ directions.T
            >= np.cos(max_angle) - _ROUNDING_TOLERANCE
        )

    @property
    def _top_level(self) -> int:
        return (1 << self.bits - 1) - 1

    def _decode(self, sketches: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            len(sketches), -1
        )
        bit_planes = np.unpackbits(
            packed[:, 1:], axis=1, count=self.bits * self.dimension
        )
        codes = sum(
            plane << bit for bit, plane in enumerate(np.hsplit(bit_planes, self.bits))
        )
        directions = l2_normalise(codes.astype(np.float32) - self._top_level)
        return directions, packed[:, 0] * np.float32(_ANGLE_STEP)
