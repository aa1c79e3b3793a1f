"""Vectorised word tokenisation, with hashed features for each token and its prefixes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pulseloom.llm.texts import CodePointArray, splitmix64

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Tokens:
    """The tokens (runs of letters, marks and digits) of a batch of texts, stored as flat arrays.

    Attributes:
        text: index of the text that contains each token.
        start: token offset within its text, in code points. ``end`` is the exclusive end offset.
        features: 64-bit hashes, with one row for the lowercased tokens and one per prefix length.
            Prefixes let a model generalise to unseen forms of a stem. Use the high bits.
    """

    text_count: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        code_points = CodePointArray.of(texts)
        codes = code_points.translated(_normalise_word_character, np.uint32)
        boundaries = np.flatnonzero(np.diff(codes > 0, prepend=False))
        start = boundaries[::2].copy()
        end = boundaries[1::2].copy()

        # A substring's polynomial hash is a difference of prefix sums, divided by base ** start.
        prefix_sums = _powers(_HASH_BASE, len(codes) + 1)
        prefix_sums[1:] *= codes
        np.cumsum(prefix_sums, out=prefix_sums)
        start_sums = prefix_sums[start]
        inverse_powers = _powers(_INVERSE_HASH_BASE, len(codes))[start]
        stops = (end, *(np.minimum(start + length, end) for length in _PREFIX_LENGTHS))
        features = np.empty((len(stops), len(start)), np.uint64)
        for row, stop in enumerate(stops):
            features[row] = (
                (prefix_sums[stop] - start_sums)
                * inverse_powers
                * np.uint64(2 * row + 1)
            )

        token_counts = np.diff(np.searchsorted(start, code_points.starts))
        text_indices = np.repeat(np.arange(len(texts)), token_counts)
        text_offsets = code_points.starts[text_indices]
        return cls(
            len(texts), text_indices, start - text_offsets, end - text_offsets, features
        )

    @property
    def is_first(self) -> np.ndarray:
        """Whether each token is the first in its text."""
        return np.diff(self.text, prepend=-1) != 0

    @property
    def uses(self) -> np.ndarray:
        """A hash key per token, shared by all occurrences of the same word in the same text."""
        return self.features[0] ^ splitmix64(self.text.astype(np.uint64))

    def total_by_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-token ``values`` for each text, or count its tokens if ``values`` is omitted."""
        return np.bincount(self.text, values, self.text_count)


def _normalise_word_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
