"""Forward-backward inference for linear-chain conditional random fields with binary tags.

The score of a tag sequence is the sum of ``unary`` over positions tagged 1, plus ``coupling`` for
each adjacent pair of 1s. Any binary chain can be parameterized this way. Each message is then a
scalar, the odds of tag 1, and each step is a linear fractional transformation. These compose, so a
parallel prefix scan solves any number of chains of any length exactly, in a logarithmic number of
array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Clip log-odds to avoid overflow. Beyond this, probabilities saturate in double precision.
_MAX_LOG_ODDS = 100.0


@dataclass(frozen=True)
class Posterior:
    """The posterior distribution over tag sequences for a batch of concatenated chains.

    Attributes:
        forward: the odds of tag 1 given the chain up to and including each position.
        backward: the odds of tag 1 given the chain from each position onward.
    """

    evidence: np.ndarray
    boost: float
    is_first: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(cls, unary: np.ndarray, coupling: float, is_first: np.ndarray) -> Posterior:
        """Run forward-backward. ``is_first`` marks the first position of each chain."""
        unary_potentials = np.exp(
            np.clip(unary, -_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64
        )
        pair_potential = float(np.exp(coupling))
        is_last = np.roll(is_first, -1)
        forward = _compute_forward_odds(unary_potentials, pair_potential, is_first)
        backward = _compute_forward_odds(
            unary_potentials[::-1], pair_potential, is_last[::-1]
        )[::-1]
        return cls(unary_potentials, pair_potential, is_first, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 at each position."""
        odds = self.forward * self.backward / self.evidence
        return odds / (1 + odds)

    def expected_neighbours(self) -> float:
        """Return the expected number of adjacent pairs that are both tagged 1."""
        left, right = self.forward[:-1], self.backward[1:]
        joint_weight = self.boost * left * right
        return float(
            np.sum(
                joint_weight / (1 + left + right + joint_weight),
                where=~self.is_first[1:],
            )
        )

    def log_partition(self) -> float:
        """Return the log partition function, the log of the total weight of all tag sequences."""
        return float(np.log1p(self.forward).sum())


def _compute_forward_odds(
    unary_potentials: np.ndarray, pair_potential: float, is_first: np.ndarray
) -> np.ndarray:
    has_previous = 1.0 - is_first
    return _solve_recurrence(
        unary_potentials * pair_potential * has_previous, unary_potentials, has_previous
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with an initial state of zero."""
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x
