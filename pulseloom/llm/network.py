"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Inference runs on CPUs over every character of a corpus, so the model is small, uses the piecewise
linear hard sigmoid and hard tanh activations, and clips the cell state instead of applying tanh.
Arrays have time on the first axis and the batch on the last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_GATE_SLOPE = 0.25


@dataclass(frozen=True)
class BiLstmCrf:
    """BiLSTM-CRF model weights. Tag 0 is the majority class.

    Attributes:
        embedding: the embedding vector of each token.
        cells: LSTM weights per direction, mapping input, hidden state and bias to three gates and
            the cell candidate.
        output: projection from both directions' hidden states and biases to emission scores.
        transitions: the score of transitioning from the row's tag to the column's tag.
    """

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        embedding: np.ndarray,
        hidden_size: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> BiLstmCrf:
        """Create a randomly initialised network with the given initial ``embedding``."""
        fan_in = embedding.shape[1] + hidden_size + 1
        cells = rng.normal(0, fan_in**-0.5, (2, 4 * hidden_size, fan_in))
        cells[:, : 3 * hidden_size, -1] = 0.6 / _GATE_SLOPE
        output = rng.normal(0, 0.1, (2, num_tags, hidden_size + 1))
        weights = (embedding, cells, output, np.zeros((num_tags, num_tags)))
        return cls(*(array.astype(np.float32) for array in weights))

    def scores(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the emission score of every tag at each position."""
        return self._tag_scores(self._run(token_ids))

    def decode(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence."""
        scores = self.scores(token_ids)
        tags = np.zeros(token_ids.shape, np.int8)
        needs_viterbi = _may_have_nonzero_tags(scores, self.transitions)
        if needs_viterbi.any():
            tags[:, needs_viterbi] = viterbi(
                scores[:, :, needs_viterbi], self.transitions
            )
        return tags

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        lr: float,
    ) -> None:
        """Update the weights in place with Adam, on batches of token IDs and their tags."""
        weights = list(vars(self).values())
        moments1, moments2 = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            _, gradients = self.loss_and_gradients(*next_batch())
            step_size = (
                lr * min(1.0, 2.1 - 2 * step / num_steps) * (1 - 0.99**step) ** 0.5
            )
            for param, m, v, gradient in zip(weights, moments1, moments2, gradients):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= step_size / (1 - 0.9**step) * m / (np.sqrt(v) + 1e-6)

    def loss_and_gradients(
        self, token_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the loss for ``tags`` and its gradient with respect to each weight array.

        The loss sums the negative log likelihood with and without transitions. The auxiliary second
        term makes each character's emission scores discriminative on their own, which lets decoding
        skip Viterbi for plain text.
        """
        embed_dim, cache = self.embedding.shape[1], []
        states = self._run(token_ids, cache)
        scores = self._tag_scores(states)
        loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)
        aux_loss, d_aux_scores, _ = _crf_loss(
            scores, np.zeros_like(self.transitions), tags
        )
        loss = loss + aux_loss
        d_scores = d_scores + d_aux_scores
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(states.dtype)
        d_output = (d_scores @ states[1:, :, embed_dim:].mT).sum(axis=0)
        d_hidden = (self.output.mT @ d_scores)[:, :, :-1]
        d_cells, d_inputs = self._run_back(states, cache, d_hidden)
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, token_ids, (d_inputs[:, 0] + d_inputs[::-1, 1]).mT)
        return loss, [d_embedding, d_cells, d_output, d_transitions]

    def _slopes(self) -> np.ndarray:
        slopes = np.array([_GATE_SLOPE] * 3 + [1], self.cells.dtype)
        return np.repeat(slopes, self.cells.shape[1] // 4)[:, None]

    def _run(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass, returning ``[input, previous hidden, 1]`` per step and direction."""
        (seq_len, batch_size), embed_dim = token_ids.shape, self.embedding.shape[1]
        weights = self.cells * self._slopes()
        hidden_size = self.cells.shape[1] // 4
        states = np.empty((seq_len + 1, 2, weights.shape[2], batch_size), weights.dtype)
        for dim in range(embed_dim):
            states[:-1, 0, dim] = self.embedding[:, dim].take(token_ids)
        states[:-1, 1, :embed_dim] = states[-2::-1, 0, :embed_dim]
        states[0, :, embed_dim:-1], states[:, :, -1] = 0, 1
        cell = np.zeros((2, hidden_size, batch_size), weights.dtype)
        for step in range(seq_len):
            gates = (weights @ states[step]).reshape(2, 4, hidden_size, batch_size)
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
            candidate.clip(-1, 1, out=candidate)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            cell.clip(-1, 1, out=cell)
            np.multiply(out_gate, cell, out=states[step + 1, :, embed_dim:-1])
            if cache is not None:
                cache.append((gates, prev_cell, cell))
        return states

    def _tag_scores(self, states: np.ndarray) -> np.ndarray:
        direction_scores = self.output @ states[1:, :, self.embedding.shape[1] :]
        return direction_scores[:, 0] + direction_scores[::-1, 1]

    def _run_back(
        self, states: np.ndarray, cache: list, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning the gradients of ``cells`` and of the inputs."""
        embed_dim = self.embedding.shape[1]
        weights = self.cells * self._slopes()
        d_weights = np.zeros_like(weights)
        d_states = np.zeros_like(states)
        d_cell = 0
        lower_bounds = np.array([0, 0, 0, -1], weights.dtype)[:, None, None]
        for step, (gates, prev_cell, cell) in reversed(list(enumerate(cache))):
            in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
            d_h = d_hidden[step] + d_states[step + 1, :, embed_dim:-1]
            d_cell = (d_cell + d_h * out_gate) * (np.abs(cell) < 1)
            d_gates = np.stack(
                [d_cell * candidate, d_cell * prev_cell, d_h * cell, d_cell * in_gate],
                axis=1,
            )
            d_gates *= (lower_bounds < gates) & (gates < 1)
            d_gates = d_gates.reshape(2, weights.shape[1], -1)
            d_weights += d_gates @ states[step].mT
            d_states[step] = weights.mT @ d_gates
            d_cell = d_cell * forget_gate
        return d_weights * self._slopes(), d_states[:-1, :, :embed_dim]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each sequence's tag path with the highest sum of ``scores`` and ``transitions``."""
    trellis = scores.copy()
    for step in range(1, len(trellis)):
        trellis[step] += (trellis[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = [trellis[-1].argmax(axis=0)]
    for path_scores in trellis[-2::-1]:
        tags.append((path_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.stack(tags[::-1])


def _may_have_nonzero_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for sequences whose best path is provably all tag 0, which is the common case.

    This holds if no run of non-zero tags can improve the score, even with the best transitions.
    """
    relative = transitions - transitions[0, 0]
    max_inner = relative[1:, 1:].max(axis=0)
    margin = (scores[:, 1:] + max_inner[:, None]).max(axis=1) - scores[:, 0]
    entry_score = np.full((len(margin), 1), (relative[0, 1:] - max_inner).max())
    exit_score = np.full((len(margin), 1), relative[1:, 0].max())
    entry_score[0], exit_score[-1] = -max_inner.min(), 0
    cum_margin = margin.cumsum(axis=0)
    best_start = np.maximum.accumulate(entry_score + margin - cum_margin, axis=0)
    return (best_start + cum_margin + exit_score > 0).any(axis=0)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its ``scores`` and ``transitions`` gradients with forward-backward."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    d_transitions = np.zeros_like(exp_transitions)
    for step in range(len(tags) - 1, 0, -1):
        weighted_backward = exp_scores[step] * backward[step] / scales[step]
        backward[step - 1] = exp_transitions @ weighted_backward
        d_transitions += exp_transitions * (forward[step - 1] @ weighted_backward.T)
    np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
    is_gold = tags[:, None] == np.arange(len(transitions))[:, None]
    loss = (
        np.log(scales).sum()
        - scores[is_gold].sum()
        - transitions[tags[:-1], tags[1:]].sum()
    )
    return float(loss), forward * backward - is_gold, d_transitions
