"""Train and apply a character-level BiLSTM-CRF that tags spans in texts of any length.

Tags follow the BIO scheme, with a begin tag and an inside tag for each span kind. Texts are decoded
in overlapping windows, and each character takes its tag from the window whose core contains it.
Spans are extracted from the merged tag sequence, so they can cross any number of window boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulseloom.llm.network import BiLstmCrf
from pulseloom.llm.spans import Span
from pulseloom.llm.texts import CodePointArray

# Symbol IDs are ASCII codes. The padding and out-of-vocabulary symbols reuse three control codes.
_BEYOND_TEXT, _OTHER_LETTER, _OTHER_SIGN = 0, 1, 2
_INFERENCE_BATCH_SIZE = 600

LabelledText = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network size, training schedule and batch sampling.

    Attributes:
        rates: learning rate for each phase. Phases after the first oversample mistagged positions.
        steps: number of batches per phase.
    """

    embedding_size: int = 7
    hidden_size: int = 8
    rates: tuple[float, ...] = (0.04, 0.02, 0.01)
    steps: int = 200
    batch: int = 48
    window: int = 80
    seed: int = 0


@dataclass(frozen=True)
class SpanTagger:
    """A trained network and its sliding-window inference settings.

    Attributes:
        stride: number of characters tagged by each window (its core).
        margin: number of context characters on each side of the core.
    """

    kinds: tuple[str, ...]
    network: BiLstmCrf
    stride: int = 320
    margin: int = 24

    @property
    def window(self) -> int:
        """The window length, including both margins."""
        return self.stride + 2 * self.margin

    @classmethod
    def train(
        cls,
        examples: Sequence[LabelledText],
        kinds: Sequence[str],
        training: TrainingConfig = TrainingConfig(),
    ) -> SpanTagger:
        """Train on texts labelled with every span of the given ``kinds`` (at least one)."""
        rng = np.random.default_rng(training.seed)
        embedding = rng.normal(0, 1, (128, training.embedding_size))[
            _embedding_init_symbols()
        ]
        network = BiLstmCrf.random(
            embedding, training.hidden_size, 2 * len(kinds) + 1, rng
        )
        tagger = cls(tuple(kinds), network)
        texts = [text for text, _ in examples]
        symbols, text_offsets = _encode_with_padding(
            texts, max(tagger.window, training.window)
        )
        tags = np.zeros(len(symbols), np.int8)
        for offset, (_, spans) in zip(text_offsets, examples):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
                tags[offset + start] -= 1

        # Spans and hard negatives are rare, so sample each stratum about as often as plain text.
        is_plain = (symbols != _BEYOND_TEXT) & (tags == 0)
        strata_masks = [tags == 2 * kind_index + 2 for kind_index in range(len(kinds))]
        strata_masks += [
            is_plain,
            is_plain & (symbols == ord("0")),
            is_plain & _punctuation_mask()[symbols],
        ]
        for phase, learning_rate in enumerate(training.rates):
            error_masks = (
                [tagger._reconciled_tags(symbols, text_offsets, texts) != tags]
                if phase
                else []
            )
            centres = [
                np.flatnonzero(mask)
                for mask in strata_masks + error_masks
                if mask.any()
            ]
            next_batch = partial(
                _sample_training_batch, symbols, tags, centres, training, rng
            )
            network.train(next_batch, training.steps, learning_rate)
        return tagger

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch."""
        symbols, text_offsets = _encode_with_padding(texts, self.window)
        tags = self._reconciled_tags(symbols, text_offsets, texts)
        tagged_positions = np.flatnonzero(tags)
        kind_indices, is_inside = np.divmod(tags[tagged_positions] - 1, 2)
        follows_same_kind = (np.diff(tagged_positions, prepend=0) == 1) & (
            np.diff(kind_indices, prepend=0) == 0
        )
        spans_by_text = [[] for _ in texts]
        for run in np.split(
            tagged_positions, np.flatnonzero((is_inside == 0) | ~follows_same_kind)
        )[1:]:
            text_index = np.searchsorted(text_offsets, run[0], "right") - 1
            start = int(run[0] - text_offsets[text_index])
            spans_by_text[text_index].append(
                (self.kinds[(tags[run[0]] - 1) // 2], start, start + len(run))
            )
        return spans_by_text

    def _reconciled_tags(
        self, symbols: np.ndarray, text_offsets: np.ndarray, texts: Sequence[str]
    ) -> np.ndarray:
        starts_by_text = (
            range(offset, offset + len(text), self.stride)
            for offset, text in zip(text_offsets, texts)
        )
        core_starts = np.fromiter(chain.from_iterable(starts_by_text), np.intp)
        windows = sliding_window_view(symbols, self.window)
        tags = np.zeros(len(symbols), np.int8)
        for batch_start in range(0, len(core_starts), _INFERENCE_BATCH_SIZE):
            batch = core_starts[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
            decoded = self.network.decode(
                windows[batch - self.margin].T.astype(np.intp, "C")
            )
            for column in np.flatnonzero(decoded.any(axis=0)):
                core_tags = decoded[self.margin : self.margin + self.stride, column]
                tags[batch[column] : batch[column] + self.stride] = core_tags
        tags[symbols == _BEYOND_TEXT] = 0
        return tags


def _sample_training_batch(
    symbols: np.ndarray,
    tags: np.ndarray,
    centres: Sequence[np.ndarray],
    training: TrainingConfig,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an equal number of windows around the positions of each stratum in ``centres``."""
    samples_per_stratum = max(1, training.batch // len(centres))
    sampled_centres = np.concatenate(
        [random.choice(positions, samples_per_stratum) for positions in centres]
    )
    left_context = random.integers(
        training.window // 3, 2 * training.window // 3, len(sampled_centres)
    )
    indices = sampled_centres - left_context + np.arange(training.window)[:, None]
    return symbols[indices].astype(np.intp), tags[indices]


def _symbol(character: str) -> int:
    if character.isdecimal():
        return ord("0")
    if character.isspace():
        return ord(" " if character == " " else "\n")
    if character.isascii() and character.isprintable():
        return ord(character)
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


def _embedding_init_symbols() -> np.ndarray:
    """Map each symbol to the row that initialises its embedding. All letters share one row."""
    return np.array(
        [ord("a") if chr(s).isalpha() or s == _OTHER_LETTER else s for s in range(128)]
    )


def _punctuation_mask() -> np.ndarray:
    return ~np.isin(_embedding_init_symbols(), list(b"a0 "))


def _encode_with_padding(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one symbol array, padded around each text, and return it with the offsets."""
    code_points = CodePointArray.of(texts)
    unpadded = code_points.translated(_symbol, np.uint8)
    text_offsets = code_points.starts[:-1] + padding * np.arange(1, len(texts) + 1)
    symbols = np.full(
        len(unpadded) + padding * (len(texts) + 1), _BEYOND_TEXT, np.uint8
    )
    for offset, start, text in zip(text_offsets, code_points.starts, texts):
        symbols[offset : offset + len(text)] = unpadded[start : start + len(text)]
    return symbols, text_offsets
