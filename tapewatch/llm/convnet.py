"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word's embedding is the sum of several hashed rows (*views*): two for the whole word, to limit the impact of hash
collisions, and one per prefix length, so that words with the same stem share parameters. Convolution filters of
several widths are applied to the embeddings, followed by global max pooling and a logistic output layer.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa

from tapewatch.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges, sigmoid
from tapewatch.llm.words import WHITE_SPACE, Words

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
PREFIX_BYTES = (4, 5, 6)
ROWS_PER_VIEW = 1 << 18

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_VIEWS = 2 + len(PREFIX_BYTES)
_REACH = max(FILTER_WIDTHS)
# The last embedding row stays zero. Each text is padded with it so that no filter window spans two texts.
_PADDING = _VIEWS * ROWS_PER_VIEW
# Filters are zero-padded to the maximum width.
_FILTER_SHAPES = (
    np.arange(_REACH * DIMENSIONS)
    < DIMENSIONS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WORDS_AT_ONCE = 8192
_EVIDENCE_SCALE = 3
_TELLING_ROWS = 2 * _VIEWS


@dataclass(frozen=True)
class HashedTexts:
    """Embedding row indices per view for every word and padding position; ``offsets`` delimit the texts."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        words = Words.of(texts, _SEPARATORS)
        word_hashes = words.hashes()
        views = [
            word_hashes,
            word_hashes >> 32,
            *(splitmix64(words.prefixes(size)) for size in PREFIX_BYTES),
        ]
        offsets = words.offsets + _REACH * np.arange(len(words.offsets))
        rows = np.full((_VIEWS, offsets[-1]), _PADDING, np.int32)
        positions = concat_ranges(offsets[:-1], np.diff(words.offsets))
        for view, hashes in enumerate(views):
            rows[view, positions] = (
                hashes & (ROWS_PER_VIEW - 1)
            ) + view * ROWS_PER_VIEW
        return cls(rows, offsets)

    @classmethod
    def join(cls, texts: list[np.ndarray]) -> "HashedTexts":
        return cls(
            np.hstack(texts), lengths_to_offsets([text.shape[1] for text in texts])
        )

    def split(self) -> list[np.ndarray]:
        return np.hsplit(self.rows, self.offsets[1:-1])


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. The filters and output layer use Adam; the embeddings use sparse SGD updates."""

    steps: int = 800
    batch_size: int = 16
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass
class ConvNet:
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def train(
        cls,
        texts: list[np.ndarray],
        labels: np.ndarray,
        training: Training = Training(),
    ) -> "ConvNet":
        """Train on the output of ``HashedTexts.split`` by minimising log loss.

        If either class is missing, the model predicts the smoothed positive rate for every text.
        """
        rng = np.random.default_rng(training.seed)
        model = cls(
            embeddings=np.zeros((_PADDING + 1, DIMENSIONS), np.float32),
            filters=(rng.normal(0, 0.3, _FILTER_SHAPES.shape) * _FILTER_SHAPES).astype(
                np.float32
            ),
            biases=np.zeros(len(_FILTER_SHAPES)),
            weights=np.zeros(len(_FILTER_SHAPES)),
            intercept=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        )
        if 0 < labels.sum() < len(labels):
            model.embeddings[:, 0] = _EVIDENCE_SCALE * _compute_label_evidence(
                texts, labels
            )
            model._descend(texts, labels, training, rng)
        return model

    def logits(self, texts: HashedTexts) -> np.ndarray:
        return self._pooled(texts)[0] @ self.weights + self.intercept

    def _pooled(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each text and filter."""
        pooled = np.full((len(texts.offsets) - 1, len(self.filters)), -np.inf)
        positions = np.zeros(pooled.shape, np.int64)
        filter_indices = np.arange(len(self.filters))
        window_bounds = np.array([texts.offsets[:-1], texts.offsets[1:] - _REACH + 1])
        for offset in range(0, texts.offsets[-1], _WORDS_AT_ONCE):
            responses = self._responses(
                texts.rows[:, offset : offset + _WORDS_AT_ONCE + _REACH - 1]
            )[:, :_WORDS_AT_ONCE]
            starts, ends = (window_bounds - offset).clip(0, responses.shape[1])
            for text_id in np.flatnonzero(starts < ends):
                chunk_argmax = starts[text_id] + responses[
                    :, starts[text_id] : ends[text_id]
                ].argmax(axis=1)
                chunk_max = responses[filter_indices, chunk_argmax]
                positions[text_id] = np.where(
                    chunk_max > pooled[text_id],
                    offset + chunk_argmax,
                    positions[text_id],
                )
                pooled[text_id] = np.maximum(chunk_max, pooled[text_id])
        return np.maximum(pooled + self.biases, 0), positions

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        seq_len = rows.shape[1]
        embedded = np.zeros((seq_len + _REACH - 1, DIMENSIONS), np.float32)
        for view in rows:
            embedded[:seq_len] += self.embeddings.take(view, axis=0)
        return (
            self.filters
            @ np.hstack(
                [embedded[shift : shift + seq_len] for shift in range(_REACH)]
            ).T
        )

    def _descend(
        self,
        texts: list,
        labels: np.ndarray,
        training: Training,
        rng: np.random.Generator,
    ) -> None:
        dense_params = [self.filters, self.biases, self.weights, self.intercept]
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        for step in range(1, training.steps + 1):
            batch_indices = rng.integers(len(texts), size=training.batch_size)
            batch = HashedTexts.join([texts[i] for i in batch_indices])
            lr_decay = 1 - (step - 1) / training.steps
            dense_grads, rows, embedding_grads = self.gradients(
                batch, labels[batch_indices]
            )
            np.subtract.at(
                self.embeddings,
                rows,
                training.embedding_rate * lr_decay * embedding_grads,
            )
            self.embeddings[_PADDING] = 0
            for param, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                param -= training.learning_rate * lr_decay * update

    def gradients(
        self, batch: HashedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate mean log loss, returning dense gradients, embedding row indices and embedding gradients.

        With max pooling, the gradient flows only through each filter's highest-activation window.
        """
        pooled, positions = self._pooled(batch)
        logit_grads = (sigmoid(pooled @ self.weights + self.intercept) - labels) / len(
            labels
        )
        response_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        rows = batch.rows.take(
            positions[:, :, None] + np.arange(_REACH), axis=1, mode="clip"
        )
        windows = self.embeddings[rows].sum(axis=0).reshape(*positions.shape, -1)
        filter_grads = np.einsum("tf,tfw->fw", response_grads, windows) * _FILTER_SHAPES
        window_grads = (response_grads[:, :, None] * self.filters).reshape(
            *rows.shape[1:], DIMENSIONS
        )
        dense_grads = [
            filter_grads,
            response_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, rows, window_grads.astype(np.float32)


def _compute_label_evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Score each embedding row from 0 to 1 by how strongly it predicts label 1.

    Max pooling learns only from the highest-activation windows, so without a warm start it would rarely find the few
    predictive words in a long text. These scores therefore initialise the first embedding dimension. A second pass
    downweights texts with many apparently predictive words, such as members of a large near-duplicate cluster.
    """
    pos_texts = list(compress(texts, labels == 1))
    pos_freq = _weighted_document_frequency(pos_texts, repeat(1))
    neg_freq = _weighted_document_frequency(compress(texts, labels == 0), repeat(1))
    rows = np.flatnonzero(pos_freq)
    base_rate = (pos_freq.sum() + 1) / (pos_freq.sum() + neg_freq.sum() + 2)
    evidence = np.zeros(_PADDING + 1, np.float32)
    evidence[rows] = _purity(pos_freq[rows], neg_freq[rows], base_rate)

    weights = [
        _TELLING_ROWS / max(evidence[np.unique(text)].sum(), _TELLING_ROWS)
        for text in pos_texts
    ]
    evidence[rows] = _purity(
        _weighted_document_frequency(pos_texts, weights)[rows],
        neg_freq[rows],
        base_rate,
    )
    return evidence


def _weighted_document_frequency(
    texts: Iterable[np.ndarray], weights: Iterable[float]
) -> np.ndarray:
    """Sum the weights of the texts that use each embedding row, counting each text once per row."""
    totals = np.zeros(_PADDING + 1)
    for text, weight in zip(texts, weights):
        totals[text] += weight
    totals[_PADDING] = 0
    return totals


def _purity(pos_freq: np.ndarray, neg_freq: np.ndarray, base_rate: float) -> np.ndarray:
    """Score how far each row's positive rate exceeds ``base_rate``.

    Scores shrink towards zero when the excess could be due to chance, given the number of rows tested.
    """
    total_freq = pos_freq + neg_freq
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1e-9) / (total_freq * expected_rate))
        for count, expected_rate in ((pos_freq, base_rate), (neg_freq, 1 - base_rate))
    )
    excess = np.maximum(pos_freq / (total_freq + 1) - base_rate, 0) / (1 - base_rate)
    return excess**2 * sigmoid(
        log_likelihood_ratio - math.log(len(total_freq) / _VIEWS + 1)
    )
