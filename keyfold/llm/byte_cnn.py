"""A byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters slide over each chunk and are max-pooled, a hidden layer
turns the pooled values into the chunk's log-odds, and the mean over all chunks gives the text's probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyfold.llm.arrays import expand_run_lengths, texts_to_buffer
from keyfold.llm.descent import adam_optimize, sigmoid

CHUNK_BYTES = 256
# Adjacent chunks overlap by more than the filter width, so every filter window fits entirely within some chunk.
OVERLAP = 8
FILTER_WIDTH = 4
FILTERS = 48
HIDDEN_UNITS = 32

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PAD_BYTE = 0xFF
_CHUNK_BATCH_SIZE = 512
_BATCH_TEXTS = 96
_SHORTENED_TEXTS = 24
# Approximate maximum activation of an untrained filter, subtracted to centre the hidden layer's inputs.
_TYPICAL_MAX_ACTIVATION = 1.5


class ByteCnn(NamedTuple):
    """The network's weights. ``filters[position, byte]`` holds each filter's weight for that byte at that position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteCnn:
        """Initialize a model with random filter and hidden weights and a zero output layer."""
        rng = np.random.default_rng(seed)
        weights = (
            rng.normal(0, 0.3, (FILTER_WIDTH, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @classmethod
    def fit(
        cls, chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
    ) -> ByteCnn:
        """Train on an array of shape (texts, chunks, bytes). Each mini-batch uses one random chunk per sampled text."""
        model = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        # Sample both classes equally, then reweight, so the minority class is learned without inflating its prior.
        sample_probs = np.where(
            labels > labels.mean(), 1 - labels.mean(), labels.mean()
        )
        sample_probs /= sample_probs.sum()

        def compute_batch_gradients() -> ByteCnn:
            indices = rng.choice(len(labels), _BATCH_TEXTS, p=sample_probs)
            batch = chunks[indices, rng.integers(chunks.shape[1], size=_BATCH_TEXTS)]
            # Very short texts are rare, so truncate some chunks to keep the model from penalizing length alone.
            lengths = CHUNK_BYTES ** rng.random(_SHORTENED_TEXTS)
            batch[:_SHORTENED_TEXTS][
                np.arange(CHUNK_BYTES) >= lengths[:, None]
            ] = _PAD_BYTE
            return model.gradients(
                batch,
                labels[indices],
                1 / (sample_probs[indices] * len(labels) * _BATCH_TEXTS),
            )

        adam_optimize(model, compute_batch_gradients, steps, rate=0.02)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text. A null or empty text is scored as one chunk of padding."""
        data, offsets = texts_to_buffer(texts)
        chunk_counts = np.maximum(
            1, -(-(np.diff(offsets) - OVERLAP) // (CHUNK_BYTES - OVERLAP))
        )
        text_indices, starts = _chunk_starts(offsets, chunk_counts)
        log_odds = np.zeros(len(text_indices))
        for batch_start in range(0, len(text_indices), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            log_odds[batch] = self.log_odds(
                _extract_chunks(data, starts[batch], offsets[text_indices[batch] + 1])
            )
        return sigmoid(np.bincount(text_indices, log_odds, len(texts)) / chunk_counts)

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the log-odds of each chunk in an array of shape (chunks, bytes)."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        pooled = self._responses(columns[:FILTER_WIDTH])[0]
        # Pool one position at a time so the activations stay in the CPU cache.
        for position in range(1, len(columns) - FILTER_WIDTH + 1):
            np.maximum(
                pooled,
                self._responses(columns[position : position + FILTER_WIDTH])[0],
                out=pooled,
            )
        return self._head(pooled, chunks)[2]

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteCnn:
        """Compute the gradients of the weighted cross-entropy loss on labelled chunks."""
        activations = self._responses(chunks.T)
        max_positions = activations.argmax(axis=0)
        features, hidden_activations, log_odds = self._head(
            activations.max(axis=0), chunks
        )
        grad_log_odds = (sigmoid(log_odds) - labels) * sample_weights
        grad_hidden = np.outer(grad_log_odds, self.output) * (hidden_activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T)[:, :FILTERS]
        # With max pooling, only the bytes in each filter's argmax window contribute to the loss.
        window_bytes = [
            np.take_along_axis(chunks, max_positions + i, axis=1).astype(np.intp)
            for i in range(FILTER_WIDTH)
        ]
        flat_indices = [
            (bytes_ * FILTERS + np.arange(FILTERS)).ravel() for bytes_ in window_bytes
        ]
        grad_filters = np.array(
            [
                np.bincount(indices, grad_pooled.ravel(), 256 * FILTERS)
                for indices in flat_indices
            ]
        )
        return ByteCnn(
            grad_filters.reshape(self.filters.shape),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden_activations.T @ grad_log_odds,
            grad_log_odds.sum(keepdims=True),
        )

    def _responses(self, columns: np.ndarray) -> np.ndarray:
        """Convolve bytes of shape (positions, chunks) into activations of shape (output positions, chunks, filters)."""
        num_positions = len(columns) - FILTER_WIDTH + 1
        activations = self.filters[0].take(columns[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                columns[offset : offset + num_positions], axis=0
            )
        return activations

    def _head(
        self, pooled: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden layer's inputs and activations, and the log-odds.

        Short and repetitive texts both activate few filters, so the chunk's log fill ratio is added as a feature.
        """
        log_fill_ratio = np.log(
            (1 + np.count_nonzero(chunks != _PAD_BYTE, axis=1)) / (1 + CHUNK_BYTES)
        )
        features = np.column_stack([pooled - _TYPICAL_MAX_ACTIVATION, log_fill_ratio])
        hidden_activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return (
            features,
            hidden_activations,
            hidden_activations @ self.output + self.output_bias,
        )


def evenly_spaced_chunks(texts: pa.Array, num_chunks: int) -> np.ndarray:
    """Extract ``num_chunks`` evenly spaced chunks spanning each text, as an array of shape (texts, chunks, bytes)."""
    data, offsets = texts_to_buffer(texts)
    text_indices, starts = _chunk_starts(offsets, np.full(len(texts), num_chunks))
    return _extract_chunks(data, starts, offsets[text_indices + 1]).reshape(
        len(texts), num_chunks, CHUNK_BYTES
    )


def _chunk_starts(
    offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, chunk_indices = expand_run_lengths(counts)
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    return (
        text_indices,
        offsets[text_indices]
        + chunk_indices
        * last_start[text_indices]
        // np.maximum(counts - 1, 1)[text_indices],
    )


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    chunks = np.full(positions.shape, _PAD_BYTE, np.uint8)
    in_bounds = positions < ends[:, None]
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks
