"""A small convolutional network that classifies fixed-length windows of bytes.

The network embeds the bytes, applies convolution filters of several widths, max-pools each
filter's activations over the window, and computes class probabilities with a softmax layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from panelmend.llm.batches import to_byte_buffer, enumerate_runs

FILTER_WIDTHS = (2, 3, 4, 6)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# Number of filter start positions per window. Must be a multiple of the maximum filter width.
WINDOW_BYTES = 96

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_WINDOW_BATCH_SIZE = 128

# Filters are stored at the maximum width; this mask zeroes the weights beyond each filter's width.
_FILTER_MASK = (
    np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
).astype(np.float32)

_LEARNING_RATE = 0.02
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Fraction of training windows that are truncated to mimic the last window of a text.
_SHORT_WINDOW_FRACTION = 0.3


class ByteCnn(NamedTuple):
    """The network weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteCnn":
        """Initialise a network with small random weights."""
        n_filters = _FILTER_MASK.shape[1]
        weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 1, _FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(n_filters),
            rng.normal(0, 0.05, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def train(
        cls, texts: Sequence[str], labels: Sequence[int], steps: int, seed: int
    ) -> "ByteCnn":
        """Minimise the cross-entropy on random windows of ``texts`` with Adam."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(max(labels) + 1, rng)
        data, offsets = to_byte_buffer(pa.array(texts, pa.large_string()))
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
        for step in range(1, steps + 1):
            rows = rng.integers(len(texts), size=_WINDOW_BATCH_SIZE)
            text_starts = offsets[rows]
            text_ends = offsets[rows + 1]
            starts = rng.integers(
                text_starts, np.maximum(text_starts, text_ends - WINDOW_BYTES) + 1
            )
            short_ends = np.minimum(
                text_ends, starts + rng.integers(2, WINDOW_BYTES, len(rows))
            )
            stops = np.where(
                rng.random(len(rows)) < _SHORT_WINDOW_FRACTION, short_ends, text_ends
            )
            grads = network.gradient(
                _windows(data, starts, stops), np.take(labels, rows)
            )
            step_size = (
                _LEARNING_RATE * (1 - (step - 1) / steps) / (1 - _MEAN_DECAY**step)
            )
            for param, grad, (mean, mean_sq) in zip(
                network, grads, moments, strict=True
            ):
                mean += (1 - _MEAN_DECAY) * (grad - mean)
                mean_sq += (1 - _SQUARE_DECAY) * (grad**2 - mean_sq)
                param -= (
                    step_size
                    * mean
                    / (np.sqrt(mean_sq / (1 - _SQUARE_DECAY**step)) + 1e-8)
                )
        return network

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted mean over its windows."""
        data, offsets = to_byte_buffer(texts)
        sizes = np.diff(offsets)
        all_rows, window_indices = enumerate_runs(-(-sizes // WINDOW_BYTES))
        totals = np.zeros((len(texts), len(self.output_bias)))
        for i in range(0, len(all_rows), _WINDOW_BATCH_SIZE):
            rows = all_rows[i : i + _WINDOW_BATCH_SIZE]
            starts = (
                offsets[rows]
                + WINDOW_BYTES * window_indices[i : i + _WINDOW_BATCH_SIZE]
            )
            stops = offsets[rows + 1]
            _, probabilities = self._head(
                self._strongest(_windows(data, starts, stops))
            )
            window_sizes = (stops - starts).clip(max=WINDOW_BYTES)
            np.add.at(totals, rows, probabilities * window_sizes[:, None])
        return totals / sizes.clip(min=1)[:, None]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Return the mean cross-entropy gradient, backpropagating only through pooled maxima."""
        n_windows = len(windows)
        n_filters = len(self.filter_bias)
        patches = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            :, :WINDOW_BYTES
        ]
        embedded = self.embedding.take(patches, axis=0).reshape(
            n_windows, WINDOW_BYTES, -1
        )
        activations = embedded @ self.filters
        max_indices = np.arange(n_windows)[:, None], activations.argmax(axis=1)
        features, grad_logits = self._head(activations.max(axis=1))
        grad_logits[np.arange(n_windows), labels] -= 1
        grad_logits /= n_windows
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = patches[max_indices].reshape(
            n_windows * n_filters * _MAX_FILTER_WIDTH
        )
        return ByteCnn(
            np.stack(
                [
                    np.bincount(byte_ids, grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ],
                axis=1,
            ),
            np.einsum("wft,wf->tf", embedded[max_indices], grad_pooled) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool. Striding by the filter width avoids copying the patches."""
        embedded = self.embedding.take(
            np.append(windows, [_PADDING_ID] * _MAX_FILTER_WIDTH), axis=0
        )
        pooled = np.full(
            (windows.size // _MAX_FILTER_WIDTH, len(self.filter_bias)),
            -np.inf,
            np.float32,
        )
        for offset in range(_MAX_FILTER_WIDTH):
            patches = embedded[offset : offset + windows.size].reshape(len(pooled), -1)
            np.maximum(pooled, patches @ self.filters, out=pooled)
        return pooled.reshape(len(windows), -1, pooled.shape[1])[:, :-1].max(axis=1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Extract one window of bytes per row, padded from ``stops`` onwards.

    Each window is extended to cover the receptive field of its last filter position.
    """
    indices = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH)
    return np.where(
        indices < stops[:, None], data.take(indices, mode="clip"), np.int64(_PADDING_ID)
    )
