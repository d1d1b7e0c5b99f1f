"""A small byte-level CNN with multiple filter widths, max pooling and a softmax output.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quaylog.llm.texts import counts_to_run_ids, concat_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that each byte starts a filter position in exactly one window.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_SPACE = ord(" ")


class Network(NamedTuple):
    """Model weights. All filters share one matrix, with narrower filters zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's class probabilities as a byte-weighted average over its windows."""
        window_counts = np.diff(offsets) // _STRIDE + 1
        text_ids = counts_to_run_ids(window_counts)
        text_starts = offsets[:-1][text_ids]
        text_ends = offsets[1:][text_ids]
        window_starts = text_starts - 1 + concat_ranges(0, window_counts) * _STRIDE
        totals = np.zeros((len(window_counts), len(self.output_bias)))
        for batch_start in range(0, len(text_ids), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            _, _, feature_maps = self._convolve(
                _extract_windows(
                    data, window_starts[batch], text_starts[batch], text_ends[batch]
                )
            )
            _, probabilities = self._decide(feature_maps.max(axis=0))
            byte_counts = np.minimum(text_ends[batch] - window_starts[batch], _STRIDE)
            np.add.at(totals, text_ids[batch], probabilities * byte_counts[:, None])
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean cross-entropy loss and the weight gradients for a batch of windows."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        hidden, probabilities = self._decide(feature_maps.max(axis=0))
        batch_indices = np.arange(len(labels))
        loss = -np.log(probabilities[batch_indices, labels] + 1e-12).mean()
        probabilities[batch_indices, labels] -= 1
        grad_logits = probabilities / len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        max_indices = feature_maps.argmax(axis=0), batch_indices[:, None]
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = [
            np.bincount(ngrams[max_indices].ravel(), grad, 256)
            for grad in grad_inputs.T
        ]
        return loss, Network(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfi,wf->if", inputs[max_indices], grad_pooled)
            * _build_filter_mask(grad_pooled.shape[1]),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, embeddings and feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(ngrams, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )
        shape = (*ngrams.shape[:2], -1)
        return ngrams, inputs.reshape(shape), (inputs @ self.filters).reshape(shape)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: Sequence[int],
    filters_per_width: int,
    steps: int,
) -> Network:
    """Train a network with Adam on random windows of labelled texts, seeded for reproducibility.

    About half of the windows are truncated so the network also learns to classify short texts.
    """
    rng = np.random.default_rng(0)
    labels = np.asarray(labels)
    n_filters = filters_per_width * len(FILTER_WIDTHS)
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.3, (256, _EMBEDDING_DIM)),
        rng.normal(0, 0.3, (_MAX_FILTER_WIDTH * _EMBEDDING_DIM, n_filters))
        * _build_filter_mask(n_filters),
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_BATCH_SIZE)
        text_starts = offsets[text_ids]
        text_ends = offsets[text_ids + 1]
        window_starts = rng.integers(
            text_starts - 1, np.maximum(text_ends - _STRIDE, text_starts)
        )
        text_ends = np.minimum(
            text_ends, window_starts + rng.integers(8, 2 * WINDOW_BYTES, len(text_ids))
        )
        _, gradients = network.gradients(
            _extract_windows(data, window_starts, text_starts, text_ends),
            labels[text_ids],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _build_filter_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _extract_windows(
    data: np.ndarray,
    window_starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return one column of bytes per window, padded with spaces outside the bounds of its text."""
    positions = window_starts + np.arange(WINDOW_BYTES)[:, None]
    byte_values = data.take(positions, mode="clip") if len(data) else _SPACE
    return np.where(
        (text_starts <= positions) & (positions < text_ends), byte_values, _SPACE
    )
