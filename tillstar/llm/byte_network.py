"""A small convolutional network over bytes: embeddings, filters of several widths, max pooling, softmax."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_INFERENCE_BATCH_SIZE = 128
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class ByteNetwork:
    """A classifier for byte windows, passed as one window per row.

    Internally the batch dimension is the last axis, so a filter's inputs at one position are adjacent
    rows and a convolution is a matrix multiplication on a view.
    """

    def __init__(self, classes: int, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)

        def init_weights(n_rows: int, n_cols: int, scale: float) -> np.ndarray:
            return (scale * self._random.standard_normal((n_rows, n_cols))).astype(
                np.float32
            )

        pooled_size = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
        self.embeddings = init_weights(EMBEDDING_SIZE, 256, 0.1)
        self.filters = [
            init_weights(FILTERS_PER_WIDTH, width * EMBEDDING_SIZE, 0.2)
            for width in FILTER_WIDTHS
        ]
        self.output = init_weights(classes, pooled_size, 0.1)
        self.bias = init_weights(classes, 1, 0.0)

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.output, self.bias]

    def _patches(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return the input patches for each filter width, with shape (position, width * embedding, window)."""
        embedded = (
            self.embeddings.T.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        return [
            sliding_window_view(embedded, width * EMBEDDING_SIZE, axis=0)[
                ::EMBEDDING_SIZE
            ].transpose(0, 2, 1)
            for width in FILTER_WIDTHS
        ]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = self.output @ pooled + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, with one row per class and one column per window."""
        probs = np.empty((len(self.output), len(windows)), self.output.dtype)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            patches = self._patches(windows[batch])
            pooled = [
                (filters @ inputs).max(axis=0)
                for filters, inputs in zip(self.filters, patches)
            ]
            probs[:, batch] = self._softmax(np.concatenate(pooled))
        return probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `parameters`."""
        patches = self._patches(windows)
        sample_idx = np.arange(len(windows))
        conv_outputs = [
            filters @ inputs for filters, inputs in zip(self.filters, patches)
        ]
        pooled = np.concatenate([conv.max(axis=0) for conv in conv_outputs])
        logit_grads = self._softmax(pooled)
        logit_grads[labels, sample_idx] -= 1
        logit_grads /= len(windows)

        # Max pooling propagates the gradient only to the position of each filter's highest activation.
        embedding_grads = np.zeros(self.embeddings.size)
        filter_grads = []
        grads = np.split(self.output.T @ logit_grads, len(FILTER_WIDTHS))
        for width, filters, inputs, conv, grad in zip(
            FILTER_WIDTHS, self.filters, patches, conv_outputs, grads
        ):
            max_pos = conv.argmax(axis=0)
            filter_grads.append(
                np.einsum("fw,fwi->fi", grad, inputs[max_pos, :, sample_idx])
            )
            input_bytes = windows[
                sample_idx[:, None], max_pos[:, :, None] + np.arange(width)
            ]
            embedding_idx = input_bytes[..., None] + 256 * np.arange(EMBEDDING_SIZE)
            input_grads = grad[:, :, None] * filters[:, None, :]
            embedding_grads += np.bincount(
                embedding_idx.ravel(), input_grads.ravel(), self.embeddings.size
            )
        output_grads = [logit_grads @ pooled.T, logit_grads.sum(axis=1, keepdims=True)]
        return [
            embedding_grads.reshape(self.embeddings.shape),
            *filter_grads,
            *output_grads,
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train with Adam (Kingma and Ba) on random mini-batches, decaying the learning rate linearly to zero."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters()
        ]
        for step in range(1, steps + 1):
            batch = self._random.integers(len(windows), size=_TRAINING_BATCH_SIZE)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(windows[batch], labels[batch])
            for param, grad, (first_moment, second_moment) in zip(
                self.parameters(), grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
