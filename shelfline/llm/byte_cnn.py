"""A small byte-level convolutional network (based on Kim, 2014) and its training loop.

Bytes are embedded, filters of several widths are convolved over a fixed-length window, each
filter's activations are max-pooled, and a softmax layer produces class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfline.llm.arrays import iter_slices

WINDOW_SIZE = 96
KERNEL_WIDTHS = (2, 3, 4, 5)
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_STRIDE = WINDOW_SIZE - _MAX_KERNEL_WIDTH + 1
_FILTERS_PER_WIDTH = 12
_EMBEDDING_SIZE = 8
_WINDOWS_PER_MATMUL = 32


def to_windows(content: bytes) -> np.ndarray:
    """Split ``content`` into rows of ``WINDOW_SIZE`` bytes, padded with spaces.

    Adjacent windows overlap just enough to apply the filters exactly once at every byte offset.
    """
    n_windows = len(content) // _STRIDE + 1
    padded = (b" " + content).ljust(n_windows * _STRIDE + _MAX_KERNEL_WIDTH - 1)
    return np.ndarray((n_windows, WINDOW_SIZE), np.uint8, padded, strides=(_STRIDE, 1))


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. Each column of ``filters`` is one filter, zero-padded beyond its width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int = 800, seed: int = 0
    ) -> "ByteNetwork":
        """Minimise cross-entropy with Adam, using class-balanced mini-batch sampling."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        network = cls.untrained(len(class_counts), rng)
        sample_weights = 1 / class_counts[labels]
        batches = rng.choice(
            len(labels), (steps, 64), p=sample_weights / sample_weights.sum()
        )
        params = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            lr = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = vars(network.gradient(windows[batch], labels[batch])).values()
            for param, m, v, grad in zip(
                params, first_moments, second_moments, grads, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= lr * m / (np.sqrt(v) + 1e-8)
        return network

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        kernel_mask = _build_kernel_mask()
        params = (
            rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 1, kernel_mask.shape)
            * kernel_mask
            / np.sqrt(kernel_mask.sum(axis=0)),
            np.zeros(kernel_mask.shape[1]),
            rng.normal(0, 0.05, (kernel_mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = iter_slices(len(windows), _WINDOWS_PER_MATMUL)
        pooled = np.concatenate(
            [self._convolve(windows[batch])[1].max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy with respect to every weight."""
        patches, activations = self._convolve(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(
            grad_activations,
            activations.argmax(axis=0)[None],
            grad_pooled[None],
            axis=0,
        )
        grad_activations = grad_activations.reshape(len(patches), -1)
        grad_embedded = (grad_activations @ self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        byte_ids = _unfold_windows(windows).ravel().astype(np.intp)
        return ByteNetwork(
            np.column_stack(
                [np.bincount(byte_ids, column, 256) for column in grad_embedded.T]
            ),
            patches.T @ grad_activations * _build_kernel_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches, and the activations with axes (position, window, filter)."""
        patches = self.embedding.take(_unfold_windows(windows), axis=0).reshape(
            -1, len(self.filters)
        )
        return patches, (patches @ self.filters).reshape(_STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _unfold_windows(windows: np.ndarray) -> np.ndarray:
    """Return byte patches for the widest kernel, with axes (position, window, kernel offset)."""
    return sliding_window_view(windows.T, _MAX_KERNEL_WIDTH, axis=0)


def _build_kernel_mask() -> np.ndarray:
    kernel_offsets = np.repeat(np.arange(_MAX_KERNEL_WIDTH), _EMBEDDING_SIZE)
    return kernel_offsets[:, None] < np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
