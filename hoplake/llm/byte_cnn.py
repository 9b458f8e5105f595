"""A small convolutional network over byte windows, implemented in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling over the window,
a ReLU, and a softmax output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sized so that a batch's activations fit in one core's cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. Use more filters and steps when there are many classes."""

    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass
class ByteCnn:
    """Model weights. Narrower filters are zero-padded so that one matrix product applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return self.filters.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(self.filters), len(windows)), np.float32)
        flat_filters = self.filters.reshape(len(self.filters), -1)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            patches = self._patches(windows[start : start + _WINDOWS_PER_BATCH])
            max_activations = flat_filters @ patches[0]
            for patch in patches[1:]:
                np.maximum(max_activations, flat_filters @ patch, out=max_activations)
            pooled[:, start : start + _WINDOWS_PER_BATCH] = max_activations
        return self._classify(pooled.T)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        activations = self.filters.reshape(len(self.filters), -1) @ self._patches(
            windows
        )
        hidden, grad_logits = self._classify(activations.max(axis=0).T)
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling backpropagates only to the bytes that produced each filter's maximum activation.
        positions = activations.argmax(axis=0).T[:, :, None] + np.arange(self.width)
        argmax_bytes = windows[np.arange(len(windows))[:, None, None], positions]
        grad_filters = np.einsum(
            "nf,nfwe->fwe", grad_pooled, self.embedding[argmax_bytes]
        )
        grad_bytes = (grad_pooled[:, :, None, None] * self.filters).reshape(
            argmax_bytes.size, -1
        )
        grad_embedding = np.stack(
            [np.bincount(argmax_bytes.ravel(), column, 256) for column in grad_bytes.T],
            axis=1,
        )
        return ByteCnn(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedded patches indexed by (position, filter input, window). Overlapping patches share memory."""
        embedded = (
            self.embedding.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, self.filters[0].size, axis=0
        )
        return patches[:: self.embedding.shape[1]].transpose(0, 2, 1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_cnn(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, settings: CnnSettings
) -> ByteCnn:
    """Train a network on class-balanced batches using Adam with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = ByteCnn(
        embedding=init_weights(0.5, 256, settings.embedding_size),
        filters=init_weights(0.2, len(widths), widths.max(), settings.embedding_size)
        * filter_mask,
        filter_bias=init_weights(0, len(widths)),
        output=init_weights(0.1, len(widths), n_classes),
        output_bias=init_weights(0, n_classes),
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows),
        (settings.steps, settings.batch_size),
        p=sample_weights / sample_weights.sum(),
    )
    first_moments, second_moments = (
        dict.fromkeys(vars(network), 0.0) for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        gradients = network.gradients(windows[batch], labels[batch])
        gradients.filters *= filter_mask
        step_size = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in vars(gradients).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            vars(network)[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network
