"""A small convolutional network that classifies fixed-length byte windows (based on Kim, 2014).

Filters of several widths are convolved with the one-hot bytes, max-pooled over positions and fed to a
softmax layer. With one-hot input, a convolution reduces to a sum of table lookups, one per offset.
"""

from dataclasses import dataclass

import numpy as np

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

# Kept small so that the activations of a batch fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    window_bytes: int = 64
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 32
    steps: int = 400
    batch_size: int = 128
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Each kernel is indexed by (offset, byte, filter) and ``dense`` by (filter, class)."""

    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_classes: int, settings: NetworkSettings) -> "ByteNetwork":
        """Initialize a network with small random weights."""
        rng = np.random.default_rng(settings.seed)
        n_filters = settings.filters_per_width
        shapes = [(width, 256, n_filters) for width in settings.filter_widths]
        kernels = [0.1 * rng.standard_normal(shape, np.float32) for shape in shapes]
        dense = 0.1 * rng.standard_normal(
            (len(kernels) * n_filters, n_classes), np.float32
        )
        return cls(kernels, dense, np.zeros(n_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as ``gradients``."""
        return [*self.kernels, self.dense, self.bias]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return each kernel's feature map, indexed by (position, window, filter)."""
        by_position = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for kernel in self.kernels:
            n_positions = len(by_position) - len(kernel) + 1
            feature_maps.append(kernel[0].take(by_position[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        features = np.empty((len(windows), len(self.dense)), self.dense.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            rows = slice(start, start + _WINDOWS_PER_BATCH)
            features[rows] = _relu_max_pool(self._responses(windows[rows]))
        return self._classify(features)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
        rows = np.arange(len(windows))
        feature_maps = self._responses(windows)
        features = _relu_max_pool(feature_maps)
        logit_grads = self._classify(features)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(feature_map.shape[2])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (windows[rows[:, None], max_positions + offset], filters),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]


def _relu_max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    """Apply ReLU and global max pooling to each feature map and concatenate the results."""
    return np.hstack(
        [feature_map.max(axis=0, initial=0) for feature_map in feature_maps]
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, settings: NetworkSettings
) -> ByteNetwork:
    """Train a network with Adam. About half the windows are randomly truncated so it also learns short texts."""
    network = ByteNetwork.initial(n_classes, settings)
    rng = np.random.default_rng(settings.seed)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in network.parameters
    ]
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=settings.batch_size)
        lengths = rng.integers(
            max(settings.filter_widths),
            2 * settings.window_bytes,
            (settings.batch_size, 1),
        )
        batch = np.where(
            np.arange(settings.window_bytes) < lengths, windows[batch_indices], PAD_BYTE
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, gradient, (m, v) in zip(network.parameters, gradients, moments):
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - beta1**step)
                / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )
    return network
