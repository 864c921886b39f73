"""Per-batch forward pass, backpropagation and Adam updates for a dense binary classifier."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NEGATIVE_SLOPE = 0.05

# Adam's decay rates and the epsilon added to the square root of its second moment (Kingma and Ba, 2015).
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7

# Adam updates this many parameters at a time so that they stay in the CPU cache.
_CHUNK_SIZE = 32_768


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network with leaky ReLU hidden layers and a single output unit.

    `widths` lists the layer sizes from input to output. `parameters` is a flat array holding each layer's weights,
    unit by unit, followed by its biases.
    """

    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def zeros(cls, widths: tuple[int, ...], dtype) -> "Network":
        return cls(
            widths,
            np.zeros(
                sum(n_units * (n_inputs + 1) for n_inputs, n_units in pairwise(widths)),
                dtype,
            ),
        )

    @classmethod
    def random(cls, widths: tuple[int, ...], seed: int) -> "Network":
        """Create a network with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
        network = cls.zeros(widths, np.float32)
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers():
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return network

    @property
    def hidden_layers(self) -> int:
        return len(self.widths) - 2

    def astype(self, dtype) -> "Network":
        return Network(self.widths, self.parameters.astype(dtype))

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights, with shape (units, inputs), and biases as views of `parameters`."""
        layers, remaining = [], self.parameters
        for n_inputs, n_units in pairwise(self.widths):
            weights, biases, remaining = np.split(
                remaining, [n_units * n_inputs, n_units * (n_inputs + 1)]
            )
            layers.append((weights.reshape(n_units, n_inputs), biases))
        return layers

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1][0]

    def backpropagate(
        self, features: np.ndarray, labels: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Write the gradient of the batch's mean cross-entropy into `gradient`, and return the logits."""
        *inputs, logits = self._forward(features)
        sign = 1 - 2 * labels
        deltas = sign * np.exp(-np.logaddexp(0, -sign * logits))
        # Deltas this small do not change any weight, and squaring them would produce subnormals, which are very slow.
        deltas[np.abs(deltas) < np.finfo(gradient.dtype).tiny ** 0.25] = 0
        deltas = (deltas / len(labels)).astype(gradient.dtype)

        # Skip frames with a zero delta: they contribute no gradient and are common late in training.
        nonzero_indices = np.flatnonzero(deltas)
        if self.hidden_layers and len(nonzero_indices) < len(labels):
            deltas, inputs = deltas[:, nonzero_indices], [
                activations[:, nonzero_indices] for activations in inputs
            ]

        layers = self.layers()
        layer_grads = Network(self.widths, gradient).layers()
        for layer_no in reversed(range(len(layers))):
            np.matmul(deltas, inputs[layer_no].T, out=layer_grads[layer_no][0])
            deltas.sum(axis=1, out=layer_grads[layer_no][1])
            if layer_no:
                deltas = layers[layer_no][0].T @ deltas
                deltas *= np.maximum(
                    inputs[layer_no] > 0, deltas.dtype.type(NEGATIVE_SLOPE)
                )
        return logits[0]

    def _forward(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each layer's input activations followed by the logits, with one column per frame."""
        activations = [np.asarray(features, self.parameters.dtype).T]
        for layer_no, (weights, biases) in enumerate(self.layers()):
            z = weights @ activations[-1]
            z += biases[:, None]
            activations.append(
                np.maximum(z, z * NEGATIVE_SLOPE, out=z)
                if layer_no < self.hidden_layers
                else z
            )
        return activations


def binary_cross_entropy_sum(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the binary cross-entropy summed over a batch."""
    return float(
        np.logaddexp(0, np.where(labels > 0, -logits, logits).astype(np.float64)).sum()
    )


def init_adam_state(network: Network) -> np.ndarray:
    """Return the initial three-row state: parameters, decayed gradient sums and decayed squared-gradient sums."""
    return np.pad(network.parameters[None], ((0, 2), (0, 0)))


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step_no: float, learning_rate: float
) -> None:
    """Apply Adam update `step_no` (1-based) in place. `gradient` is overwritten as a scratch buffer."""
    first_correction = (1 - FIRST_DECAY) / (1 - FIRST_DECAY**step_no)
    sqrt_second_correction = ((1 - SECOND_DECAY) / (1 - SECOND_DECAY**step_no)) ** 0.5
    for start in range(0, len(gradient), _CHUNK_SIZE):
        parameters, first_moment, second_moment = state[:, start : start + _CHUNK_SIZE]
        buffer = gradient[start : start + _CHUNK_SIZE]
        first_moment *= FIRST_DECAY
        first_moment += buffer
        second_moment *= SECOND_DECAY
        second_moment += np.square(buffer, out=buffer)
        np.sqrt(second_moment, out=buffer)
        buffer += EPSILON / sqrt_second_correction
        np.divide(first_moment, buffer, out=buffer)
        buffer *= learning_rate * first_correction / sqrt_second_correction
        parameters -= buffer
