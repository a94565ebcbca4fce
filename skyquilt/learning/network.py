"""Small feed-forward networks with logistic outputs: what a task computes for one batch of examples."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_VALUES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Layer:
    """A 'conv' of shape (rows, columns, inputs, outputs), a 'dense' of (inputs, outputs), or a 2x2 'pool'."""

    kind: str
    shape: tuple[int, ...] = ()
    padded: bool = False
    dropout: float = 0.0

    @property
    def n_parameters(self) -> int:
        return 0 if self.kind == "pool" else math.prod(self.shape) + self.shape[-1]


Layers = tuple[Layer, ...]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _unpack(
    layers: Layers, parameters: np.ndarray
) -> Iterator[tuple[Layer, np.ndarray | None, np.ndarray | None]]:
    """Each layer with its weights and bias, as views into the flat ``parameters``."""
    end = 0
    for layer in layers:
        own = parameters[end : (end := end + layer.n_parameters)]
        if layer.kind == "pool":
            yield layer, None, None
        else:
            yield layer, own[: -layer.shape[-1]].reshape(layer.shape), own[
                -layer.shape[-1] :
            ]


def initial_parameters(layers: Layers, seed: int) -> np.ndarray:
    """He-uniform weights for the hidden layers; the output layer starts at probability one half."""
    random = np.random.default_rng(seed)
    parameters = np.zeros(sum(layer.n_parameters for layer in layers), np.float32)
    for layer, weights, _ in _unpack(layers[:-1], parameters):
        if weights is not None:
            limit = math.sqrt(6 / math.prod(layer.shape[:-1]))
            weights[...] = random.uniform(-limit, limit, layer.shape)
    return parameters


def _windows(
    values: np.ndarray, size: tuple[int, ...], margins: tuple[int, int]
) -> np.ndarray:
    """Every window of a zero-padded stack as one row, so that a convolution becomes a matrix product."""
    (count, height, width, depth), (top, left) = values.shape, margins
    padded = np.zeros((count, height + 2 * top, width + 2 * left, depth), values.dtype)
    padded[:, top : top + height, left : left + width] = values
    places = (padded.shape[1] - size[0] + 1, padded.shape[2] - size[1] + 1)
    if min(places) < 1:
        raise ValueError("The images are smaller than the window of a convolution.")
    # Each line of a window is copied as one item, since NumPy is slow on short inner loops.
    line = f"V{size[1] * padded.strides[2]}"
    strides = (*padded.strides[:3], padded.strides[1])
    return (
        np.ndarray((count, *places, size[0]), line, padded, strides=strides)
        .copy()
        .view(values.dtype)
    )


def _margins(layer: Layer) -> tuple[int, int]:
    return (layer.shape[0] // 2, layer.shape[1] // 2) if layer.padded else (0, 0)


def _corners(values: np.ndarray) -> list[np.ndarray]:
    """Views of the four members of all disjoint 2x2 blocks, with the channels of each as one item."""
    height = values.shape[1] // 2 * 2
    width = values.shape[2] // 2 * 2
    pixels = values.view(f"V{values.shape[3] * values.itemsize}")
    return [
        pixels[:, row:height:2, column:width:2] for row in (0, 1) for column in (0, 1)
    ]


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    product = rows.reshape(-1, rows.shape[-1]) @ weights.reshape(rows.shape[-1], -1)
    return product.reshape(*rows.shape[:-1], -1)


def layer_outputs(
    layers: Layers,
    parameters: np.ndarray,
    values: np.ndarray,
    random: np.random.Generator | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each layer's arranged input and its output; the last output is the logits. Dropout needs ``random``."""
    for place, (layer, weights, bias) in enumerate(
        _unpack(layers, parameters), start=1
    ):
        if layer.kind == "pool":
            given = np.stack(_corners(np.ascontiguousarray(values))).view(values.dtype)
            values = given.max(axis=0)
        else:
            is_conv = layer.kind == "conv"
            given = (
                _windows(values, layer.shape[:2], _margins(layer))
                if is_conv
                else values.reshape(len(values), -1)
            )
            values = _times(given, weights)
            values += np.full(values.shape[1:], bias)
            if is_conv or place < len(layers):
                np.maximum(values, np.zeros(values.shape[1:], values.dtype), out=values)
            if layer.dropout and random is not None:
                values *= random.random(values.shape) >= layer.dropout
                values /= 1 - layer.dropout
        yield given, values


def probabilities(
    layers: Layers, parameters: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The outputs, one row per example, computed in steps that bound the memory used."""
    step = max(1, _VALUES_PER_STEP // math.prod(values.shape[1:]))
    logits = np.empty((len(values), layers[-1].shape[-1]))
    for start in range(0, len(values), step):
        *_, (_, logits[start : start + step]) = layer_outputs(
            layers, parameters, values[start : start + step]
        )
    return sigmoid(logits)


def gradient(
    layers: Layers,
    parameters: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """The gradient of the mean binary cross-entropy of one batch."""
    passes = list(layer_outputs(layers, parameters, values, random))
    result = np.zeros_like(parameters)
    error = (sigmoid(passes[-1][1]) - targets) / len(values)
    steps = list(zip(_unpack(layers, parameters), _unpack(layers, result), passes))
    for place, (
        (layer, weights, _),
        (_, by_weight, by_bias),
        (given, output),
    ) in reversed(list(enumerate(steps))):
        error = error.reshape(output.shape)
        if layer.kind == "pool":
            spread = np.zeros(
                (passes[place - 1][1] if place else values).shape, given.dtype
            )
            for corner, own in zip(given, _corners(spread)):
                share = error * (corner == output)
                own[...], error = (
                    share.astype(given.dtype, copy=False).view(own.dtype),
                    error - share,
                )
            error = spread
            continue
        if place < len(layers) - 1:
            error *= output > 0
            if layer.dropout:
                error /= 1 - layer.dropout
        flat_error = error.reshape(-1, layer.shape[-1])
        by_weight[...] = (given.reshape(len(flat_error), -1).T @ flat_error).reshape(
            layer.shape
        )
        by_bias[...] = np.einsum("ij->j", flat_error)
        if place > 0 and layer.kind == "conv":
            margins = tuple(
                size - 1 - margin for size, margin in zip(layer.shape, _margins(layer))
            )
            error = _times(
                _windows(error, layer.shape[:2], margins),
                weights[::-1, ::-1].swapaxes(2, 3),
            )
        elif place > 0:
            error = error @ weights.T
    return result


@dataclass(frozen=True)
class Model:
    """A network with the means and stds by which the last axis of its input is standardised.

    A ``processor`` of the inputs, means and stds takes the place of that step.
    """

    layers: Layers
    parameters: np.ndarray
    means: np.ndarray
    stds: np.ndarray
    side: int = 16
    processor: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None

    def standardise(self, inputs: np.ndarray) -> np.ndarray:
        """Z-scores in the precision of the parameters. An input that does not vary gives 0."""
        precision = self.parameters.dtype
        if self.processor is not None:
            return np.nan_to_num(self.processor(inputs, self.means, self.stds)).astype(
                precision
            )
        # Tiled to a whole example, the constants give NumPy long inner loops.
        means, stds = (
            np.full(inputs.shape[1:], values, precision)
            for values in (self.means, self.stds)
        )
        return (inputs.astype(precision) - means) / np.where(stds > 0, stds, np.inf)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return probabilities(self.layers, self.parameters, self.standardise(inputs))
