"""Applying trained models to cubes, in the tasks that read them."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from skyquilt.functions.pixels import has_side
from skyquilt.learning.network import Layers, Model, layer_outputs
from skyquilt.operators.arrow_maps import map_cubes

# A feature map whose values differ by no more than this holds only rounding noise.
_FLAT = 1e-9


def score_cubes(
    cubes: DataFrame, *models: Model, keep: Sequence[str] = ("image_prefix",)
) -> DataFrame:
    """Per sound cube of the models' size, ``probabilities``: the outputs of all models, one after another."""
    (side,) = {model.side for model in models}

    def score(images: np.ndarray) -> Iterator[dict]:
        yield {"probabilities": np.hstack([model.predict(images) for model in models])}

    return map_cubes(
        cubes.filter(has_side(side)), score, "probabilities array<double>", keep=keep
    )


def _fitting_layers(layers: Layers, size: Sequence[int]) -> Layers:
    """The layers before the first dense one, as far as an image of that height and width leaves them any output."""
    for depth, layer in enumerate(layers):
        if layer.kind == "pool":
            size = [side // 2 for side in size]
        elif layer.kind == "conv" and not layer.padded:
            size = [side - window + 1 for side, window in zip(size, layer.shape)]
        if layer.kind == "dense" or min(size) < 1:
            return layers[:depth]
    return layers


def feature_maps(cubes: DataFrame, model: Model) -> DataFrame:
    """One row per sound cube and filter of each convolution: its output as a picture with mean 128 and std 64.

    Cubes may have any size. One that is smaller than a convolution's window has no rows from that layer on.
    """

    def draw(images: np.ndarray) -> Iterator[dict]:
        layers = _fitting_layers(model.layers, images.shape[1:3])
        outputs = layer_outputs(layers, model.parameters, model.standardise(images))
        for layer_no, (layer, (_, maps)) in enumerate(zip(layers, outputs), start=1):
            if layer.kind == "conv":
                planes = np.ascontiguousarray(maps.transpose(3, 0, 1, 2)).reshape(
                    maps.shape[3], len(maps), -1
                )
                means = planes.mean(axis=2, keepdims=True)
                varies = np.ptp(planes, axis=2, keepdims=True) > _FLAT
                scores = (planes - means) / np.where(
                    varies, planes.std(axis=2, keepdims=True), np.inf
                )
                place = {
                    "layer_no": layer_no,
                    "height": maps.shape[1],
                    "width": maps.shape[2],
                }
                for filter_no, (mean, plane) in enumerate(
                    zip(means[..., 0], (scores * 64 + 128).clip(0, 255))
                ):
                    yield {
                        **place,
                        "filter_no": filter_no,
                        "mean_activation": mean,
                        "plane": plane,
                    }

    returns = "layer_no int, filter_no int, height int, width int, mean_activation double, plane array<int>"
    return map_cubes(cubes, draw, returns)
