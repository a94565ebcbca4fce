import json
import pickle

import numpy as np
import pytest
from skyquilt.learning.network import Layer, gradient, layer_outputs
from skyquilt.plans.datasets import balanced_dataset_build
from skyquilt.plans.evaluation import classification_metrics
from skyquilt.plans.experiments import (
    best_experiment_report,
    experiment_catalog,
    experiment_name_audit,
    trial_table,
)
from skyquilt.plans.patches import patch_metadata_table
from skyquilt.plans.serving import backbone_features, convnet_batch_scoring
from tests import brute_force
from tests.awkward import CLASSES, awkward_tables, metadata_path
from tests.helpers import at, cube_row, rows_of, write_tables


def examples(data: str, side: int | None = 16) -> list[tuple]:
    """Key, set, truth and cube of each cloud example, in key order."""
    cubes = brute_force.sound_cubes(data, side)
    cloudy = brute_force.keys_on(data, "cloud_and_shadow")
    lines = brute_force.first_lines(data, "large")
    keys = sorted(lines.keys() & cubes.keys())
    return [
        (key, lines[key]["set_name"], int(key in cloudy), cubes[key]) for key in keys
    ]


def in_key_order(result) -> list[dict]:
    return sorted(rows_of(result), key=lambda row: row["image_prefix"])


def accuracy(rows: list[dict], set_name: str) -> float:
    return np.mean(
        [
            row["y_pred"] == row["y_actual"]
            for row in rows
            if row["set_name"] == set_name
        ]
    )


def only_record(out) -> dict:
    (path,) = (out / "models").glob("*_metadata.json")
    return json.loads(path.read_text())


def test_gradient_equals_finite_differences():
    layers = (
        Layer("conv", (3, 3, 2, 3), padded=True),
        Layer("pool"),
        Layer("conv", (3, 5, 3, 2), padded=True),
        Layer("conv", (2, 1, 2, 2)),
        Layer("dense", (12, 5), dropout=0.3),
        Layer("dense", (5, 2)),
    )
    random = np.random.default_rng(0)
    parameters = random.normal(0.05, 0.3, sum(layer.n_parameters for layer in layers))
    inputs = random.normal(size=(4, 7, 6, 2))
    targets = random.integers(0, 2, (4, 2))

    def loss(changed: np.ndarray) -> float:
        *_, (_, logits) = layer_outputs(
            layers, changed, inputs, np.random.default_rng(1)
        )
        return np.sum(np.logaddexp(0, logits) - targets * logits) / len(inputs)

    slopes = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert np.abs(slopes[:20]).max() > 0.01
    computed = gradient(layers, parameters, inputs, targets, np.random.default_rng(1))
    np.testing.assert_allclose(computed, slopes, atol=1e-6)


def easy_tables(folder, test_truth_flipped: bool = False) -> str:
    """Bright patches that are cloudy bogs and dark ones that are clear woods, beside rows that are no examples."""
    random = np.random.default_rng(0)
    keys = [f"K{number}" for number in range(120)]
    sets = [
        ("TRAIN", "TRAIN", "TRAIN", "VALIDATION", "TEST")[number % 5]
        for number in range(120)
    ]
    cloudy = [
        bool(number % 2) != (test_truth_flipped and sets[number] == "TEST")
        for number in range(120)
    ]
    glows = np.array([[0, 0, 0], [4000, 3000, 2000]])
    cubes = [
        cube_row(key, random.integers(0, 900, (16, 16, 3)) + glows[number % 2])
        for number, key in enumerate(keys)
    ]
    unsound = {"short": [1], "holed": [None] * 768, "bare": None}
    cubes += [(key, "scene", 16, 16, pixels) for key, pixels in unsound.items()]
    lines = [
        *zip(sets, keys),
        ("TEST", "K0"),
        ("train", "K1"),
        *[("TRAIN", key) for key in ("short", "holed", "no")],
    ]
    labels = {
        key: ["bog" if flag else "Woods", "unknown"]
        for key, flag in zip([*keys, "bare"], [*cloudy, True])
    }
    return write_tables(
        folder,
        patch_cubes=cubes,
        split_rows=[
            (number, "large", name, f"x/{key}.png", None)
            for number, (name, key) in enumerate(lines)
        ],
        key_lists=[
            ("cloud_and_shadow", key if flag else None)
            for key, flag in zip(keys, cloudy)
        ]
        * 2
        + [("train", key) for key, name in zip(keys, sets) if name != "TEST"],
        metadata_files=[
            (metadata_path(key), at(0), json.dumps({"labels": own}))
            for key, own in labels.items()
        ],
        land_classes=CLASSES,
        pretrained_backbones=awkward_tables()["pretrained_backbones"],
    )


def rectifier_onnx(side: int) -> bytes:
    """An ONNX file, written field by field, whose network only sets negative inputs to zero."""

    def field(number: int, value: int | bytes) -> bytes:
        return (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )

    sizes = b"".join(
        field(1, size)
        for size in (field(2, b"n"), field(1, side), field(1, side), field(1, 3))
    )
    tensor = field(2, field(1, field(1, 1) + field(2, sizes)))
    node = field(1, b"x") + field(2, b"y") + field(4, b"Relu")
    graph = (
        field(1, node)
        + field(2, b"g")
        + field(11, field(1, b"x") + tensor)
        + field(12, field(1, b"y") + tensor)
    )
    return field(1, 8) + field(7, graph) + field(8, field(2, 13))
