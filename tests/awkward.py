"""Small edge-case tables. All data, including the corrupted files and text, is synthetic."""

import json
import math
import warnings
from functools import partial

import numpy as np

from tests.helpers import timestamp_at, make_cube_row, make_npz, make_tar, make_tiff

CLOUDY = "has_cloud_and_shadow"
CLEAR = "no_cloud_and_shadow"
PLAIN_KEYS = [f"S_{i // 4}_{i % 4}" for i in range(24)]
SPECIAL_CHAR_KEYS = [
    "_under",
    ".dot",
    "a:b%20+c",
    "../up/down",
    ' pad, "ded" ',
    "é～",
    "é\U0001f600",
    "x.npy",
]
CLASSES = [
    ("Woods", None),
    ("bog", None),
    ("Sand, dunes", "Dunes"),
    ("Étang", None),
    ("A-B", "A/B"),
    ("Unseen", None),
]


def _random_image(
    seed: int, height: int = 16, width: int = 16, top: int = 4000
) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, top, (height, width, 3))


def _cubes() -> list[tuple]:
    two_levels = np.tile(np.array([7, 8]).reshape(1, 2, 1), (3, 1, 3))
    images = {
        **{
            key: _random_image(seed, top=300 + 170 * seed)
            for seed, key in enumerate(PLAIN_KEYS)
        },
        **{
            key: _random_image(seed, 2, 3) for seed, key in enumerate(SPECIAL_CHAR_KEYS)
        },
        "constant": np.full((16, 16, 3), 9),
        "zeros": np.zeros((2, 2, 3), int),
        "two_levels": two_levels,
        "halves": np.array([0, 1, 3, 5, 7, 510]).reshape(1, 2, 3),
        "one_pixel": np.array([[[0, 300, 65535]]]),
        "one_row": _random_image(1, 1, 7),
        "one_column": _random_image(2, 5, 1),
        "same_count": _random_image(3, 8, 32),
        "extremes": _random_image(4, 6, 5, top=2) * 65535,
    }
    invalid_cubes = [
        ("no_height", None, 1, [1, 2, 3]),
        ("no_pixels", 1, 1, None),
        ("empty", 0, 4, []),
        ("negative_sides", -1, -1, [1, 2, 3]),
        ("huge_sides", 2**31 - 1, 2**31 - 1, [1, 2, 3]),
        ("short", 16, 16, [5] * 767),
        ("with_null", 16, 16, [None] + [5] * 767),
        ("only_nulls", 1, 1, [None] * 3),
        ("too_high", 16, 16, [5] * 767 + [65536]),
        ("too_low", 1, 1, [-1, None, 2**31 - 1]),
    ]
    return [make_cube_row(key, image) for key, image in images.items()] + [
        (key, "scene", *rest) for key, *rest in invalid_cubes
    ]


def make_band_members(key: str, image: np.ndarray) -> list[tuple[str, bytes]]:
    return [
        (f"{key}/{key}_B0{band_index + 2}.tif", make_tiff(image[..., band_index]))
        for band_index in range(3)
    ]


def _make_band_files() -> list[tuple]:
    small_image = _random_image(50, 2, 3, top=65536)
    near_duplicate = _random_image(1, top=470)
    near_duplicate[3, 4, 1] += 1
    patches = {
        "S_0_0": _random_image(0, top=300),
        "S_0_1": near_duplicate,
        "same_count": _random_image(3, 8, 32).reshape(16, 16, 3),
    }
    patches |= dict.fromkeys(
        ["new", "no_pixels", "resent", "spoilt", "nulled", "uneven", "packed", "é"],
        small_image,
    )
    initial_files = [
        member
        for key, image in patches.items()
        for member in make_band_members(key, image)
    ]
    band_tiff = make_tiff(small_image[..., 0])
    initial_files += make_band_members("partial", small_image)[:2]
    initial_files += [
        (path, band_tiff)
        for path in (
            "new/._new_B02.tif",
            "new/copy of new_B02.tif",
            "new/old/new_B02.tif",
        )
    ]
    initial_files += [
        (path, band_tiff)
        for path in (
            "new/new_B02.TIF",
            "other/other_B8A.tif",
            "loose_B02.tif",
            "x/y_B02.tif",
        )
    ]
    initial_files += [
        ("deep/er/file.txt", b"x"),
        ("new/new_B02.tif\n", band_tiff),
        ("blank/blank_B04.tif", b""),
    ]
    updated_files = [
        (
            "resent/resent_B03.tif",
            make_tiff(small_image[..., 0] // 2, directory_first=False),
        ),
        ("spoilt/spoilt_B02.tif", band_tiff[:-1]),
        ("spoilt/spoilt_B03.tif", b"<error>not found</error>"),
        ("nulled/nulled_B04.tif", None),
        ("uneven/uneven_B04.tif", make_tiff(small_image[..., 0].T)),
        ("packed/packed_B02.tif", make_tiff(small_image[..., 0], compression=5)),
    ]
    rows = [
        (path, None, timestamp_at(4000.000001), payload)
        for path, payload in updated_files
    ]
    rows += [
        (path, "scene", timestamp_at(17 * i), payload)
        for i, (path, payload) in enumerate(initial_files)
    ]
    return (
        rows
        + rows[::3]
        + [("resent/resent_B03.tif", None, timestamp_at(4000), band_tiff)]
    )


def metadata_path(key: str) -> str:
    return f"{key}/{key}_labels_metadata.json"


def _make_metadata_files() -> list[tuple]:
    label_lists = [
        ["Woods", "Dunes"],
        ["Dunes", "Woods"],
        ["Sand, dunes", "Dunes", "Woods", "Woods"],
        [],
        [""],
        ["A", "B"],
        ["A/B", "bog"],
        ["A-B"],
        [
            "woods",
            " Woods",
            "woods",
            'say "hi"\\',
            "two\nlines",
            "Étang",
            "～",
            "\U0001f600",
        ],
    ]
    bounds = {"west": 1, "north": 2.5, "east": 3, "south": 4}
    bodies = {
        key: json.dumps(
            {
                "labels": label_lists[i % 9],
                "acquired": "2024-01-02",
                "bounds": bounds,
                "orbit": [i],
            },
            indent=i % 2 or None,
            ensure_ascii=i > 9,
        )
        for i, key in enumerate(
            PLAIN_KEYS
            + SPECIAL_CHAR_KEYS
            + ["constant", "short", "relabelled", "spoilt"]
        )
    }
    bodies |= {
        "null_body": None,
        "empty_body": "",
        "cut_off": '{"labels": ["Woods"], "acquired": "2024", "scene": "S',
        "unclosed": '{"labels": ["Woods"]',
        "trailing": '{"labels": ["Woods"]} and more',
        "in_array": '[{"labels": ["Woods"]}]',
        "single_quotes": "{'labels': ['Woods']}",
        "no_labels": '{"acquired": "2024"}',
        "null_labels": '{"labels": null}',
        "text_labels": '{"labels": "[\\"Woods\\"]"}',
        "null_label": '{"labels": ["Woods", null]}',
        "number_label": '{"labels": ["Woods", 3]}',
        "nested_label": '{"labels": [["Woods"]]}',
        "odd_fields": '{"bounds": [1], "acquired": 5, "labels": ["bog"], "remarks": "a\\r\\nb,\\"c\\"", "grid": ""}',
    }
    rows = [
        (metadata_path(key), timestamp_at(100), body) for key, body in bodies.items()
    ]
    rows += [
        (metadata_path("relabelled"), timestamp_at(100.5), '{"labels": ["bog"]}'),
        (metadata_path("relabelled"), timestamp_at(3), '{"labels": ["Unseen"]}'),
        (metadata_path("spoilt"), timestamp_at(200), '{"labels": ['),
        ("S_0_0/._S_0_0_labels_metadata.json", timestamp_at(1), "\x05\x16 attributes"),
        (
            "elsewhere/S_0_1_labels_metadata.json",
            timestamp_at(100),
            '{"labels": ["Unseen"]}',
        ),
        ("a/b/deep_labels_metadata.json", timestamp_at(1), '{"labels": ["Unseen"]}'),
        ("bare_labels_metadata.json", timestamp_at(1), '{"labels": []}'),
        ("S_0_0/note.json", timestamp_at(7), "{}"),
        ("S_0_1/note.json", timestamp_at(5), '{"n": 1}'),
        ("S_0_2/note.json", timestamp_at(9), None),
        ("../escape.json", timestamp_at(9), "{}"),
    ]
    return rows + rows[::4]


def _make_key_lists() -> list[tuple]:
    key_lists = {
        "cloud_and_shadow": [
            *PLAIN_KEYS[12:],
            "S_3_0",
            None,
            "s_0_0",
            " S_0_1",
            "",
            "unknown",
            "T1",
            "N1",
            "extremes",
        ],
        "seasonal_snow": [*PLAIN_KEYS[10:14], "T2", ' pad, "ded" '],
        "train": [
            *PLAIN_KEYS[::2],
            "S_0_0",
            None,
            "short",
            "too_high",
            "with_null",
            "one_row",
            "T1",
            "T2",
            "T3",
        ],
        "tidy": PLAIN_KEYS[:2],
    }
    return [(name, key) for name, keys in key_lists.items() for key in keys]


def _make_split_rows() -> list[tuple]:
    set_names = ["TRAIN", "TRAIN", "VALIDATION", "TRAIN", "TEST"]
    lines = [
        (
            dataset,
            set_names[i % 5],
            f"store://{dataset}/{key}.png",
            CLOUDY if key in PLAIN_KEYS[12:] else CLEAR,
        )
        for dataset, keys in (("large", PLAIN_KEYS * 10), ("small", PLAIN_KEYS[6:18]))
        for i, key in enumerate(keys)
    ]
    for dataset in ("small", "large", "pilot_aug"):
        lines += [
            (dataset, "train", "x/constant.png", CLOUDY),
            (dataset, None, "x/zeros.png", CLEAR),
            (dataset, "", "x/zeros.png", ""),
            (dataset, "TRAIN", None, CLEAR),
            (dataset, "TRAIN", None, CLEAR),
            (dataset, "TEST", "constant.png.png", None),
            (dataset, "TRAIN", "flipped/one_row.png", "other"),
            (dataset, "TRAIN", "x/short.png", CLEAR),
            (dataset, "VALIDATION", 'x/ pad, "ded" .png', CLEAR),
            (dataset, "VALIDATION", "x/unknown.png", None),
            (dataset, "TRAIN", "x/S_5_3_flip_and_rotate.png", CLOUDY),
            (dataset, "TEST", "y/S_5_3_rotate.png", CLOUDY),
            (dataset, "TEST", "y/S_5_3_rotate_flip.png", CLOUDY),
            (dataset, "TRAIN", "z/S_2_0.png", CLEAR),
            (dataset, "TRAIN", "z/", CLEAR),
        ]
    lines.append(("tidy", "TEST", "x/S_0_0.png", CLEAR))
    return [(i**3 * 10**9 - 5, *line) for i, line in enumerate(lines)][::-1]


def _make_predictions() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [
        (name, set_name, PLAIN_KEYS[i % 24], int(rng.random() < score), score)
        for name, decimals in (("best", 1), ("tied_b", 9))
        for set_name in ("TRAIN", "VALIDATION", "TEST")
        for i, score in enumerate(rng.random(150).round(decimals).tolist())
    ]
    invalid_pairs = [
        (None, 0.3),
        (-1, 0.99),
        (2, 0.1),
        (1, None),
        (1, math.nan),
        (0, 1.5),
        (1, -0.1),
        (0, math.inf),
    ]
    boundary_pairs = [
        (1, 0.0),
        (0, 1.0),
        (0, 0.5),
        (1, 0.18),
        (1, 0.25),
        (0, 1e-300),
        (0, -0.0),
    ]
    rows += [
        ("best", set_name, None, *pair)
        for pair in invalid_pairs + boundary_pairs
        for set_name in ("VALIDATION", "TEST")
    ]
    rows += [("unusable", "VALIDATION", "S_0_0", *pair) for pair in invalid_pairs]
    rows += [
        ("one_score", set_name, "unknown", 1, 0.7)
        for set_name in ("VALIDATION", "TEST", "test")
    ] * 3
    rows += [
        ("no_positives", set_name, "S_0_2", 0, p)
        for set_name in ("VALIDATION", "TEST")
        for p in (0.1, 0.2)
    ]
    return rows + [
        ("train_only", "TRAIN", "S_0_0", 1, 0.2),
        ("cut_off", "VALIDATION", "S_0_0", 1, 0.2),
    ]


def make_finished_record(name: str, **overrides: object) -> dict:
    history = {
        "accuracy": [0.6, 0.7],
        "val_accuracy": [0.8, None, 0.8, 0.79],
        "loss": [1, 0.5, "high"],
        "lr": [],
    }
    record = {
        **dict.fromkeys(("data", "data_prep", "model", "confusion_matrix"), "text"),
        **dict.fromkeys(
            ("random_state", "epochs_trained", "early_stopping_patience"), 4
        ),
        **dict.fromkeys(
            (
                "accuracy_train",
                "f1_score_train",
                "f1_score_valid",
                "train_loss",
                "loss",
            ),
            0.5,
        ),
        **{
            f"{prefix}_{split}": [0, 1]
            for prefix in ("y_actual", "y_pred", "y_pred_probs")
            for split in ("train", "valid")
        },
        "experiment_name": name,
        "experiment_start_time": "2025-03-01 11:14",
        "epoch_with_best_model": "3",
        "optimizer": "Adam",
        "n_epochs": 100,
        "learning_rate": 0.001,
        "elapsed_train_time": 12,
        "accuracy_valid": 0.8,
        "history": history,
        "precision_recall_curve": {},
    }
    return record | overrides


def _make_experiment_files() -> list[tuple]:
    noisy_accuracies = np.random.default_rng(2).random(90).round(1).tolist()
    overrides = {
        "best": {
            "accuracy_valid": 0.95,
            "y_pred_probs_valid": [0.1, None, 0.4, "x", 0.7, 1],
            "note": {"b": [None]},
        },
        "tied_a": {
            "accuracy_valid": "0.9",
            "n_epochs": "3",
            "learning_rate": "fast",
            "y_pred_probs_valid": [0.3] * 2,
        },
        "tied_b": {
            "accuracy_valid": 0.9,
            "experiment_start_time": "2025-03-01T11:14:09Z",
        },
        "at_accuracy_limit": {
            "accuracy_valid": 0.77,
            "experiment_start_time": "2025-02-30 11:14",
        },
        "at_epoch_limit": {
            "n_epochs": 2,
            "experiment_start_time": "unknown",
            "random_state": 2**40,
        },
        "null_key": {"y_pred_train": None},
        "noisy": {"history": {"val_accuracy": noisy_accuracies}, "optimizer": "adam"},
        "falling": {
            "history": {
                "val_accuracy": [None, *np.linspace(0.9, 0.1, 30).tolist(), 1.0]
            }
        },
        "gappy": {
            "history": {"val_accuracy": [0.1, 0.5, *[0.5, None, "0.9", True] * 6, 0.6]},
            "accuracy_valid": 1e-9,
        },
        "no_numbers": {"history": {"val_accuracy": [None, "x"]}},
        "checkpoint": {"history": {"val_accuracy": 0.5}, "accuracy_valid": None},
        "listed_history": {"history": [1, 2]},
        "a_lr_0.001_optimizer_Adam_2025_3_1": {},
        "b_lr_4e-06_optimizer_SGD_2025_02_30": {"learning_rate": "4.001e-6"},
        "c_lr_1_optimizer_adam_2024_2_29": {"learning_rate": None, "optimizer": 7},
        "d_lr_high_optimizer_Adam_2025_3_1": {},
        "e_lr_0.1_optimizer_Adam_2025_3_1_again": {},
    }
    bodies = {
        name: json.dumps(make_finished_record(name, **fields))
        for name, fields in overrides.items()
    }
    bodies |= {
        "cut_off": bodies["best"][:-1],
        "f_lr_0.1_optimizer_Adam_2025_13_1": None,
        "array": "[]",
    }
    rows = [
        (f"models/{name}_metadata.json", timestamp_at(100), body)
        for name, body in bodies.items()
    ]
    rows += [
        (f"models/{name}_metadata.json", timestamp_at(1), bodies["noisy"])
        for name in ("cut_off", "best", "checkpoint")
    ]

    def make_trial(trial_num: object, **result: object) -> dict:
        return {
            "trial_num": trial_num,
            "trial_state": 2,
            "result": {"status": "ok", "optimizer": "SGD", **result},
        }

    mixed_trials = [
        make_trial(0, loss=0.5),
        make_trial(1, loss=0.1, status="fail"),
        make_trial("2", loss="0.1", optimizer=1),
        None,
        5,
    ]
    mixed_trials += [
        make_trial(3, loss=0.2, learning_rate=1),
        make_trial(4, loss=0.2),
        {"trial_num": 5, "result": None},
    ]
    searches = {
        "mixed": mixed_trials,
        "failed": [make_trial(0)],
        "none": [],
        "odd": {"trial_num": 1},
    }
    rows += [
        (f"searches/{name}.json", timestamp_at(5), json.dumps({"trials": trials}))
        for name, trials in searches.items()
    ]
    rows += [
        ("searches/none.json", timestamp_at(1), json.dumps({"trials": mixed_trials})),
        ("logs/best_metadata.json", timestamp_at(1), "{}"),
    ]
    return rows + rows[::3]


def random_layer(random: np.random.Generator, kind: str, *shape: int) -> dict:
    n_weights, n_outputs = (0, 0) if kind == "pool" else (math.prod(shape), shape[-1])
    weights = random.normal(0, math.prod(shape[:-1]) ** -0.5, n_weights)
    return {
        "kind": kind,
        "shape": shape,
        "weights": weights,
        "bias": random.normal(0, 0.1, n_outputs),
    }


def _make_backbones() -> list[tuple]:
    make_layer = partial(random_layer, np.random.default_rng(4))
    return [
        (
            "pattern_backbone",
            11,
            [
                make_layer("conv", 3, 3, 3, 6),
                make_layer("pool", 2, 2),
                make_layer("conv", 2, 3, 6, 12),
            ],
        )
    ]


def _make_saved_models() -> list[tuple]:
    make_layer = partial(random_layer, np.random.default_rng(3))
    pool = make_layer("pool", 2, 2)
    conv_layers = [
        make_layer("conv", 4, 3, 3, 4),
        pool,
        make_layer("conv", 2, 3, 4, 5),
        pool,
    ]
    models = {
        "cloud_linear": [make_layer("dense", 768, 1)],
        "cloud_convnet": [
            *conv_layers,
            make_layer("dense", 20, 6),
            make_layer("dense", 6, 1),
        ],
        "land_cover": [make_layer("dense", 768, len(CLASSES))],
    }
    return [
        (name, [900.0, 1000.0, 1100.0], [700.0, 800.0, 900.0], layers)
        for name, layers in models.items()
    ]


def _make_classify_requests() -> list[tuple]:
    image = _random_image(9)
    flat = image.ravel().tolist()
    ragged = image.tolist()
    ragged[0][0], ragged[0][1] = [1, 2], [3, 4, 5, 6]
    prefixes = ([-1.9, 65536, 70000.7], [None], ["5"], ["NaN"], [True], [[1]])
    images = [
        image.tolist(),
        flat,
        *[prefix + flat[len(prefix) :] for prefix in prefixes],
        flat[1:],
        flat + [1],
        ragged,
    ]
    images += [
        image.reshape(shape).tolist()
        for shape in ((8, 32, 3), (256, 3), (1, 16, 16, 3))
    ]
    images += [[], None, "text", [None] * 16]
    bodies = [json.dumps({"id": [1], "image": value}) for value in images]
    bodies += [
        None,
        "",
        "{}",
        bodies[0][:-1],
        f"[{bodies[1]}]",
        bodies[1] + "x",
        json.dumps({"img": flat}),
    ]
    bodies += [
        json.dumps({"box": [[1]], "image": flat}),
        json.dumps({"image": image.tolist(), "more": {}}, indent=1),
    ]
    rows = [(2**40 + i, timestamp_at(i), body) for i, body in enumerate(bodies)]
    return rows + rows[::2]


def _make_archive_files() -> list[tuple]:
    def make_patch(
        key: str, seed: int, labels: object = ("Dunes", "x", "Dunes")
    ) -> list[tuple]:
        metadata_json = json.dumps({"labels": labels}).encode()
        return [
            (key, None),
            *make_band_members(key, _random_image(seed, 3, 2)),
            (metadata_path(key), metadata_json),
        ]

    extra_members = [
        ("T1/._T1_B02.tif", b"fork"),
        ("empty.txt", b""),
        ("long/" + "é" * 120, b"x"),
    ]
    initial_members = (
        make_patch("T1", 1)
        + make_patch("T2", 2)[:3]
        + make_patch("T3", 3, None)
        + make_patch("T4", 4)[2:]
        + extra_members
        + make_patch("T5", 5)
    )
    truncated_tar_members = make_patch("T1", 9) + make_patch("T6", 6)
    planes = np.moveaxis(_random_image(7, 2, 5), -1, 0).astype("<u2")
    arrays = [
        ("N1.npy", planes + 1),
        ("N1.npy", planes),
        ("N2.npy", np.asfortranarray(planes)),
        ("notes.txt", b"x"),
    ]
    arrays += [
        ("flat.npy", planes.ravel()),
        ("last.npy", planes.T),
        ("broken.npy", b"\x93NUMPY"),
    ]
    with warnings.catch_warnings(action="ignore"):
        npz_payload = make_npz(arrays)
    return [
        (
            "b.tar",
            timestamp_at(1),
            make_tar(initial_members + make_patch("T5", 15, ["bog"])),
        ),
        (
            "a.tar.gz",
            timestamp_at(1),
            make_tar(make_patch("T2", 12) + make_patch("T1", 11), "w:gz"),
        ),
        ("0.tar.gz", timestamp_at(2), make_tar(make_patch("T1", 21)[:2], "w:gz")),
        ("nothing.tar", timestamp_at(3), make_tar([])),
        ("null.tar", timestamp_at(3), None),
        ("page.tar", timestamp_at(3), b"<error>not found</error>"),
        ("cut_in_file.tar", timestamp_at(3), make_tar(truncated_tar_members)[:1050]),
        ("cut_in_header.tar", timestamp_at(3), make_tar(truncated_tar_members)[:1600]),
        (
            "cut_between_files.tar",
            timestamp_at(3),
            make_tar(truncated_tar_members)[:1536],
        ),
        (
            "cut_in_checksum.tar.gz",
            timestamp_at(3),
            make_tar(truncated_tar_members, "w:gz")[:-3],
        ),
        ("one.npz", timestamp_at(3), npz_payload),
        ("two.npz", timestamp_at(3), make_npz([("N1.npy", planes.astype(">u2"))])),
        ("cut.npz", timestamp_at(3), npz_payload[:-30]),
        ("null.npz", timestamp_at(3), None),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    timings = [
        (0.1, 0.2, 0.5),
        (None, 0.3, 0.1),
        (math.nan, -math.inf, 1.0),
        (-0.1, 0.0, 2.0),
    ]
    timings += [
        (0.1, 0.2, request_time)
        for request_time in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    return {
        "archive_files": _make_archive_files(),
        "band_files": _make_band_files(),
        "metadata_files": _make_metadata_files(),
        "key_lists": _make_key_lists(),
        "land_classes": CLASSES,
        "patch_cubes": _cubes(),
        "split_rows": _make_split_rows(),
        "predictions": _make_predictions(),
        "experiment_files": _make_experiment_files(),
        "saved_models": _make_saved_models(),
        "pretrained_backbones": _make_backbones(),
        "classify_requests": _make_classify_requests(),
        "request_timings": [(i, timestamp_at(i), *row) for i, row in enumerate(timings)]
        * 2,
    }
