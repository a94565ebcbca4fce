"""Check jobs against hand-computed results, covering ties and boundary values."""

import json
from math import exp, log

import numpy as np
import pytest

from skyquilt.jobs import get_all_jobs
from tests.awkward import make_finished_record
from tests.helpers import assert_rows_equal, timestamp_at, make_cube_row, write_tables


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(
        job_name: str, expected: list[tuple], tables: dict, **job_kwargs
    ) -> None:
        result_df = get_all_jobs()[job_name](
            spark, write_tables(tmp_path, **tables), **job_kwargs
        )
        assert_rows_equal(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


LABEL_SCORE_PAIRS = {
    ("a", "VALIDATION"): [
        (1, 1.0),
        (1, 0.5),
        (0, 0.5),
        (0, 0.5),
        (1, 0.25),
        (0, 0.0),
        (-1, 0.9),
        (1, 1.5),
        (1, None),
    ],
    ("a", "TRAIN"): [(1, 0.5), (1, 0.5), (1, 0.49)],
    ("b", "VALIDATION"): [(0, 0.75), (0, 0.25)],
    ("c", "TRAIN"): [(0, 0.0)],
}
PREDICTIONS = {
    "predictions": [
        (*group, "K", *pair)
        for group, pairs in LABEL_SCORE_PAIRS.items()
        for pair in pairs
    ]
}


def test_precision_recall_curves(expect):
    expected = [
        ("a", "VALIDATION", 1.0, 1, 1, 1.0, 1 / 3),
        ("a", "VALIDATION", 0.5, 4, 2, 0.5, 2 / 3),
        ("a", "VALIDATION", 0.25, 5, 3, 0.6, 1.0),
        ("a", "VALIDATION", 0.0, 6, 3, 0.5, 1.0),
        ("a", "TRAIN", 0.5, 2, 2, 1.0, 2 / 3),
        ("a", "TRAIN", 0.49, 3, 3, 1.0, 1.0),
        ("b", "VALIDATION", 0.75, 1, 0, 0.0, None),
        ("b", "VALIDATION", 0.25, 2, 0, 0.0, None),
        ("c", "TRAIN", 0.0, 1, 0, 0.0, None),
    ]
    expect("precision_recall_curves", expected, PREDICTIONS)


def test_average_precision(expect):
    expected = [
        ("a", "VALIDATION", 3, 4, (1 + 0.5 + 0.6) / 3),
        ("a", "TRAIN", 3, 2, 1.0),
    ]
    expect(
        "average_precision",
        [*expected, ("b", "VALIDATION", 0, 2, None), ("c", "TRAIN", 0, 1, None)],
        PREDICTIONS,
    )


def test_confusion_matrices(expect):
    cells = [
        (1, 1, 1, 2, 2 / 3),
        (1, 0, 2, 1, 1 / 3),
        (0, 1, 3, 2, 2 / 3),
        (0, 0, 4, 1, 1 / 3),
    ]
    expected = [("a", "VALIDATION", *cell, 0.5, 0.5) for cell in cells]
    cells = [
        (1, 1, 1, 0, None),
        (1, 0, 2, 0, None),
        (0, 1, 3, 0, 0.0),
        (0, 0, 4, 1, 1.0),
    ]
    expected += [("c", "TRAIN", *cell, 1.0, 0.0) for cell in cells]
    filtered_predictions = [
        row
        for row in PREDICTIONS["predictions"]
        if row[:2] in (("a", "VALIDATION"), ("c", "TRAIN"))
    ]
    expect("confusion_matrices", expected, {"predictions": filtered_predictions})


def test_experiment_results_table(expect):
    expected = [
        ("a", 2 / 3, 0.5, -(2 * log(1 - 1e-7) + 3 * log(0.5) + log(0.25)) / 6, 0.7, 1),
        ("b", None, 0.5, -(log(0.25) + log(0.75)) / 2, None, 2),
        ("c", 1.0, None, None, None, 3),
    ]
    expect("experiment_results_table", expected, PREDICTIONS)


def make_experiment_table(**overrides_by_name: dict) -> dict:
    bodies = {
        name: json.dumps(make_finished_record(name, **overrides))
        for name, overrides in overrides_by_name.items()
    }
    return {
        "experiment_files": [
            (f"models/{name}_metadata.json", timestamp_at(0), body)
            for name, body in bodies.items()
        ]
    }


def test_early_stopping_replay(expect):
    tables = make_experiment_table(
        run={"history": {"val_accuracy": [0.5, 0.7, 0.7, None, 0.6, 0.65, 0.65, 0.8]}}
    )
    expected = [
        ("run", "best", 2, 5, 2, 0.7),
        ("run", "best", 3, 6, 2, 0.7),
        ("run", "best", 5, None, 8, 0.8),
        ("run", "previous", 2, 5, 2, 0.7),
        ("run", "previous", 3, None, 8, 0.8),
        ("run", "previous", 5, None, 8, 0.8),
    ]
    expect("early_stopping_replay", expected, tables, patiences=(2, 3, 5))


def test_best_experiment_report(expect):
    tables = make_experiment_table(
        b={
            "accuracy_valid": "0.9",
            "history": {"loss": [2, None]},
            "y_pred_probs_valid": [0.3, 0.3],
        },
        a={
            "accuracy_valid": 0.9,
            "history": {"accuracy": [0.5]},
            "y_pred_probs_valid": [0, 0.05, 0.1, 0.5, 1, None],
        },
        on_the_accuracy_limit={"accuracy_valid": 0.77},
        on_the_epoch_limit={"accuracy_valid": 1, "n_epochs": 2},
    )
    expected = [
        (1, "a", 0.9, [0.5], None, None, None, [2, 1, 0, 0, 0, 1, 0, 0, 0, 1]),
        (2, "b", 0.9, None, None, [2.0, None], None, [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]),
    ]
    expect("best_experiment_report", expected, tables, top=4)


def test_request_scoring(expect):
    layer = {
        "kind": "dense",
        "shape": [768, 1],
        "weights": [1.0, -2.0] + [0.0] * 766,
        "bias": [0.5],
    }
    leading_values = [
        [10, 20],
        [12.9, 65536 + 24],
        [-65526.9, 16],
        [10, None],
        [10, "20"],
        [10],
    ]
    bodies = [json.dumps({"image": values + [0] * 766}) for values in leading_values]
    tables = {
        "saved_models": [("cloud_linear", [10.0, 20.0, 0.0], [2.0, 4.0, 1.0], [layer])],
        "classify_requests": [
            (request_id, timestamp_at(0), body)
            for request_id, body in enumerate(bodies)
        ]
        * 2,
    }
    expected_valid = [
        (request_id, True, 1 / (1 + exp(-logit)))
        for request_id, logit in enumerate((0.5, -0.5, 2.5))
    ]
    expect(
        "request_scoring",
        [*expected_valid, (3, False, None), (4, False, None), (5, False, None)],
        tables,
    )


def make_cube_table(**pixels_by_key: list[int]) -> dict:
    return {
        "patch_cubes": [
            make_cube_row(key, np.reshape(pixels, (1, -1, 3)))
            for key, pixels in pixels_by_key.items()
        ]
    }


def test_brightness_scale(expect):
    # Per-band means are 100, 50 and 0; standard deviations are 100, 0 and 0.
    expected = [("dark", [0, -1, 0], [0, 0, 0]), ("bright", [44, -1, 0], [36, 0, 0])]
    expect(
        "brightness_scale",
        expected,
        make_cube_table(dark=[0, 50, 0], bright=[200, 50, 0]),
    )


def test_minmax_network_input(expect):
    # With a range of 510, each input unit is half an 8-bit level; ties round to even.
    expected = [
        ("spread", [level / 127.5 - 1 for level in (0, 0, 2, 2, 128, 255)]),
        ("flat", [-1.0] * 3),
    ]
    expect(
        "minmax_network_input",
        expected,
        make_cube_table(spread=[10, 11, 13, 15, 265, 520], flat=[7, 7, 7]),
    )


def test_lookup_8bit_with_explicit_lower_bound(expect):
    expected = [("spread", 10, 16, [0, 0, 51, 204, 255, 255]), ("below", 10, 10, None)]
    expect(
        "lookup_8bit",
        expected,
        make_cube_table(spread=[3, 10, 11, 14, 15, 16], below=[1, 2, 10]),
        lower=10,
    )


def test_head_tail_slice(expect):
    split_rows = [
        (2 * image_id, "large", "TRAIN", f"{image_id}.png", None)
        for image_id in range(1, 102)
    ]
    split_rows += [
        (301, "large", "TEST", None, "x"),
        (303, "large", "TEST", None, "x"),
        (305, "large", "test", "y", "y"),
    ]
    expected_ids = [*range(1, 51), *range(52, 102)]
    expected = [
        ("large", "TRAIN", position, 2 * image_id, f"{image_id}.png", None)
        for position, image_id in enumerate(expected_ids, 1)
    ]
    expected += [
        ("large", "TEST", position, line_no, None, "x")
        for position, line_no in enumerate((301, 303, 301, 303), 1)
    ]
    expect("head_tail_slice", expected, {"split_rows": split_rows[::-1]})
