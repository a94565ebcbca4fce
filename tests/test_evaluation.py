import json
from collections import defaultdict

import numpy as np
import pytest

from skyquilt.plans.evaluation import approx_precision_recall
from skyquilt.plans.experiments import (
    evaluation_record_merge,
    experiment_catalog,
    open_record_store,
)
from skyquilt.plans.images import epoch_augmentation
from skyquilt.plans.serving import (
    convnet_activations,
    convnet_batch_scoring,
    dataset_predictions,
    land_cover_decode,
    saved_model_evaluation,
)
from tests import brute_force
from tests.awkward import CLASSES, make_finished_record
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_csv_rows,
    get_file_mtimes,
    read_rejected_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)


def read_saved_model(data_dir: str, name: str) -> dict:
    return next(
        model
        for model in read_table_rows(data_dir, "saved_models")
        if model["model_name"] == name
    )


def assert_compact_curves(rows: list[dict], data_dir: str) -> None:
    pairs_by_experiment = defaultdict(list)
    for row in read_table_rows(data_dir, "predictions"):
        has_valid_score = row["y_prob"] is not None and 0 <= row["y_prob"] <= 1
        if row["set_name"] == "TEST" and row["y_actual"] in (0, 1) and has_valid_score:
            pairs_by_experiment[row["experiment_name"]].append(
                (row["y_actual"], row["y_prob"])
            )
    points = {(row["experiment_name"], row["point_no"]): row for row in rows}
    assert len(rows) == len(points) == 100 * len(pairs_by_experiment)
    for name, pairs in pairs_by_experiment.items():
        (labels, scores), n_rows = np.array(pairs).T, len(pairs)
        assert (
            np.diff([points[name, point_no]["threshold"] for point_no in range(100)])
            >= 0
        ).all()
        for point_no in range(100):
            point = points[name, point_no]
            predicted = scores >= point["threshold"]
            assert point["n_rows"] == n_rows and point["threshold"] in scores
            assert (~predicted).sum() <= (point_no / 100 + 0.005) * n_rows + 1
            assert (scores <= point["threshold"]).sum() >= (
                point_no / 100 - 0.005
            ) * n_rows - 1
            assert point["precision_score"] == labels[predicted].sum() / predicted.sum()
            assert point["recall_score"] == (
                labels[predicted].sum() / labels.sum() if labels.any() else None
            )


def test_approx_precision_recall_is_exact_at_each_threshold(spark, data):
    assert_compact_curves(collect_rows(approx_precision_recall(spark, data)), data)


def test_approx_precision_recall_on_large_experiment_without_broadcasts(
    spark, tmp_path, without_broadcasts
):
    rng = np.random.default_rng(0)
    for _ in range(4):
        scores = np.where(
            rng.random(30_000) < 0.3, 0.5, rng.random(30_000) ** 8
        ).tolist()
        data_dir = write_tables(
            tmp_path,
            predictions=[
                ("big", "TEST", None, int(rng.random() < p), p) for p in scores
            ],
        )
    assert_compact_curves(
        collect_rows(approx_precision_recall(spark, data_dir)), data_dir
    )


def test_convnet_scores_match_brute_force(spark, data):
    model = read_saved_model(data, "cloud_convnet")
    scores = {
        key: brute_force.predict_probability(model, cube)
        for key, cube in brute_force.get_valid_cubes(data, 16).items()
    }
    expected = [
        {"image_prefix": key, "y_prob": score, "y_pred": int(score >= 0.5)}
        for key, score in scores.items()
    ]
    assert_rows_equal(convnet_batch_scoring(spark, data), expected)


def test_saved_model_evaluation_matches_brute_force(spark, data, out):
    cubes = brute_force.get_valid_cubes(data, 16)
    cloudy_keys = brute_force.get_list_keys(data, "cloud_and_shadow")
    expected = []
    lines = [
        line
        for line in brute_force.get_valid_lines(data, "small")
        if line["key"] in cubes
    ]
    for name in ("cloud_linear", "cloud_convnet"):
        model = read_saved_model(data, name)
        for set_name in {line["set_name"] for line in lines}:
            keys = [line["key"] for line in lines if line["set_name"] == set_name]
            labels = np.array([key in cloudy_keys for key in keys])
            scores = np.clip(
                [brute_force.predict_probability(model, cubes[key]) for key in keys],
                1e-7,
                1 - 1e-7,
            )
            precisions = [labels[scores >= score].mean() for score in scores[labels]]
            metrics = {
                "accuracy": np.mean((scores >= 0.5) == labels),
                "log_loss": brute_force.log_loss(labels, scores),
                "average_precision_score": np.mean(precisions) if precisions else None,
            }
            expected.append(
                {
                    "model_name": name,
                    "set_name": set_name,
                    "n_rows": len(keys),
                    **metrics,
                }
            )
    assert_rows_equal(saved_model_evaluation(spark, data, out), expected)
    assert len(read_csv_rows(out / "evaluation")) == len(expected)


def test_dataset_predictions_score_augmented_images(spark, awkward):
    lines = brute_force.get_first_line_by_key(awkward, "large")
    cloudy_keys = brute_force.get_list_keys(awkward, "cloud_and_shadow")
    keys = lines.keys() & brute_force.get_valid_cubes(awkward, 16)
    rows = collect_rows(dataset_predictions(spark, awkward))
    assert sorted(row["image_prefix"] for row in rows) == sorted(list(keys) * 4)
    # Patches in the training list get the same random augmentations here as in a training epoch.
    images = [
        image
        for image in collect_rows(epoch_augmentation(spark, awkward))
        if image["image_prefix"] in keys
    ]
    expected = [
        {
            "experiment_name": name,
            "set_name": lines[image["image_prefix"]]["set_name"],
            "image_prefix": image["image_prefix"],
            "y_actual": int(image["image_prefix"] in cloudy_keys),
            "y_prob": brute_force.predict_probability(
                read_saved_model(awkward, name),
                np.reshape(image["pixels"], (16, 16, 3)),
            ),
        }
        for name in ("cloud_linear", "cloud_convnet")
        for image in images
    ]
    train_keys = brute_force.get_list_keys(awkward, "train")
    assert_rows_equal(
        [row for row in rows if row["image_prefix"] in train_keys], expected
    )


def test_activations_match_brute_force(spark, awkward):
    model = read_saved_model(awkward, "cloud_convnet")
    cubes = brute_force.get_valid_cubes(awkward)
    outputs = {
        key: brute_force.compute_layer_outputs(model, cube)
        for key, cube in cubes.items()
    }
    rows = collect_rows(convnet_activations(spark, awkward))
    n_maps = {
        key: sum(maps.shape[-1] for maps in layer_outputs[:3:2])
        for key, layer_outputs in outputs.items()
    }
    assert len(
        {(row["image_prefix"], row["layer_no"], row["filter_no"]) for row in rows}
    ) == sum(n_maps.values())
    assert any(n_maps[key] and cube.shape != (16, 16, 3) for key, cube in cubes.items())
    for row in rows:
        values = outputs[row["image_prefix"]][row["layer_no"] - 1][
            ..., row["filter_no"]
        ]
        z_scores = (
            (values - values.mean()) / values.std()
            if values.std() > 1e-9
            else 0 * values
        )
        assert (row["height"], row["width"]) == values.shape and row[
            "mean_activation"
        ] == pytest.approx(values.mean())
        assert (
            np.abs(
                row["plane"] - (z_scores.ravel() * 64 + 128).clip(0, 255) + 0.5
            ).max()
            <= 0.500001
        )


def test_unknown_model_error_includes_model_name(spark, awkward):
    with pytest.raises(LookupError, match="missing_model"):
        convnet_batch_scoring(spark, awkward, model_name="missing_model")


def test_land_cover_decode_supports_per_class_thresholds(spark, awkward):
    thresholds = {name: 1.0 for name, _ in CLASSES} | {"bog": 0.0, "Woods": 0.0}
    decoded = collect_rows(land_cover_decode(spark, awkward, thresholds=thresholds))
    assert {(row["predicted_labels"], row["n_labels"]) for row in decoded} == {
        ("Woods bog", 2)
    }


def test_catalog_reports_rejection_reasons(spark, awkward, out):
    experiment_catalog(spark, awkward, out)
    reasons = {
        row["file_path"]: row["problem"] for row in read_rejected_rows(out / "catalog")
    }
    assert (
        reasons["models/cut_off_metadata.json"]
        == reasons["models/array_metadata.json"]
        == "not a JSON object"
    )
    assert reasons["models/null_key_metadata.json"] == "lacks y_pred_train"


def test_catalog_parses_record_with_non_finite_loss(spark, tmp_path):
    body = json.dumps(
        make_finished_record(
            "run", loss=float("nan"), history={"loss": [1.0, float("inf")]}
        )
    )
    data_dir = write_tables(
        tmp_path, experiment_files=[("models/run_metadata.json", timestamp_at(0), body)]
    )
    (record,) = collect_rows(experiment_catalog(spark, data_dir))
    assert (record["experiment_name"], record["loss"]) == ("run", None)


def test_merge_preserves_other_fields_and_is_idempotent(spark, tmp_path, out):
    record = make_finished_record(
        "run", note={"b": [None, 'a "quote"'], "a": 1e-30}, unset=None
    )
    pairs = [
        (1, 0.9),
        (1, 0.5),
        (1, 0.2),
        (0, 0.7),
        (0, 0.6),
        (0, 0.1),
        (0, 0.1),
        (0, 0.1),
    ]
    data_dir = write_tables(
        tmp_path,
        experiment_files=[
            ("models/run_metadata.json", timestamp_at(0), json.dumps(record, indent=2))
        ],
        predictions=[("run", "VALIDATION", None, *pair) for pair in pairs],
    )
    first_result = collect_rows(evaluation_record_merge(spark, data_dir, out))
    (stored,) = collect_rows(open_record_store(spark, out).read())
    assert json.loads(stored["body"]) == record | {
        "accuracy_valid": 5 / 8,
        "f1_score_valid": 4 / 7,
        "confusion_matrix": '{"data": [[3, 2], [1, 2]], "shape": [2, 2], "dtype": "int64"}',
        "precision_recall_curve": {
            "precision": json.dumps(
                {"data": [3 / 8, 0.5, 1.0], "shape": [3], "dtype": "float64"}
            ),
            "recall": json.dumps(
                {"data": [1.0, 2 / 3, 0.0], "shape": [3], "dtype": "float64"}
            ),
            "threshold": json.dumps({"data": [0, 1], "shape": [2], "dtype": "int64"}),
        },
    }
    mtimes_before = get_file_mtimes(out)
    assert_rows_equal(evaluation_record_merge(spark, data_dir, out), first_result)
    assert get_file_mtimes(out) == mtimes_before


def test_merge_upserts_records_arriving_after_first_run(spark, tmp_path, out):
    def run_merge(seconds: int, **bodies: str) -> list[tuple]:
        files = [
            (f"models/{name}_metadata.json", timestamp_at(seconds), body)
            for name, body in bodies.items()
        ]
        data_dir = write_tables(
            tmp_path,
            experiment_files=files,
            predictions=[("a", "VALIDATION", None, 1, 0.9)],
        )
        return sorted(
            tuple(row)[:4]
            for row in evaluation_record_merge(spark, data_dir, out).collect()
        )

    adam, sgd = (json.dumps({"optimizer": name}) for name in ("Adam", "SGD"))
    assert run_merge(5, a=adam, b=adam) == [
        ("a", "updated", "Adam", 1.0),
        ("b", "kept", "Adam", None),
    ]
    expected = [("a", "updated", "SGD", 1.0), ("c", "kept", "SGD", None)]
    assert (
        run_merge(9, a=sgd, b="cut off", c=sgd) == expected
        and run_merge(1, a=adam) == expected
    )
    stored = {
        name: body and json.loads(body)["optimizer"]
        for name, body in open_record_store(spark, out).read().collect()
    }
    assert stored == {"a": "SGD", "b": None, "c": "SGD"}
