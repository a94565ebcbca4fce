import json

import numpy as np
import pytest

from skyquilt.plans import serving
from skyquilt.plans.patches import patch_metadata_table
from skyquilt.sources.tables import TableLocations
from skyquilt.streaming.ingest import stream_request_scoring
from tests import brute_force
from tests.awkward import random_layer
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    make_cube_row,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_full_size_model_scores_cubes_requests_and_streams(spark, tmp_path):
    rng = np.random.default_rng(0)
    layer_specs = [("conv", 3, 3, 3, 2), ("pool", 2, 2), ("dense", 59 * 59 * 2, 1)]
    model = {
        "band_means": [900.0] * 3,
        "band_stds": [700.0] * 3,
        "layers": [random_layer(rng, *spec) for spec in layer_specs],
    }
    image = rng.integers(0, 3000, (120, 120, 3))
    bodies = [
        json.dumps({"image": values.tolist()})
        for values in (image, image.ravel(), image[:16, :16])
    ]
    data_dir = write_tables(
        tmp_path,
        saved_models=[("full", *model.values())],
        patch_cubes=[
            make_cube_row("large", image),
            make_cube_row("small", image[:16, :16]),
        ],
        classify_requests=[
            (request_id, timestamp_at(0), body)
            for request_id, body in enumerate(bodies)
        ],
    )
    score = pytest.approx(brute_force.predict_probability(model, image))
    job_kwargs = {"model_name": "full", "side": 120}
    assert [
        row[:2]
        for row in serving.convnet_batch_scoring(
            spark, data_dir, **job_kwargs
        ).collect()
    ] == [("large", score)]
    for job in (
        serving.request_scoring,
        serving.request_timing_log,
        stream_request_scoring,
    ):
        responses = sorted(job(spark, data_dir, **job_kwargs).collect())
        assert [response.is_cloud_probability for response in responses] == [
            score,
            score,
            None,
        ]
    with pytest.raises(ValueError, match="side 16"):
        serving.request_scoring(spark, data_dir, model_name="full")


def test_timing_log_contains_responses_and_is_valid_profile_input(spark, data, out):
    log_df = serving.request_timing_log(spark, data, out)
    responses_df = serving.request_scoring(spark, data, model_name="cloud_convnet")
    assert_rows_equal(log_df.select(responses_df.columns), collect_rows(responses_df))
    for row in (rows := collect_rows(log_df)):
        durations = row["processing_time"], row["inference_time"]
        assert 0 < row["request_time"] < 60
        assert (
            min(durations) > 0 and sum(durations) <= row["request_time"]
            if row["success"]
            else durations == (None, None)
        )
    profile = collect_rows(
        serving.request_profile(
            spark, TableLocations(data, {"request_timings": out / "request_timings"})
        )
    )
    assert sum(
        0 < (row["inference_pct_of_request"] or 0) < 100 for row in profile
    ) == sum(r["success"] for r in rows)


def test_backbone_features_match_brute_force(spark, data):
    (backbone,), cubes = read_table_rows(
        data, "pretrained_backbones"
    ), brute_force.get_valid_cubes(data)
    features = dict(serving.backbone_features(spark, data).collect())
    assert features.keys() == cubes.keys()
    for key in sorted(cubes, key=lambda key: cubes[key].shape == (16, 16, 3))[:60]:
        assert features[key] == pytest.approx(
            brute_force.backbone_features(backbone, cubes[key]), abs=0.01
        )


def test_land_cover_report_matches_brute_force(spark, data):
    def compute_metrics(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        tp = (actual & predicted).sum()
        n_actual = actual.sum()
        n_predicted = predicted.sum()
        return np.array(
            [
                tp / (n_predicted or 1),
                tp / (n_actual or 1),
                2 * tp / (n_actual + n_predicted or 1),
            ]
        )

    model = next(
        row
        for row in read_table_rows(data, "saved_models")
        if row["model_name"] == "land_cover"
    )
    cubes = brute_force.get_valid_cubes(data, 16)
    classes = sorted(row["class_name"] for row in read_table_rows(data, "land_classes"))
    labels = dict(
        patch_metadata_table(spark, data).select("image_prefix", "labels").collect()
    )
    keys = sorted(
        labels.keys() & cubes.keys() - brute_force.get_list_keys(data, "train")
    )
    actual = np.array([[name in labels[key] for name in classes] for key in keys])
    predicted = np.array(
        [brute_force.compute_layer_outputs(model, cubes[key])[-1] > 0 for key in keys]
    )

    class_metrics = np.array(list(map(compute_metrics, actual.T, predicted.T)))
    supports = actual.sum(axis=0)
    averages = {
        "micro": compute_metrics(actual, predicted),
        "macro": class_metrics.mean(axis=0),
        "weighted": supports @ class_metrics / (supports.sum() or 1),
        "samples": np.mean(list(map(compute_metrics, actual, predicted)), axis=0),
    }
    rows = [
        ("none", name, support, *metrics)
        for name, support, metrics in zip(classes, supports, class_metrics)
    ]
    rows += [
        (average, "", supports.sum(), *metrics) for average, metrics in averages.items()
    ]
    columns = (
        "average",
        "class_name",
        "support",
        "precision_score",
        "recall_score",
        "f1_score",
    )
    assert_rows_equal(
        serving.land_cover_report(spark, data),
        [dict(zip(columns, row)) for row in rows],
    )
