"""Batch scoring with saved models, and latency profiling of the scoring service.

A model name is either an entry in the saved models table, whose image size is set by ``side``, or the path of a .npz
checkpoint written by a training job, which stores its own image size.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skyquilt.functions.expressions import finite_or_null, explode_records
from skyquilt.functions.scores import THRESHOLD, clipped_score, predicted_class
from skyquilt.operators.arrow_maps import map_cubes
from skyquilt.operators.augmentation import augment_epochs
from skyquilt.operators.curves import average_precisions, count_by_score
from skyquilt.operators.joins import join_wide, lookup_join
from skyquilt.operators.key_lists import get_list_keys, with_flags
from skyquilt.operators.manifests import get_split_assignments, get_valid_lines
from skyquilt.operators.metadata import get_labelled_patches
from skyquilt.operators.metrics import build_multi_label_report, compute_summary_metrics
from skyquilt.operators.requests import TIMING_COLUMNS, score_requests
from skyquilt.operators.scoring import compute_feature_maps, score_cubes
from skyquilt.schemas import CLOUD_LIST, TABLE_SCHEMAS, TRAIN_LIST
from skyquilt.sources.models import load_backbone, load_model
from skyquilt.sources.sinks import overwrite_csv, overwrite_parquet, write_findings
from skyquilt.sources.tables import DataLocation, load, load_vocabulary
from skyquilt.workspace import resolve_output_folder, checkpoint_rows

_PROFILED_TIMING_COLUMNS = ("inference_time", "processing_time", "request_time")


def _compute_cloud_scores(
    spark: SparkSession,
    data: DataLocation,
    model_name: str,
    side: int,
    threshold: float,
) -> DataFrame:
    scored = score_cubes(
        load(spark, data, "patch_cubes"), load_model(spark, data, model_name, side)
    )
    scores = scored.select("image_prefix", col("probabilities")[0].alias("y_prob"))
    return scores.withColumn("y_pred", predicted_class(threshold))


def linear_batch_scoring(
    spark: SparkSession,
    data: DataLocation,
    *,
    model_name: str = "cloud_linear",
    side: int = 16,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score valid cubes of matching size with the saved linear cloud model, and add the ground-truth labels."""
    scores = _compute_cloud_scores(spark, data, model_name, side, threshold)
    flagged = with_flags(
        scores, load(spark, data, "key_lists"), {"y_actual": CLOUD_LIST}
    )
    return flagged.select("image_prefix", "y_actual", "y_prob", "y_pred")


def convnet_batch_scoring(
    spark: SparkSession,
    data: DataLocation,
    *,
    model_name: str = "cloud_convnet",
    side: int = 16,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score valid cubes of matching size with the saved convolutional cloud model."""
    return _compute_cloud_scores(spark, data, model_name, side, threshold)


def land_cover_decode(
    spark: SparkSession,
    data: DataLocation,
    *,
    model_name: str = "land_cover",
    side: int = 16,
    thresholds: float | Mapping[str, float] = THRESHOLD,
) -> DataFrame:
    """Score cubes with the saved multi-label model and return the classes scoring strictly above their threshold."""
    scored = score_cubes(
        load(spark, data, "patch_cubes"), load_model(spark, data, model_name, side)
    )
    decoded = scored.withColumn(
        "classes", load_vocabulary(spark, data).above(col("probabilities"), thresholds)
    )
    return decoded.select(
        "image_prefix",
        array_join("classes", " ").alias("predicted_labels"),
        size("classes").alias("n_labels"),
    )


def land_cover_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    model_name: str = "land_cover",
    side: int = 16,
    thresholds: float | Mapping[str, float] = THRESHOLD,
) -> DataFrame:
    """Evaluate the saved multi-label model on patches not on the training list: precision, recall and F1 per class.

    Four additional rows hold the micro, macro, support-weighted and per-patch ('samples') averages.
    """
    vocabulary = load_vocabulary(spark, data)
    train_keys = get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST)
    held_out = get_labelled_patches(load(spark, data, "metadata_files")).join(
        train_keys, "image_prefix", "left_anti"
    )
    ground_truth = held_out.select(
        "image_prefix", vocabulary.known(col("labels")).alias("actual")
    )
    cubes = join_wide(load(spark, data, "patch_cubes"), ground_truth, "image_prefix")
    scored = score_cubes(
        cubes, load_model(spark, data, model_name, side), keep=["actual"]
    )
    predicted = vocabulary.above(col("probabilities"), thresholds).alias("predicted")
    return build_multi_label_report(
        scored.select("actual", predicted), vocabulary.names()
    )


def backbone_features(
    spark: SparkSession, data: DataLocation, *, backbone: str = "pattern_backbone"
) -> DataFrame:
    """Extract a feature vector from every valid cube, regardless of size, using a frozen pretrained backbone."""
    network = load_backbone(spark, data, backbone)

    def embed(images: np.ndarray) -> Iterator[dict]:
        yield {"features": network.embed(network.extract(images).astype(network.dtype))}

    return map_cubes(load(spark, data, "patch_cubes"), embed, "features array<double>")


def _explode_model_scores(name_column: str, model_names: Sequence[str]) -> Column:
    """Explode the ``probabilities`` of several cloud models into one row per model, with its name and ``y_prob``."""
    scores = col("probabilities")
    return explode_records(
        *[
            {name_column: name, "y_prob": scores[index]}
            for index, name in enumerate(model_names)
        ]
    )


def saved_model_evaluation(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model_names: Sequence[str] = ("cloud_linear", "cloud_convnet"),
    side: int = 16,
    dataset: str = "small",
) -> DataFrame:
    """Score a dataset with each saved cloud model, and report accuracy, loss and average precision per split.

    Each patch is scored once, by all models in one pass, and counted once per manifest line that references it.
    Writes ``evaluation`` as CSV.
    """
    lines = get_valid_lines(load(spark, data, "split_rows"), dataset).select(
        "image_prefix", "set_name"
    )
    dataset_keys = lines.select("image_prefix").distinct()
    cubes = join_wide(
        load(spark, data, "patch_cubes"), dataset_keys, "image_prefix", "left_semi"
    )
    scored = score_cubes(
        cubes, *[load_model(spark, data, name, side) for name in model_names]
    )
    labelled_scores = with_flags(
        scored, load(spark, data, "key_lists"), {"y_actual": CLOUD_LIST}
    )
    model_scores = _explode_model_scores("model_name", model_names)
    unclipped = lookup_join(lines, labelled_scores, ["image_prefix"]).select(
        "set_name", "y_actual", model_scores
    )
    predictions = checkpoint_rows(unclipped.withColumn("y_prob", clipped_score()))

    group_cols = ["model_name", "set_name"]
    metrics = compute_summary_metrics(predictions, group_cols).join(
        average_precisions(count_by_score(predictions, group_cols), group_cols),
        group_cols,
    )
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'saved_model_evaluation')}/evaluation"
    )
    return overwrite_csv(
        metrics.select(
            *group_cols, "n_rows", "accuracy", "log_loss", "average_precision_score"
        ),
        output_path,
    )


def dataset_predictions(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model_names: Sequence[str] = ("cloud_linear", "cloud_convnet"),
    side: int = 16,
    dataset: str = "large",
    repeats: int = 2,
    probability: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Score a dataset with the saved cloud models using test-time augmentation, as input for the evaluation jobs.

    Each patch is scored ``repeats`` times, randomly flipped and rotated each time with the given ``probability``;
    all models receive the same images. Overwrites the Parquet table ``predictions``. Keys without a valid cube of
    the models' input size are reported in ``missing_cubes``.
    """
    assignments = get_split_assignments(load(spark, data, "split_rows"), dataset).drop(
        "class_label"
    )
    ground_truth = with_flags(
        assignments, load(spark, data, "key_lists"), {"y_actual": CLOUD_LIST}
    )
    cubes = join_wide(
        load(spark, data, "patch_cubes").drop("scene"), ground_truth, "image_prefix"
    )
    models = [load_model(spark, data, name, side) for name in model_names]
    scored = score_cubes(
        augment_epochs(cubes, repeats, seed, probability),
        *models,
        keep=ground_truth.columns,
    )
    predictions = scored.select(
        "*", _explode_model_scores("experiment_name", model_names)
    )
    output_path = resolve_output_folder(spark, out_dir, "dataset_predictions")
    columns = StructType.fromDDL(TABLE_SCHEMAS["predictions"]).names
    written = overwrite_parquet(
        predictions.select(*columns), f"{output_path}/predictions"
    )
    write_findings(
        assignments.join(written, "image_prefix", "left_anti"),
        f"{output_path}/missing_cubes",
    )
    return written


def convnet_activations(
    spark: SparkSession, data: DataLocation, *, model_name: str = "cloud_convnet"
) -> DataFrame:
    """Render the saved convolutional model's feature maps for every patch as 8-bit images centred on mid-grey."""
    return compute_feature_maps(
        load(spark, data, "patch_cubes"), load_model(spark, data, model_name)
    )


def _score_unique_requests(
    spark: SparkSession, data: DataLocation, model_name: str, side: int
) -> DataFrame:
    responses = score_requests(
        load(spark, data, "classify_requests"),
        load_model(spark, data, model_name, side),
    )
    # Deduplicate after scoring, when each row is a few bytes rather than a whole image.
    return responses.dropDuplicates(["request_id"])


def request_scoring(
    spark: SparkSession,
    data: DataLocation,
    *,
    model_name: str = "cloud_linear",
    side: int = 16,
) -> DataFrame:
    """Validate, standardise and score each classification request's image. A bad request does not fail the others."""
    return _score_unique_requests(spark, data, model_name, side).drop(
        "received_at", *TIMING_COLUMNS
    )


def request_timing_log(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model_name: str = "cloud_convnet",
    side: int = 16,
) -> DataFrame:
    """Replay the stored requests against a model, and measure processing, inference and total time per request.

    Overwrites the Parquet table ``request_timings``, which the two profiling jobs can read.
    """
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'request_timing_log')}/request_timings"
    )
    return overwrite_parquet(
        _score_unique_requests(spark, data, model_name, side), output_path
    )


def _compute_request_time_shares(spark: SparkSession, data: DataLocation) -> DataFrame:
    timings = load(spark, data, "request_timings")
    requests = timings.select("request_id", *_PROFILED_TIMING_COLUMNS).dropDuplicates(
        ["request_id"]
    )
    total_time = finite_or_null(when(col("request_time") > 0, col("request_time")))
    return requests.withColumns(
        {
            f"{phase}_pct_of_request": finite_or_null(col(f"{phase}_time"))
            / total_time
            * 100
            for phase in ("inference", "processing")
        }
    )


def request_profile(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of each request's time spent on inference and preprocessing. Writes ``profile`` as CSV."""
    return overwrite_csv(
        _compute_request_time_shares(spark, data),
        f"{resolve_output_folder(spark, out_dir, 'request_profile')}/profile",
    )


def request_timing_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise the scoring service's timings and their percentages over requests with a positive duration."""
    requests = (
        _compute_request_time_shares(spark, data)
        .filter(finite_or_null(col("request_time")) > 0)
        .drop("request_id")
    )

    def summarise_measure(measure: str) -> Column:
        value = finite_or_null(col(measure))
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n_requests"),
            avg(value).alias("mean"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return requests.agg(
        array(*map(summarise_measure, requests.columns)).alias("measures")
    ).select(inline("measures"))
