"""Evaluate experiments using their stored predictions.

Every prediction with a ground-truth label of 0 or 1 and a score in [0, 1] is included, without deduplication.
A score of 0.5 or higher is classified as cloudy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from skyquilt.functions.expressions import explode_records
from skyquilt.functions.scores import (
    THRESHOLD,
    clipped_score,
    has_valid_score,
    is_valid_prediction,
    predicted_class,
)
from skyquilt.operators import curves, metrics
from skyquilt.operators.joins import lookup_join
from skyquilt.operators.metadata import get_labelled_patches
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.schemas import TEST, TRAIN, VALIDATION
from skyquilt.sources.sinks import overwrite_csv
from skyquilt.sources.tables import DataLocation, load, load_vocabulary
from skyquilt.workspace import resolve_output_folder, checkpoint_rows

_EXPERIMENT_KEYS = ("experiment_name",)
_EXPERIMENT_AND_SET_KEYS = ("experiment_name", "set_name")


def _load_predictions(spark: SparkSession, data: DataLocation, *sets: str) -> DataFrame:
    valid_predictions = load(spark, data, "predictions").filter(is_valid_prediction())
    return (
        valid_predictions.filter(col("set_name").isin(*sets))
        if sets
        else valid_predictions
    )


def confusion_matrices(
    spark: SparkSession, data: DataLocation, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the raw and row-normalised confusion matrices for each experiment and split."""
    return metrics.compute_confusion_matrix(
        _load_predictions(spark, data), _EXPERIMENT_AND_SET_KEYS, threshold
    )


def classification_metrics(
    spark: SparkSession, data: DataLocation, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and cross-entropy for each experiment and split."""
    return metrics.compute_summary_metrics(
        _load_predictions(spark, data), _EXPERIMENT_AND_SET_KEYS, threshold
    )


def precision_recall_curves(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the full precision-recall curve for each experiment and split, one point per distinct score."""
    score_counts = curves.count_by_score(
        _load_predictions(spark, data), _EXPERIMENT_AND_SET_KEYS
    )
    return curves.exact_curves(score_counts, _EXPERIMENT_AND_SET_KEYS).drop(
        "n_tied_true"
    )


def average_precision(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the exact average precision from the precision-recall curve of each experiment and split."""
    score_counts = curves.count_by_score(
        _load_predictions(spark, data), _EXPERIMENT_AND_SET_KEYS
    )
    return curves.average_precisions(score_counts, _EXPERIMENT_AND_SET_KEYS)


def approx_precision_recall(
    spark: SparkSession, data: DataLocation, *, n_points: int = 100
) -> DataFrame:
    """Approximate each experiment's test precision-recall curve, for test sets with too many scores to plot."""
    return curves.approximate_curves(
        _load_predictions(spark, data, TEST), _EXPERIMENT_KEYS, n_points
    )


def precision_recall_long(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return test precision and recall by threshold in long format, for threshold selection."""
    points = curves.exact_curves(
        curves.count_by_score(_load_predictions(spark, data, TEST), _EXPERIMENT_KEYS),
        _EXPERIMENT_KEYS,
    )
    metric_cols = [col(f"{name}_score").alias(name) for name in ("precision", "recall")]
    return points.unpivot(
        [*_EXPERIMENT_KEYS, "threshold"], metric_cols, "stat_name", "stat_value"
    )


def operating_points(
    spark: SparkSession, data: DataLocation, *, cuts_pct: Sequence[int] = (18, 25)
) -> DataFrame:
    """Compute test precision and recall, as percentages, just above each candidate threshold."""
    return metrics.compute_precision_recall_at_thresholds(
        _load_predictions(spark, data, TEST), _EXPERIMENT_KEYS, cuts_pct
    )


def score_histograms(
    spark: SparkSession, data: DataLocation, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of predicted probabilities for each experiment and split, including unlabelled rows."""
    return metrics.compute_histograms(
        load(spark, data, "predictions").filter(has_valid_score()),
        "y_prob",
        _EXPERIMENT_AND_SET_KEYS,
        bins,
    )


def actual_vs_predicted_by_class(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare actual and predicted cloud counts in the test set, per experiment and land-cover class."""
    known_labels = load_vocabulary(spark, data).known(col("labels"))
    patch_classes = get_labelled_patches(load(spark, data, "metadata_files")).select(
        "image_prefix", known_labels.alias("classes")
    )
    class_counts = (
        lookup_join(
            _load_predictions(spark, data, TEST), patch_classes, ["image_prefix"]
        )
        .withColumn("class_name", explode("classes"))
        .groupBy("experiment_name", "class_name")
        .agg(
            count("*").alias("n_rows"),
            F.sum("y_actual").alias("actual"),
            F.sum(predicted_class()).alias("pred"),
        )
    )
    series = [
        {"series": name, "n_rows": col("n_rows"), "n_cloud": col(name)}
        for name in ("actual", "pred")
    ]
    return class_counts.select(
        "experiment_name", "class_name", explode_records(*series)
    )


def experiment_results_table(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Return one row of training and validation metrics per experiment, ranked by validation accuracy.

    Writes ``results`` as CSV.
    """
    # Training metrics only need the predicted class, so training scores aggregate to at most two rows per experiment.
    score = when(col("set_name") == TRAIN, predicted_class()).otherwise(col("y_prob"))
    predictions = _load_predictions(spark, data, TRAIN, VALIDATION).withColumn(
        "y_prob", score
    )
    score_counts = curves.count_by_score(predictions, _EXPERIMENT_AND_SET_KEYS)
    n_positives = col("n_tied_true")
    n_negatives = col("n_tied") - col("n_tied_true")

    def average_over_split(total: Column, set_name: str) -> Column:
        return try_divide(
            *[
                F.sum(when(col("set_name") == set_name, column))
                for column in (total, col("n_tied"))
            ]
        )

    n_correct = when(predicted_class() == 1, n_positives).otherwise(n_negatives)
    loss = -n_positives * log(clipped_score()) - n_negatives * log(1 - clipped_score())
    summary_metrics = score_counts.groupBy("experiment_name").agg(
        average_over_split(n_correct, TRAIN).alias("accuracy_train"),
        average_over_split(n_correct, VALIDATION).alias("accuracy_valid"),
        average_over_split(loss, VALIDATION).alias("loss_valid"),
    )
    avg_precisions = curves.average_precisions(
        score_counts.filter(col("set_name") == VALIDATION), _EXPERIMENT_KEYS
    )
    results = checkpoint_rows(
        summary_metrics.join(avg_precisions, "experiment_name", "left").drop(
            "n_positives", "n_thresholds"
        )
    )
    accuracy_desc_nulls_last = coalesce(-col("accuracy_valid"), lit(1.0))
    ranked = with_row_numbers(
        results, "rank_no", order=[accuracy_desc_nulls_last, "experiment_name"], start=1
    ).drop("group_size")
    return overwrite_csv(
        ranked,
        f"{resolve_output_folder(spark, out_dir, 'experiment_results_table')}/results",
    )
