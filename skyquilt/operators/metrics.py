"""Prediction metrics that can be computed in a single group-by with map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from skyquilt.functions import scores
from skyquilt.functions.expressions import explode_records
from skyquilt.functions.json_fields import to_ndarray_json
from skyquilt.operators.joins import lookup_join
from skyquilt.workspace import checkpoint_rows

# Confusion matrix cells as (actual, predicted), in display order.
_CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}


def confusion_count_exprs(threshold: float = scores.THRESHOLD) -> list[Column]:
    """Build the aggregate expressions for ``tp``, ``fn``, ``fp`` and ``tn``."""
    return [
        scores.confusion_count(*cell, threshold).alias(name)
        for name, cell in _CONFUSION_CELLS.items()
    ]


def compute_summary_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: float = scores.THRESHOLD
) -> DataFrame:
    return predictions.groupBy(*by).agg(
        count("*").alias("n_rows"),
        scores.accuracy(threshold).alias("accuracy"),
        scores.precision(threshold).alias("precision_score"),
        scores.recall(threshold).alias("recall_score"),
        scores.f1(threshold).alias("f1_score"),
        scores.log_loss().alias("log_loss"),
    )


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str], threshold: float = scores.THRESHOLD
) -> DataFrame:
    """Return one row per group and cell, including empty cells, with its count and its share of the true class."""
    tp, fn, fp, tn = map(col, _CONFUSION_CELLS)
    class_totals = {1: tp + fn, 0: fp + tn}
    total = tp + fn + fp + tn
    cells = [
        {
            "y_actual": actual,
            "y_pred": predicted,
            "cell_no": cell_no,
            "n_rows": col(name),
            "row_share": try_divide(name, class_totals[actual]),
        }
        for cell_no, (name, (actual, predicted)) in enumerate(
            _CONFUSION_CELLS.items(), start=1
        )
    ]
    aggregated = predictions.groupBy(*by).agg(*confusion_count_exprs(threshold))
    accuracy = ((tp + tn) / total).alias("accuracy")
    error_rate = ((fn + fp) / total).alias("misclass")
    return aggregated.select(*by, explode_records(*cells), accuracy, error_rate)


def compute_record_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute validation metrics per group, in the format of an experiment's JSON record.

    The precision-recall curve is based on predicted classes, so it has at most two thresholds plus an endpoint.
    """
    tp, fn, fp, tn = map(col, _CONFUSION_CELLS)

    def build_series(
        at_zero: Column, at_one: Column, endpoint: float | None, dtype: str
    ) -> Column:
        data = array_compact(
            array(when(tn + fn > 0, at_zero), when(tp + fp > 0, at_one), lit(endpoint))
        )
        return to_ndarray_json(data, array(size(data)), dtype)

    curve = struct(
        build_series(
            (tp + fn) / (tp + fn + fp + tn), try_divide(tp, tp + fp), 1.0, "float64"
        ).alias("precision"),
        build_series(
            lit(1.0), coalesce(try_divide(tp, tp + fn), lit(1.0)), 0.0, "float64"
        ).alias("recall"),
        build_series(lit(0), lit(1), None, "int64").alias("threshold"),
    )
    aggregated = predictions.groupBy(*by).agg(
        *confusion_count_exprs(),
        scores.accuracy().alias("accuracy_valid"),
        scores.f1().alias("f1_score_valid"),
    )
    return aggregated.select(
        *by,
        "accuracy_valid",
        "f1_score_valid",
        to_ndarray_json(
            array(array(tn, fp), array(fn, tp)), lit([2, 2]), "int64"
        ).alias("confusion_matrix"),
        curve.alias("precision_recall_curve"),
    )


def compute_precision_recall_at_thresholds(
    predictions: DataFrame, by: Sequence[str], cutoffs_pct: Sequence[int]
) -> DataFrame:
    """Compute precision and recall at the lowest score strictly above each cutoff, as percentages in long format."""
    score, actual = col("y_prob"), col("y_actual")

    def aggregate_above_cutoff(cutoff_pct: int) -> Column:
        is_above = score > cutoff_pct / 100
        return struct(
            lit(cutoff_pct).alias("cut_pct"),
            F.min(when(is_above, score)).alias("threshold"),
            count_if(is_above).alias("n_predicted"),
            count_if(is_above & (actual == 1)).alias("n_true"),
        )

    cutoff_stats = array(*map(aggregate_above_cutoff, cutoffs_pct))
    aggregated = predictions.groupBy(*by).agg(
        F.sum(actual).alias("n_positives"), cutoff_stats.alias("cuts")
    )
    points = aggregated.select(*by, "n_positives", inline("cuts")).filter(
        col("n_predicted") > 0
    )
    metrics = [
        {
            "stat_name": name,
            "threshold": col("threshold"),
            "stat_value": try_divide(100 * col("n_true"), total),
        }
        for name, total in (("precision", "n_predicted"), ("recall", "n_positives"))
    ]
    return points.select(*by, "cut_pct", explode_records(*metrics))


def compute_histograms(
    df: DataFrame, value_col: str, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Count rows in ``n_bins`` equal-width bins between each group's minimum and maximum, including empty bins."""
    axis = col("axis")
    axes = df.groupBy(*by).agg(
        scores.histogram_axis(F.min(value_col), F.max(value_col), n_bins).alias("axis")
    )
    binned = lookup_join(df.select(*by, value_col), axes, by).select(
        *by,
        axis["start"].alias("start"),
        axis["width"].alias("bin_width"),
        scores.histogram_bin(col(value_col), axis, n_bins).alias("bin"),
    )
    counts = array(*[count_if(col("bin") == bin_no) for bin_no in range(n_bins)])
    aggregated = binned.groupBy(*by, "start", "bin_width").agg(counts.alias("counts"))
    exploded = aggregated.select("*", posexplode("counts").alias("bin_no", "n_rows"))
    bin_start = col("start") + col("bin_no") * col("bin_width")
    return exploded.select(
        *by, "bin_no", bin_start.alias("bin_start"), "bin_width", "n_rows"
    )


def _precision_recall_f1_exprs(
    tp: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    """Build precision, recall and F1 expressions that return 0 on division by zero."""
    ratios = {
        "precision": (tp, n_predicted),
        "recall": (tp, n_actual),
        "f1": (2 * tp, n_predicted + n_actual),
    }
    return {
        f"{name}_score": coalesce(try_divide(*operands), lit(0.0))
        for name, operands in ratios.items()
    }


def build_multi_label_report(df: DataFrame, classes: Column) -> DataFrame:
    """Compute per-class metrics and their micro, macro, weighted and samples averages.

    ``actual`` and ``predicted`` must be arrays of distinct classes. A single pass counts the outcomes per class
    and aggregates the per-sample scores into a row with a null class name.
    """
    actual = col("actual")
    predicted = col("predicted")
    label = col("class_name")
    row_metrics = _precision_recall_f1_exprs(
        size(array_intersect(actual, predicted)), size(predicted), size(actual)
    )
    exploded_labels = explode(
        array_append(array_union(actual, predicted), lit(None).cast("string"))
    )
    observed = df.withColumns(row_metrics).withColumn("class_name", exploded_labels)
    declared_classes = df.sparkSession.range(1).select(
        explode(classes).alias("class_name")
    )
    is_actual = array_contains(actual, label)
    is_predicted = array_contains(predicted, label)
    aggregated = (
        observed.unionByName(declared_classes, allowMissingColumns=True)
        .groupBy("class_name")
        .agg(
            count_if(is_actual & is_predicted).alias("hits"),
            count_if(is_predicted).alias("n_predicted"),
            count_if(is_actual).alias("support"),
            *[
                avg(when(label.isNull(), col(metric))).alias(f"mean_{metric}")
                for metric in row_metrics
            ],
        )
    )
    stats = checkpoint_rows(
        aggregated.withColumns(
            _precision_recall_f1_exprs(col("hits"), col("n_predicted"), col("support"))
        )
    )

    def weighted_mean(metric: str, weight: Column) -> Column:
        return coalesce(
            try_divide(F.sum(weight * col(metric)), F.sum(weight)), lit(0.0)
        )

    averages = {
        "micro": _precision_recall_f1_exprs(
            F.sum("hits"), F.sum("n_predicted"), F.sum("support")
        ),
        "macro": {
            metric: weighted_mean(metric, label.isNotNull().cast("int"))
            for metric in row_metrics
        },
        "weighted": {
            metric: weighted_mean(metric, col("support")) for metric in row_metrics
        },
        "samples": {
            metric: weighted_mean(f"mean_{metric}", label.isNull().cast("int"))
            for metric in row_metrics
        },
    }
    common = {"class_name": "", "support": coalesce(F.sum("support"), lit(0))}
    summary = stats.select(
        explode_records(
            *[
                {"average": kind, **common, **metrics}
                for kind, metrics in averages.items()
            ]
        )
    )
    by_class = stats.filter(label.isNotNull()).select(
        lit("none").alias("average"), "class_name", "support", *row_metrics
    )
    return by_class.unionByName(summary)
