"""Precision-recall curves and average precision, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    posexplode,
    try_divide,
)

from skyquilt.functions.expressions import literal
from skyquilt.operators.joins import lookup_join
from skyquilt.operators.ordering import (
    with_bucket_index_from_array,
    with_running_totals,
)
from skyquilt.workspace import checkpoint_rows

# The quantile sketch's relative rank error is at most 1 / _PERCENTILE_ACCURACY within each group.
_PERCENTILE_ACCURACY = 1000


def count_by_score(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and positives per group and distinct ``y_prob``. This is the only scan of the predictions."""
    count_exprs = count("*").alias("n_tied"), F.sum("y_actual").alias("n_tied_true")
    return checkpoint_rows(
        predictions_df.groupBy(*group_cols, "y_prob").agg(*count_exprs)
    )


def exact_curves(score_counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one curve point per row of ``count_by_score``, predicting 1 for scores at or above ``threshold``."""
    count_cols = {"n_predicted": col("n_tied"), "n_true": col("n_tied_true")}
    points_df = score_counts_df.withColumnRenamed("y_prob", "threshold")
    return with_running_totals(
        points_df, count_cols, by=group_cols, order=[-col("threshold")]
    ).select(
        *group_cols,
        "threshold",
        "n_predicted",
        "n_true",
        (col("n_true") / col("n_predicted")).alias("precision_score"),
        try_divide("n_true", "n_true_overall").alias("recall_score"),
        "n_tied_true",
    )


def average_precisions(
    score_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute non-interpolated average precision per group from the output of ``count_by_score``."""
    new_positives = col("n_tied_true")
    return (
        exact_curves(score_counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(new_positives).alias("n_positives"),
            count("*").alias("n_thresholds"),
            try_divide(
                F.sum(new_positives * col("precision_score")), F.sum(new_positives)
            ).alias("average_precision_score"),
        )
    )


def approximate_curves(
    predictions_df: DataFrame, group_cols: Sequence[str], n_points: int
) -> DataFrame:
    """Return ``n_points`` exact points per group at approximate score quantiles, without sorting the predictions."""
    quantiles = literal(
        [index / n_points for index in range(n_points)], "array<double>"
    )
    # The sketch depends on merge order, so checkpoint it to avoid recomputation.
    thresholds_df = checkpoint_rows(
        predictions_df.groupBy(*group_cols).agg(
            percentile_approx("y_prob", quantiles, _PERCENTILE_ACCURACY).alias("cuts")
        )
    )

    # Assign each prediction to the last threshold it meets, or to -1 if it is below all thresholds.
    bucketed_df = with_bucket_index_from_array(
        lookup_join(predictions_df, thresholds_df, group_cols),
        "reached",
        col("y_prob"),
        col("cuts"),
        n_points,
    )
    assigned_df = bucketed_df.select(
        *group_cols, (col("reached") - 1).alias("point_no"), "y_actual"
    )
    points_df = thresholds_df.select(
        *group_cols, posexplode("cuts").alias("point_no", "threshold")
    )
    counts_df = (
        assigned_df.unionByName(points_df, allowMissingColumns=True)
        .groupBy(*group_cols, "point_no")
        .agg(
            F.max("threshold").alias("threshold"),
            count("y_actual").alias("n"),
            count_if(col("y_actual") == 1).alias("hits"),
        )
    )

    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("point_no"))
    true_positives = F.sum("hits").over(cumulative_window)
    return counts_df.select(
        *group_cols,
        "point_no",
        F.sum("n").over(group_window).alias("n_rows"),
        "threshold",
        (true_positives / F.sum("n").over(cumulative_window)).alias("precision_score"),
        try_divide(true_positives, F.sum("hits").over(group_window)).alias(
            "recall_score"
        ),
    ).filter("point_no >= 0")
