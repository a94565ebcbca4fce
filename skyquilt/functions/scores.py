"""Expressions and aggregate metrics over predictions stored in the ``y_actual`` and ``y_prob`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

THRESHOLD = 0.5
# Scores are clipped to [EPSILON, 1 - EPSILON] to avoid log(0).
EPSILON = 1e-7


def has_valid_score() -> Column:
    return col("y_prob").between(0.0, 1.0)


def is_valid_prediction() -> Column:
    """Check that the ground-truth label is 0 or 1 and the score is a valid probability."""
    return col("y_actual").isin(0, 1) & has_valid_score()


def predicted_class(threshold: float = THRESHOLD) -> Column:
    """Return 1 if the score is at or above ``threshold``, otherwise 0."""
    return (col("y_prob") >= threshold).cast("int")


def clipped_score() -> Column:
    return least(greatest("y_prob", lit(EPSILON)), lit(1 - EPSILON))


def confusion_count(
    actual: int, predicted: int, threshold: float = THRESHOLD
) -> Column:
    """Count the rows in one cell of the confusion matrix."""
    return count_if(
        (col("y_actual") == actual) & (predicted_class(threshold) == predicted)
    )


def accuracy(threshold: float = THRESHOLD) -> Column:
    return avg((predicted_class(threshold) == col("y_actual")).cast("int"))


def _ratio_or_zero(true_positives: Column, errors: Column) -> Column:
    return coalesce(try_divide(true_positives, true_positives + errors), lit(0.0))


def precision(threshold: float = THRESHOLD) -> Column:
    return _ratio_or_zero(
        confusion_count(1, 1, threshold), confusion_count(0, 1, threshold)
    )


def recall(threshold: float = THRESHOLD) -> Column:
    return _ratio_or_zero(
        confusion_count(1, 1, threshold), confusion_count(1, 0, threshold)
    )


def f1(threshold: float = THRESHOLD) -> Column:
    errors = confusion_count(0, 1, threshold) + confusion_count(1, 0, threshold)
    return _ratio_or_zero(2 * confusion_count(1, 1, threshold), errors)


def log_loss() -> Column:
    """Compute the mean binary cross-entropy of the clipped scores."""
    score = clipped_score()
    return avg(-log(when(col("y_actual") == 1, score).otherwise(1 - score)))


def histogram_axis(low: Column, high: Column, bins: int) -> Column:
    """Return a histogram's ``start`` and bin ``width``. If ``low == high``, use a unit range centred on that value."""
    margin = when(low == high, 0.5).otherwise(0.0)
    start = low - margin
    return struct(start.alias("start"), ((high + margin - start) / bins).alias("width"))


def histogram_bin(value: Column, axis: Column, bins: int) -> Column:
    """Return the zero-based bin index of ``value``. The last bin includes its upper edge."""
    return least(
        floor(try_divide(value - axis["start"], axis["width"])), lit(bins - 1)
    ).cast("int")
