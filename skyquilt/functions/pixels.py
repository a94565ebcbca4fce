"""Validation of pixel cubes stored in the ``height``, ``width`` and ``pixels`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    lit,
)

from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE


def has_valid_shape() -> Column:
    """Check that ``height`` and ``width`` are positive and ``pixels`` has height * width * bands elements."""
    height, width = col("height"), col("width")
    return (
        (height > 0)
        & (width > 0)
        & (array_size("pixels") == height.cast("double") * width * len(BANDS))
    )


def is_valid_cube() -> Column:
    """Check that the cube has a valid shape and every value is a non-null uint16."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    no_nulls = array_contains("pixels", -1).isNotNull()
    return (
        has_valid_shape()
        & no_nulls
        & (array_min("pixels") >= 0)
        & (array_max("pixels") <= MAX_PIXEL_VALUE)
    )


def has_side_length(side: int) -> Column:
    return (col("height") == side) & (col("width") == side)


def value_sum(pixels: Column) -> Column:
    return aggregate(pixels, lit(0).cast("bigint"), lambda acc, x: acc + x)
