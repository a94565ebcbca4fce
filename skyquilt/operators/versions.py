"""Deduplicate logs that contain multiple versions or copies of each key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def get_latest_by_key(
    df: DataFrame, *keys: str, by: Column | str = "modified_at"
) -> DataFrame:
    """Return the row with the maximum ``by`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of duplicates.
    """
    agg_exprs = [
        max_by(name, by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def get_earliest_by_key(df: DataFrame, *keys: str, by: Column | str) -> DataFrame:
    """Return the row with the minimum ``by`` for each key. Tied rows must be exact duplicates."""
    agg_exprs = [
        min_by(name, by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
