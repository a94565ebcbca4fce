"""Exact row numbers and running totals without shuffling an entire group to a single task.

A window partitioned by group sorts each group in one task. This module instead range-partitions the rows about
evenly by (group, order). Each range is summed independently, and a group that spans a boundary adds the totals of
its preceding ranges. The boundaries are literals in the query plan, so a retried task assigns rows to the same ranges.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from skyquilt.functions.expressions import literal
from skyquilt.workspace import get_shuffle_partitions

_ROWS_PER_RANGE = 2_000_000
_RANGES_PER_TASK = 8
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 16


def _binary_search(
    df: DataFrame,
    output_col: str,
    value: Column,
    n_boundaries: int,
    get_boundary: Callable[[Column, int], Column],
) -> DataFrame:
    """Run a binary search with one projection per step, which keeps it within Spark's generated code.

    ``get_boundary(index, step)`` returns the boundary at ``index + step - 1``, or null if that is out of bounds.
    """
    index = F.col(output_col)
    result = df.withColumn(output_col, lit(0))
    for step in (1 << power for power in reversed(range(n_boundaries.bit_length()))):
        result = result.withColumn(
            output_col,
            index + when(get_boundary(index, step) <= value, step).otherwise(0),
        )
    return result


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence, dtype: str
) -> DataFrame:
    """Add ``output_col``, the number of ``boundaries`` (constants in ascending order) at or below ``value``."""

    def get_boundary(index: Column, step: int) -> Column:
        # Each step can only reach every (2 * step)th boundary, so each literal appears in the plan once.
        candidates = literal(boundaries[step - 1 :: 2 * step], f"array<{dtype}>")
        return get(candidates, shiftright(index, step.bit_length()))

    return _binary_search(df, output_col, value, len(boundaries), get_boundary)


def with_bucket_index_from_array(
    df: DataFrame, output_col: str, value: Column, boundaries: Column, max_len: int
) -> DataFrame:
    """Like ``with_bucket_index``, but read the ascending boundaries from an array column."""
    return _binary_search(
        df,
        output_col,
        value,
        max_len,
        lambda index, step: get(boundaries, index + (step - 1)),
    )


def _build_range_partitioner(
    df: DataFrame, sort_key: Sequence[Column | str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_range``, an ID non-decreasing in ``sort_key`` that splits ``df`` about evenly."""
    n_rows = df.count()
    n_ranges = min(
        max(
            _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            n_rows // _ROWS_PER_RANGE,
        ),
        _MAX_RANGES,
    )
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in sort_key]
    key = struct(*[col.alias(f"part{i}") for i, col in enumerate(sort_cols)])

    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1))
    sample = df.sample(fraction, seed=0).select(key.alias("key"))
    stride = ceil(count("*") / n_ranges)
    boundary_keys = F.filter(
        sort_array(collect_list("key")), lambda _, i: (i > 0) & (i % stride == 0)
    )
    # Fall back to one all-null boundary, which sorts first, so that the range remains a column Spark can join on.
    boundaries = json.loads(sample.agg(to_json(boundary_keys)).first()[0]) or [{}]
    return lambda input_df: with_bucket_index(
        input_df, "_range", key, boundaries, sample.dtypes[0][1]
    )


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_overall`` for each entry in ``measures``.

    ``order`` is ascending and must be unique within a group. ``df`` is read four times, so checkpoint it if expensive.
    """
    by = list(by)
    with_range = _build_range_partitioner(df, [*by, *order])
    group_key = struct(lit(0).alias("_all"), *by)

    # Pre-aggregate by range and group, so a window over a group sees at most one row per range.
    subtotals = (
        with_range(df)
        .groupBy("_range", *by)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    full_group, preceding = (
        group_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, -1)
    )
    offsets = subtotals.withColumn("_group", group_key).select(
        "_group",
        F.col("_range").alias("_cell"),
        count("*").over(full_group).alias("_cells"),
        *[F.sum(name).over(preceding).alias(f"_earlier_{name}") for name in measures],
        *[F.sum(name).over(full_group).alias(f"_overall_{name}") for name in measures],
    )

    range_window = Window.partitionBy("_range", *by).orderBy(*order)
    cumulative, full_range = (
        range_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    local_totals = with_range(df).select(
        "*",
        *[
            F.sum(expr).over(cumulative).alias(f"_so_far_{name}")
            for name, expr in measures.items()
        ],
        *[
            F.sum(expr).over(full_range).alias(f"_local_{name}")
            for name, expr in measures.items()
        ],
    )

    # Safe to broadcast: each boundary splits at most one group, so there are at most 2 * _MAX_RANGES rows.
    split_offsets = broadcast(offsets.filter("_cells > 1"))
    return local_totals.join(
        split_offsets,
        (F.col("_range") == F.col("_cell")) & (group_key == F.col("_group")),
        "left",
    ).select(
        *df.columns,
        *[
            (F.col(f"_so_far_{name}") + coalesce(f"_earlier_{name}", lit(0))).alias(
                name
            )
            for name in measures
        ],
        *[
            coalesce(f"_overall_{name}", f"_local_{name}").alias(f"{name}_overall")
            for name in measures
        ],
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add ``group_size`` and ``output_col``, a consecutive row number within each group beginning at ``start``."""
    numbered = with_running_totals(df, {output_col: lit(1)}, order=order, by=by)
    return numbered.withColumn(
        output_col, F.col(output_col) + (start - 1)
    ).withColumnRenamed(f"{output_col}_overall", "group_size")
