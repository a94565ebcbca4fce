"""Per-band pixel statistics, computed by two-stage aggregation.

Each cube is first reduced map-side to a few exact integer sums. Joins and aggregations then operate
only on those sums, so pixels are never shuffled and the result does not depend on row order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
)

from skyquilt.functions.expressions import integer_divide, explode_records
from skyquilt.functions.pixels import has_valid_shape
from skyquilt.imaging.radiometry import to_band_planes, compute_moments
from skyquilt.operators.arrow_maps import map_cubes, iter_valid_stacks
from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE

STATISTICS = ("mean", "std", "min_value", "max_value")
STATISTICS_SCHEMA = "band string, n_patches bigint, n_pixels bigint, mean double, std double, min_value int, max_value int"
_PER_BAND_COLUMNS = ("total", "squares", "low", "high")
# Squares of 16-bit values overflow a 64-bit sum after about two billion pixels.
_WIDE_DECIMAL = "decimal(38, 0)"


def cube_moments(
    cubes_df: DataFrame, keep: Sequence[str] = ("image_prefix",)
) -> DataFrame:
    """Return ``n_pixels`` and per-band ``total``, ``squares``, ``low`` and ``high`` arrays for each valid cube."""

    def compute_batch_moments(images: np.ndarray) -> Iterator[dict]:
        planes = to_band_planes(images)
        yield {"n_pixels": planes.shape[-1], **compute_moments(planes)}

    output_schema = "n_pixels bigint, total array<bigint>, squares array<bigint>, low array<int>, high array<int>"
    return map_cubes(cubes_df, compute_batch_moments, output_schema, keep=keep)


def explode_bands(moments_df: DataFrame) -> DataFrame:
    """Explode the output of ``cube_moments`` into one row per cube and ``band``."""
    band_records = [
        {"band": band, **{name: col(name)[index] for name in _PER_BAND_COLUMNS}}
        for index, band in enumerate(BANDS)
    ]
    return moments_df.select(
        *moments_df.drop(*_PER_BAND_COLUMNS).columns, explode_records(*band_records)
    )


def aggregate_moments(band_moments_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate moments by group and band. ``n_patches`` is the number of rows aggregated."""
    return band_moments_df.groupBy(*group_cols, "band").agg(
        F.count("*").alias("n_patches"),
        F.sum("n_pixels").alias("n_pixels"),
        F.sum(col("total").cast(_WIDE_DECIMAL)).alias("total"),
        F.sum(col("squares").cast(_WIDE_DECIMAL)).alias("squares"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _variance() -> Column:
    # Centre on the integer part of the mean, using integer arithmetic to avoid catastrophic cancellation.
    count, total = col("n_pixels"), col("total")
    integer_mean = integer_divide(total, count)
    remainder = total - integer_mean * count
    centred_sum_squares = col("squares") - integer_mean * (total + remainder)
    return greatest(
        centred_sum_squares.cast("double") / count
        - F.pow(remainder.cast("double") / count, 2),
        lit(0.0),
    )


def moments_to_statistics(moments_df: DataFrame) -> DataFrame:
    """Convert each row's moments to ``mean``, population ``std``, ``min_value`` and ``max_value``."""
    return moments_df.select(
        *moments_df.drop(*_PER_BAND_COLUMNS).columns,
        (col("total").cast("double") / col("n_pixels")).alias("mean"),
        sqrt(_variance()).alias("std"),
        col("low").alias("min_value"),
        col("high").alias("max_value"),
    )


def band_statistics(moments_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute statistics for each group and band from the output of ``cube_moments``."""
    return moments_to_statistics(
        aggregate_moments(explode_bands(moments_df), *group_cols)
    )


def unpivot_statistics(
    stats_df: DataFrame, *key_cols: str, value: str = "stat_value"
) -> DataFrame:
    """Unpivot to one row per key, band and ``stat`` (mean, std, min or max)."""
    stat_cols = [
        col(name).cast("double").alias(name.removesuffix("_value"))
        for name in STATISTICS
    ]
    return stats_df.unpivot([*key_cols, "band"], stat_cols, "stat", value)


@dataclass(frozen=True)
class BandProfile:
    """The exact mean and variance of each band, used to standardise images."""

    exact_means: tuple[Fraction, ...] = (Fraction(0),) * len(BANDS)
    exact_variances: tuple[Fraction, ...] = (Fraction(0),) * len(BANDS)
    n_patches: int = 0

    @classmethod
    def of(cls, moments_df: DataFrame) -> "BandProfile":
        """Build a profile over all cubes in the output of ``cube_moments``."""
        rows = sorted(
            aggregate_moments(explode_bands(moments_df)).collect(),
            key=lambda row: row.band,
        )
        if not rows:
            return cls()
        means = tuple(Fraction(int(row.total), row.n_pixels) for row in rows)
        variances = tuple(
            Fraction(int(row.squares), row.n_pixels) - mean**2
            for row, mean in zip(rows, means)
        )
        return cls(means, variances, rows[0].n_patches)

    @property
    def means(self) -> np.ndarray:
        return np.array([float(mean) for mean in self.exact_means])

    @property
    def stds(self) -> np.ndarray:
        return np.array([math.sqrt(variance) for variance in self.exact_variances])


def standardised_moments(
    moments_df: DataFrame, profile: BandProfile, *group_cols: str
) -> DataFrame:
    """Compute per-group statistics of the standardised values, pooled across bands.

    Standardisation is linear within a band, so only the moments are needed. A constant band yields zeros.
    """
    band_index = array_position(lit(list(BANDS)), col("band")).cast("int") - 1
    shift = lit(profile.means.tolist())[band_index]
    scale = lit([1 / std if std else 0.0 for std in profile.stds.tolist()])[band_index]
    standardised_cols = {
        name: (col(name) - shift) * scale for name in ("mean", "min_value", "max_value")
    }
    band_stats_df = band_statistics(moments_df, *group_cols).withColumns(
        {**standardised_cols, "std": col("std") * scale}
    )
    # All bands in a group have the same pixel count, so they are weighted equally.
    return band_stats_df.groupBy(*group_cols).agg(
        F.max("n_patches").alias("n_images"),
        F.sum("n_pixels").alias("n_values"),
        avg("mean").alias("mean"),
        sqrt(avg(F.pow("std", 2)) + var_pop("mean")).alias("std"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def value_counts(cubes_df: DataFrame, flag_col: str) -> DataFrame:
    """Count occurrences of each pixel ``value`` in valid cubes, by band and the 0/1 column ``flag_col``.

    Each task pre-aggregates into one counter per possible value, so it emits at most 2 * 3 * 65,536 rows.
    """

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(BANDS), MAX_PIXEL_VALUE + 1), np.int64)
        offsets = np.arange(0, counts.size, MAX_PIXEL_VALUE + 1).reshape(
            2, 1, 1, len(BANDS)
        )
        for batch in batches:
            flags = batch[flag_col].to_numpy()
            for row_indices, images in iter_valid_stacks(batch):
                np.add.at(
                    counts.reshape(-1),
                    (images + offsets[flags[row_indices]]).ravel(),
                    1,
                )
        indices = np.nonzero(counts)
        columns = [
            indices[0],
            np.array(BANDS)[indices[1]],
            indices[2].astype(np.int32),
            counts[indices],
        ]
        yield pa.record_batch(columns, names=[flag_col, "band", "value", "n_pixels"])

    valid_df = cubes_df.filter(has_valid_shape()).select(
        flag_col, "height", "width", "pixels"
    )
    partial_counts_df = valid_df.mapInArrow(
        count_partition_values,
        f"{flag_col} bigint, band string, value int, n_pixels bigint",
    )
    return partial_counts_df.groupBy(flag_col, "band", "value").agg(
        F.sum("n_pixels").alias("n_pixels")
    )


def quartiles(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute exact quartiles, min and max from ``value_counts``, which has at most 65,536 rows per group."""
    group_window = Window.partitionBy(*group_cols)
    n_pixels = F.sum("n_pixels")
    cumulative_df = counts_df.withColumn(
        "share",
        n_pixels.over(group_window.orderBy("value")) / n_pixels.over(group_window),
    )
    quartile_exprs = [
        F.min(when(col("share") >= quartile / 4, col("value"))).alias(f"q{quartile}")
        for quartile in (1, 2, 3)
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        n_pixels.alias("n_pixels"),
        F.min("value").alias("min_value"),
        *quartile_exprs,
        F.max("value").alias("max_value"),
    )
