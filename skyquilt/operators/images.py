"""Per-cube transformations. Each runs in a single pass without a shuffle.

Even the simple ones run on Arrow batches: Spark interprets ``transform`` element by element, without code
generation, which takes three to five times as long as the NumPy equivalent.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyquilt.imaging.geometry import FLIP_AXES, flip, resize, rotate
from skyquilt.imaging.radiometry import (
    to_band_planes,
    match_moments_to_8bit,
    scale_to_unit_range,
)
from skyquilt.operators.arrow_maps import map_cubes
from skyquilt.operators.band_stats import BandProfile
from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE

# Takes a stack of images and the per-band means and stds; returns values of the same shape, NaN for null.
ImageProcessor = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def standardise(images: np.ndarray, means: np.ndarray, stds: np.ndarray) -> np.ndarray:
    """Return the z-score of each value, or NaN for bands with zero variance."""
    return (images - means) / np.where(stds > 0, stds, np.nan)


def normalize(
    cubes_df: DataFrame,
    means: np.ndarray,
    stds: np.ndarray,
    processor: ImageProcessor = standardise,
    keep: Sequence[str] = ("image_prefix", "height", "width"),
) -> DataFrame:
    """Replace ``pixels`` with ``normalized``, the output of ``processor``."""

    def normalize_batch(images: np.ndarray) -> Iterator[dict]:
        yield {"normalized": processor(images, means, stds)}

    return map_cubes(cubes_df, normalize_batch, "normalized array<double>", keep=keep)


def min_max_scale(cubes_df: DataFrame) -> DataFrame:
    """Scale each cube from its own range to [-1, 1], quantised to 256 levels, in the ``scaled`` column."""

    def scale_batch(images: np.ndarray) -> Iterator[dict]:
        yield {"scaled": scale_to_unit_range(images)}

    return map_cubes(cubes_df, scale_batch, "scaled array<double>")


def scale_bounds_to_8bit(
    cubes_df: DataFrame, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Scale values in ``[lower, upper)`` to 0..255, clipping values outside that range.

    An omitted bound defaults to the cube's own minimum or maximum. An empty range yields null.
    """
    if any(
        bound is not None and not 0 <= bound <= MAX_PIXEL_VALUE
        for bound in (lower, upper)
    ):
        raise ValueError(f"Bounds must lie in 0..{MAX_PIXEL_VALUE}.")

    def scale_batch(images: np.ndarray) -> Iterator[dict]:
        values = images.reshape(len(images), -1)
        low = (
            values.min(axis=1, keepdims=True)
            if lower is None
            else np.full((len(values), 1), lower)
        )
        high = (
            values.max(axis=1, keepdims=True)
            if upper is None
            else np.full((len(values), 1), upper)
        )
        scaled = ((values - low) * 255 // np.maximum(high - low - 1, 1)).clip(0, 255)
        yield {"lower_bound": low[:, 0], "upper_bound": high[:, 0], "mapped": scaled}

    scaled_df = map_cubes(
        cubes_df, scale_batch, "lower_bound int, upper_bound int, mapped array<int>"
    )
    return scaled_df.withColumn(
        "mapped", when(col("lower_bound") < col("upper_bound"), col("mapped"))
    )


def scale_window_to_8bit(cubes_df: DataFrame, low: int, high: int) -> DataFrame:
    """Clip values to ``low..high`` and quantise them into 256 equal-width bins."""
    if not 0 <= low < high <= MAX_PIXEL_VALUE:
        raise ValueError(
            f"The window {low}..{high} must rise and lie within 0..{MAX_PIXEL_VALUE}."
        )

    def quantise_batch(images: np.ndarray) -> Iterator[dict]:
        yield {"mapped": (images.clip(low, high) - low) * 256 // (high - low + 1)}

    return map_cubes(cubes_df, quantise_batch, "mapped array<int>")


def scale_maxima_to_8bit(
    cubes_df: DataFrame, optical_maxima: Sequence[int]
) -> DataFrame:
    """Return one row per cube and ``optical_max``, scaling ``0..optical_max`` to 0..255 and clipping higher values."""
    if min(optical_maxima) <= 0:
        raise ValueError("An optical maximum must be positive.")

    def scale_batch(images: np.ndarray) -> Iterator[dict]:
        for optical_max in optical_maxima:
            yield {
                "optical_max": optical_max,
                "mapped": np.minimum(images * 255 // optical_max, 255),
            }

    return map_cubes(cubes_df, scale_batch, "optical_max int, mapped array<int>")


def build_brightness_previews(
    cubes_df: DataFrame,
    profile: BandProfile,
    preview_settings: Mapping[str, tuple[float, int]],
) -> DataFrame:
    """Return one signed 8-bit column per (n_stds, level) entry in ``preview_settings``.

    The value ``n_stds`` standard deviations above a band's mean maps to ``level``. Results wrap on int8 overflow.
    """
    means, stds = profile.means, profile.stds

    def render_preview(images: np.ndarray, n_stds: float, level: int) -> np.ndarray:
        white_point = means + n_stds * stds
        return (
            (images / np.where(white_point > 0, white_point, np.inf) * level)
            .astype(np.int64)
            .astype(np.int8)
        )

    def render_batch(images: np.ndarray) -> Iterator[dict]:
        yield {
            name: render_preview(images, *setting)
            for name, setting in preview_settings.items()
        }

    return map_cubes(
        cubes_df,
        render_batch,
        ", ".join(f"{name} array<int>" for name in preview_settings),
    )


def calibrate(cubes_df: DataFrame, profile: BandProfile) -> DataFrame:
    """Match each cube's bands to the mean and variance of ``profile``, clipping to 0..255."""
    target_moments = list(zip(profile.exact_means, profile.exact_variances))

    def calibrate_batch(images: np.ndarray) -> Iterator[dict]:
        planes = to_band_planes(images)
        bands = [
            match_moments_to_8bit(planes[:, index], *target)
            for index, target in enumerate(target_moments)
        ]
        yield {"calibrated": np.stack(bands, axis=-1)}

    return map_cubes(cubes_df, calibrate_batch, "calibrated array<int>")


def to_greyscale_bands(
    cubes_df: DataFrame, target_mean: int = 128, target_std: int = 64
) -> DataFrame:
    """Return one row per cube and band, with the band rescaled to an 8-bit image with the target mean and std."""

    def scale_batch(images: np.ndarray) -> Iterator[dict]:
        planes = to_band_planes(images)
        for index, band in enumerate(BANDS):
            yield {
                "band": band,
                "plane": match_moments_to_8bit(
                    planes[:, index], Fraction(target_mean), Fraction(target_std**2)
                ),
            }

    return map_cubes(cubes_df, scale_batch, "band string, plane array<int>")


def split_bands(cubes_df: DataFrame) -> DataFrame:
    """Return one row per cube and band, with pixel values unchanged."""

    def split_batch(images: np.ndarray) -> Iterator[dict]:
        for index, band in enumerate(BANDS):
            yield {"band": band, "plane": images[..., index]}

    return map_cubes(
        cubes_df,
        split_batch,
        "band string, plane array<int>",
        keep=("image_prefix", "height", "width"),
    )


def flip_cubes(
    cubes_df: DataFrame, modes: Sequence[str] = tuple(FLIP_AXES)
) -> DataFrame:
    """Return one flipped copy of each cube per ``flip_mode``."""

    def flip_batch(images: np.ndarray) -> Iterator[dict]:
        for mode in modes:
            yield {"flip_mode": mode, "pixels": flip(images, mode)}

    return map_cubes(cubes_df, flip_batch, "flip_mode string, pixels array<int>")


def rotate_cubes(cubes_df: DataFrame, angles: Sequence[int]) -> DataFrame:
    """Return one rotated copy of each cube per ``angle`` (degrees counter-clockwise). Values are not rounded."""

    def rotate_batch(images: np.ndarray) -> Iterator[dict]:
        for angle in angles:
            yield {"angle": angle, "rotated": rotate(images, angle)}

    return map_cubes(cubes_df, rotate_batch, "angle int, rotated array<double>")


def resize_stack(images: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Resize a stack by ``ratio``, rounding dimensions up. Pixels are rounded and clipped to the 16-bit range."""
    height, width = (math.ceil(dim * ratio) for dim in images.shape[1:3])
    return np.rint(resize(images, height, width)).clip(0, MAX_PIXEL_VALUE)


def resize_cubes(cubes_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Resize each cube by ``ratio`` using bicubic resampling."""

    def resize_batch(images: np.ndarray) -> Iterator[dict]:
        resized = resize_stack(images, ratio)
        yield {"height": resized.shape[1], "width": resized.shape[2], "pixels": resized}

    return map_cubes(cubes_df, resize_batch, "height int, width int, pixels array<int>")
