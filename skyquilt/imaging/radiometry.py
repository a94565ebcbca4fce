"""Per-band statistics, exact rescaling and moment matching for image stacks."""

from fractions import Fraction

import numpy as np

_INTEGER_TOLERANCE = 1e-7


def to_band_planes(images: np.ndarray) -> np.ndarray:
    """Convert an image stack to an int64 array of shape (image, band, pixel)."""
    n_images, _, _, n_bands = images.shape
    return (
        images.reshape(n_images, -1, n_bands)
        .transpose(0, 2, 1)
        .astype(np.int64, order="C")
    )


def compute_moments(planes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the exact sum, sum of squares, min and max of int64 values along the last axis."""
    return {
        "total": planes.sum(axis=-1),
        "squares": np.einsum("...p,...p->...", planes, planes),
        "low": planes.min(axis=-1),
        "high": planes.max(axis=-1),
    }


def scale_to_unit_range(images: np.ndarray) -> np.ndarray:
    """Min-max scale each image to integers in 0..255, rounding half to even, then rescale to [-1, 1]."""
    shifted = images - images.min(axis=(1, 2, 3), keepdims=True)
    return (
        np.rint(
            shifted * 255 / np.maximum(shifted.max(axis=(1, 2, 3), keepdims=True), 1)
        )
        / 127.5
        - 1
    )


def match_moments_to_8bit(
    planes: np.ndarray, mean: Fraction, variance: Fraction
) -> np.ndarray:
    """Rescale each plane of an (image, pixel) array to the target mean and variance, clip to 0..255 and truncate.

    Uses floating point, falling back to exact rational arithmetic within ``_INTEGER_TOLERANCE`` of an integer.
    """
    n_pixels = planes.shape[1]
    moments = compute_moments(planes)
    # The z-score is deviation / sqrt(scaled_var), where deviation and scaled_var are both integers.
    deviation = planes * n_pixels - moments["total"][:, None]
    scaled_var = np.maximum(
        n_pixels * moments["squares"].astype(object)
        - moments["total"].astype(object) ** 2,
        1,
    )
    estimate = deviation * np.sqrt(float(variance) / scaled_var.astype(np.float64))[
        :, None
    ] + float(mean)

    result = np.floor(estimate)
    nearest = np.rint(estimate)
    result[deviation == 0] = int(mean)
    near_integer = (
        (np.abs(estimate - nearest) < _INTEGER_TOLERANCE)
        & (deviation != 0)
        & (nearest > 0)
        & (nearest <= 255)
    )
    for image_idx in np.flatnonzero(near_integer.any(axis=1)):
        for dev in np.unique(deviation[image_idx, near_integer[image_idx]]).tolist():
            mask = deviation[image_idx] == dev
            level = int(nearest[image_idx, mask][0])
            # x * |x| is monotonic, so applying it to both sides removes the square root and preserves the inequality.
            reaches_level = (
                dev * abs(dev) * variance
                >= (level - mean) * abs(level - mean) * scaled_var[image_idx]
            )
            result[image_idx, mask] = level if reaches_level else level - 1
    return result.clip(0, 255)
