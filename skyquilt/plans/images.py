"""Transformations of valid image cubes for model input, display and augmentation."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from skyquilt.imaging.geometry import flip_and_rotate
from skyquilt.operators import images
from skyquilt.operators.augmentation import (
    Augmentation,
    augment_epochs,
    augment_variants,
)
from skyquilt.operators.band_stats import BandProfile, cube_moments
from skyquilt.operators.encodings import encode_image_files
from skyquilt.operators.joins import join_wide
from skyquilt.operators.key_lists import get_list_keys
from skyquilt.operators.manifests import get_split_assignments
from skyquilt.schemas import TRAIN_LIST
from skyquilt.sources.loose_files import write_files
from skyquilt.sources.sinks import write_findings
from skyquilt.sources.tables import DataLocation, load
from skyquilt.workspace import resolve_output_folder

# Preview name -> (standard deviations above the band mean that map to full scale, full-scale value).
PREVIEWS = {"preview": (0.7, 255), "cloud_preview": (0.75, 256)}
# Resizes a 120-pixel patch to the 224 pixels that common pretrained networks expect.
NETWORK_RESIZE_RATIO = Fraction(224, 120)


def normalize_cubes(
    spark: SparkSession,
    data: DataLocation,
    *,
    processor: images.ImageProcessor = images.standardise,
) -> DataFrame:
    """Standardise every cube using the band statistics of the cubes on the training list.

    A zero-variance band yields nulls, and the result is empty if there are no training cubes. Pass a custom
    ``processor`` to compute something other than z-scores from the same statistics.
    """
    cubes = load(spark, data, "patch_cubes")
    train_keys = get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST)
    profile = BandProfile.of(
        cube_moments(cubes).join(train_keys, "image_prefix", "left_semi")
    )
    return images.normalize(
        cubes.filter(lit(profile.n_patches > 0)), profile.means, profile.stds, processor
    )


def minmax_network_input(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Min-max scale each cube from its own range to [-1, 1], as pretrained networks expect."""
    return images.min_max_scale(load(spark, data, "patch_cubes"))


def resize_bicubic(
    spark: SparkSession,
    data: DataLocation,
    *,
    ratio: Fraction | str = NETWORK_RESIZE_RATIO,
) -> DataFrame:
    """Resize every cube for a pretrained network using bicubic interpolation, by a default ratio of 224/120."""
    return images.resize_cubes(load(spark, data, "patch_cubes"), Fraction(ratio))


def brightness_scale(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build two signed 8-bit previews, with each band's full scale set somewhat above its global mean."""
    cubes = load(spark, data, "patch_cubes")
    return images.build_brightness_previews(
        cubes, BandProfile.of(cube_moments(cubes)), PREVIEWS
    )


def calibrate_images(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rescale each cube's bands to the global mean and standard deviation, clipped to 8 bits."""
    cubes = load(spark, data, "patch_cubes")
    return images.calibrate(cubes, BandProfile.of(cube_moments(cubes)))


def plane_rescale(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Convert each band of each cube to an 8-bit greyscale image with mean 128 and standard deviation 64."""
    return images.to_greyscale_bands(load(spark, data, "patch_cubes"))


def lookup_8bit(
    spark: SparkSession,
    data: DataLocation,
    *,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Scale each cube to 8 bits between two bounds, which default to its own minimum and maximum.

    A cube whose lower bound is not below its upper bound, such as a constant cube, maps to null.
    """
    return images.scale_bounds_to_8bit(load(spark, data, "patch_cubes"), lower, upper)


def display_window_8bit(
    spark: SparkSession, data: DataLocation, *, low: int = 100, high: int = 4000
) -> DataFrame:
    """Scale all cubes to 8 bits with a shared display window, so equal values look the same in every image."""
    return images.scale_window_to_8bit(load(spark, data, "patch_cubes"), low, high)


def optical_max_8bit(
    spark: SparkSession, data: DataLocation, *, maxima: Sequence[int] = (2000, 4095)
) -> DataFrame:
    """Scale all cubes to 8 bits by a fixed optical maximum, once for each value in ``maxima``."""
    return images.scale_maxima_to_8bit(load(spark, data, "patch_cubes"), maxima)


def flip_variants(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Generate three flipped variants of every cube: horizontal, vertical and both."""
    return images.flip_cubes(load(spark, data, "patch_cubes"))


def rotate_images(
    spark: SparkSession, data: DataLocation, *, angles: Sequence[int] = (37, 200)
) -> DataFrame:
    """Rotate every cube counter-clockwise by each angle, preserving its size and filling the corners by reflection."""
    return images.rotate_cubes(load(spark, data, "patch_cubes"), angles)


def epoch_augmentation(
    spark: SparkSession,
    data: DataLocation,
    *,
    epochs: int = 2,
    seed: int = 0,
    augmentation: Augmentation = flip_and_rotate,
) -> DataFrame:
    """Flip and rotate the cubes on the training list, applying each transform with probability 0.5 per epoch.

    Pass a custom ``augmentation`` to apply a different transform using the same random draws.
    """
    train_keys = get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST)
    cubes = join_wide(
        load(spark, data, "patch_cubes").drop("scene"),
        train_keys,
        "image_prefix",
        "left_semi",
    )
    augmented = augment_epochs(cubes, epochs, seed, augmentation=augmentation)
    return augmented.select("epoch", "image_prefix", "flip_mode", "angle", "pixels")


def augmented_image_export(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str = "large",
    seed: int = 0,
) -> DataFrame:
    """Export a dataset as 16-bit PNGs, adding training and validation variants: flipped, rotated and both.

    Files are written to ``augmented`` and named by key and suffix. Keys without a valid cube are reported in
    ``missing_cubes``. Returns each image with the flip mode and angle applied to it.
    """
    output_path = resolve_output_folder(spark, out_dir, "augmented_image_export")
    assignments = get_split_assignments(load(spark, data, "split_rows"), dataset).drop(
        "class_label"
    )
    cubes = join_wide(
        load(spark, data, "patch_cubes").drop("scene"), assignments, "image_prefix"
    )
    columns = "image_prefix", "suffix", "set_name", "flip_mode", "angle", "pixels"
    files = encode_image_files(
        augment_variants(cubes, seed),
        "png",
        "augmented",
        concat("image_prefix", "suffix"),
        columns,
    )
    written = write_files(files, output_path)
    write_findings(
        assignments.join(written, "image_prefix", "left_anti"),
        f"{output_path}/missing_cubes",
    )
    return written.select(*columns)
