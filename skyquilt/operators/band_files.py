"""Compute pixel statistics for single-band image files, or assemble them into one pixel cube per patch."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from skyquilt.functions.paths import top_folder, extract_visible_band
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.imaging.radiometry import compute_moments
from skyquilt.operators.arrow_maps import flat_map_rows
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.schemas import BANDS, CUBE_SCHEMA

# Decodes a file's bytes into a (row, column) array, or returns None if they are unreadable.
Decoder = Callable[[bytes | None], np.ndarray | None]

FILE_MOMENTS_SCHEMA = "n_pixels bigint, total bigint, squares bigint, low int, high int"


def file_versions(band_files: DataFrame) -> DataFrame:
    """Return all versions of each file inside a folder. ``band`` and ``payload`` are null except for visible bands."""
    path = col("file_path")
    with_band = band_files.filter(path.contains("/")).withColumn(
        "band", extract_visible_band(path)
    )
    payload = when(col("band").isNotNull(), col("payload"))
    return with_band.select(
        top_folder(path).alias("image_prefix"),
        "band",
        "modified_at",
        payload.alias("payload"),
    )


def visible_band_versions(band_files: DataFrame) -> DataFrame:
    return file_versions(band_files).filter(col("band").isNotNull())


def file_moments(versions: DataFrame, decode: Decoder = decode_tiff) -> DataFrame:
    """Replace each payload with its pixel count, sum, sum of squares, min and max, or nulls if it is unreadable."""

    def compute_stats(
        image_prefix: str, band: str | None, modified_at: int, payload: bytes | None
    ) -> Iterator[tuple]:
        plane = decode(payload)
        moments = (
            {}
            if plane is None
            else {
                "n_pixels": plane.size,
                **compute_moments(plane.astype(np.int64).ravel()),
            }
        )
        values = map(moments.get, ("n_pixels", "total", "squares", "low", "high"))
        yield image_prefix, band, modified_at, *values

    moments_df = flat_map_rows(
        versions.select(
            "image_prefix",
            "band",
            unix_micros("modified_at").alias("modified_at"),
            "payload",
        ),
        compute_stats,
        f"image_prefix string, band string, modified_at bigint, {FILE_MOMENTS_SCHEMA}",
    )
    return moments_df.withColumn("modified_at", timestamp_micros("modified_at"))


def latest_file_moments(
    versions: DataFrame, decode: Decoder = decode_tiff
) -> DataFrame:
    """Return ``file_moments`` for each file's latest version. Files are decoded first to avoid shuffling pixels."""
    return get_latest_by_key(file_moments(versions, decode), "image_prefix", "band")


def assemble_cubes(band_files: DataFrame, decode: Decoder = decode_tiff) -> DataFrame:
    """Return one row per patch folder that has a visible band, with its cube or the failure reason in ``problem``.

    A single shuffle both selects each file's latest version and groups the three bands by patch.
    """

    def stack_bands(image_prefix: str, *payloads: bytes | None) -> Iterator[tuple]:
        planes = [decode(payload) for payload in payloads]
        errors = [
            f"band {band} is {'missing' if payload is None else 'unreadable'}"
            for band, payload, plane in zip(BANDS, payloads, planes)
            if plane is None
        ]
        if errors or len({plane.shape for plane in planes}) > 1:
            yield image_prefix, None, None, None, ", ".join(
                errors
            ) or "bands differ in size"
        else:
            yield image_prefix, *planes[0].shape, np.stack(
                planes, axis=-1, dtype=np.int32
            ).ravel(), None

    # Coalesce null payloads to empty bytes so that null always means a missing band.
    content = coalesce("payload", lit(b""))
    latest_payloads = [
        max_by(content, when(col("band") == band, col("modified_at"))).alias(band)
        for band in BANDS
    ]
    patches = (
        visible_band_versions(band_files).groupBy("image_prefix").agg(*latest_payloads)
    )
    return flat_map_rows(patches, stack_bands, f"{CUBE_SCHEMA}, problem string")


def complete_cubes(band_files: DataFrame, decode: Decoder = decode_tiff) -> DataFrame:
    """Return the cubes of patches whose three bands are readable and equal in size."""
    return (
        assemble_cubes(band_files, decode)
        .filter(col("problem").isNull())
        .drop("problem")
    )
