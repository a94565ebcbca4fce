"""Encoding and decoding of cubes: PNG files, .npy files and rows of compressed bands."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from skyquilt.functions.paths import (
    file_name,
    image_path,
    extract_name_between,
    extract_scene,
    unescape_name,
)
from skyquilt.imaging.codecs import (
    compress_plane,
    decode_npy,
    decompress_plane,
    encode_npy,
    encode_png,
)
from skyquilt.operators.arrow_maps import flat_map_rows, map_cubes
from skyquilt.schemas import BANDS

# Columns for bands 02, 03 and 04 in a compressed table. Downstream readers depend on these names.
PACKED_COLUMNS = ("red_byte_array", "blue_byte_array", "green_byte_array")

_ENCODERS: dict[str, Callable[[np.ndarray], bytes]] = {
    "png": encode_png,
    "npy": encode_npy,
}


def encode_image_files(
    cubes_df: DataFrame,
    file_type: str,
    folder: str,
    name: Column,
    keep: Sequence[str] = ("image_prefix",),
) -> DataFrame:
    """Encode each valid cube as the ``target_path`` and ``payload`` of a 'png' or 'npy' file named ``name``."""
    encode = _ENCODERS[file_type]

    def encode_batch(images: np.ndarray) -> Iterator[dict]:
        yield {"payload": [encode(image) for image in images]}

    files_df = map_cubes(cubes_df, encode_batch, "payload binary", keep=keep)
    return files_df.withColumn("target_path", image_path(folder, name, file_type))


def decode_npy_arrays(files_df: DataFrame) -> DataFrame:
    """Decode each readable .npy file into ``image_prefix``, ``shape``, ``dtype`` and flattened ``pixels``."""

    def decode_row(image_prefix: str, payload: bytes) -> Iterator[tuple]:
        values = decode_npy(payload)
        if values is not None:
            yield image_prefix, list(values.shape), values.dtype.name, values.astype(
                np.int32
            ).ravel()

    key = unescape_name(extract_name_between(file_name(col("file_path")), "", ".npy"))
    output_schema = (
        "image_prefix string, shape array<int>, dtype string, pixels array<int>"
    )
    return flat_map_rows(
        files_df.select(key.alias("image_prefix"), "payload"), decode_row, output_schema
    )


def decode_npy_cubes(files_df: DataFrame) -> DataFrame:
    """Decode .npy files of shape height x width x 3 into rows of the cube table."""
    key = col("image_prefix")
    shape = when(size("shape") == 3, col("shape"))
    height = shape[0].alias("height")
    width = shape[1].alias("width")
    return decode_npy_arrays(files_df).select(
        key, extract_scene(key).alias("scene"), height, width, "pixels"
    )


def pack_bands(cubes_df: DataFrame) -> DataFrame:
    """Return ``image_name`` and one losslessly compressed column per band for each valid cube."""

    def compress_batch(images: np.ndarray) -> Iterator[dict]:
        yield {
            name: list(map(compress_plane, images[..., index]))
            for index, name in enumerate(PACKED_COLUMNS)
        }

    packed_df = map_cubes(
        cubes_df, compress_batch, ", ".join(f"{name} binary" for name in PACKED_COLUMNS)
    )
    return packed_df.withColumnRenamed("image_prefix", "image_name")


def unpack_bands(packed_df: DataFrame) -> DataFrame:
    """Decompress the output of ``pack_bands`` into one row per image and band."""

    def decompress_row(image_name: str, *payloads: bytes) -> Iterator[tuple]:
        for band, payload in zip(BANDS, payloads):
            plane = decompress_plane(payload)
            yield image_name, band, *plane.shape, plane.astype(np.int32).ravel(), len(
                payload
            )

    output_schema = "image_name string, band string, height int, width int, plane array<int>, stored_bytes int"
    return flat_map_rows(
        packed_df.select("image_name", *PACKED_COLUMNS), decompress_row, output_schema
    )
