"""Export cubes in the formats used by training jobs and external services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, get, lit, size

from skyquilt.functions.expressions import literal, integer_divide
from skyquilt.functions.paths import escape_name
from skyquilt.functions.pixels import is_valid_cube, value_sum
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.operators.band_files import Decoder, complete_cubes
from skyquilt.operators.band_stats import cube_moments
from skyquilt.operators.encodings import (
    encode_image_files,
    decode_npy_arrays,
    pack_bands,
    unpack_bands,
)
from skyquilt.operators.expectations import require_same_rows
from skyquilt.operators.images import split_bands
from skyquilt.operators.ordering import with_bucket_index, with_row_numbers
from skyquilt.schemas import BANDS
from skyquilt.sources.loose_files import read_files, write_files
from skyquilt.sources.sinks import overwrite_parquet
from skyquilt.sources.storage import make_folder, glob_paths
from skyquilt.sources.tables import DataLocation, load
from skyquilt.sources.writes import list_current_folders
from skyquilt.workspace import (
    resolve_output_folder,
    checkpoint_rows,
    checkpoint_as_parquet,
)


def png_export(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Export every valid cube to ``png_image_files`` as a lossless 16-bit PNG, with band 02 as the first channel.

    A restart writes only the missing files.
    """
    files = encode_image_files(
        load(spark, data, "patch_cubes"), "png", "png_image_files", col("image_prefix")
    )
    written = write_files(
        files, resolve_output_folder(spark, out_dir, "png_export"), keep_payload=True
    )
    content_type = lit("image/png").alias("content_type")
    return written.select(
        "image_prefix", "target_path", content_type, col("payload").alias("png")
    )


def npy_export_reload(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write one .npy file per valid cube to ``npy_image_files``, then reload the files to verify the round trip.

    Keys that the file scan would skip as file names, such as those with a leading dot, are percent-encoded.
    """
    output_folder = resolve_output_folder(spark, out_dir, "npy_export_reload")
    cubes = load(spark, data, "patch_cubes")
    make_folder(spark, f"{output_folder}/npy_image_files")
    write_files(
        encode_image_files(
            cubes, "npy", "npy_image_files", escape_name(col("image_prefix"))
        ),
        output_folder,
    )
    reloaded = checkpoint_rows(
        decode_npy_arrays(
            read_files(spark, f"{output_folder}/npy_image_files", "*.npy")
        )
    )
    shape = array("height", "width", lit(len(BANDS))).alias("shape")
    require_same_rows(
        cubes.filter(is_valid_cube()).select("image_prefix", shape, "pixels"),
        reloaded,
        "no value changed",
    )
    return reloaded


def compressed_band_table(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    decode: Decoder = decode_tiff,
) -> DataFrame:
    """Write each complete patch as one Parquet row of three compressed bands and verify the round trip.

    Overwrites the ``compressed_bands`` table and returns its decoded contents, one row per band.
    """
    output_folder = resolve_output_folder(spark, out_dir, "compressed_band_table")
    cubes = checkpoint_rows(complete_cubes(load(spark, data, "band_files"), decode))
    decoded = unpack_bands(
        overwrite_parquet(pack_bands(cubes), f"{output_folder}/compressed_bands")
    )
    require_same_rows(
        split_bands(cubes).withColumnRenamed("image_prefix", "image_name"),
        decoded,
        "no value changed",
    )
    return decoded


def cube_shard_store(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    n_shards: int = 20,
) -> DataFrame:
    """Write the valid cubes sharded by key range and return a per-shard summary of the stored data.

    Each folder under ``shards`` is a standalone table named after its first key. Only keys are sorted to find
    the shard boundaries; pixel data is written directly from the scan to the shard files, without a shuffle.
    """
    output_folder = resolve_output_folder(spark, out_dir, "cube_shard_store")
    cubes = load(spark, data, "patch_cubes").filter(is_valid_cube())
    numbered_keys = with_row_numbers(
        checkpoint_rows(cubes.select("image_prefix")), "place", order=["image_prefix"]
    )
    shard_boundaries = numbered_keys.filter(
        col("place") % (integer_divide(col("group_size"), n_shards) + 1) == 0
    )
    first_keys = sorted(row.image_prefix for row in shard_boundaries.collect())

    sharded = with_bucket_index(
        cubes, "shard_no", col("image_prefix"), first_keys[1:], "string"
    ).select(
        concat(
            lit("imgs_"), get(literal(first_keys, "array<string>"), "shard_no")
        ).alias("shard_name"),
        "shard_no",
        "image_prefix",
        "height",
        "width",
        lit(list(BANDS)).alias("bands"),
        "pixels",
    )
    stored = overwrite_parquet(sharded, f"{output_folder}/shards", "shard_name")
    return (
        cube_moments(stored, keep=("shard_no", "shard_name", "image_prefix"))
        .groupBy("shard_no", "shard_name")
        .agg(
            F.max("image_prefix").alias("last_prefix"),
            count("*").alias("n_patches"),
            F.sum(value_sum(col("total"))).alias("pixel_sum"),
        )
    )


def flat_image_chunks(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    chunk_size: int = 40_000,
    block_size: int = 50,
    decode: Decoder = decode_tiff,
) -> DataFrame:
    """Publish the complete patches, in key order, as named datasets of flat vectors for downstream jobs.

    Fully overwrites ``chunks``, replacing the datasets from previous runs. Downstream jobs use
    ``list_published_chunks`` and ``read_chunk``. Returns each vector's dataset name, block number, length and sum.
    """
    output_folder = resolve_output_folder(spark, out_dir, "flat_image_chunks")
    vectors = checkpoint_as_parquet(
        complete_cubes(load(spark, data, "band_files"), decode).select(
            "image_prefix", "pixels"
        )
    )
    row_index = col("place")
    chunks = with_row_numbers(vectors, "place", order=["image_prefix"]).select(
        "image_prefix",
        concat(
            lit("chunk_"), integer_divide(row_index, chunk_size).cast("string")
        ).alias("dataset_name"),
        integer_divide(row_index, block_size).alias("block_no"),
        col("pixels").alias("vector"),
    )
    return overwrite_parquet(chunks, f"{output_folder}/chunks", "dataset_name").select(
        "image_prefix",
        "dataset_name",
        "block_no",
        size("vector").alias("n_values"),
        value_sum(col("vector")).alias("value_sum"),
    )


def list_published_chunks(spark: SparkSession, out_dir: str) -> list[str]:
    """Return the names of the datasets that ``flat_image_chunks`` last published in ``out_dir``."""
    folders = list_current_folders(spark, f"{out_dir}/chunks")
    names = [
        path.rpartition("=")[2]
        for folder in folders
        for path in glob_paths(spark, f"{folder}/*=*")
    ]
    return sorted(names, key=lambda name: (len(name), name))


def read_chunk(spark: SparkSession, out_dir: str, dataset_name: str) -> DataFrame:
    (folder,) = list_current_folders(spark, f"{out_dir}/chunks")
    return spark.read.parquet(f"{folder}/dataset_name={dataset_name}")
