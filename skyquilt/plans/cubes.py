"""Jobs that build, validate and update the pixel cube store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from skyquilt.functions.paths import extract_scene
from skyquilt.functions.pixels import has_valid_shape, is_valid_cube, value_sum
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.operators.band_files import Decoder, assemble_cubes, complete_cubes
from skyquilt.operators.joins import join_wide
from skyquilt.schemas import BANDS, MAX_PIXEL_VALUE, TABLE_SCHEMAS
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.sinks import save_with_rejects
from skyquilt.sources.tables import DataLocation, load
from skyquilt.workspace import resolve_output_folder, checkpoint_rows

_CONTENT_COLUMNS = ("height", "width", "pixels")


def cube_assembly(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    decode: Decoder = decode_tiff,
) -> DataFrame:
    """Stack the latest three band files of each patch into one cube, in row-major, channels-last order.

    Writes ``cubes``. Patches with missing, unreadable or mismatched bands go to its rejects output.
    """
    output_path = resolve_output_folder(spark, out_dir, "cube_assembly")
    return save_with_rejects(
        assemble_cubes(load(spark, data, "band_files"), decode), f"{output_path}/cubes"
    )


def _select_content_struct(cubes: DataFrame, output_col: str) -> DataFrame:
    return cubes.select("image_prefix", struct(*_CONTENT_COLUMNS).alias(output_col))


def cube_store(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by ``cube_store_merge``."""
    return KeyedTable(
        spark, f"{out_dir}/cube_store", TABLE_SCHEMAS["patch_cubes"], "image_prefix"
    )


def merge_cubes(store: KeyedTable, cubes: DataFrame) -> DataFrame:
    """Upsert only the new or changed ``cubes``, and return all input cubes with their ``outcome``."""
    cubes = checkpoint_rows(cubes)
    stored = col("stored")
    outcome = (
        when(stored.isNull(), "inserted")
        .when(stored == struct(*_CONTENT_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    joined = cubes.join(
        _select_content_struct(store.look_up(cubes), "stored"), "image_prefix", "left"
    )
    result = checkpoint_rows(joined.select(*cubes.columns, outcome.alias("outcome")))
    changes = result.filter(col("outcome") != "unchanged")
    if not changes.isEmpty():
        store.upsert(changes.withColumn("scene", extract_scene(col("image_prefix"))))
    return result


def cube_store_merge(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    decode: Decoder = decode_tiff,
) -> DataFrame:
    """Assemble cubes from the incoming band files and upsert them into the store by key.

    The store, ``cube_store``, is initialised from the cube table. The merge is idempotent and atomic: a rerun
    writes nothing, and an interrupted run leaves the store unchanged. Returns the whole store with each cube's
    ``outcome``: inserted, updated, unchanged, or kept if there is no incoming cube for its key.
    """
    store = cube_store(spark, resolve_output_folder(spark, out_dir, "cube_store_merge"))
    if not store.is_started():
        store.overwrite(load(spark, data, "patch_cubes"))
    existing = store.read()
    incoming = merge_cubes(
        store, complete_cubes(load(spark, data, "band_files"), decode)
    )
    unmatched = join_wide(
        existing,
        incoming.select("image_prefix"),
        "image_prefix",
        "left_anti",
        store=True,
    )
    columns = "image_prefix", "outcome", *_CONTENT_COLUMNS
    return (
        unmatched.withColumn("outcome", lit("kept"))
        .select(*columns)
        .union(incoming.select(*columns))
    )


def cube_diff(
    spark: SparkSession, data: DataLocation, *, decode: Decoder = decode_tiff
) -> DataFrame:
    """Compare valid stored cubes, pixel by pixel, with the incoming band files for the same patches."""
    incoming = checkpoint_rows(complete_cubes(load(spark, data, "band_files"), decode))
    keys = incoming.select("image_prefix")
    stored = checkpoint_rows(
        join_wide(load(spark, data, "patch_cubes"), keys, "image_prefix", "left_semi")
    ).filter(is_valid_cube())
    new_cube = col("new")
    n_pixels = col("height") * col("width")

    def is_pixel_equal(index: Column) -> Column:
        start = index * len(BANDS) + 1
        return F.slice("pixels", start, len(BANDS)) == F.slice(
            new_cube["pixels"], start, len(BANDS)
        )

    same_shape = (new_cube["height"] == col("height")) & (
        new_cube["width"] == col("width")
    )
    n_equal = when(
        same_shape, size(F.filter(sequence(lit(0), n_pixels - 1), is_pixel_equal))
    )
    compared = stored.join(
        _select_content_struct(incoming, "new"), "image_prefix"
    ).withColumn("n_equal", n_equal)
    return compared.select(
        "image_prefix",
        same_shape.alias("same_shape"),
        "n_equal",
        (n_pixels - col("n_equal")).alias("n_unequal"),
        n_pixels.eqNullSafe(col("n_equal")).alias("identical"),
    )


def pixel_range_scan(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find stored cubes with an invalid shape, null values or values outside the 16-bit range."""
    invalid_cubes = load(spark, data, "patch_cubes").filter(
        ~coalesce(is_valid_cube(), lit(False))
    )
    values = col("values")
    return invalid_cubes.withColumn(
        "values", coalesce(array_compact("pixels"), array())
    ).select(
        "image_prefix",
        (~coalesce(has_valid_shape(), lit(False))).alias("bad_shape"),
        coalesce(array_size("pixels") - size(values), lit(0)).alias("n_null"),
        size(F.filter(values, lambda value: ~value.between(0, MAX_PIXEL_VALUE))).alias(
            "n_outside"
        ),
        array_min(values).alias("min_value"),
        array_max(values).alias("max_value"),
        try_divide(value_sum(values), size(values)).alias("mean"),
    )
