"""Pixel statistics for the cube table, its subsets and the band files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_divide,
    when,
)

from skyquilt.functions.expressions import isin_strings, integer_divide, explode_records
from skyquilt.functions.pixels import has_side_length, is_valid_cube
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.operators.band_files import (
    Decoder,
    latest_file_moments,
    file_versions,
    visible_band_versions,
)
from skyquilt.operators.band_stats import (
    STATISTICS,
    BandProfile,
    band_statistics,
    explode_bands,
    cube_moments,
    moments_to_statistics,
    unpivot_statistics,
    aggregate_moments,
    quartiles,
    standardised_moments,
    value_counts,
)
from skyquilt.operators.joins import lookup_join
from skyquilt.operators.key_lists import (
    get_list_keys,
    with_cloud_flag_on_cubes,
    with_flags,
)
from skyquilt.operators.manifests import get_keyed_lines, get_subset_memberships
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.operators.sampling import sample_with_replacement
from skyquilt.schemas import BANDS, CLEAR, CLOUD_LIST, CLOUDY, TRAIN, TRAIN_LIST
from skyquilt.sources.sinks import read_or_compute, overwrite_csv
from skyquilt.sources.tables import DataLocation, load
from skyquilt.workspace import resolve_output_folder, checkpoint_rows

# Patch subsets defined by the manifests: name -> (dataset, filter column, required value).
MANIFEST_SUBSETS = {
    "all_large": ("large", "dataset", "large"),
    "no_cloud_large": ("large", "class_label", CLEAR),
    "no_cloud_small": ("small", "class_label", CLEAR),
    "cloud_small": ("small", "class_label", CLOUDY),
    "large_train": ("large", "set_name", TRAIN),
    "small_train": ("small", "set_name", TRAIN),
}
# Comparison name -> (subset, baseline subset).
COMPARISONS = {
    "cloud_large": ("all_cloud", "cloud_small"),
    "all": ("all", "no_cloud_small"),
}

_SUBSET_STATS_SCHEMA = "subset_name string, band string, n_patches bigint, mean double, std double, min_value int, max_value int"


def train_band_stats(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute the per-band normalisation statistics from the valid cubes on the training list.

    Pixels are weighted equally, and std is the population standard deviation. Writes ``band_stats`` as CSV.
    """
    train_keys = get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST)
    moments = cube_moments(load(spark, data, "patch_cubes")).join(
        train_keys, "image_prefix", "left_semi"
    )
    return overwrite_csv(
        band_statistics(moments),
        f"{resolve_output_folder(spark, out_dir, 'train_band_stats')}/band_stats",
    )


def image_band_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the per-band mean, standard deviation and range of each valid cube."""
    stats = moments_to_statistics(
        explode_bands(cube_moments(load(spark, data, "patch_cubes")))
    )
    return stats.select(
        "image_prefix", "band", col("n_pixels").cast("int"), *STATISTICS
    )


def _compute_subset_statistics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the statistics of all subsets in one pass over the pixels, even when the subsets overlap."""
    conditions = {
        name: (col("dataset") == dataset) & (col(column) == value)
        for name, (dataset, column, value) in MANIFEST_SUBSETS.items()
    }
    moments = cube_moments(load(spark, data, "patch_cubes"))
    flagged = with_flags(
        moments, load(spark, data, "key_lists"), {"cloudy": CLOUD_LIST}
    )
    with_memberships = flagged.join(
        get_subset_memberships(load(spark, data, "split_rows"), conditions),
        "image_prefix",
        "left",
    )
    subset_names = [
        lit("all"),
        when(col("cloudy") == 1, "all_cloud"),
        *[when(col(n), n) for n in conditions],
    ]
    subset_moments = with_memberships.withColumn(
        "subset_name", explode(array_compact(array(*subset_names)))
    )
    return band_statistics(subset_moments, "subset_name").drop("n_pixels")


def subset_band_stats(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compare band statistics across eight overlapping subsets: all, cloudy, and the six manifest subsets.

    Writes ``subset_stats`` as CSV. If an earlier run completed that table, it is read instead of recomputed.
    """
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'subset_band_stats')}/subset_stats"
    )
    return read_or_compute(
        spark,
        output_path,
        _SUBSET_STATS_SCHEMA,
        lambda: _compute_subset_statistics(spark, data),
    )


def band_stats_long(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Unpivot the statistics of the eight subsets to one row per subset, band and statistic, for plotting."""
    return unpivot_statistics(_compute_subset_statistics(spark, data), "subset_name")


def band_stats_difference(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the percentage difference of the global band statistics relative to those of the small dataset."""

    def pivot_subset(subset: str) -> Column:
        return F.max(when(col("subset_name") == subset, col("stat_value"))).alias(
            subset
        )

    subsets = dict.fromkeys(subset for pair in COMPARISONS.values() for subset in pair)
    pivoted = (
        band_stats_long(spark, data)
        .groupBy("band", "stat")
        .agg(*map(pivot_subset, subsets))
    )
    pairs = [
        {"comparison": name, "stat_value": col(subset), "base_value": col(baseline)}
        for name, (subset, baseline) in COMPARISONS.items()
    ]
    pct_difference = (
        try_divide(col("stat_value") - col("base_value"), "base_value") * 100
    )
    comparisons = pivoted.select("band", "stat", explode_records(*pairs)).dropna()
    return comparisons.select(
        "comparison",
        "band",
        "stat",
        "stat_value",
        "base_value",
        pct_difference.alias("pct_difference"),
    )


def band_file_stats(
    spark: SparkSession, data: DataLocation, *, decode: Decoder = decode_tiff
) -> DataFrame:
    """Compute per-band statistics directly from the latest readable TIFF files, without stacking them."""
    file_moments = latest_file_moments(
        visible_band_versions(load(spark, data, "band_files")), decode
    )
    return moments_to_statistics(
        aggregate_moments(file_moments.filter(col("n_pixels").isNotNull()))
    ).withColumnRenamed("n_patches", "n_files")


def pixel_totals(
    spark: SparkSession, data: DataLocation, *, decode: Decoder = decode_tiff
) -> DataFrame:
    """Sum the visible-band pixel values across all patch folders, and count missing and unreadable band files."""
    # A folder's other files collapse into one row with a null band, so the folder is still counted.
    file_moments = latest_file_moments(
        file_versions(load(spark, data, "band_files")), decode
    )
    n_folders = count_distinct("image_prefix")
    n_present = count("band")
    n_readable = count("total")
    return file_moments.agg(
        n_folders.alias("n_folders"),
        n_readable.alias("num_images"),
        coalesce(F.sum("total"), lit(0)).alias("pixel_sum"),
        (n_folders * len(BANDS) - n_present).alias("n_missing"),
        (n_present - n_readable).alias("n_unreadable"),
    )


def pixel_value_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the full pixel value histogram of each band, for cloudy and for clear patches."""
    cubes = with_cloud_flag_on_cubes(
        load(spark, data, "patch_cubes"), load(spark, data, "key_lists"), "cloudy"
    )
    cloud_class = when(col("cloudy") == 1, "has_cloud").otherwise("no_cloud")
    return value_counts(cubes, "cloudy").select(
        cloud_class.alias("cloud_class"), "band", "value", "n_pixels"
    )


def pixel_quartiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the exact box-plot statistics of each band, for cloudy and for clear patches."""
    return quartiles(pixel_value_counts(spark, data), "cloud_class", "band")


def sampled_band_stats(
    spark: SparkSession,
    data: DataLocation,
    *,
    n_picks: int = 1000,
    side: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Estimate the training band statistics from valid cubes of one size, randomly sampled with replacement.

    Keys are sampled first and pushed down as a scan filter, so Parquet can skip row groups with no sampled key.
    Oversampling allows for invalid cubes; the whole population is validated only if too few valid samples remain.
    """
    cubes = load(spark, data, "patch_cubes").filter(has_side_length(side))
    train_keys = get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST)

    def sample_valid_moments(candidates: DataFrame) -> DataFrame:
        population = candidates.select("image_prefix").join(
            train_keys, "image_prefix", "left_semi"
        )
        sampled_keys = checkpoint_rows(
            sample_with_replacement(
                population, "image_prefix", n_picks + n_picks // 4 + 10, seed
            )
        )
        sampled_cubes = cubes.filter(
            isin_strings(
                "image_prefix", {row.image_prefix for row in sampled_keys.collect()}
            )
        )
        return checkpoint_rows(
            cube_moments(sampled_cubes)
            .join(sampled_keys, "image_prefix")
            .orderBy("pick_no")
            .limit(n_picks)
        )

    moments = sample_valid_moments(cubes)
    if moments.count() < n_picks:
        moments = sample_valid_moments(cubes.filter(is_valid_cube()))
    return band_statistics(moments).select(
        "band", col("n_patches").cast("int").alias("n_picks"), *STATISTICS
    )


def batch_moments(
    spark: SparkSession,
    data: DataLocation,
    *,
    dataset: str = "large",
    batch_size: int = 128,
) -> DataFrame:
    """Check the training input by batching a dataset's training lines and summarising their standardised values."""
    moments = checkpoint_rows(cube_moments(load(spark, data, "patch_cubes")))
    lines = get_keyed_lines(load(spark, data, "split_rows"), dataset).filter(
        col("set_name") == TRAIN
    )
    train_moments = checkpoint_rows(
        lookup_join(lines.select("line_no", "image_prefix"), moments, ["image_prefix"])
    )
    batched = with_row_numbers(train_moments, "place", order=["line_no"]).withColumn(
        "batch_no", integer_divide(col("place"), batch_size)
    )
    batch_stats = standardised_moments(batched, BandProfile.of(moments), "batch_no")
    return batch_stats.withColumn("n_images", col("n_images").cast("int"))
