"""Sample, extend, validate and load the datasets used to train cloud classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    sequence,
)

from skyquilt.functions.expressions import integer_divide
from skyquilt.functions.paths import image_path
from skyquilt.operators import manifests, sampling
from skyquilt.operators.augmentation import with_variants
from skyquilt.operators.expectations import require, require_unique_non_null_rows
from skyquilt.operators.joins import lookup_join
from skyquilt.operators.key_lists import get_list_keys, with_cloud_label, with_flags
from skyquilt.operators.manifests import MANIFEST_COLUMNS
from skyquilt.operators.metadata import get_labelled_patches, get_patch_keys
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.schemas import (
    CLEAR,
    CLOUD_LIST,
    CLOUDY,
    SETS,
    TEST,
    TRAIN,
    TRAIN_LIST,
    VARIANT_SUFFIXES,
)
from skyquilt.sources.sinks import overwrite_csv, write_findings
from skyquilt.sources.tables import DataLocation, load
from skyquilt.workspace import resolve_output_folder, checkpoint_rows

IMAGE_STORE = "store://patch-images"


def _load_patches_with_class_label(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Load every patch that has a metadata file, with its binary ``class_label``."""
    return with_cloud_label(
        get_patch_keys(load(spark, data, "metadata_files")),
        load(spark, data, "key_lists"),
    )


def stratified_split(
    spark: SparkSession, data: DataLocation, *, seed: int = 0
) -> DataFrame:
    """Split all patches 80/10/10 into training, validation and test sets within each cloud class.

    A patch's assignment depends only on its key and the seed, so it is stable as new patches arrive.
    """
    patches = checkpoint_rows(_load_patches_with_class_label(spark, data))
    assignments = patches.withColumn(
        "set_name", sampling.assign_random_split("image_prefix", seed)
    )
    manifests.require_complete_disjoint_split(assignments, patches.count())
    return assignments


def holdout_split(
    spark: SparkSession, data: DataLocation, *, seed: int = 0
) -> DataFrame:
    """Hold out exactly 20% of the cubes for test and 25% of the remainder for validation, both rounded up."""
    return sampling.assign_holdout_split(
        load(spark, data, "patch_cubes").select("image_prefix"), "image_prefix", seed
    )


def fraction_sample(
    spark: SparkSession,
    data: DataLocation,
    *,
    target_sizes: Sequence[int] = (20_000, 200),
    seed: int = 0,
) -> DataFrame:
    """Draw one reproducible random sample of the patches for each expected size."""
    patches = get_patch_keys(load(spark, data, "metadata_files"))
    samples = sampling.sample_by_expected_size(
        patches, "image_prefix", target_sizes, seed
    )
    return samples.select("target_size", "image_prefix", "fraction")


def picks_with_replacement(
    spark: SparkSession, data: DataLocation, *, n_picks: int = 1000, seed: int = 0
) -> DataFrame:
    """Randomly sample keys from the training list, with replacement, for spot checks."""
    return sampling.sample_with_replacement(
        get_list_keys(load(spark, data, "key_lists"), TRAIN_LIST),
        "image_prefix",
        n_picks,
        seed,
    )


def balanced_dataset_build(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    per_class: int = 1200,
    seed: int = 0,
    image_folder: str = f"{IMAGE_STORE}/png_image_files",
) -> DataFrame:
    """Sample equal numbers of cloudy and clear patches, at most ``per_class`` of each, and split them 80/10/10.

    Writes ``manifest`` as CSV after validating that each sampled patch is in exactly one split.
    """
    patches = checkpoint_rows(_load_patches_with_class_label(spark, data))
    n_per_class = min(per_class, *manifests.count_patches_by_class(patches).values())
    sampled = checkpoint_rows(
        manifests.sample_and_split_by_class(
            patches, {CLOUDY: n_per_class, CLEAR: n_per_class}, seed
        )
    )
    manifests.require_complete_disjoint_split(sampled, 2 * n_per_class)
    manifest = sampled.withColumn(
        "image_uri", image_path(image_folder, col("image_prefix"), "png")
    )
    output_folder = resolve_output_folder(spark, out_dir, "balanced_dataset_build")
    overwrite_csv(manifest.select(*MANIFEST_COLUMNS), f"{output_folder}/manifest")
    return manifest.select("image_prefix", *MANIFEST_COLUMNS)


def balanced_dataset_extend(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str = "small",
    seed: int = 0,
    image_folder: str = f"{IMAGE_STORE}/extended",
) -> DataFrame:
    """Extend a dataset with all unassigned cloudy patches and up to the same number of clear patches.

    Existing split assignments are preserved, so models trained before and after remain comparable. Writes
    ``manifest`` as CSV and reports existing keys that have no metadata file in ``unknown_patches``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "balanced_dataset_extend")
    metadata_keys = get_patch_keys(load(spark, data, "metadata_files")).withColumn(
        "known", lit(True)
    )
    all_keys = manifests.get_split_assignments(
        load(spark, data, "split_rows"), dataset
    ).join(metadata_keys, "image_prefix", "full")
    labelled = with_cloud_label(
        all_keys, load(spark, data, "key_lists"), "listed_label"
    )
    patches = checkpoint_rows(
        labelled.withColumn(
            "class_label", coalesce("class_label", "listed_label")
        ).drop("listed_label")
    )

    existing = patches.filter(col("set_name").isNotNull())
    candidates = patches.filter(col("set_name").isNull())
    class_counts = manifests.count_patches_by_class(candidates)
    n_clear = min(class_counts.values())
    added = manifests.sample_and_split_by_class(
        candidates, {CLOUDY: None, CLEAR: n_clear}, seed
    )
    extended = checkpoint_rows(
        existing.withColumn("origin", lit("kept"))
        .unionByName(added.withColumn("origin", lit("added")))
        .withColumn("image_uri", image_path(image_folder, col("image_prefix"), "png"))
        .select("image_prefix", "origin", *MANIFEST_COLUMNS)
    )

    require_unique_non_null_rows(
        extended.select(*MANIFEST_COLUMNS),
        existing.count() + class_counts[CLOUDY] + n_clear,
    )
    write_findings(
        existing.filter(col("known").isNull()).select("image_prefix", "set_name"),
        f"{output_folder}/unknown_patches",
    )
    overwrite_csv(extended.select(*MANIFEST_COLUMNS), f"{output_folder}/manifest")
    return extended


def augmented_dataset_manifest(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str = "large",
    image_folder: str = f"{IMAGE_STORE}/augmented",
) -> DataFrame:
    """Augment a manifest with the flipped and rotated variants of its training and validation patches.

    Writes ``manifest`` as CSV after validating the row count and checking for duplicates.
    """
    output_folder = resolve_output_folder(spark, out_dir, "augmented_dataset_manifest")
    originals = checkpoint_rows(
        manifests.get_split_assignments(load(spark, data, "split_rows"), dataset)
    )
    uri = image_path(image_folder, concat("image_prefix", "suffix"), "png")
    augmented = (
        with_variants(originals)
        .withColumn("image_uri", uri)
        .select("image_prefix", "suffix", *MANIFEST_COLUMNS)
    )
    n_keys, n_test = originals.agg(
        F.count("*"), count_if(col("set_name") == TEST)
    ).first()
    require_unique_non_null_rows(
        augmented.select("image_prefix", "suffix"),
        len(VARIANT_SUFFIXES) * (n_keys - n_test) + n_test,
    )
    overwrite_csv(augmented.select(*MANIFEST_COLUMNS), f"{output_folder}/manifest")
    return augmented


def unassigned_patches(
    spark: SparkSession, data: DataLocation, *, dataset: str = "small"
) -> DataFrame:
    """Return the patches that are not yet in a dataset's manifest, with their binary class label."""
    patches = checkpoint_rows(_load_patches_with_class_label(spark, data))
    assigned_keys = (
        manifests.get_keyed_lines(load(spark, data, "split_rows"), dataset)
        .select("image_prefix")
        .distinct()
    )
    unassigned = checkpoint_rows(
        patches.join(assigned_keys, "image_prefix", "left_anti")
    )
    n_assigned = patches.join(assigned_keys, "image_prefix", "left_semi").count()
    require(
        n_assigned + unassigned.count() == patches.count(),
        "used and unused patches add up to all patches",
    )
    return unassigned


def training_set_load(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    datasets: Sequence[str] = ("small", "large"),
) -> DataFrame:
    """Join manifests to patch metadata and return each split's image paths and targets, numbered in manifest order.

    Lines whose key has no valid metadata are reported in ``unmatched_lines``. Datasets whose three split sizes
    do not sum to their manifest line count are reported in ``incomplete_datasets``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "training_set_load")
    all_lines = load(spark, data, "split_rows").filter(col("dataset").isin(*datasets))
    valid_lines = manifests.get_valid_lines(all_lines).select(
        "line_no", "dataset", "set_name", "image_prefix"
    )
    labelled = get_labelled_patches(load(spark, data, "metadata_files"))
    patches = with_flags(
        labelled, load(spark, data, "key_lists"), {"cloudy": CLOUD_LIST}
    )
    joined = checkpoint_rows(
        lookup_join(valid_lines, patches, ["image_prefix"], "left")
    )
    matched = joined.filter(col("labels").isNotNull())

    write_findings(
        joined.filter(col("labels").isNull()).select(*valid_lines.columns),
        f"{output_folder}/unmatched_lines",
    )
    split_counts = matched.groupBy("dataset").pivot("set_name", list(SETS)).count()
    reconciliation = (
        all_lines.groupBy("dataset")
        .agg(F.count("*").alias("n_lines"))
        .join(split_counts, "dataset", "left")
        .fillna(0)
    )
    write_findings(
        reconciliation.filter(sum(map(col, SETS)) != col("n_lines")),
        f"{output_folder}/incomplete_datasets",
    )

    return with_row_numbers(
        matched, "ordinal", by=["dataset", "set_name"], order=["line_no"], start=1
    ).select(
        "line_no",
        "dataset",
        "set_name",
        "ordinal",
        "image_prefix",
        image_path("npy_image_files", col("image_prefix"), "npy").alias("image_path"),
        "labels",
        array("cloudy").alias("cloud_target"),
    )


def epoch_shuffle_batches(
    spark: SparkSession,
    data: DataLocation,
    *,
    dataset: str = "large",
    epochs: int = 3,
    batch_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Reshuffle a dataset's training rows for each epoch and assign them to batches."""
    train_lines = load(spark, data, "split_rows").filter(
        (col("dataset") == dataset) & (col("set_name") == TRAIN)
    )
    epoch_lines = train_lines.withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    batch_no = integer_divide(col("ordinal"), batch_size).alias("batch_no")
    shuffled = sampling.with_random_ordinal(epoch_lines, "line_no", seed, by=["epoch"])
    return shuffled.select(
        "epoch", "line_no", "ordinal", batch_no, "image_uri", "class_label"
    )


def head_tail_slice(
    spark: SparkSession, data: DataLocation, *, count: int = 50
) -> DataFrame:
    """Select each split's first and last lines for quick trials. Manifests are ordered by class, so both classes appear."""
    sliced = manifests.select_head_and_tail(
        load(spark, data, "split_rows").filter(col("set_name").isin(*SETS)), count
    )
    return sliced.select(
        "dataset", "set_name", "ordinal", "line_no", "image_uri", "class_label"
    )


def split_class_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the class distribution of each dataset and split, with and without augmented images."""
    is_original = ~col("image_uri").contains("flip") & ~col("image_uri").contains(
        "rotate"
    )
    class_share = col("n_lines") / F.sum("n_lines").over(
        Window.partitionBy("dataset", "set_name")
    )
    return (
        load(spark, data, "split_rows")
        .fillna("", ["set_name", "class_label"])
        .groupBy("dataset", "set_name", "class_label")
        .agg(F.count("*").alias("n_lines"), count_if(is_original).alias("n_originals"))
        .withColumn("class_share", class_share)
    )


def split_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check the manifests for duplicate lines, missing fields, unknown splits, unknown patches and incorrect labels."""
    patches = get_patch_keys(load(spark, data, "metadata_files"))
    return manifests.audit_manifests(
        load(spark, data, "split_rows"), patches, load(spark, data, "key_lists")
    )


def split_overlaps(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the patches that leak between the training, validation and test sets of a dataset."""
    return manifests.find_split_overlaps(load(spark, data, "split_rows"))
