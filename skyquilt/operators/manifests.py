"""Operators for dataset manifests, in which each line holds an image's split, URI and class label."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from skyquilt.functions.paths import extract_image_key, extract_original_patch
from skyquilt.operators.expectations import require
from skyquilt.operators.key_lists import with_cloud_label
from skyquilt.operators.sampling import assign_random_split, exact_sample
from skyquilt.operators.versions import get_earliest_by_key
from skyquilt.schemas import CLEAR, CLOUDY, SETS

MANIFEST_COLUMNS = ("set_name", "image_uri", "class_label")


def get_keyed_lines(split_rows: DataFrame, *datasets: str) -> DataFrame:
    """Return the lines that have an image URI, adding its key as ``image_prefix``. Defaults to all datasets."""
    lines = (
        split_rows.filter(col("dataset").isin(*datasets)) if datasets else split_rows
    )
    return lines.filter(col("image_uri").isNotNull()).withColumn(
        "image_prefix", extract_image_key(col("image_uri"))
    )


def get_valid_lines(split_rows: DataFrame, *datasets: str) -> DataFrame:
    """Filter the result of ``get_keyed_lines`` to the training, validation and test splits."""
    return get_keyed_lines(split_rows, *datasets).filter(col("set_name").isin(*SETS))


def get_split_assignments(split_rows: DataFrame, dataset: str) -> DataFrame:
    """Deduplicate a dataset by image, keeping the split and label from each image's first valid line."""
    lines = get_valid_lines(split_rows, dataset).select(
        "image_prefix", "set_name", "class_label", "line_no"
    )
    return get_earliest_by_key(lines, "image_prefix", by="line_no").drop("line_no")


def get_subset_memberships(
    split_rows: DataFrame, subsets: Mapping[str, Column]
) -> DataFrame:
    """Return one boolean column per subset, true if any of the image's lines matches the subset's condition."""
    lines = get_keyed_lines(split_rows).filter(
        array_contains(array(*subsets.values()), True)
    )
    return lines.groupBy("image_prefix").agg(
        *[bool_or(condition).alias(name) for name, condition in subsets.items()]
    )


def count_patches_by_class(patches: DataFrame) -> dict[str, int]:
    """Count the cloudy and clear patches."""
    counts = [
        count_if(col("class_label") == label).alias(label) for label in (CLOUDY, CLEAR)
    ]
    return patches.agg(*counts).first().asDict()


def sample_and_split_by_class(
    patches: DataFrame, sample_sizes: Mapping[str, int | None], seed: int
) -> DataFrame:
    """Sample the given number of patches per class (all if None) and assign each a random ``set_name``."""
    sampled = patches.limit(0)
    for label, size in sample_sizes.items():
        class_df = patches.filter(col("class_label") == label)
        sampled = sampled.unionByName(
            class_df
            if size is None
            else exact_sample(class_df, "image_prefix", size, seed)
        )
    return sampled.withColumn("set_name", assign_random_split("image_prefix", seed))


def require_complete_disjoint_split(split_df: DataFrame, n_expected: int) -> None:
    """Validate that the three splits contain ``n_expected`` patches in total, each exactly once."""
    patches = split_df.groupBy("image_prefix").agg(
        count_if(col("set_name").isin(*SETS)).alias("lines")
    )
    n_actual, n_invalid = patches.agg(F.count("*"), count_if(col("lines") != 1)).first()
    require(
        n_invalid == 0, f"each patch is in exactly one set, once ({n_invalid} are not)"
    )
    require(
        n_actual == n_expected,
        f"the sets hold all {n_expected} patches (found {n_actual})",
    )


def select_head_and_tail(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first and then the last ``limit`` lines per dataset and split, with a 1-based ``ordinal``.

    For limits up to 1,000, Spark applies the per-group limit in each task before the shuffle.
    """
    window = Window.partitionBy("dataset", "set_name")
    head = lines.withColumn("ordinal", row_number().over(window.orderBy("line_no")))
    tail = lines.withColumn(
        "from_end", row_number().over(window.orderBy(desc("line_no")))
    )
    tail_ordinal = 2 * F.max("from_end").over(window) + 1 - col("from_end")
    numbered_tail = (
        tail.filter(col("from_end") <= limit)
        .withColumn("ordinal", tail_ordinal)
        .drop("from_end")
    )
    return head.filter(col("ordinal") <= limit).unionByName(numbered_tail)


def audit_manifests(
    split_rows: DataFrame, patches: DataFrame, key_lists: DataFrame
) -> DataFrame:
    """Count the lines that fail each data quality check, per dataset."""
    copies = col("copies")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, copies).otherwise(0))

    distinct_lines = split_rows.groupBy("dataset", *MANIFEST_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    is_incomplete = (
        col("set_name").isNull()
        | col("image_uri").isNull()
        | col("class_label").isNull()
    )
    patch_key = extract_original_patch(extract_image_key(col("image_uri")))
    # Pre-aggregate per patch so that a patch with many lines does not skew the joins.
    patch_counts = distinct_lines.groupBy(
        "dataset", patch_key.alias("image_prefix"), "class_label"
    ).agg(
        F.sum(copies).alias("copies"),
        F.sum(copies - 1).alias("n_duplicates"),
        count_lines_if(is_incomplete).alias("n_incomplete"),
        count_lines_if(~col("set_name").isin(*SETS)).alias("n_bad_set"),
    )
    known_patches = patches.select("image_prefix", lit(True).alias("known"))
    joined = with_cloud_label(
        patch_counts.join(known_patches, "image_prefix", "left"), key_lists, "expected"
    )
    has_patch = col("image_prefix").isNotNull()
    error_counts = {
        **{name: F.sum(name) for name in ("n_duplicates", "n_incomplete", "n_bad_set")},
        "n_unknown": count_lines_if(has_patch & col("known").isNull()),
        "n_wrong_label": count_lines_if(
            has_patch & (col("class_label") != col("expected"))
        ),
    }
    counts = {"n_lines": F.sum(copies), **error_counts}
    totals = joined.groupBy("dataset").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return totals.withColumn("ok", greatest(*error_counts) == 0)


def find_split_overlaps(split_rows: DataFrame) -> DataFrame:
    """Find patches that leak across a dataset's splits. Variants and copies count as their original patch."""
    set_names = [when(bool_or(col("set_name") == name), name) for name in sorted(SETS)]
    return (
        get_valid_lines(split_rows)
        .groupBy(
            "dataset", extract_original_patch(col("image_prefix")).alias("image_prefix")
        )
        .agg(
            array_compact(array(*set_names)).alias("set_names"),
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.size("set_names") > 1)
    )
