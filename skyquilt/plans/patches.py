"""Jobs that build the patch metadata table and aggregate its labels and flags."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, sort_array

from skyquilt.functions.labels import label_set_hash, label_text
from skyquilt.functions.paths import (
    METADATA_SUFFIX,
    file_name,
    is_resource_fork,
    extract_name_between,
)
from skyquilt.operators.key_lists import (
    audit_key_lists,
    find_flag_count_mismatches,
    flag_sum_exprs,
    with_flags,
)
from skyquilt.operators.metadata import (
    get_latest_metadata,
    enrich_patches,
    get_labelled_patches,
    metadata_error_expr,
    parse_bodies,
    build_patch_table,
)
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.sources.sinks import (
    overwrite_csv,
    overwrite_parquet,
    write_findings,
    save_with_rejects,
)
from skyquilt.sources.tables import DataLocation, load, load_vocabulary
from skyquilt.workspace import resolve_output_folder, get_shuffle_partitions


def patch_metadata_table(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build the patch table: normalised labels, their hash and multi-hot encoding, and the snow and cloud flags.

    Uses only the latest version of each patch's JSON file. Writes ``metadata`` as CSV with all JSON fields.
    Patches with invalid metadata are quarantined as rejected rows of ``parsed_metadata``, and
    ``flag_differences`` reports each flag whose total differs from the length of its key list.
    """
    output_path = resolve_output_folder(spark, out_dir, "patch_metadata_table")
    key_lists = load(spark, data, "key_lists")
    parsed = get_latest_metadata(load(spark, data, "metadata_files"), all_fields=True)
    patches = save_with_rejects(
        parsed.withColumn("problem", metadata_error_expr()),
        f"{output_path}/parsed_metadata",
    )
    flagged = build_patch_table(patches, key_lists, load_vocabulary(spark, data))
    flag_totals = Observation()
    table = overwrite_csv(
        flagged.observe(flag_totals, *flag_sum_exprs()), f"{output_path}/metadata"
    )
    write_findings(
        find_flag_count_mismatches(key_lists, flag_totals.get),
        f"{output_path}/flag_differences",
    )
    return table.drop(*patches.drop("image_prefix", "labels").columns)


def metadata_hash_table(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Build a table of all metadata files, in any directory, with an order-independent hash of their labels.

    The patch key is extracted from the file name. Labels are not normalised, and are null if invalid.
    Overwrites the Parquet table ``metadata``, which keeps all JSON fields.
    """
    path = col("file_path")
    files = load(spark, data, "metadata_files").filter(
        path.endswith(METADATA_SUFFIX) & ~is_resource_fork(path)
    )
    table = (
        get_latest_by_key(parse_bodies(files, all_fields=True), "file_path")
        .withColumn(
            "image_prefix", extract_name_between(file_name(path), "", METADATA_SUFFIX)
        )
        .withColumn("label_hash", label_set_hash(col("labels")))
    )
    written = overwrite_parquet(
        table,
        f"{resolve_output_folder(spark, out_dir, 'metadata_hash_table')}/metadata",
    )
    return written.select(
        "file_path", "image_prefix", "labels", "label_hash", "acquired"
    )


def metadata_csv_reload(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    n_files: int | None = None,
) -> DataFrame:
    """Write labels and targets to CSV for training, with arrays as JSON, and read them back as one typed table.

    Writes ``n_files`` files to ``metadata``; by default, one per shuffle partition.
    """
    output_path = resolve_output_folder(spark, out_dir, "metadata_csv_reload")
    patches = get_labelled_patches(load(spark, data, "metadata_files"))
    table = enrich_patches(
        patches, load(spark, data, "key_lists"), load_vocabulary(spark, data)
    ).select(
        "image_prefix",
        "labels",
        array("binarized_labels").alias("binarized_labels"),
        array("has_cloud_and_shadow").alias("has_cloud_and_shadow_target"),
    )
    return overwrite_csv(
        table.repartition(n_files or get_shuffle_partitions(spark), "image_prefix"),
        f"{output_path}/metadata",
    )


def class_flag_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the patches of each land-cover class, and how many of them are cloudy, snowy or neither."""
    vocabulary = load_vocabulary(spark, data)
    patches = with_flags(
        get_labelled_patches(load(spark, data, "metadata_files")),
        load(spark, data, "key_lists"),
    )
    cloud_flag = col("has_cloud_and_shadow")
    snow_flag = col("has_snow")
    patch_classes = patches.select(
        explode(vocabulary.known(col("labels"))).alias("class_name"),
        cloud_flag,
        snow_flag,
    )
    # These rows keep classes with no patches in the result. Their flags are null, so they do not affect the counts.
    all_classes = load(spark, data, "land_classes").select("class_name")
    return (
        patch_classes.unionByName(all_classes, allowMissingColumns=True)
        .groupBy("class_name")
        .agg(
            count(cloud_flag).alias("n_patches"),
            count_if(cloud_flag == 1).alias("n_cloud"),
            count_if(snow_flag == 1).alias("n_snow"),
            count_if(cloud_flag + snow_flag == 0).alias("n_clean"),
        )
    )


def label_set_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the patches and the distinct label orderings for each label set."""
    ordering_counts = (
        get_labelled_patches(load(spark, data, "metadata_files"))
        .groupBy("labels")
        .count()
    )
    labels = col("labels")
    group_cols = [
        label_set_hash(labels).alias("label_hash"),
        label_text(sort_array(labels)).alias("label_text"),
    ]
    return ordering_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n_patches"), count("*").alias("n_orders")
    )


def unknown_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the out-of-vocabulary labels, which multi-hot encoding silently drops."""
    unknown_labels_col = load_vocabulary(spark, data).unknown(col("labels"))
    return (
        get_labelled_patches(load(spark, data, "metadata_files"))
        .select("image_prefix", explode(unknown_labels_col).alias("label_text"))
        .groupBy("label_text")
        .agg(count("*").alias("n_patches"), F.min("image_prefix").alias("first_prefix"))
    )


def flag_list_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Audit each key list, counting entries that are duplicates or match no patch with valid metadata."""
    return audit_key_lists(
        load(spark, data, "key_lists"),
        get_labelled_patches(load(spark, data, "metadata_files")),
    )
