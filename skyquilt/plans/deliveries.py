"""Extract, inventory and publish delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    when,
)

from skyquilt.functions.paths import (
    is_metadata_path,
    is_patch_file,
    top_folder,
    extract_visible_band,
)
from skyquilt.operators.joins import join_wide
from skyquilt.operators.key_lists import with_cloud_flag_on_cubes
from skyquilt.operators.publishing import select_files_to_publish
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.schemas import BANDS
from skyquilt.sources.archives import (
    MEMBER_SCHEMA,
    extract_npz_cubes,
    read_members,
    extract_tar_members,
)
from skyquilt.sources.loose_files import write_files
from skyquilt.sources.sinks import read_rejected, save_with_rejects
from skyquilt.sources.tables import DataLocation, load, load_archives
from skyquilt.sources.writes import list_current_folders
from skyquilt.workspace import resolve_output_folder


def archive_extract(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Extract the delivered tar archives into a table with one row per file.

    Appends the files to ``members`` with their bytes unchanged. Archives that cannot be fully read yield no files
    and are recorded as rejects. A rerun processes only new archives and rejected archives that were redelivered.
    Each archive is streamed by a single task, regardless of size. Returns each file's location, size and SHA-256.
    """
    members_path = f"{resolve_output_folder(spark, out_dir, 'archive_extract')}/members"
    archives, archive_folder = load_archives(spark, data)
    if list_current_folders(spark, members_path):
        extracted = read_members(spark, members_path).select(
            "archive_name", lit(True).alias("whole")
        )
        archive_status = (
            extracted.unionByName(
                read_rejected(spark, members_path, MEMBER_SCHEMA),
                allowMissingColumns=True,
            )
            .groupBy("archive_name")
            .agg(
                F.max("whole").alias("whole"), F.max("received_at").alias("rejected_at")
            )
        )
        is_new_delivery = coalesce(col("received_at") > col("rejected_at"), lit(True))
        archives = join_wide(archives, archive_status, "archive_name", "left").filter(
            col("whole").isNull() & is_new_delivery
        )
    save_with_rejects(
        extract_tar_members(archives, archive_folder), members_path, overwrite=False
    )
    return read_members(spark, members_path).select(
        "archive_name",
        "member_no",
        "member_path",
        octet_length("payload").cast("bigint").alias("size_bytes"),
        sha2("payload", 256).alias("sha256"),
    )


def npz_member_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract band-first arrays from NPZ archives into cubes, each with its archive name and cloud flag."""
    cubes = extract_npz_cubes(*load_archives(spark, data))
    return with_cloud_flag_on_cubes(
        cubes, load(spark, data, "key_lists"), "has_cloud_and_shadow"
    )


def raw_file_publish(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Copy each patch folder's three visible bands and its JSON files into the published layout.

    Files are written under ``raw_rgb`` without validating their contents. A restart writes only missing or
    changed files. Returns one row per published file, with its source.
    """
    files = select_files_to_publish(
        load(spark, data, "band_files"), load(spark, data, "metadata_files")
    )
    return write_files(files, resolve_output_folder(spark, out_dir, "raw_file_publish"))


def patch_folder_inventory(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each patch folder's file count, total size and missing bands or metadata, without decoding any files."""
    path = col("file_path")

    def list_files(table: str, content_col: str) -> DataFrame:
        patch_files = load(spark, data, table).filter(is_patch_file(path))
        size_bytes = coalesce(octet_length(content_col), lit(0))
        return patch_files.select(
            lit(table).alias("log"),
            "file_path",
            "modified_at",
            size_bytes.alias("size"),
        )

    latest_files = get_latest_by_key(
        list_files("band_files", "payload").unionByName(
            list_files("metadata_files", "body")
        ),
        "log",
        "file_path",
    )
    band = when(col("log") == "band_files", extract_visible_band(path))
    missing_bands = array(
        *[when(count_if(band == band_code) == 0, band_code) for band_code in BANDS]
    )
    return latest_files.groupBy(top_folder(path).alias("image_prefix")).agg(
        count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        F.max("modified_at").alias("last_modified"),
        array_compact(missing_bands).alias("missing_bands"),
        bool_or((col("log") == "metadata_files") & is_metadata_path(path)).alias(
            "has_metadata"
        ),
    )
