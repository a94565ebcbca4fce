"""Directory layout for published raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, struct

from skyquilt.functions.paths import file_name, is_patch_file
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.schemas import BANDS


def select_files_to_publish(
    band_files: DataFrame, metadata_files: DataFrame
) -> DataFrame:
    """Return the latest visible-band and JSON files in the patch folders, each with its ``target_path``."""
    path = col("file_path")

    def prepare_files(
        files: DataFrame, pattern: str, folder: str, name: Column, content_type: str
    ) -> DataFrame:
        matching = files.filter(is_patch_file(path) & path.rlike(pattern)).select(
            "file_path", "modified_at", "payload"
        )
        latest = get_latest_by_key(matching, "file_path").filter(
            col("payload").isNotNull()
        )
        return latest.withColumns(
            {
                "target_path": concat(lit(folder), name),
                "content_type": lit(content_type),
            }
        )

    images = prepare_files(
        band_files, rf"B({'|'.join(BANDS)})\.tif\z", "raw_rgb/tiff/", path, "image/tiff"
    )
    encoded = metadata_files.withColumn("payload", col("body").cast("binary"))
    json_files = prepare_files(
        encoded,
        r"\.json\z",
        "raw_rgb/json_metadata/",
        file_name(path),
        "application/json",
    )
    # JSON files are flattened into one folder, so target paths can collide and must be deduplicated.
    files = images.unionByName(
        get_latest_by_key(
            json_files, "target_path", by=struct("modified_at", "file_path")
        )
    )
    size_bytes = octet_length("payload").cast("bigint").alias("size_bytes")
    return files.select(
        "target_path", "file_path", "content_type", size_bytes, "payload"
    )
