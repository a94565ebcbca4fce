"""Resolve input table locations and load each table with its declared schema."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyquilt.functions.labels import Vocabulary
from skyquilt.operators.encodings import decode_npy_cubes
from skyquilt.schemas import TABLE_SCHEMAS
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.loose_files import (
    list_files,
    read_files,
    read_key_lists,
    read_manifests,
    stream_files,
)
from skyquilt.sources.sinks import read_accepted
from skyquilt.sources.storage import Folder, glob_paths
from skyquilt.sources.writes import list_current_folders, get_current_parts

MAX_CLASSES = 10_000

_JSON_TABLES = ("metadata_files", "experiment_files")


@dataclass(frozen=True)
class TableLocations:
    """Input table paths. Table NAME defaults to ``root/NAME.parquet`` unless overridden in ``elsewhere``.

    A path that does not end in ``.parquet`` is either the output table of one of the jobs, or a folder of
    raw files: archives, TIFF, JSON or .npy files, headerless key lists or CSV manifests, depending on the table.
    """

    root: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)


# Every job accepts a plain folder path as shorthand for ``TableLocations(folder)``.
DataLocation = str | TableLocations


def resolve_table_path(data: DataLocation, table_name: str) -> str:
    locations = data if isinstance(data, TableLocations) else TableLocations(str(data))
    return str(
        locations.elsewhere.get(table_name, f"{locations.root}/{table_name}.parquet")
    ).rstrip("/")


def load(spark: SparkSession, data: DataLocation, table_name: str) -> DataFrame:
    """Load a table with its declared schema."""
    table_path = resolve_table_path(data, table_name)
    if table_path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(table_path)
    if folders := list_current_folders(spark, table_path):
        return _load_output_table(spark, table_path, folders[-1], table_name)
    return _load_files(spark, table_path, table_name)


def _load_output_table(
    spark: SparkSession, table_path: str, last_write_folder: str, table_name: str
) -> DataFrame:
    if table_name == "split_rows":
        # An output manifest holds a single dataset, named after the table's folder.
        return read_manifests(spark, last_write_folder).withColumn(
            "dataset", lit(posixpath.basename(table_path))
        )
    if glob_paths(spark, f"{last_write_folder}/status=*"):
        return read_accepted(spark, table_path, TABLE_SCHEMAS[table_name])
    if partitions := get_current_parts(spark, table_path):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            *partitions.values()
        )
    return KeyedTable(
        spark, table_path, TABLE_SCHEMAS[table_name], "image_prefix"
    ).read()


def _load_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    match table_name:
        case "patch_cubes":
            return decode_npy_cubes(read_files(spark, folder, "*.npy"))
        case "key_lists":
            return read_key_lists(spark, folder)
        case "split_rows":
            return read_manifests(spark, folder)
        case _:
            return _as_file_table(
                read_files(spark, folder, _file_pattern(table_name)), table_name
            )


def load_archives(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, Folder | None]:
    """Load the archives table. Raw files can be arbitrarily large, so their folder is returned instead of payloads."""
    table_path = resolve_table_path(data, "archive_files")
    if table_path.endswith(".parquet"):
        return load(spark, data, "archive_files"), None
    files_df = list_files(spark, table_path).withColumn(
        "payload", lit(None).cast("binary")
    )
    return _as_file_table(files_df, "archive_files"), Folder(spark, table_path)


def load_stream(
    spark: SparkSession,
    data: DataLocation,
    table_name: str,
    bytes_per_batch: int = 8 << 30,
) -> DataFrame:
    """Load a table as a stream of the files that arrive in its folder."""
    table_path = resolve_table_path(data, table_name)
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    if table_path.endswith(".parquet"):
        # A streaming source requires a folder or a glob pattern, but the table may be a single file.
        return (
            spark.readStream.schema(TABLE_SCHEMAS[table_name])
            .options(**options)
            .parquet(f"{table_path[:-1]}[t]")
        )
    return _as_file_table(
        stream_files(spark, table_path, _file_pattern(table_name), options), table_name
    )


def _file_pattern(table_name: str) -> str:
    """Return the table's glob pattern. It is applied while listing, so images next to JSON files are never opened."""
    return "*.json" if table_name in _JSON_TABLES else "*"


def _as_file_table(files_df: DataFrame, table_name: str) -> DataFrame:
    if table_name == "band_files":
        images_df = files_df.filter(~col("file_path").endswith(".json"))
        return images_df.select(
            "file_path",
            lit(None).cast("string").alias("scene"),
            "modified_at",
            "payload",
        )
    if table_name in _JSON_TABLES:
        return files_df.select(
            "file_path", "modified_at", col("payload").cast("string").alias("body")
        )
    if table_name == "archive_files":
        return files_df.select("file_path", "modified_at", "payload").toDF(
            "archive_name", "received_at", "payload"
        )
    raise ValueError(f"Table {table_name} can be read from Parquet only.")


def load_vocabulary(spark: SparkSession, data: DataLocation) -> Vocabulary:
    """Load the land-cover classes. They become literals in the query plan, so their count is validated."""
    rows = load(spark, data, "land_classes").take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"A vocabulary may hold at most {MAX_CLASSES} classes.")
    old_spellings = {
        row.old_spelling: row.class_name for row in rows if row.old_spelling is not None
    }
    return Vocabulary(tuple(sorted(row.class_name for row in rows)), old_spellings)
