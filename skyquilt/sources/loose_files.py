"""Read folders of raw files into the same columns as the tables, and write table rows out as files."""

import posixpath
import re
from collections.abc import Iterator, Mapping
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    substr,
    timestamp_micros,
    when,
)

from skyquilt.functions.paths import unescape_name
from skyquilt.operators.arrow_maps import flat_map_rows
from skyquilt.operators.ordering import with_row_numbers
from skyquilt.sources.csv_files import csv_reader, parse_line
from skyquilt.sources.storage import Folder, make_folder, qualify_path
from skyquilt.workspace import (
    checkpoint_rows,
    checkpoint_with_aggregates,
    get_shuffle_partitions,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ENTRY_SCHEMA = "file_path string, micros bigint, size_bytes bigint"
# Target input size per task. Each file adds a fixed open cost on top of its size.
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def _list_file_entries(spark: SparkSession, folder: Folder, pattern: str) -> DataFrame:
    """List files recursively on the executors, one level at a time. File sizes determine the partition count."""

    def list_children(parent: str) -> Iterator[tuple]:
        for path, mtime_micros, size in folder.entries(parent):
            if size is None or fnmatchcase(posixpath.basename(path), pattern):
                yield path, mtime_micros, size

    size_col = col("size_bytes")
    file_dfs = []
    n_files = 0
    total_bytes = 0
    parents_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    n_parents = 1
    while n_parents:
        entries_df = flat_map_rows(
            parents_df.repartition(
                min(n_parents, get_shuffle_partitions(spark)), "file_path"
            ),
            list_children,
            _FILE_ENTRY_SCHEMA,
        )
        aggregates = (
            count_if(size_col.isNull()),
            count(size_col),
            F.sum(size_col + _FILE_OPEN_COST_BYTES),
        )
        level_df, (n_parents, n_level_files, level_bytes) = checkpoint_with_aggregates(
            entries_df, *aggregates
        )
        file_dfs.append(level_df.filter(size_col.isNotNull()))
        parents_df = level_df.filter(size_col.isNull()).select("file_path")
        n_files = n_files + n_level_files
        total_bytes = total_bytes + (level_bytes or 0)
    n_partitions = min(
        n_files,
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK),
    )
    return reduce(DataFrame.union, file_dfs).repartition(
        max(n_partitions, 1), "file_path"
    )


def _with_modified_at(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "micros", timestamp_micros("micros")
    ).withColumnRenamed("micros", "modified_at")


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List files recursively, including empty ones, as ``file_path`` (relative), ``modified_at`` and ``size_bytes``."""
    return _with_modified_at(_list_file_entries(spark, Folder(spark, folder), pattern))


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the same rows as ``list_files``, with each file's content in ``payload``."""
    source = Folder(spark, folder)

    def read_payload(path: str, mtime_micros: int, size: int) -> Iterator[tuple]:
        yield path, mtime_micros, size, source.read(path)

    return _with_modified_at(
        flat_map_rows(
            _list_file_entries(spark, source, pattern),
            read_payload,
            f"{_FILE_ENTRY_SCHEMA}, payload binary",
        )
    )


def stream_files(
    spark: SparkSession, folder: str, pattern: str, options: Mapping[str, object]
) -> DataFrame:
    """Stream new files with the same schema as ``read_files``. Spark's file source skips empty and hidden files."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=pattern, **options
    )
    return reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
        substr("path", lit(len(qualify_path(spark, folder)) + 2)).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").alias("payload"),
    )


def _entry_name(spark: SparkSession, folder: str) -> Column:
    """Extract NAME from a row's source path: ``NAME.csv``, ``NAME/...`` or ``column=NAME/...`` under ``folder``."""
    depth = len(re.split("/+", qualify_path(spark, folder)))
    segment = unescape_name(split(col("_metadata.file_path"), "/+")[depth])
    return regexp_replace(segment, r"^\w+=|\.csv\z", "")


def read_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of headerless CSV lists with one key per line. Each list is named after its file or subfolder.

    A blank line produces a null key. Large lists are split across tasks.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    line = col("value")
    key = when(line != "", parse_line(line, "key string")["key"])
    return lines_df.select(
        _entry_name(spark, folder).alias("list_name"), key.alias("image_prefix")
    )


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of dataset manifests, each named after its file or subfolder.

    A manifest is a CSV with a header: set, image URI, label and an optional line number (in all files or in none).
    If that column is missing, lines are numbered in order of file path, then position within the file.
    """
    schema = "set_name string, image_uri string, class_label string, line_no bigint"
    raw_df = csv_reader(spark, schema).load(folder, recursiveFileLookup=True)
    lines_df = raw_df.select(
        "*", _entry_name(spark, folder).alias("dataset"), "_metadata.file_path"
    )
    if not lines_df.limit(1).filter(col("line_no").isNull()).isEmpty():
        # Each file is read by a single task, so these IDs increase in line order.
        indexed_df = checkpoint_rows(
            lines_df.drop("line_no").withColumn("place", monotonically_increasing_id())
        )
        lines_df = with_row_numbers(indexed_df, "line_no", order=["file_path", "place"])
    return lines_df.select("line_no", "dataset", "set_name", "image_uri", "class_label")


def write_files(
    files_df: DataFrame, folder: str, *, keep_payload: bool = False
) -> DataFrame:
    """Write each row's ``payload`` to its ``target_path`` under ``folder``, from the executors.

    Files whose content already matches are skipped, so a rerun writes only what is missing.
    Returns the checkpointed rows as a record of the output, without their payloads by default.
    """
    make_folder(files_df.sparkSession, folder)
    target = Folder(files_df.sparkSession, folder)
    output_schema = (files_df if keep_payload else files_df.drop("payload")).schema

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, payload in zip(
                batch["target_path"].to_pylist(), batch["payload"].to_pylist()
            ):
                if target.read(path) != payload:
                    target.write(path, payload)
            yield batch.select(output_schema.names)

    return checkpoint_rows(files_df.mapInArrow(write_batches, output_schema))
