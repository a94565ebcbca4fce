"""Versioned table layout: a table is a folder of numbered Spark writes, of which only committed ones are read.

A ``full`` write overwrites the table, and an ``added`` write appends to it. Spark's own overwrite mode deletes the
old files before writing the new ones; here a failed run leaves the last good version in place, and no job deletes
anything. Writes older than the latest ``full`` write are no longer read, and the table's owner may expire them.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from skyquilt.sources.storage import glob_paths

log = logging.getLogger(__name__)


class TableWrite(NamedTuple):
    number: int
    is_full: bool
    folder: str


def list_current_writes(
    spark: SparkSession, table_path: str, before: int | None = None
) -> list[TableWrite]:
    """List the writes in the current snapshot, or in the snapshot preceding write number ``before``, oldest first."""
    writes = []
    for success_marker in glob_paths(
        spark, f"{table_path}/[0-9]*-{{full,added}}-*/_SUCCESS"
    ):
        folder = success_marker.removesuffix("/_SUCCESS")
        number, mode, _ = folder.rpartition("/")[2].split("-", 2)
        if before is None or int(number) < before:
            writes.append(TableWrite(int(number), mode == "full", folder))
    writes.sort()
    return writes[
        max((i for i, write in enumerate(writes) if write.is_full), default=0) :
    ]


def list_current_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the folders in the table's current snapshot. The list is empty if no write has been committed."""
    return [write.folder for write in list_current_writes(spark, table_path)]


def get_current_parts(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Map each partition name to its latest folder, for a table whose writes overwrite individual partitions."""
    folders = [
        partition
        for folder in list_current_folders(spark, table_path)
        for partition in glob_paths(spark, f"{folder}/part=*")
    ]
    return {folder.rpartition("/part=")[2]: folder for folder in folders}


def get_last_write_number(spark: SparkSession, table_path: str) -> int:
    """Return the number of the last committed write, or -1 if there is none."""
    return max(
        (write.number for write in list_current_writes(spark, table_path)), default=-1
    )


def new_write_folder(
    spark: SparkSession,
    table_path: str,
    *,
    overwrite: bool = True,
    number: int | None = None,
) -> str:
    """Return the folder path for the next write. A random suffix avoids collisions with incomplete attempts."""
    number = get_last_write_number(spark, table_path) + 1 if number is None else number
    folder = f"{table_path}/{number:06d}-{'full' if overwrite else 'added'}-{uuid.uuid4().hex[:8]}"
    log.info("Writing %s", folder)
    return folder
