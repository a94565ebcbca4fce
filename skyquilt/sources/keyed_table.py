"""Upserts into plain Parquet whose cost scales with the size of the change, not the size of the table.

Changed rows are appended as a separate write, and reads keep the latest row per key (merge-on-read). Nothing is
rewritten in place, so an interrupted job loses no data.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from skyquilt.operators.joins import join_wide
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.sources.writes import (
    TableWrite,
    list_current_writes,
    get_last_write_number,
    new_write_folder,
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``: the row with the greatest ``newest_by`` or, if unset, the last one written.

    Once ``compact_after`` writes have accumulated, they are compacted into one.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    newest_by: str | None = None
    compact_after: int = 32

    def is_started(self) -> bool:
        return get_last_write_number(self.spark, self.folder) >= 0

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        self._write(df, new_write_folder(self.spark, self.folder, number=version))

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows, at most one per key. An already committed ``version`` is skipped."""
        writes = list_current_writes(self.spark, self.folder)
        if writes and version is not None and version <= writes[-1].number:
            return
        if len(writes) >= self.compact_after:
            self.overwrite(self.read(), writes[-1].number)
        self._write(
            updates_df,
            new_write_folder(self.spark, self.folder, overwrite=False, number=version),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just before version ``before`` was written."""
        writes = list_current_writes(self.spark, self.folder, before)
        if len(writes) <= 1:
            return self._scan(writes).drop("_version")
        # Shuffle only the rows with updated keys, not the rest of the table.
        base_df = self._scan(writes[:1])
        updates_df = self._scan(writes[1:])
        updated_keys_df = updates_df.select(self.key).distinct()
        if self.newest_by is not None:
            updates_df = updates_df.unionByName(
                join_wide(base_df, updated_keys_df, self.key, "left_semi")
            )
        unchanged_df = join_wide(base_df, updated_keys_df, self.key, "left_anti").drop(
            "_version"
        )
        return unchanged_df.unionByName(self._newest(updates_df))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, which must be distinct."""
        df = self._scan(list_current_writes(self.spark, self.folder))
        return self._newest(
            join_wide(df, keys_df.select(self.key), self.key, "left_semi")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        sort_key = (
            struct(self.newest_by, "_version") if self.newest_by else col("_version")
        )
        return get_latest_by_key(df, self.key, by=sort_key).drop("_version")

    def _scan(self, writes: list[TableWrite]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        dfs = [
            reader.parquet(write.folder).withColumn("_version", lit(write.number))
            for write in writes
        ]
        return reduce(
            DataFrame.unionByName,
            dfs or [reader.parquet().withColumn("_version", lit(0))],
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df.select(*StructType.fromDDL(self.schema).names).write.parquet(folder)
