"""Join Parquet rows with a table that is too large to broadcast, without shuffling the full rows.

Only the join keys are scanned and shuffled, each tagged with its row range in the source file (``_stretch``). The
matches for each range are written to a small file in shared storage, which the task scanning the full rows then reads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyquilt.sources.storage import Folder
from skyquilt.workspace import resolve_output_folder

_ROW_RANGE_BITS = 15


def with_row_ranges(df: DataFrame) -> DataFrame | None:
    """Add the row range ID ``_stretch``, or return None if ``df`` does not come from a single Parquet scan."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "_stretch",
            xxhash64(
                metadata.file_path, shiftright(metadata.row_index, _ROW_RANGE_BITS)
            ),
        )
    except AnalysisException:
        return None


def _compute_join_indices(
    left_keys: np.ndarray, sorted_right_keys: np.ndarray, how: str
) -> tuple[np.ndarray, pa.Array]:
    """Return the left and right indices of each joined row. The right index is null for unmatched rows."""
    match_starts = np.searchsorted(sorted_right_keys, left_keys)
    counts = np.searchsorted(sorted_right_keys, left_keys, "right") - match_starts
    repeats = {
        "inner": counts,
        "left": counts.clip(1),
        "left_semi": counts.clip(0, 1),
        "left_anti": counts == 0,
    }[how]
    left_idx = np.repeat(np.arange(len(left_keys)), repeats)
    right_idx = (
        match_starts[left_idx]
        + np.arange(len(left_idx))
        - np.searchsorted(left_idx, left_idx)
    )
    return left_idx, pa.array(right_idx, mask=counts[left_idx] == 0)


def join_in_place(
    wide_df: DataFrame, narrow_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join. ``wide_df`` must come from ``with_row_ranges``."""
    spark = wide_df.sparkSession
    key_hash = xxhash64(on).alias("_key")
    folder = Folder(spark, resolve_output_folder(spark, None, "matches"))
    right_df = (
        narrow_df if how in ("inner", "left") else narrow_df.select(on).distinct()
    )
    right_schema = right_df.drop(on).schema.toNullable()
    matches = (
        wide_df.select("_stretch", on)
        .distinct()
        .join(right_df, on)
        .select("_stretch", key_hash, *right_schema.names)
    )
    empty_table = to_arrow_schema(matches.schema.toNullable()).empty_table()

    def write_matches(range_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        with folder.create(f"{range_key[0]}.arrow") as stream, pa.ipc.new_stream(
            stream, empty_table.schema
        ) as writer:
            writer.write(table.sort_by("_key").cast(empty_table.schema))
        return table.select(["_stretch"]).slice(0, 0)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_range_id, table = None, empty_table
        for batch in batches:
            range_ids = batch["_stretch"].to_numpy()
            starts = [
                0,
                *(np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1).tolist(),
            ]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if range_ids[start] != current_range_id:
                    current_range_id = range_ids[start]
                    content = folder.read(f"{range_ids[start]}.arrow")
                    table = (
                        pa.ipc.open_stream(content).read_all()
                        if content
                        else empty_table
                    )
                left_idx, right_idx = _compute_join_indices(
                    batch["_key"][start:end].to_numpy(), table["_key"].to_numpy(), how
                )
                joined = batch.drop_columns(["_stretch", "_key"]).take(left_idx + start)
                for name in right_schema.names:
                    joined = joined.append_column(
                        name, table[name].take(right_idx).combine_chunks()
                    )
                yield joined

    matches.groupBy("_stretch").applyInArrow(write_matches, "_stretch bigint").collect()
    output_schema = StructType([*wide_df.drop("_stretch").schema, *right_schema])
    joined = wide_df.select("*", key_hash).mapInArrow(join_batches, output_schema)
    return joined.to(
        StructType(
            [output_schema[on], *(field for field in output_schema if field.name != on)]
        )
    )
