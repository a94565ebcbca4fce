"""Shared helpers for the streaming jobs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_stream(
    writer: DataStreamWriter, output_folder: str, trigger_interval: str | None
) -> None:
    """Run a stream checkpointed in ``output_folder`` until caught up or, with ``trigger_interval``, until stopped."""
    triggered_writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    triggered_writer.option(
        "checkpointLocation", f"{output_folder}/checkpoint"
    ).start().awaitTermination()


def append_to_table(
    df: DataFrame, output_folder: str, table_name: str, trigger_interval: str | None
) -> DataFrame:
    """Append a stream to a Parquet table whose commit log hides uncommitted batches, and return that table."""
    run_stream(
        df.writeStream.format("parquet").option(
            "path", f"{output_folder}/{table_name}"
        ),
        output_folder,
        trigger_interval,
    )
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{output_folder}/{table_name}"
    )


def deduplicate_within_batch(
    df: DataFrame, key_cols: Sequence[str], newest_by: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch: the first or, with ``newest_by``, the latest.

    Spark's stateful operators have no map-side combine. This step limits a hot key to one row per batch of
    thousands before it is shuffled to the task that holds its state.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(newest_by, "descending")]) if newest_by else batch
            )
            indexed_keys = pa.table(sorted_batch.select(key_cols)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("place", "min")])["place_min"]
            yield sorted_batch.take(first_indices.to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late its duplicates arrive."""
    return deduplicate_within_batch(df, key_cols).dropDuplicates(list(key_cols))
