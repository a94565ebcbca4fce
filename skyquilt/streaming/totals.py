"""Running totals over incoming band files."""

import json
import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    unix_micros,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyquilt.functions.expressions import integer_divide
from skyquilt.imaging.codecs import decode_tiff
from skyquilt.operators.band_files import Decoder, file_moments, visible_band_versions
from skyquilt.operators.ordering import with_running_totals
from skyquilt.schemas import BANDS
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.storage import Folder
from skyquilt.sources.tables import DataLocation, load_stream
from skyquilt.streaming.runner import (
    deduplicate_stream,
    deduplicate_within_batch,
    run_stream,
)
from skyquilt.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_BAND_TOTALS_SCHEMA = (
    "band string, num_images bigint, n_pixels bigint, pixel_sum bigint"
)
_MINUTE_TOTALS_SCHEMA = "minute_start timestamp, n_files bigint, n_bytes bigint"
# For each band of a patch: the latest file's modification time, pixel count and pixel sum. Empty until a file arrives.
_STATE_SCHEMA = ", ".join(f"band_{band} array<bigint>" for band in BANDS)


def _compute_total_deltas(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield deltas to the band totals by comparing a patch's new files with the versions stored in its state."""
    latest_by_band = dict(zip(BANDS, state.getOption or [[]] * len(BANDS)))
    deltas = []
    for files_pdf in arrivals:
        for band, *version in zip(
            *(
                files_pdf[name].tolist()
                for name in ("band", "micros", "n_pixels", "total")
            )
        ):
            if version[:1] > latest_by_band[band][:1]:
                (_, old_count, old_sum), (_, new_count, new_sum) = (
                    latest_by_band[band] or (0, 0, 0),
                    version,
                )
                deltas.append(
                    (
                        band,
                        (new_count > 0) - (old_count > 0),
                        new_count - old_count,
                        new_sum - old_sum,
                    )
                )
                latest_by_band[band] = version
    if deltas:
        state.update(tuple(latest_by_band.values()))
        yield pd.DataFrame(
            deltas, columns=["band", "num_images", "n_pixels", "pixel_sum"]
        )


def stream_band_totals(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    decode: Decoder = decode_tiff,
    every: str | None = None,
) -> DataFrame:
    """Maintain running image counts and pixel sums per band as band files arrive and are replaced.

    Only the latest version of a file counts. The stream's state stores each file's contribution, so a batch updates
    ``totals`` incrementally, at a cost that depends only on the files in that batch.
    """
    output_folder = resolve_output_folder(spark, out_dir, "stream_band_totals")

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = KeyedTable(
            batch_df.sparkSession,
            f"{output_folder}/totals",
            _BAND_TOTALS_SCHEMA,
            "band",
        )
        # Read the snapshot from before this batch so that replaying the batch is idempotent.
        combined_df = totals_table.read(before=batch_id).unionByName(batch_df)
        updated_df = combined_df.groupBy("band").agg(
            *[F.sum(name).alias(name) for name in combined_df.columns[1:]]
        )
        totals_table.overwrite(updated_df, batch_id)

    moments_df = file_moments(
        visible_band_versions(load_stream(spark, data, "band_files")), decode
    )
    mtime_micros = unix_micros("modified_at").alias("micros")
    versions_df = moments_df.select(
        "image_prefix", "band", mtime_micros, "n_pixels", "total"
    ).fillna(0)
    grouped_by_patch = deduplicate_within_batch(
        versions_df, ["image_prefix", "band"], newest_by="micros"
    ).groupBy("image_prefix")
    deltas_df = grouped_by_patch.applyInPandasWithState(
        _compute_total_deltas,
        _BAND_TOTALS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    run_stream(deltas_df.writeStream.foreachBatch(apply_deltas), output_folder, every)
    totals_df = (
        KeyedTable(spark, f"{output_folder}/totals", _BAND_TOTALS_SCHEMA, "band")
        .read()
        .where(col("num_images") > 0)
    )
    return totals_df.withColumn("mean", col("pixel_sum") / col("n_pixels"))


def stream_upload_progress(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    files_per_checkpoint: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Track distinct uploads per minute, and their running total, as band files arrive.

    Late files count in their event-time window. After each batch the cumulative totals are logged and written to
    ``progress.json``. ``checkpoints_passed`` counts the multiples of ``files_per_checkpoint`` the total has exceeded.
    """
    output_folder = resolve_output_folder(spark, out_dir, "stream_upload_progress")
    progress_folder = Folder(spark, output_folder)

    def record_progress(batch_df: DataFrame, batch_id: int) -> None:
        minutes_table = KeyedTable(
            batch_df.sparkSession,
            f"{output_folder}/minutes",
            _MINUTE_TOTALS_SCHEMA,
            "minute_start",
        )
        batch_df.persist()
        try:
            # State is committed only when the batch is evaluated, so count it even if it was written before a restart.
            progress = {"batch_no": batch_id, "minutes_changed": batch_df.count()}
            minutes_table.upsert(batch_df, batch_id)
        finally:
            batch_df.unpersist()
        progress["files"], progress["bytes"] = (
            minutes_table.read().agg(F.sum("n_files"), F.sum("n_bytes")).first()
        )
        log.info("Upload progress: %s", progress)
        progress_folder.write("progress.json", json.dumps(progress).encode())

    key_cols = ("file_path", "modified_at")
    size_col = coalesce(octet_length("payload"), lit(0)).alias("size")
    uploads_df = deduplicate_stream(
        load_stream(spark, data, "band_files").select(*key_cols, size_col), key_cols
    )
    per_minute_df = uploads_df.groupBy(
        window("modified_at", "1 minute")["start"].alias("minute_start")
    ).agg(count("*").alias("n_files"), F.sum("size").alias("n_bytes"))
    run_stream(
        per_minute_df.writeStream.outputMode("update").foreachBatch(record_progress),
        output_folder,
        every,
    )

    totals_df = KeyedTable(
        spark, f"{output_folder}/minutes", _MINUTE_TOTALS_SCHEMA, "minute_start"
    ).read()
    running_totals_df = with_running_totals(
        totals_df, {"total_files": col("n_files")}, order=["minute_start"]
    )
    checkpoints_passed = integer_divide(col("total_files") - 1, files_per_checkpoint)
    return running_totals_df.select(
        *totals_df.columns,
        "total_files",
        checkpoints_passed.alias("checkpoints_passed"),
    )
