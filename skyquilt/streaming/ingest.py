"""Streaming ingestion jobs that keep tables up to date as files and requests arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, when

from skyquilt.operators.joins import apply_bloom_filter
from skyquilt.operators.metadata import enrich_patches, parse_bodies, get_patch_versions
from skyquilt.operators.requests import TIMING_COLUMNS, score_requests
from skyquilt.operators.versions import get_latest_by_key
from skyquilt.sources.keyed_table import KeyedTable
from skyquilt.sources.models import load_model
from skyquilt.sources.tables import DataLocation, load, load_stream, load_vocabulary
from skyquilt.sources.writes import get_last_write_number, new_write_folder
from skyquilt.streaming.runner import append_to_table, deduplicate_stream, run_stream
from skyquilt.workspace import resolve_output_folder

_INGESTED_PATCH_SCHEMA = (
    "image_prefix string, modified_at timestamp, labels array<string>, labels_sha256_hexdigest string, "
    "binarized_labels array<int>, has_snow int, has_cloud_and_shadow int"
)


def open_ingested_patches(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the table that ``stream_metadata_ingest`` maintains. It can be read while the stream runs."""
    return KeyedTable(
        spark,
        f"{out_dir}/patches",
        _INGESTED_PATCH_SCHEMA,
        "image_prefix",
        newest_by="modified_at",
    )


def stream_metadata_ingest(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert new, redelivered and corrected metadata files into the enriched patch table.

    The latest valid version of each patch is kept, regardless of arrival order. Invalid versions leave the table
    unchanged and are written to ``quarantine`` with their raw bodies.
    """
    output_folder = resolve_output_folder(spark, out_dir, "stream_metadata_ingest")
    vocabulary = load_vocabulary(spark, data)
    quarantine_path = f"{output_folder}/quarantine"

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        is_valid = col("labels").isNotNull()
        parsed_df = parse_bodies(batch_df.withColumn("content", col("body")))
        parsed_df = parsed_df.withColumn(
            "content", when(~is_valid, col("content"))
        ).persist()
        try:
            invalid_df = parsed_df.filter(~is_valid).select(
                "image_prefix", "modified_at", col("content").alias("body")
            )
            if batch_id > get_last_write_number(session, quarantine_path):
                invalid_df.distinct().write.parquet(
                    new_write_folder(
                        session, quarantine_path, overwrite=False, number=batch_id
                    )
                )
            latest_df = get_latest_by_key(
                parsed_df.filter(is_valid).drop("content"), "image_prefix"
            )
            # The key lists are much larger than a batch, so prefilter them to shuffle only the rows for its patches.
            key_lists_df = apply_bloom_filter(
                load(session, data, "key_lists"), parsed_df, "image_prefix"
            )
            open_ingested_patches(session, output_folder).upsert(
                enrich_patches(latest_df, key_lists_df, vocabulary), batch_id
            )
        finally:
            parsed_df.unpersist()

    run_stream(
        get_patch_versions(
            load_stream(spark, data, "metadata_files")
        ).writeStream.foreachBatch(ingest_batch),
        output_folder,
        every,
    )
    return open_ingested_patches(spark, output_folder).read()


def stream_file_dedup(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate band files so that each version is emitted exactly once, even when uploads are retried.

    Appends each new (path, modification time) pair and its payload to ``versions``. Returns their sizes and SHA-256.
    """
    output_folder = resolve_output_folder(spark, out_dir, "stream_file_dedup")
    versions_df = deduplicate_stream(
        load_stream(spark, data, "band_files"), ["file_path", "modified_at"]
    )
    return append_to_table(versions_df, output_folder, "versions", every).select(
        "file_path",
        "modified_at",
        octet_length("payload").cast("bigint").alias("size_bytes"),
        sha2("payload", 256).alias("sha256"),
    )


def stream_request_scoring(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model_name: str = "cloud_linear",
    side: int = 16,
    every: str | None = None,
) -> DataFrame:
    """Score classification requests as they arrive, and append one response per request to ``answers``.

    An invalid request gets a failure response and does not stop the stream. The stored table also has timing columns.
    """
    output_folder = resolve_output_folder(spark, out_dir, "stream_request_scoring")
    model = load_model(spark, data, model_name, side)
    responses_df = score_requests(load_stream(spark, data, "classify_requests"), model)
    return append_to_table(
        deduplicate_stream(responses_df, ["request_id"]),
        output_folder,
        "answers",
        every,
    ).drop(*TIMING_COLUMNS)
