"""Streaming jobs must produce the same final table regardless of input order, duplicates, batching or restarts."""

import json
import random

import numpy as np
import pytest

from skyquilt.jobs import get_all_jobs, load_duckdb_statements
from skyquilt.streaming.ingest import stream_file_dedup, stream_metadata_ingest
from skyquilt.streaming.totals import stream_band_totals, stream_upload_progress
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_parquet_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    make_tiff,
    write_tables,
)

STREAMS = {
    "stream_metadata_ingest": "metadata_files",
    "stream_file_dedup": "band_files",
    "stream_upload_progress": "band_files",
    "stream_band_totals": "band_files",
    "stream_request_scoring": "classify_requests",
}


def read_table_tuples(data_dir: str, table: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_table_rows(data_dir, table)]


def expected_rows(job_name: str, data_dir: str) -> list[dict]:
    if job_name == "stream_band_totals":
        return brute_force.compute_band_totals(read_table_rows(data_dir, "band_files"))
    return run_sql(data_dir, load_duckdb_statements()[job_name])


def remove_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing the output and committing."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint/commits" / filename).unlink()


def test_band_totals_match_brute_force(spark, data):
    assert_rows_equal(
        stream_band_totals(spark, data), expected_rows("stream_band_totals", data)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_across_restarts_with_late_and_duplicate_rows(
    spark, awkward, tmp_path, out, name
):
    source_table = STREAMS[name]
    tables_dir = tmp_path / "tables"
    static_tables = {
        table: read_table_tuples(awkward, table)
        for table in ("key_lists", "land_classes", "saved_models")
    }
    data_dir = write_tables(tables_dir, **static_tables)
    rows = read_table_tuples(awkward, source_table)
    random.Random(0).shuffle(rows)
    for batch_id, batch_rows in enumerate(
        (rows[::3], rows[1::3] + rows[::6], rows[2::3] + rows[:9])
    ):
        write_tables(tables_dir, **{source_table: batch_rows})
        assert_rows_equal(
            get_all_jobs()[name](spark, data_dir, out), expected_rows(name, data_dir)
        )
        if batch_id == 1:
            remove_checkpoint_commit(out, batch_id)
    assert_rows_equal(
        get_all_jobs()[name](spark, data_dir, out), expected_rows(name, awkward)
    )


def test_band_totals_use_latest_file_version_and_ignore_stale_updates(
    spark, tmp_path, out
):
    def ingest_version(seconds: int, pixel_value: int | None) -> list[int]:
        payload = (
            None if pixel_value is None else make_tiff(np.full((1, 2), pixel_value))
        )
        data_dir = write_tables(
            tmp_path / "tables",
            band_files=[("K/K_B02.tif", None, timestamp_at(seconds), payload)],
        )
        return [
            row["pixel_sum"]
            for row in collect_rows(stream_band_totals(spark, data_dir, out))
        ]

    assert [
        ingest_version(5, 10),
        ingest_version(7, 30),
        ingest_version(6, 20),
        ingest_version(8, None),
    ] == [[20], [60], [60], []]


def test_invalid_versions_are_quarantined_with_their_bodies(spark, awkward, out):
    ingested_keys = {
        row["image_prefix"]
        for row in collect_rows(stream_metadata_ingest(spark, awkward, out))
    }
    quarantined_bodies = {
        row["image_prefix"]: row["body"]
        for row in read_parquet_rows(out / "quarantine")
    }
    assert quarantined_bodies[
        "spoilt"
    ] == '{"labels": [' and quarantined_bodies.keys() & ingested_keys == {"spoilt"}


def test_file_dedup_preserves_payloads(spark, awkward, out):
    stream_file_dedup(spark, awkward, out)
    assert_rows_equal(
        spark.read.parquet(str(out / "versions")),
        run_sql(awkward, "SELECT DISTINCT * FROM band_files"),
    )


def test_upload_progress_reports_totals_and_checkpoint_counts(spark, supplied, out):
    rows = collect_rows(
        stream_upload_progress(spark, supplied, out, files_per_checkpoint=5)
    )
    assert all(
        row["checkpoints_passed"] == len(range(5, row["total_files"], 5))
        for row in rows
    )
    progress = json.loads((out / "progress.json").read_text())
    assert progress["files"] == sum(row["n_files"] for row in rows)
    assert progress["bytes"] == sum(row["n_bytes"] for row in rows)
