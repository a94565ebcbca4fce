"""Read and write WARC archives with Spark. Each archive is streamed by a single task."""

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyquilt.llm.texts import iter_chunks
from skyquilt.llm.warc_records import (
    encode_record,
    read_records,
    sha1_base32,
    encode_message,
)
from skyquilt.operators.joins import lookup_join
from skyquilt.sources.loose_files import list_files
from skyquilt.sources.storage import Folder, exists
from skyquilt.workspace import checkpoint_with_aggregates

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(
            ("record_type", "record_id", "refers_to", "url", "date"), pa.string()
        ),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_PAGE_URN_PREFIX = "urn:skyquilt:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_warc``. Any other ID returns null."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page_id
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{_PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{original_id}>" if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return encode_record(
        warc_headers,
        encode_message("HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload),
        level,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column: for duplicate payloads, the lowest page ID with the same payload."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    normalized = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since the records' SHA-1 digest is vulnerable to collision attacks.
    hashed = normalized.withColumn("content", unhex(sha2("payload", 256)))
    groups = hashed.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = (
        groups.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return lookup_join(hashed, duplicates, ["content"], "left").drop("content")


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 4,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a response, and the
    others as revisits that refer to it. Duplicate rows with that lowest ID are also responses. Null HTML becomes an
    empty payload and a null URL becomes ``about:blank``. A row with a null ID gets a random record ID and is never
    the target of a revisit.

    Each task rolls over to a new archive after ``archive_bytes``. Spark commits the manifest, which lists only the
    archives of successful tasks, so orphan files from failed tasks are never read.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, timestamp, level)
            for chunk in iter_chunks(batches, "payload")
            for page in chunk.to_pylist()
        )
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            with target.create(name) as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{_MANIFEST}")


def read_warc(
    spark: SparkSession, folder: str, *, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives in a folder's manifest, or all ``*.warc.gz`` files if it has none, as ``RECORD_SCHEMA`` rows.

    Lengths and digests are validated. A record that is invalid, truncated or larger than ``max_record_bytes`` produces
    a row with a ``problem`` and a null payload, and reading resumes at the next gzip member. Revisit records also have
    a null payload, but carry the length and digest of the original. An empty archive produces no rows.
    """
    source = Folder(spark, folder)
    if exists(spark, f"{folder}/{_MANIFEST}"):
        archives = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{folder}/{_MANIFEST}")
            .select("archive")
        )
    else:
        archives = list_files(spark, folder, "*.warc.gz").select(
            col("file_path").alias("archive")
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with source.open(name) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append(record | {"archive": name})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    archives, (n_archives,) = checkpoint_with_aggregates(archives, count("*"))
    return archives.repartitionByRange(max(n_archives, 1), "archive").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
