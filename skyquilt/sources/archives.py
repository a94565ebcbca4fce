"""Extract delivered archives into rows. A task streams each archive once, from its payload or a file in a folder."""

import gzip
import io
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, timestamp_micros, unix_micros

from skyquilt.imaging.codecs import decode_npy
from skyquilt.operators.arrow_maps import flat_map_rows
from skyquilt.operators.joins import join_wide
from skyquilt.schemas import BANDS, CUBE_SCHEMA
from skyquilt.sources.sinks import read_accepted, read_rejected
from skyquilt.sources.storage import Folder

MEMBER_SCHEMA = "archive_name string, received_at timestamp, member_no int, member_path string, payload binary"

_GZIP_MAGIC = b"\x1f\x8b"
# Members are buffered up to this size before flushing, so a smaller archive that turns out to be corrupt emits none.
_BUFFER_BYTES = 64 << 20
_CORRUPT_TAR_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
    RuntimeError,
)
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
)


def _open(folder: Folder | None, archive_name: str, payload: bytes | None) -> BinaryIO:
    return (
        io.BytesIO(payload or b"")
        if folder is None
        else io.BufferedReader(folder.open(archive_name), 1 << 20)
    )


class _StrictTarInfo(tarfile.TarInfo):
    """TarInfo that raises on a missing or corrupt header, which tarfile would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> Self:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.EmptyHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.InvalidHeaderError,
        ) as error:
            raise tarfile.ReadError(
                f"{error} before the end-of-archive block"
            ) from error


def _iter_tar_files(source: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """Yield a tar archive's regular files. Raises if it is corrupt or truncated, possibly after yielding some."""
    is_compressed = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    source.seek(0)
    stream = gzip.open(source) if is_compressed else source
    tar_options = {
        "tarinfo": _StrictTarInfo,
        "encoding": "utf-8",
        "errors": "replace",
        "stream": True,
    }
    with tarfile.TarFile(fileobj=stream, **tar_options) as archive:
        for member in iter(archive.next, None):
            if member.isreg():
                yield member.name, archive.extractfile(member).read()
    # Read to EOF to verify the trailing gzip checksum.
    while stream.read(1 << 20):
        pass


def extract_tar_members(archives: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Return one row per regular file in each .tar or .tar.gz, and one row with a ``problem`` per unreadable archive.

    A large archive may turn out to be corrupt after some members were emitted. Its error row then holds the number
    emitted in ``member_no``, and ``read_members`` filters those members out.
    """

    def unpack(
        archive_name: str, received_at: int, payload: bytes | None
    ) -> Iterator[tuple]:
        buffer, buffered_bytes, n_emitted = [], 0, None
        try:
            with _open(folder, archive_name, payload) as source:
                for member_no, (path, content) in enumerate(
                    _iter_tar_files(source), start=1
                ):
                    buffer.append(
                        (archive_name, received_at, member_no, path, content, None)
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + tarfile.BLOCKSIZE
                        + len(content)
                    ) > _BUFFER_BYTES:
                        yield from buffer
                        buffer, buffered_bytes, n_emitted = [], 0, member_no
        except _CORRUPT_TAR_ERRORS as error:
            buffer = [
                (
                    archive_name,
                    received_at,
                    n_emitted,
                    None,
                    None,
                    f"unreadable archive: {error}",
                )
            ]
        yield from buffer

    name = col("archive_name")
    tar_archives = archives.filter(name.endswith(".tar") | name.endswith(".tar.gz"))
    # Pass timestamps to Python as epoch microseconds to avoid time zone conversion.
    members = flat_map_rows(
        tar_archives.select(
            "archive_name", unix_micros("received_at").alias("received_at"), "payload"
        ),
        unpack,
        f"{MEMBER_SCHEMA.replace('timestamp', 'bigint')}, problem string",
    )
    return members.withColumn("received_at", timestamp_micros("received_at"))


def delivery_key() -> Column:
    """Return the composite key that distinguishes an archive from a redelivery with the same name."""
    return struct("archive_name", "received_at").alias("delivery")


def read_members(
    spark: SparkSession, table_path: str, schema: str = MEMBER_SCHEMA
) -> DataFrame:
    """Read ``extract_tar_members`` output written by ``save_with_rejects``, excluding members of corrupt archives."""
    members = read_accepted(spark, table_path, schema)
    corrupt_deliveries = (
        read_rejected(spark, table_path, MEMBER_SCHEMA)
        .filter(col("member_no").isNotNull())
        .select(delivery_key())
    )
    if corrupt_deliveries.isEmpty():
        return members
    return join_wide(
        members.select("*", delivery_key()), corrupt_deliveries, "delivery", "left_anti"
    ).drop("delivery")


def extract_npz_cubes(archives: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Return one cube, with its ``archive_name``, per band-first array ``<key>.npy`` in each readable .npz archive."""

    def unpack(archive_name: str, payload: bytes | None) -> Iterator[tuple]:
        with _open(folder, archive_name, payload) as source:
            try:
                archive = zipfile.ZipFile(source)
                if archive.testzip() is not None:
                    return
            except _CORRUPT_ZIP_ERRORS:
                return
            for name in dict.fromkeys(archive.namelist()):
                bands = (
                    decode_npy(archive.read(name)) if name.endswith(".npy") else None
                )
                if bands is not None and bands.ndim == 3 and len(bands) == len(BANDS):
                    pixels = np.moveaxis(bands, 0, -1).astype(np.int32).ravel()
                    yield archive_name, name.removesuffix(".npy"), *bands.shape[
                        1:
                    ], pixels

    npz_archives = archives.filter(col("archive_name").endswith(".npz")).select(
        "archive_name", "payload"
    )
    return flat_map_rows(npz_archives, unpack, f"archive_name string, {CUBE_SCHEMA}")
