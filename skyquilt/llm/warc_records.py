"""Encode and parse WARC 1.1 files (ISO 28500) that store each record as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
# zlib copies any input past the end of a member, so feed it small chunks.
_FEED_BYTES = 1 << 13
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised for an unreadable record. The reader reports the message in the ``problem`` field."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a message in the format shared by WARC and HTTP, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_message("WARC/1.1", {**headers, **block_headers}, block + _BLANK_LINE),
        level,
        _GZIP,
    )


class _GzipMemberReader:
    """Reads the gzip members of a stream in order, holding only the current one and a buffer in memory."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._buffer = b""
        self._buffer_start = 0

    def piece(self, offset: int) -> bytes:
        """Return up to ``_FEED_BYTES`` bytes starting at ``offset``, or empty bytes at EOF."""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - len(_GZIP_MAGIC)
        ):
            self._stream.seek(offset)
            self._buffer, self._buffer_start = self._stream.read(_READ_BYTES), offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + _FEED_BYTES
        ]

    def inflate(self, offset: int, max_bytes: int) -> tuple[bytes | None, int]:
        """Decompress the member at ``offset`` and return its content (None if over ``max_bytes``) and end offset."""
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        size = 0
        while not decompressor.eof:
            if not (chunk := self.piece(offset)):
                raise CorruptRecordError("cut off")
            try:
                part = decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptRecordError("bad gzip member") from error
            offset = offset + len(chunk)
            size = size + len(part)
            if size <= max_bytes:
                parts.append(part)
        return b"".join(parts) if size <= max_bytes else None, offset - len(
            decompressor.unused_data
        )

    def next_start(self, offset: int) -> int:
        """Return the offset of the first gzip magic number at or after ``offset``, or of EOF if there is none."""
        while len(chunk := self.piece(offset)) >= len(_GZIP_MAGIC):
            if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
                return offset + magic_index
            offset += len(chunk) - len(_GZIP_MAGIC) + 1
        return offset + len(chunk)


def _parse_header(message: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields, keyed by lowercase name, and the body offset."""
    end = message.find(_BLANK_LINE, start)
    if end < 0:
        raise CorruptRecordError("unfinished header")
    unfolded = (
        message[start:end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, end + len(
        _BLANK_LINE
    )


def _content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def _is_digest_mismatch(expected_digest: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest differs from that of ``data``. Unknown algorithms are not checked."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict:
    is_http = (
        headers.get("content-type", "").startswith("application/http")
        and _BLANK_LINE in block
    )
    http_headers, body_offset = _parse_header(block) if is_http else ({}, 0)
    payload = block[body_offset:]
    expected_digest = headers.get("warc-payload-digest")
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
    }
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        return record | {"problem": "wrong block digest"}
    if record["record_type"] == "revisit":
        return record | {
            "payload_bytes": _content_length(http_headers),
            "payload_digest": expected_digest,
        }
    if (
        _is_digest_mismatch(expected_digest, payload)
        and "warc-truncated" not in headers
    ):
        return record | {"problem": "wrong payload digest"}
    digest = expected_digest or f"sha1:{sha1_base32(payload)}"
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_records(content: bytes) -> Iterator[dict]:
    """Parse records delimited by Content-Length alone, so a payload may contain anything, including WARC records."""
    offset = 0
    while offset < len(content):
        if not content.startswith(b"WARC/", offset):
            raise CorruptRecordError("not a WARC record")
        headers, start = _parse_header(content, offset)
        length = _content_length(headers)
        if length is None or not content.startswith(_BLANK_LINE, start + length):
            raise CorruptRecordError("wrong content length")
        yield _parse_record(headers, content[start : start + length])
        offset = start + length + len(_BLANK_LINE)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield an archive's records in order, each with its ``offset``. A corrupt byte range yields one ``problem``."""
    reader = _GzipMemberReader(stream)
    offset = 0
    is_resyncing = False
    while reader.piece(offset):
        end = None
        try:
            content, end = reader.inflate(offset, max_record_bytes)
            is_resyncing = False
            if content is None:
                raise CorruptRecordError("record too large")
            for record in _parse_records(content):
                yield record | {"offset": offset}
        except CorruptRecordError as error:
            if not is_resyncing:
                yield {"offset": offset, "problem": str(error)}
            is_resyncing = end is None
        offset = reader.next_start(offset + 1) if end is None else end
