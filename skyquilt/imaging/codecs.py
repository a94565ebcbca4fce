"""Encoders and decoders for patch input and output formats."""

import io
import struct
import zlib
from tokenize import TokenError

import numpy as np

# TIFF tag IDs, and the TIFF field types for 16-bit and 32-bit integers.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_STRIP_OFFSET = 273
_SAMPLES = 277
_SAMPLE_FORMAT = 339
_SHORT, _LONG = 3, 4
_UNCOMPRESSED_UINT16_TAGS = {_BITS: 16, _COMPRESSION: 1, _SAMPLES: 1, _SAMPLE_FORMAT: 1}

# NumPy parses the .npy header as Python source, so corrupt files can raise many exception types.
_NPY_DECODE_ERRORS = (
    ValueError,
    TypeError,
    SyntaxError,
    TokenError,
    EOFError,
    OverflowError,
    MemoryError,
)

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_TRUECOLOUR, _PNG_FILTER_UP = 2, 2


def decode_tiff(payload: bytes | None) -> np.ndarray | None:
    """Decode an uncompressed, single-strip, little-endian uint16 TIFF to a (row, column) array; else return None."""
    if payload is None or not payload.startswith(b"II*\x00"):
        return None
    try:
        (ifd_offset,) = struct.unpack_from("<I", payload, 4)
        (n_entries,) = struct.unpack_from("<H", payload, ifd_offset)
        (entries,) = struct.unpack_from(f"{12 * n_entries}s", payload, ifd_offset + 2)
        tags = {
            tag: value & 0xFFFF if field_type == _SHORT else value
            for tag, field_type, count, value in struct.iter_unpack("<HHII", entries)
            if count == 1 and field_type in (_SHORT, _LONG)
        }
        height, width = tags[_HEIGHT], tags[_WIDTH]
        if not height * width or any(
            tags.get(tag, expected) != expected
            for tag, expected in _UNCOMPRESSED_UINT16_TAGS.items()
        ):
            return None
        return np.frombuffer(
            payload, "<u2", height * width, tags[_STRIP_OFFSET]
        ).reshape(height, width)
    except (struct.error, KeyError, ValueError, OverflowError):
        return None


def encode_png(image: np.ndarray) -> bytes:
    """Encode a three-band image as a lossless PNG with 16 bits per channel."""
    height, width, _ = image.shape
    rows = image.astype(">u2", order="C").view(np.uint8).reshape(height, -1)
    scanlines = np.empty((height, 1 + rows.shape[1]), np.uint8)
    scanlines[:, 0], scanlines[:, 1:] = _PNG_FILTER_UP, rows
    scanlines[1:, 1:] -= rows[:-1]
    header = struct.pack(">IIBBBBB", width, height, 16, _PNG_TRUECOLOUR, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 1), b"IEND")
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def encode_npy(values: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.lib.format.write_array(
        stream, values.astype("<u2", order="C"), allow_pickle=False
    )
    return stream.getvalue()


def decode_npy(payload: bytes) -> np.ndarray | None:
    """Decode an integer array from a .npy file. Return None if the file is corrupt or holds other data."""
    try:
        values = np.lib.format.read_array(io.BytesIO(payload), allow_pickle=False)
    except _NPY_DECODE_ERRORS:
        return None
    return values if values.dtype.kind in "iu" else None


def compress_plane(plane: np.ndarray) -> bytes:
    """Compress one band with zlib. The layout is uint32 height and width, then uint16 values, all little-endian."""
    return zlib.compress(
        struct.pack("<II", *plane.shape) + plane.astype("<u2").tobytes(), 1
    )


def decompress_plane(compressed: bytes) -> np.ndarray:
    data = zlib.decompress(compressed)
    return np.frombuffer(data, "<u2", offset=8).reshape(struct.unpack_from("<II", data))
