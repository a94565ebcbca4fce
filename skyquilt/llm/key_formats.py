"""Structural detection of private keys and signed JWTs in decoded data."""

import base64
import json
import re
from typing import NamedTuple

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MAX_DEPTH = 8

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# A key starts with the OpenSSH magic bytes, or with a DER sequence whose first element is a version or a sequence.
KEY_START = re.compile(
    re.escape(_OPENSSH_MAGIC) + rb"|\x30(?:[\x00-\x7f]|\x81.|\x82..)(?:\x02\x01|\x30)",
    re.S,
)

# Valid signature lengths in bytes, keyed by the algorithm in the JWT header (RFC 7518, 8037).
_SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": range(64, 2049)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class _DerElement(NamedTuple):
    tag: int
    content: "bytes | list[_Element]"


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding, ignoring literal and escaped line breaks."""
    cleaned = re.sub(r"\\[nr]|[^A-Za-z0-9+/_-]", "", text)
    return base64.urlsafe_b64decode(
        cleaned[: len(cleaned) - (len(cleaned) % 4 == 1)] + "=="
    )


def _parse_der_element(data: bytes, start: int, depth: int) -> tuple[_DerElement, int]:
    """Return the DER element at ``start`` and its end offset. Raise ValueError if nested lengths are inconsistent."""
    tag, length = data[start : start + 2]
    start += 2
    if length == 0x80 or depth > _MAX_DEPTH:
        raise ValueError("Not the DER encoding of a key.")
    if length > 0x80:
        length, start = (
            int.from_bytes(data[start : start + length - 0x80]),
            start + length - 0x80,
        )
    if start + length > len(data):
        raise ValueError("An element is longer than what encloses it.")
    content = data[start : start + length]
    return (
        _DerElement(
            tag,
            _parse_der_elements(content, depth + 1) if tag & _CONSTRUCTED else content,
        ),
        start + length,
    )


def _parse_der_elements(data: bytes, depth: int) -> list[_DerElement]:
    elements, offset = [], 0
    while offset < len(data):
        element, offset = _parse_der_element(data, offset, depth)
        elements.append(element)
    return elements


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    (_, fields), length = _parse_der_element(data, 0, 0)
    tags = [field.tag for field in fields]
    version = int.from_bytes(fields[0].content) if tags[:1] == [_INTEGER] else None

    def get_algorithm_oid(field: _DerElement) -> bytes:
        return next(
            (child.content for child in field.content[:1] if child.tag == _OBJECT_ID),
            b"",
        )

    if version in (0, 1) and tags[:9] == [_INTEGER] * 9:
        return "rsa_key", length
    if version == 0 and tags == [_INTEGER] * 6:
        return "dsa_key", length
    if (
        version == 1
        and tags[:2] == [_INTEGER, _OCTETS]
        and 20 <= len(fields[1].content) <= 72
    ):
        return "ec_key", length
    if (
        version in (0, 1)
        and tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and get_algorithm_oid(fields[1])
    ):
        return (
            ("pkcs8_key", length)
            if len(_parse_der_elements(fields[2].content, 1)) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and get_algorithm_oid(fields[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key", length
    return None


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Check for the OpenSSH key layout: cipher, KDF, KDF options, a key count of 1, public key and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_pos = skip_strings(len(_OPENSSH_MAGIC), 3)
    end = skip_strings(count_pos + 4, 2)
    return (
        ("openssh_key", end)
        if int.from_bytes(data[count_pos : count_pos + 4]) == 1 and end <= len(data)
        else None
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of a private key at the start of ``data``, ignoring public keys and certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return _detect_openssh_key(data)
    try:
        return _detect_der_key(data) if KEY_START.match(data) else None
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Return whether ``header.payload.signature`` has a JSON header whose algorithm matches the signature length."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_LENGTHS.get(
        str(fields.get("alg")), ()
    )
