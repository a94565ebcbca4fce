"""Executor-side helpers for chunking, tokenizing and encoding text as numeric arrays."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of text, to bound task memory usage."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64, dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Lazily decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


class Alphabet:
    """Dictionary-encodes characters of the given Unicode categories on first use. All others map to ``GAP``."""

    GAP = 1

    def __init__(self, categories: str):
        self._categories = categories
        self._codes = np.zeros(sys.maxunicode + 1, np.uint32)
        # Code 0 is reserved to mean "unassigned".
        self.characters = ["", " "]

    def encode(self, text: str) -> np.ndarray:
        """Case-fold and encode ``text``, collapsing each run of out-of-alphabet characters into one ``GAP``."""
        codes, keep_mask = self._codes_of(text)
        return codes[keep_mask]

    def origins(self, text: str) -> np.ndarray:
        """Return the character offset in ``text`` of each code in ``encode(text)``."""
        _, keep_mask = self._codes_of(text)
        offsets = np.arange(len(text))
        if len(keep_mask) > len(text):
            offsets = np.repeat(
                offsets, [len(character.casefold()) for character in text]
            )
        return offsets[keep_mask]

    def _codes_of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.casefold().encode("utf-32-le"), np.uint32)
        codes = self._codes.take(code_points)
        if not codes.all():
            for code_point in set(code_points[codes == 0].tolist()):
                self._codes[code_point] = self._new_code(chr(code_point))
            codes = self._codes.take(code_points)
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = (codes[1:] != self.GAP) | (codes[:-1] != self.GAP)
        return codes, keep_mask

    def _new_code(self, character: str) -> int:
        if unicodedata.category(character)[0] not in self._categories:
            return self.GAP
        self.characters.append(character)
        return len(self.characters) - 1
