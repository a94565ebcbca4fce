"""Shingle sets, MinHash sketches, and similarity checks for both."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from skyquilt.llm.texts import concat_ranges, splitmix64, hash_words

# Probability that signature verification rejects a pair exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts are similar if the Jaccard similarity of their word shingle sets is at least ``percent``.

    A pair with similarity J shares no band with probability ``(1 - J ** band_rows) ** bands``. With the defaults,
    that is 3 in a million at the threshold, and less than 1 in a trillion at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``shingle_words`` words forms a single shingle.
        """
        word_hashes, counts = hash_words(texts)
        padded_lengths = np.maximum(counts, self.shingle_words)
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, counts)] = word_hashes

        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = splitmix64(shingles[:-1]) + padded[offset:]
        ends = starts + np.where(counts > 0, padded_lengths - self.shingle_words + 1, 0)
        return [
            _distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH buckets (one per band) and signature (one byte per MinHash value).

        Hash functions are drawn from the multiply-add-shift family, which is universal on 32-bit keys.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) >> 32
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        hash_params = np.random.PCG64(self.seed).random_raw(
            (self.bands * self.band_rows, 2)
        )
        hashed = np.empty_like(keys)
        min_hashes = np.empty((len(hash_params), len(starts)), np.uint64)
        for (multiplier, addend), out_row in zip(hash_params, min_hashes):
            np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, starts, out=out_row)
        signatures = np.zeros((len(sets), len(hash_params)), np.uint64)
        signatures[sizes > 0] = min_hashes.T >> 32

        buckets = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = splitmix64(buckets + signatures[:, row :: self.band_rows])
        return buckets.view(np.int64), signatures.astype(np.uint8)

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values for a pair to remain a candidate."""
        n_hashes = self.bands * self.band_rows
        p = self.percent / 100
        cdf = accumulate(
            math.comb(n_hashes, n) * p**n * (1 - p) ** (n_hashes - n)
            for n in range(n_hashes + 1)
        )
        return next(
            n_matches
            for n_matches, probability in enumerate(cdf)
            if probability > _FALSE_NEGATIVE_RATE
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = (
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
            if len(left)
            else 0
        )
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
