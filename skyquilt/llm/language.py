"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the product of its letter vectors, each rotated
by its position. A text vector is the sum of its trigram vectors, and a language prototype is the sum of its text
vectors. Each text is assigned the language whose prototype has the highest cosine similarity to it.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from skyquilt.llm.corpus import unique_column_name
from skyquilt.llm.texts import Alphabet, as_strings, iter_chunks

UNDETERMINED = "und"
# Prototypes are serialised to every task, so their number is capped.
MAX_LANGUAGES = 1000

_CODE_BITS = 21
# Maximum number of bit vectors that can be summed in uint8 without overflow.
_BYTE_SUM_ROWS = 255
_TRAINING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in ascending order, with a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


class _HypervectorEncoder:
    """Trigram encoder. Vectors are bit-packed, with a set bit representing -1, so that binding is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        self._alphabet = Alphabet("LM")
        self._dimensions = dimensions
        self._seed = seed
        self._rotated = np.empty((3, 0, dimensions // 8), np.uint8)

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct trigrams of a text, with log-scaled counts as weights."""
        codes = self._alphabet.encode(f" {text} ").astype(np.int64)
        packed = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
        trigrams, counts = np.unique(packed, return_counts=True)
        return trigrams, np.frexp(counts)[1]

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors, processing one bit of the weights at a time."""
        first, second, third = self._letter_vectors()
        mask = (1 << _CODE_BITS) - 1
        negative_counts = np.zeros(self._dimensions, np.int64)
        for bit in reversed(range(int(weights.max(initial=0)).bit_length())):
            negative_counts *= 2
            selected = trigrams[weights & (1 << bit) > 0]
            for start in range(0, len(selected), _BYTE_SUM_ROWS):
                chunk = selected[start : start + _BYTE_SUM_ROWS]
                bound = (
                    first[chunk >> 2 * _CODE_BITS]
                    ^ second[chunk >> _CODE_BITS & mask]
                    ^ third[chunk & mask]
                )
                negative_counts += np.unpackbits(bound, axis=1).sum(
                    axis=0, dtype=np.uint8
                )
        return weights.sum() - 2 * negative_counts

    def _letter_vectors(self) -> np.ndarray:
        """Return the rotated letter vectors, derived by hashing so that all tasks agree without a shared table."""
        if new_letters := self._alphabet.characters[self._rotated.shape[1] :]:
            hashers = (
                hashlib.shake_128(f"{self._seed}:{letter}".encode())
                for letter in new_letters
            )
            digests = [hasher.digest(self._dimensions // 8) for hasher in hashers]
            vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(
                len(new_letters), -1
            )
            rotated = np.stack([np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)])
            self._rotated = np.concatenate([self._rotated, rotated], axis=1)
        return self._rotated


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_profiles(
    docs: DataFrame, *, dimensions: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from all labelled rows whose ``text`` contains a letter.

    Duplicate rows count each time. Tasks emit integer partial sums, so the result does not depend on partitioning.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("The number of dimensions must be a positive multiple of 8.")

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _HypervectorEncoder(dimensions, seed)
        sums = defaultdict(int)
        for chunk in iter_chunks(batches, size=_TRAINING_CHUNK_BYTES):
            trigrams_by_language = defaultdict(list)
            for language, text in zip(
                chunk["lang"].to_pylist(), as_strings(chunk["text"])
            ):
                if _has_letter(text):
                    trigrams_by_language[language].append(
                        np.repeat(*encoder.trigrams(text))
                    )
            for language, trigrams in trigrams_by_language.items():
                sums[language] += encoder.bundle(
                    *np.unique(np.concatenate(trigrams), return_counts=True)
                )
        for language, vector in sums.items():
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = docs.filter(col("lang") != UNDETERMINED).select("lang", "text")
    partials = labelled.mapInArrow(
        compute_partial_sums, "lang string, vector array<bigint>"
    )
    totals = (
        partials.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vector = sort_array(collect_list(struct("pos", "total")))["total"]
    rows = sorted(
        totals.groupBy("lang").agg(vector.alias("vector")).take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
    sums = np.array([row.vector for row in rows], float).reshape(len(rows), dimensions)
    return LanguageProfiles(
        tuple(row.lang for row in rows),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
        seed,
    )


def detect_language(text: Column, profiles: LanguageProfiles) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype clipped to [0, 1].

    The full text is scored, and ties resolve to the first language. Texts that are null or contain no letters
    return ``und`` and 0, as do all texts if ``profiles`` is empty.
    """

    def predict(encoder: _HypervectorEncoder, content: str) -> tuple[str, float]:
        if not profiles.languages or not _has_letter(content):
            return UNDETERMINED, 0.0
        vector = encoder.bundle(*encoder.trigrams(content)).astype(float)
        similarities = (
            profiles.prototypes @ vector / (np.linalg.norm(vector) or 1.0)
        ).round(12)
        return profiles.languages[similarities.argmax()], min(
            max(similarities.max(), 0.0), 1.0
        )

    @arrow_udf("struct<lang_pred string, score double>")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _HypervectorEncoder(profiles.prototypes.shape[1], profiles.seed)
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [predict(encoder, content) for content in as_strings(texts)],
                result_type,
            )

    return predict_batches(text)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.1,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` (default: all fitted) with a score of at least ``min_score``.

    At 2,048 dimensions an unrelated text scores 0 with a standard deviation of 0.02, so the default threshold rejects
    only texts that resemble no language. Texts that are null or contain no letters are always dropped. If
    ``profiles`` is empty, all other texts are kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "language")
    allowed = list(profiles.languages if languages is None else languages)
    scored = docs.withColumn(pred_col, detect_language(col("text"), profiles))
    return scored.filter(
        col(pred_col)["lang_pred"].isin(allowed) & (col(pred_col)["score"] >= min_score)
    ).drop(pred_col)
