import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyquilt.llm import queries
from skyquilt.llm.language import fit_profiles, filter_by_language, detect_language
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_dataframe,
    random_text,
    write_corpus,
)

ALPHABETS = {"aa": "abcdefghiklmnoprstu", "el": "αβγδεζηθ", "zh": "日月山水火木"}
LABELLED_DOCUMENTS = [
    (doc_id, random_text(doc_id, 300, ALPHABETS[lang]), lang)
    for doc_id, lang in enumerate([*ALPHABETS] * 4)
]


def test_held_out_documents_are_identified_without_their_labels(
    spark, supplied, tmp_path
):
    docs = read_table_rows(supplied, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_docs = [
        (
            row["doc_id"],
            row["text"],
            "wrong" if row["doc_id"] in held_out else row["lang"],
        )
        for row in docs
    ]
    rows = queries.language_id(
        spark, write_corpus(tmp_path, documents=masked_docs)
    ).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out.keys()
    )
    assert (
        np.mean([row.lang_pred == held_out[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def reference_trigram_vector(text: str) -> np.ndarray:
    def encode_character(character: str, rotations: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(
                hashlib.shake_128(f"0:{character}".encode()).digest(32), np.uint8
            )
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * rotations)

    padded_text = f" {' '.join(text.replace('.', ' ').split())} "
    trigrams = Counter(zip(padded_text, padded_text[1:], padded_text[2:]))
    return sum(
        n.bit_length()
        * encode_character(a, 2)
        * encode_character(b, 1)
        * encode_character(c, 0)
        for (a, b, c), n in trigrams.items()
    )


def test_score_matches_cosine_similarity_of_reference_vectors(spark):
    profiles = fit_profiles(make_dataframe(spark, LABELLED_DOCUMENTS), dimensions=256)
    text = random_text("new", 400, ALPHABETS["el"])
    prototype = sum(
        reference_trigram_vector(row[1]) for row in LABELLED_DOCUMENTS if row[2] == "el"
    )
    vector = reference_trigram_vector(text)
    cosine = prototype @ vector / np.linalg.norm(prototype) / np.linalg.norm(vector)
    assert spark.range(1).select(detect_language(lit(text.upper()), profiles)).first()[
        0
    ] == ("el", pytest.approx(cosine))


def test_detection_handles_edge_case_texts_and_ties(spark):
    relabelled_docs = [
        (None, text, "ab") for _, text, lang in LABELLED_DOCUMENTS if lang == "aa"
    ]
    profiles = fit_profiles(
        make_dataframe(
            spark,
            [
                *LABELLED_DOCUMENTS,
                *relabelled_docs,
                (1, "123", "xx"),
                (2, None, "yy"),
                (3, "text", None),
            ],
        )
    )
    assert profiles.languages == ("aa", "ab", "el", "zh")
    rows = sorted(
        make_dataframe(spark, enumerate(EDGE_CASE_TEXTS))
        .select("doc_id", detect_language(col("text"), profiles))
        .collect()
    )
    assert [prediction for _, prediction in rows[:4]] == [("und", 0.0)] * 4
    assert (
        all(prediction.lang_pred in ("aa", "el", "zh") for _, prediction in rows[4:])
        and rows[-1][1].lang_pred == "aa"
    )


def test_filter_drops_documents_matching_no_target_language(spark):
    docs = make_dataframe(
        spark,
        [
            *LABELLED_DOCUMENTS,
            LABELLED_DOCUMENTS[0],
            (20, None),
            (21, "1 2"),
            (22, random_text(0, 99, "жзийкл")),
        ],
    )
    profiles = fit_profiles(docs)
    empty_profiles = fit_profiles(docs.limit(0))
    retained_rows = assert_columns_untouched(filter_by_language(docs, profiles), docs)
    assert sorted(row.doc_id for row in retained_rows) == [0, *range(12)]
    assert {
        row.lang
        for row in filter_by_language(docs, profiles, languages=["zh"]).collect()
    } == {"zh"}
    assert filter_by_language(docs, empty_profiles).count() == 14
