from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyquilt.llm import queries
from skyquilt.llm.license_texts import TEMPLATES, LicenseTemplate
from skyquilt.llm.licenses import (
    detect_licenses,
    longest_increasing_subsequence,
    patience_alignment,
)
from tests.helpers import read_table_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, make_dataframe, random_text


def scan_license_notices(spark, texts, *templates) -> list[list]:
    notices_df = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", detect_licenses(col("text"), *templates)
    )
    return [notices for _, notices in sorted(notices_df.collect())]


def test_scan_identifies_supplied_licenses_without_false_positives(spark, supplied):
    markers = {
        "MIT": "MIT Lic",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    markers["all-rights-reserved"] = "All rights reserved"
    expected = {
        row["doc_id"]: next(
            (name for name, marker in markers.items() if marker in row["text"]), None
        )
        for row in read_table_rows(supplied, "documents")
    }
    assert (
        dict(
            queries.license_scan(spark, supplied).select("doc_id", "license").collect()
        )
        == expected
    )


def test_each_template_matches_only_its_own_license(spark):
    prefix = f"😀 the {random_text(1, 30)} "
    for template, notices in zip(
        TEMPLATES,
        scan_license_notices(
            spark, [f"{prefix}{t.text.strip()} of a thing" for t in TEMPLATES]
        ),
    ):
        assert [notice[:3] for notice in notices] == [
            (template.license, 1.0, len(prefix))
        ]


def test_edited_repeated_and_partial_notices(spark):
    grant = TEMPLATES[0].text
    short_notice = "Released under the MIT Licence. "
    expected_by_text = {
        grant.replace("\n", "\n * ")
        .replace("any person", "Ada Example and anybody")
        .upper(): ["MIT"],
        grant[: len(grant) // 2 + 60]: [],
        " ".join(sorted(grant.split())): [],
        short_notice * 3: ["MIT"] * 3,
        f"{short_notice}Licensed under the Apache License, v2.": ["MIT", "Apache-2.0"],
        "Licensed under the Apache License, Version 1.1; er kam mit the license": [],
        f"{LONG_TEXT} licensed under the GPLv2": ["GPL-2.0"],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = scan_license_notices(spark, expected_by_text)
    assert [[notice.license for notice in notices] for notices in actual] == list(
        expected_by_text.values()
    )
    assert 0.95 < actual[0][0].coverage < 1


def test_custom_templates_break_ties_by_name_and_require_keywords(spark):
    templates = [
        LicenseTemplate(name, "share", "share it as you like") for name in ("b", "a")
    ]
    assert scan_license_notices(spark, ["Share it as YOU wish"], templates) == [
        [("a", 0.8, 0, 15)]
    ]
    with pytest.raises(ValueError, match="key words"):
        detect_licenses(col("text"), [LicenseTemplate("a", "other", "some words")])


def test_gaps_are_aligned_on_locally_unique_words():
    assert patience_alignment("xaxMxax", "yayMyay") == [(1, 1), (3, 3), (5, 5)]


@given(*[st.text("abcdefg", max_size=20)] * 2)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


@given(st.permutations(range(7)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    increasing_subsequences = [
        subsequence
        for size in range(8)
        for subsequence in combinations(values, size)
        if list(subsequence) == sorted(subsequence)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing_subsequences and len(actual) == len(
        increasing_subsequences[-1]
    )
