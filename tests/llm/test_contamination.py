import random

import numpy as np
import pytest

from skyquilt.llm import contamination, queries
from skyquilt.llm.contamination import (
    MatchTolerance,
    find_benchmark_matches,
    decontaminate,
)
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_dataframe,
    random_text,
)


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    characters = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", text[pos] + "c"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("hits_at_once", "block_chars"), [(1 << 19, 10_000), (200, 100)]
)
def test_candidate_filter_has_no_false_negatives(
    spark, monkeypatch, hits_at_once, block_chars
):
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    items = [random_string(length) for length in (12, 25, 30, 47, 70)] + ["ab" * 20]
    texts = [
        apply_random_edits(rng.choice(items), rng.randrange(11), rng)
        for _ in range(200)
    ]
    texts = [
        random_string(rng.choice([0, 40])) + text + random_string(rng.choice([0, 40]))
        for text in texts
    ]
    expected = []
    for item_id, item in enumerate(items):
        width = min(len(item), 30)
        passages = [
            item[start : start + width]
            for start in {*range(0, len(item) - width, 10), len(item) - width}
        ]
        for doc_id, text in enumerate(texts):
            if match_distances := [
                edits
                for passage in passages
                if (edits := min_substring_edit_distance(passage, text)) <= width * 0.15
            ]:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(match_distances),
                        len(match_distances) / len(passages),
                    )
                )

    docs_df = make_dataframe(spark, enumerate(texts))
    benchmark_df = make_dataframe(spark, enumerate(items), "benchmark")
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, MatchTolerance(30, 10, 0.15, 5), block_chars=block_chars
    )
    assert sorted(
        matches_df.select("doc_id", "item_id", "edits", "coverage").collect()
    ) == sorted(expected)
    assert 50 < len(expected) < 190


def test_matches_excerpt_with_max_edits_at_every_offset(spark):
    rng = random.Random(0)
    item = "".join(rng.choices("abcdefghijklmnop", k=200))
    # Synthetic excerpts with 8 corrupted characters (the limit) or 9 (one over).
    cases = [
        (start, rng.sample(range(80), n_edits))
        for n_edits in (8, 9)
        for start in range(121)
    ]
    texts = [
        "".join("z" if i in edit_positions else item[start + i] for i in range(80))
        for start, edit_positions in cases
    ]
    matches_df = find_benchmark_matches(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, [(1, item)], "benchmark"),
    )
    assert sorted(matches_df.select("doc_id", "edits").collect()) == [
        (start, 8) for start in range(121)
    ]


@pytest.mark.parametrize("block_chars", [10_000, 100])
def test_matches_equal_brute_force_alignment_at_all_offsets(spark, block_chars):
    rng = random.Random(1)
    items = [
        "".join(rng.choices("abc", k=length)) for length in (12, 25, 30, 47, 90)
    ] + ["ab" * 20]
    # Synthetic excerpts, corrupted with random edits.
    excerpts = [
        item[rng.randrange(max(len(item) - 30, 1)) :][:45]
        for item in rng.choices(items, k=100)
    ]
    texts = [
        "c" * rng.randrange(9) + apply_random_edits(text, rng.randrange(9), rng)
        for text in excerpts
    ]
    expected = []
    for item_id, item in enumerate(items):
        width = min(len(item), 30)
        passages = [
            item[start : start + width] for start in range(len(item) - width + 1)
        ]
        for doc_id, text in enumerate(texts):
            if match_distances := [
                edits
                for passage in passages
                if (edits := min_substring_edit_distance(passage, text)) <= width * 0.15
            ]:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(match_distances),
                        len(match_distances) / len(passages),
                    )
                )

    docs_df = make_dataframe(spark, enumerate(texts))
    benchmark_df = make_dataframe(spark, enumerate(items), "benchmark")
    matches_df = find_benchmark_matches(
        docs_df,
        benchmark_df,
        MatchTolerance(30, error_rate=0.15, q=5),
        block_chars=block_chars,
    )
    assert sorted(
        matches_df.select("doc_id", "item_id", "edits", "coverage").collect()
    ) == sorted(expected)
    assert 40 < len(expected) < 100


def test_multi_block_benchmark_scans_documents_once(spark):
    items = [random_text(seed, 20) for seed in range(12)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_dataframe(spark, enumerate([*items, *EDGE_CASE_TEXTS]))
    benchmark_df = make_dataframe(spark, enumerate(items), "benchmark")
    matches_df = find_benchmark_matches(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, block_chars=150
    )
    assert sorted(matches_df.select("doc_id", "item_id").collect()) == [
        (i, i) for i in range(12)
    ]
    assert rows_read.value == docs_df.count()


def test_flags_only_contaminated_documents_in_supplied_data(spark, supplied):
    items = {
        row["item_id"]: row["text"].upper()
        for row in read_table_rows(supplied, "benchmark")
    }
    texts = {
        row["doc_id"]: row["text"].upper()
        for row in read_table_rows(supplied, "documents")
    }
    leaks_by_doc = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    actual = sorted(
        row[:3] for row in queries.decontamination(spark, supplied).collect()
    )
    assert actual == [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in sorted(leaks_by_doc.items())
    ] and any(leaks_by_doc.values())


def test_match_spans_and_decontamination_handle_edge_cases(spark):
    item = f"Straße {random_text('item', 40)}"
    uppercase_variant = item.upper().replace(" ", "!!\n")
    contaminated_rows = [
        (-1, f"ßß 😀 {uppercase_variant} so"),
        (-2, f"{LONG_TEXT} {item}"),
        (None, item[60:170]),
        (None, item[60:170]),
    ]
    docs_df = make_dataframe(
        spark, [*contaminated_rows, (None, item[:60]), *enumerate(EDGE_CASE_TEXTS)]
    )
    benchmark_df = make_dataframe(
        spark,
        [(7, item), (7, item), (8, None), (9, ""), (None, "one"), (10, "?!")],
        "benchmark",
    )
    matches = {
        row.doc_id: row
        for row in find_benchmark_matches(docs_df, benchmark_df).collect()
    }
    assert (
        matches.keys() == {-1, -2, None}
        and matches[None].coverage < 1 == matches[-1].coverage
    )
    assert [
        text[matches[doc_id].start : matches[doc_id].end]
        for doc_id, text in contaminated_rows[:2]
    ] == [uppercase_variant[:-1], item[:-1]]
    assert len(
        assert_columns_untouched(decontaminate(docs_df, benchmark_df), docs_df)
    ) == 1 + len(EDGE_CASE_TEXTS)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
