import random
import re

import duckdb
from pyspark.sql.functions import col

from skyquilt.llm import queries
from skyquilt.llm.quality import QualityRules, clean_documents, assess_quality
from skyquilt.llm.sql import QUALITY_COUNTS_SQL
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_dataframe,
    random_text,
    write_corpus,
)


def evaluate_quality(spark, texts, rules: QualityRules = QualityRules()) -> list:
    quality_df = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", assess_quality(col("text"), rules)
    )
    return [quality for _, quality in sorted(quality_df.collect())]


def test_quality_counts_match_reference_sql(spark, supplied, tmp_path, capsys):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "b",
        " ",
        " ",
        "\n",
        "\r",
        " ",
        "#<",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *(row["text"] for row in read_table_rows(supplied, "documents")),
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(QUALITY_COUNTS_SQL).to_arrow_table()
    assert_rows_equal(
        (result := queries.quality_rules(spark, data_dir)).select(
            expected.column_names
        ),
        expected.to_pylist(),
    )
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_decisions_agree_with_the_labels(spark, supplied):
    decisions = {
        row.doc_id: row for row in queries.quality_rules(spark, supplied).collect()
    }
    labelled_decisions = [
        (decisions[row["doc_id"]], row["quality"])
        for row in read_table_rows(supplied, "labels")
    ]
    matches = [
        decision.kept == bool(label)
        for decision, label in labelled_decisions
        if decision.n_words >= 50
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_rejected_lines_are_counted_under_the_matching_rule(spark):
    valid_lines = [
        random_text(1, 60),
        "He said: “Stop!”",
        "これは文です。",
        "It costs $5 & more. Or not",
    ]
    navigation = ["Home | News | About us.", "Sign in", "Shop > Tools > Saws"]
    boilerplate = ["We use cookies.", valid_lines[1]]
    punctuation = ["a heading", "BUY!! NOW!! CHEAP!!", "win$$$ big### today."]
    (quality,) = evaluate_quality(
        spark, ["\n".join([*navigation, *valid_lines, " ", *boilerplate, *punctuation])]
    )
    assert (
        quality.n_navigation_lines,
        quality.n_boilerplate_lines,
        quality.n_punctuation_lines,
    ) == (3, 2, 3)
    assert quality.kept and quality.clean_text == "\n".join(valid_lines)


def test_quality_thresholds_are_inclusive(spark):
    line = random_text(1, 50)
    phrase = random_text(2, 15)
    texts = [
        line,
        random_text(1, 49),
        f"{phrase} {random_text(3, 30)} {phrase}",
        f"{phrase} {random_text(3, 29)} {phrase}",
    ]
    texts += [f"{line}\n{'x' * (len(line) + delta)}" for delta in (-1, 0)]
    actual = [
        (quality.base_failed, quality.kept)
        for quality in evaluate_quality(spark, [*texts, None])
    ]
    assert actual == [(False, True), (True, False)] * 2 + [
        (False, True),
        (False, False),
        (True, False),
    ]


def test_cleaning_preserves_columns_and_duplicate_rows(spark):
    text = random_text(1, 60)
    docs = make_dataframe(spark, [(None, f"Menu\n{text}")] * 2 + [(2, None), (3, "")])
    rows = assert_columns_untouched(clean_documents(docs), docs)
    assert [(row.text, row.n_chars) for row in rows] == [(text, len(text))] * 2
