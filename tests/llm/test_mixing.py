import re
from collections import Counter

import numpy as np
import pytest

from skyquilt.llm import queries
from skyquilt.llm.domains import domain_posteriors, fit_domain_classifier
from skyquilt.llm.mixing import apply_plan, fit_sampling_rates, build_mixing_plan
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_dataframe,
    random_text,
    alter_words,
)


def make_soft_memberships(spark, posteriors: np.ndarray, token_counts: np.ndarray):
    rows = [
        (1, n_tokens, doc_posteriors)
        for n_tokens, doc_posteriors in zip(token_counts.tolist(), posteriors.tolist())
    ]
    return spark.createDataFrame(
        rows, "n_rows bigint, n_tokens bigint, posteriors array<double>"
    )


def expected_tokens(plan) -> np.ndarray:
    return sum(
        row.rate * row.n_rows * row.n_tokens * np.array(row.posteriors) for row in plan
    )


def test_bounded_sampling_rates_reach_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.2, 0.4, 0.4], 500)
    token_counts = rng.integers(1, 900, 500)
    plan = fit_sampling_rates(
        make_soft_memberships(spark, posteriors, token_counts),
        [0.3, 0.5, 0.2],
        size=0.5,
        max_rate=3,
    ).collect()
    assert expected_tokens(plan) / token_counts.sum() == pytest.approx(
        [0.15, 0.25, 0.1], abs=5e-4
    )
    assert all(0 <= row.rate <= 3 for row in plan)


def test_infeasible_targets_return_closest_mix_and_log_warning(spark, caplog):
    plan = fit_sampling_rates(
        make_soft_memberships(spark, np.eye(2), np.array([90, 10])),
        [0.1, 0.9],
        max_rate=4,
    ).collect()
    assert (
        expected_tokens(plan) == pytest.approx([10, 40])
        and "closest mix" in caplog.text
    )


def test_underrepresented_domain_is_oversampled_to_target_weight(spark):
    rows = [
        (doc_id, random_text(doc_id, 10), None, "books" if doc_id < 20 else "web")
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [(row[0], row[3]) for row in rows], "doc_id bigint, domain string"
    )
    docs = make_dataframe(spark, rows)
    weights = {"web": 0.1, "books": 0.9}
    classifier = fit_domain_classifier(docs, labels, [*weights])
    actual_weights = (
        expected_tokens(build_mixing_plan(docs, classifier, weights).collect()) / 2000
    )
    assert dict(zip(classifier.domains, actual_weights)) == pytest.approx(
        weights, abs=1e-3
    )


def test_supplied_corpus_reaches_target_weights_and_held_out_grades_are_predicted(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = queries.fit_grade_classifier(docs, labels.where("doc_id % 3 > 0"))
    plan = build_mixing_plan(docs, classifier, queries.GRADE_WEIGHTS).collect()
    n_tokens = sum(row.n_tokens for row in plan)
    assert expected_tokens(plan) / n_tokens == pytest.approx(
        list(queries.GRADE_WEIGHTS.values()), abs=1e-3
    )
    assert sum(row.n_copies * row.n_tokens for row in plan) == pytest.approx(
        n_tokens, rel=0.03
    )

    predicted_grades = {row.doc_id: row.domain for row in plan}
    held_out = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    expected_grades = [
        "low_quality" if not row["quality"] else "toxic" if row["toxic"] else "clean"
        for row in held_out
    ]
    assert (
        np.mean(
            [
                predicted_grades[row["doc_id"]] == grade
                for row, grade in zip(held_out, expected_grades)
            ]
        )
        > 0.95
    )


def test_plan_supports_sources_as_domains_and_edge_case_rows(spark, capsys):
    rows = [
        (doc_id, random_text(doc_id, 10), None, "books" if doc_id % 4 == 0 else "web")
        for doc_id in range(80)
    ]
    edge_case_rows = [(None, rows[0][1], None, "books"), rows[0], (90, None), (91, "")]
    docs = make_dataframe(spark, [*rows, *edge_case_rows])
    labels = [(row[0], row[3]) for row in rows[:60]] * 2 + [
        (None, "web"),
        (70, None),
        (71, "other"),
        (999, "absent"),
    ]
    weights = {"web": 0, "books": 2, "absent": 5}
    classifier = fit_domain_classifier(
        docs, spark.createDataFrame(labels, "doc_id bigint, domain string"), [*weights]
    )
    domain_posteriors(docs, classifier).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    plan = build_mixing_plan(docs, classifier, weights, size=66 / 82)
    mixed_rows = assert_columns_untouched(apply_plan(docs, plan), docs)
    sampled_rows = plan.where("n_copies > 0").collect()
    assert {row.doc_id: round(row.rate) for row in sampled_rows} == dict.fromkeys(
        [None, *range(0, 80, 4)], 3
    )
    copy_counts = {row.doc_id: row.n_copies for row in sampled_rows}
    assert Counter(row.doc_id for row in mixed_rows) == copy_counts | {
        0: 2 * copy_counts[0]
    }


def test_words_repeated_across_near_duplicates_do_not_become_markers(spark):
    near_duplicates = [
        alter_words(random_text("copied", 200), [position]) for position in range(100)
    ]
    toxic_texts = [
        f"{text} rudeword"
        for text in (*near_duplicates, *(random_text(seed, 200) for seed in range(20)))
    ]
    texts = [*toxic_texts, *(random_text(seed, 200) for seed in range(20, 220))]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"IF(id < {len(toxic_texts)}, 'rude', 'kind') AS domain"
    )
    classifier = fit_domain_classifier(
        make_dataframe(spark, enumerate(texts)), labels, ["kind", "rude"]
    )
    assert [
        row.feature for row in classifier.markers.collect() if any(row.weights)
    ] == ["rudeword"]


def test_plan_without_labels_keeps_one_copy_of_each_document_with_tokens(spark):
    docs = make_dataframe(spark, enumerate(EDGE_CASE_TEXTS))
    classifier = queries.fit_grade_classifier(
        docs, make_dataframe(spark, [], "labels").select("doc_id", "toxic", "quality")
    )
    plan = sorted(build_mixing_plan(docs, classifier, queries.GRADE_WEIGHTS).collect())
    assert [row.n_copies for row in plan] == [0, 0, 0, 1, 1, 1, 1, 1, 1]
    assert plan[-1].n_tokens == 200_000 and {row.domain for row in plan} == {"clean"}
