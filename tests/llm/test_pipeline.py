import re

import pytest

import corpus_pipeline
from skyquilt.jobs import discover_jobs
from skyquilt.llm import queries
from skyquilt.workspace import checkpoint_as_parquet
from tests.llm.corpora import (
    LONG_TEXT,
    assert_columns_untouched,
    make_dataframe,
    random_text,
    alter_words,
    write_corpus,
)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    clean_rows = [(doc_id, random_text(doc_id, 80), "aa") for doc_id in range(60)] + [
        (60, LONG_TEXT),
        (None, random_text(61, 80)),
    ]
    toxic_rows = [
        (doc_id, f"{random_text(doc_id, 80)} rudeword", "aa")
        for doc_id in range(70, 100)
    ]
    # The password below is a dummy test value.
    rejects_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12 34")],
        "near_duplicates": [
            clean_rows[0],
            (110, clean_rows[1][1]),
            (111, alter_words(clean_rows[2][1], [0])),
        ],
        "decontamination": [(120, f"{random_text(120, 40)} {benchmark_text}")],
    }
    rows = [
        *clean_rows,
        *toxic_rows,
        (130, f"{random_text(130, 80)} password=not-a-real-one"),
    ]
    labels = [(doc_id, 1, int(doc_id >= 70)) for doc_id in range(0, 100, 2)]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)], labels=labels)

    docs = input_docs = make_dataframe(
        spark,
        [*rows, *(row for rejects in rejects_by_stage.values() for row in rejects)],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        retained_rows = assert_columns_untouched(
            docs := checkpoint_as_parquet(stage(spark, docs, data_dir)), input_docs
        )
        rejects_by_stage.pop(name, None)
        expected = [
            *rows,
            *(row for rejects in rejects_by_stage.values() for row in rejects),
        ]
        assert sorted(str(row.doc_id) for row in retained_rows) == sorted(
            str(row[0]) for row in expected
        )
    assert {row.text for row in retained_rows} - {row[1] for row in rows} == {
        f"{random_text(130, 80)} password=[REDACTED]"
    }

    short_docs = docs.filter("doc_id IS DISTINCT FROM 60")
    mixed_rows = assert_columns_untouched(
        corpus_pipeline.STAGES[-1][1](spark, short_docs, data_dir), input_docs
    )
    assert {row.doc_id for row in mixed_rows} >= {None, 130, *range(60)}
    assert sum("rudeword" in row.text for row in mixed_rows) < len(toxic_rows) / 3


@pytest.mark.parametrize(
    "query",
    [*discover_jobs(queries).values(), corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_input_tables_produce_no_rows(spark, tmp_path, capsys, query):
    result = query(spark, write_corpus(tmp_path))
    result.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )
    assert result.collect() == []
