"""Corpus pipeline tests. The toxic text and benchmark questions are synthetic."""

import pyarrow.parquet as pq

import corpus_pipeline
from basketloom.llm import queries
from basketloom.llm.inputs import SCHEMAS
from basketloom.runtime.workspace import carry_over
from tests.helpers import create_arrow_table, assert_rows_equal, create_df, collect_rows
from tests.llm.texts import (
    FULL_DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)


def write_tables(directory, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            create_arrow_table(tables.get(name, []), SCHEMAS[name]),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    passage = prose("passage", 20)
    question = prose("question", 25)
    texts = {n: prose(n, 60) for n in range(100)}
    toxic = {
        n: f"{prose(n, 30)} you stupid idiot {prose(-n, 30)}" for n in range(100, 130)
    }
    texts |= toxic | {
        200: texts[0].upper(),
        201: f"{prose(201, 40)} {passage}",
        202: f"{passage} {prose(202, 40)}",
        203: passage,
        204: f"{prose(204, 40)} {question}",
        205: None,
        206: "",
        207: prose(207, 60_000),
        None: prose("no id", 60),
    }
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    labels = [(n, None, int(n in toxic)) for n in range(130)]
    input_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])

    docs = with_clashing_columns(spark, [*rows, rows[1]], FULL_DOCS_SCHEMA)
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [200, 206], [203], [204], []]
    ):
        assert docs.dtypes == input_dtypes
        docs = carry_over(stage(spark, docs, input_dir))
        remaining_ids -= set(dropped_ids)
        assert {n for (n,) in collect_rows(docs.select("doc_id"))} == remaining_ids

    texts[202] = prose(202, 40)
    expected = [(n, texts[n], texts[n] and len(texts[n]), True) for n in remaining_ids]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars", "round_trip"), expected)
    assert_clashing_columns_survive(docs.toArrow())


def test_drops_documents_whose_original_text_is_contaminated(spark, tmp_path):
    opening = prose("opening", 10)
    ending = prose("ending", 12)
    prefix = prose("lead", 5)
    question = f"{opening} {ending}"
    texts = [
        f"{prose(0, 60)} {prefix} {opening}",
        f"{prose(1, 60)} {prefix} {question} the answer is here",
        f"{prose(2, 60)} {question} the answer again",
        f"{prose(3, 60)} {prefix} {opening} {prose(4, 9)}",
    ]
    documents = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    input_dir = write_tables(tmp_path, documents=documents, benchmark=[(1, question)])

    flagged = queries.benchmark_leaks(spark, input_dir).filter("contaminated")
    assert_rows_equal(flagged.select("doc_id"), [(1,), (2,)])
    expected = [(0, texts[0]), (3, f"{prose(3, 60)} {prose(4, 9)}")]
    assert_rows_equal(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "text"), expected
    )


def test_drop_toxic_keeps_all_rows_when_all_labels_are_toxic(spark, tmp_path):
    rows = [(n, prose(n, 20), "en", "web", 0) for n in range(20)]
    input_dir = write_tables(tmp_path, labels=[(n, None, 1) for n in range(10)])
    assert_rows_equal(
        corpus_pipeline.drop_toxic(
            spark, create_df(spark, rows, FULL_DOCS_SCHEMA), input_dir
        ),
        rows,
    )


def test_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert_rows_equal(result, [])
    assert "token_ids" in result.columns
