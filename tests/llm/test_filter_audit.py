import re
from collections import Counter
from importlib.resources import files
from itertools import permutations
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import filter_audit, queries
from basketloom.llm.counting_bloom import CountingBloom
from basketloom.llm.filter_audit import audit_filters
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.texts import DOCS_SCHEMA, prose, with_clashing_columns, words

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ROWS = [
    (1, prose(1, 30), "web"),
    (2, prose(1, 30), "books"),
    (2, prose(1, 30), "books"),
    (0, prose(1, 30) + " ", "web"),
    (3, "again " * 30, "web"),
    (4, "again " * 30, None),
    (5, "LOUD & short", ""),
    (5, prose(5, 30), ""),
    (6, prose(6, 90_000) + " ^", "books"),
    (7, None, "web"),
    (8, "", "web"),
    (9, prose(9, 30), "untouched"),
    (9, prose(9, 30), "untouched"),
    (None, prose(1, 30), "web"),
    (None, prose(10, 30), "web"),
    (10, prose(10, 30), "web"),
    (11, "a a b b c c d d e e", "web"),
    (12, "É" * 48 + " A", "web"),
]
LABEL_ROWS = [
    (2, 1, 0),
    (2, 1, 1),
    (3, 0, 1),
    (5, 1, None),
    (7, None, None),
    (None, 1, 1),
    (99, 1, 1),
]


def filters():
    text = F.col("text")
    return {
        "short": filter_audit.too_short(text, 10),
        "repetitive": filter_audit.too_repetitive(text, 50),
        "loud": filter_audit.too_many_capitals(text, 2),
        "signs": filter_audit.contains_any(text, "^&]"),
    }


def get_failed_filters(doc_id, text):
    text = text or ""
    same_text_ids = [
        row_id
        for row_id, row_text, _ in ROWS
        if (row_text or "") == text and row_id is not None
    ]
    filter_results = {
        "short": len(words(text)) < 10,
        "repetitive": 2 * len(set(words(text))) < len(words(text)),
        "loud": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "signs": bool(set(text) & set("^&]")),
        "duplicate": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in filter_results.items() if failed}


def evaluate_filter_permutations():
    high_quality_ids, toxic_ids = (
        {row[0] for row in LABEL_ROWS if row[n] == 1} - {None} for n in (1, 2)
    )
    docs = [
        (doc_id, get_failed_filters(doc_id, text), source or "")
        for doc_id, text, source in ROWS
    ]
    steps, shapley = [], Counter()
    for group_key in {doc[2] for doc in docs}:
        group_docs = [doc for doc in docs if doc[2] == group_key]
        for order in permutations(
            ["short", "repetitive", "loud", "signs", "duplicate"]
        ):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                counts = [len(remaining), len(removed)]
                counts.append(sum(name in doc[1] for doc in group_docs) - len(removed))
                counts.append(sum(doc[1] == {name} for doc in group_docs))
                counts += [
                    sum(doc[0] in ids for doc in removed)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                steps.append((name, (group_key, " > ".join(order), step, *counts)))
                shapley[group_key, name] += len(removed)
    return [(*row, shapley[row[0], name]) for name, row in steps]


@pytest.mark.parametrize("counters_per_text", [0, 16])
def test_audit_matches_brute_force_permutations_on_edge_cases(
    spark, either_join, counters_per_text
):
    schema = f"{DOCS_WITH_SOURCE_SCHEMA}, part int, mask int, n_docs int"
    docs = with_clashing_columns(spark, [(*row, 0, 0, 0) for row in ROWS], schema)
    labels = create_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    audit = audit_filters(docs, filters(), labels, counters_per_text=counters_per_text)
    assert_rows_equal(audit.orders(), evaluate_filter_permutations())


def test_only_duplicate_candidates_are_shuffled(spark):
    text = F.when(F.col("id") < 1_000, "hot").otherwise(F.hex("id"))
    docs = (
        spark.range(4_000)
        .select("id", text, F.lit("web"))
        .toDF("doc_id", "text", "source")
    )
    find_candidates = filter_audit._suspect_texts
    with patch.object(filter_audit, "_suspect_texts", wraps=find_candidates) as spy:
        audit = audit_filters(docs, {})
    assert_rows_equal(audit.counts, [("web", 0, 3_001, 0, 0), ("web", 1, 999, 0, 0)])
    assert 1_000 <= find_candidates(*spy.call_args.args).count() < 1_060


def test_merged_bloom_filters_detect_duplicates_across_inputs(spark):
    def make_hashes(start, end):
        return spark.range(start, end).withColumn("hash", F.xxhash64("id"))

    left_bloom, right_bloom = (
        CountingBloom.of(make_hashes(n, n + 500), "hash", 1_000, 64) for n in (0, 490)
    )
    assert left_bloom.possible_repeats(make_hashes(0, 500), "hash").count() == 0
    candidates = left_bloom.merge(right_bloom).possible_repeats(
        make_hashes(0, 990), "hash"
    )
    assert_rows_equal(candidates.select("id"), [(n,) for n in range(490, 500)])
    with pytest.raises(ValueError, match="same size"):
        left_bloom.merge(CountingBloom.of(make_hashes(0, 1), "hash", 1, 64))


def test_mask_counts_are_additive(spark):
    def run_audit(rows):
        return audit_filters(
            create_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
            filters(),
            duplicate_filter=None,
        )

    assert_rows_equal(
        run_audit(ROWS[:7]).merge(run_audit(ROWS[7:])).counts,
        collect_rows(run_audit(ROWS).counts),
    )


def test_handles_empty_tables(spark):
    audit = audit_filters(
        create_df(spark, [], DOCS_WITH_SOURCE_SCHEMA),
        filters(),
        create_df(spark, [], LABELS_SCHEMA),
    )
    assert_rows_equal(audit.orders(), [])


def test_rejects_duplicate_filter_names(spark):
    with pytest.raises(ValueError, match="different names"):
        audit_filters(
            create_df(spark, [], DOCS_WITH_SOURCE_SCHEMA),
            filters(),
            duplicate_filter="short",
        )


def test_filter_orders_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        statement = files("basketloom.llm").joinpath("filter_orders.sql").read_text()
        expected = pa.table(connection.sql(statement))
    result = queries.filter_orders(spark, data_dir).toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(result, collect_rows(expected))
