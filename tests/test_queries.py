"""Test each exact query against a brute-force reference and its SQL equivalent, if it has one."""

from importlib import import_module

import pytest

from basketloom.queries.catalog import get_all_queries
from tests.awkward_tables import write_tables
from tests.expected import ExpectedResults
from tests.helpers import assert_rows_equal, collect_rows, run_sql

QUERIES = get_all_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if hasattr(ExpectedResults, name)]


def check(spark, dataset, query_name):
    query = QUERIES[query_name]
    result = query(spark, dataset.folder).toArrow()
    assert_rows_equal(result, getattr(dataset, query_name)())

    sql_module = import_module(query.__module__.replace(".queries.", ".queries.sql."))
    if sql := getattr(sql_module, query_name.upper(), None):
        sql_result = run_sql(sql, dataset.folder)
        assert result.column_names == sql_result.column_names
        assert result.schema.types == sql_result.schema.types
        assert_rows_equal(result, collect_rows(sql_result))


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_on_edge_case_tables(spark, awkward, name):
    check(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "mine_and_recommend_files",
        "model_drift",
        "pruning_effect",
        "recommend_held_out_orders",
        "purchase_sequences",
        "repair_saved_model",
        "retrain_and_promote_model",
    ],
)
def test_query_on_sample_tables(spark, small, name):
    check(spark, small, name)


@pytest.mark.parametrize(
    "name",
    [
        "recommend_in_stock",
        "recommend_per_store",
        "basket_outlier_scores",
        "item_communities",
    ],
)
def test_query_with_broadcast_joins_disabled(spark, awkward, no_broadcasts, name):
    check(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "support_sweep",
        "mining_summary",
        "cross_validate_recommender",
        "validate_input_lines",
    ],
)
def test_reports_return_rows_for_empty_tables(spark, tmp_path, name):
    check(spark, ExpectedResults(write_tables(tmp_path, {})), name)
