from datetime import datetime

import pytest

from basketloom.operators import graph, pairs, sequences
from basketloom.operators.support import Support
from basketloom.queries import tills
from tests.helpers import assert_rows_equal, create_df, collect_rows


def test_long_path_graph_forms_single_community(spark):
    nodes = [f"{number:03d}" for number in range(300)]
    edges = create_df(
        spark, [*zip(nodes, nodes[1:]), ("x", "y")], "item_a string, item_b string"
    )
    expected = [(node, "000", 300) for node in nodes] + [("x", "x", 2), ("y", "x", 2)]
    assert_rows_equal(graph.item_communities(edges), expected)


def test_centrality_converges_on_star_graph_despite_oscillation(spark):
    baskets = create_df(
        spark, [(["a", "hub"],), (["b", "hub"],), (["alone"],)], "items array<string>"
    )
    hub_score = 0.05 * (1 + 2 * 0.85) / (1 - 0.85**2)
    leaf_score = pytest.approx((1 - hub_score) / 2)
    actual = sorted(collect_rows(graph.compute_item_centrality(baskets)))
    assert actual == [
        ("a", leaf_score, 1),
        ("b", leaf_score, 1),
        ("hub", pytest.approx(hub_score), 2),
    ]


def test_long_basket_threshold_does_not_affect_centrality(spark, monkeypatch):
    baskets = create_df(
        spark, [(list("abcde"),), (list("ab"),), (list("ef"),)], "items array<string>"
    )
    baseline = collect_rows(graph.compute_item_centrality(baskets))
    monkeypatch.setattr(graph, "LONG_BASKET", 2)
    assert_rows_equal(graph.compute_item_centrality(baskets), baseline)


def test_salting_skewed_shoppers_does_not_affect_sequences(spark, awkward, monkeypatch):
    monkeypatch.setattr(sequences, "PURCHASES_PER_SALT", 2)
    monkeypatch.setattr(sequences, "ITEMS_PER_PART", 2)
    assert_rows_equal(
        tills.purchase_sequences(spark, awkward.folder), awkward.purchase_sequences()
    )


def test_tiling_large_visits_does_not_affect_rules(spark, awkward, monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 3)
    monkeypatch.setattr(sequences, "TILE", 3)
    assert_rows_equal(
        tills.next_visit_rules(spark, awkward.folder), awkward.next_visit_rules()
    )


def test_mines_20_step_sequence(spark):
    days = [datetime(2025, 1, day) for day in range(1, 21)]
    schema = "shopper_id long, item string, paid_at timestamp_ntz"
    purchases = create_df(spark, [(1, "bag", day) for day in days], schema)
    actual = sequences.purchase_sequences(purchases, Support(1))
    assert_rows_equal(actual, [(["bag"] * n_steps, 1) for n_steps in range(2, 21)])
