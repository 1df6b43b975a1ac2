from unittest.mock import patch

import pytest

from basketloom import (
    Recommender,
    association_rules,
    kept_rules,
    mine,
    prune_rules,
    recommend,
)
from basketloom.operators.recommend import complete_baskets
from basketloom.operators.rules import _beating_parents
from tests import examples
from tests.helpers import assert_rows_equal, create_baskets_df, create_df, collect_rules

CASCADE = ["1 2 3 4"] * 2 + ["1 2", "1 3", "2 3"] + ["1 4"] * 2 + ["2 5"] * 9
RULE_SCHEMA = "antecedent array<string>, consequent string, confidence double"


def test_kept_rules_match_worked_example(spark):
    model = mine(create_baskets_df(spark, examples.TRANSACTIONS), examples.SUPPORT)
    expected = {"41": 1, "31": 4 / 5, "32": 4 / 5, "21": 5 / 7, "12": 5 / 8}
    expected |= {"123": 3 / 5, "23": 4 / 7, "13": 4 / 8, "14": 3 / 8}
    assert collect_rules(kept_rules(model.itemsets)) == {
        (frozenset(rule[:-1]), rule[-1]): confidence
        for rule, confidence in expected.items()
    }


def test_rule_with_pruned_parent_is_dropped_despite_full_confidence(spark):
    rules_df = association_rules(
        mine(create_baskets_df(spark, CASCADE), 0.125).itemsets
    )
    all_rules = collect_rules(rules_df)
    retained_rules = collect_rules(prune_rules(rules_df))
    assert (len(all_rules), len(retained_rules)) == (30, 18)
    assert all_rules[frozenset("123"), "4"] == 1
    assert (frozenset("123"), "4") not in retained_rules


def test_shortest_rules_are_retained_without_parents(spark, either_join):
    pairs = [(list(antecedent), "z", 0.5) for antecedent in ("ab", "ac", "bc", "ad")]
    triples = [
        (list("abc"), "z", 1.5),
        (list("abd"), "z", 0.9),
        (list("abc"), "y", 0.9),
    ]
    assert_rows_equal(
        prune_rules(create_df(spark, pairs + triples, RULE_SCHEMA)), pairs + triples[:1]
    )


@pytest.mark.parametrize(
    ("lines", "support", "answers"),
    [
        pytest.param(CASCADE, 0.125, {"1 2 3": "5"}, id="pruning changes the answer"),
        pytest.param(
            ["1 9"] * 2 + ["1 10"] * 2 + ["9"],
            0.4,
            {"1": "9", "1 9": "10", "9 10": "1"},
            id="ties go to the smaller number",
        ),
        pytest.param(["1", "1", "2", "2"], 0.5, {"1": "0", "2": "0"}, id="no rules"),
    ],
)
def test_recommend_returns_expected_items(spark, lines, support, answers):
    result_df = recommend(
        create_baskets_df(spark, answers),
        mine(create_baskets_df(spark, lines), support).itemsets,
    )
    assert_rows_equal(result_df.drop("confidence"), enumerate(answers.values()))


def test_custom_fallback_marker_is_distinct_from_item_zero(spark):
    recommender = Recommender(
        create_df(spark, [(["1"], "0", 0.5)], RULE_SCHEMA), marker="none"
    )
    result_df = recommender.recommend(create_baskets_df(spark, ["1", "2"]), ["user_id"])
    assert_rows_equal(result_df, [(0, "0", 0.5), (1, "none", None)])


def test_complete_baskets_follows_chain_of_thirty_rules(spark):
    chain = [([str(step)], str(step + 1), 4, 5) for step in range(30)] + [
        (["30"], "weak", 79, 100)
    ]
    schema = (
        "antecedent array<string>, consequent string, freq long, antecedent_freq long"
    )
    added_df = complete_baskets(
        create_baskets_df(spark, ["0"]), create_df(spark, chain, schema), 0.8
    )
    assert_rows_equal(added_df, [(0, str(step), step) for step in range(1, 31)])


def test_pruning_stops_at_first_empty_level(spark):
    rules_df = create_df(
        spark, [(list("abcdefgh"[:n]), "z", 0.5) for n in range(1, 9)], RULE_SCHEMA
    )
    with patch(
        "basketloom.operators.rules._beating_parents", wraps=_beating_parents
    ) as prune_level_spy:
        assert_rows_equal(prune_rules(rules_df), [(["a"], "z", 0.5)])
    assert prune_level_spy.call_count == 1
