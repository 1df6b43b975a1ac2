import random
from itertools import combinations

import pytest

from basketloom.operators.shrinking import serving_rules
from basketloom.plans.serving import serve_from_pruned_rules
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, create_baskets_df, create_df

ITEMS = "abcdefg"
BASKETS = [frozenset(items) for size in range(8) for items in combinations(ITEMS, size)]
RULE_SCHEMA = "antecedent array<string>, consequent string, confidence double"


def random_rules(seed):
    rng = random.Random(seed)
    samples = (rng.sample(ITEMS, rng.randint(2, 4)) for _ in range(60))
    return {
        (frozenset(antecedent), consequent): rng.randint(1, 5) / 5
        for consequent, *antecedent in samples
    }


def test_serves_exactly_the_rules_that_rank_first_for_some_basket(
    spark, either_join, tmp_path
):
    rule_set = random_rules(0)
    ranked = bf.sort_rules_by_priority(rule_set)
    rules_df = create_df(
        spark,
        [(sorted(antecedent), *rest) for antecedent, *rest in reversed(ranked)],
        RULE_SCHEMA,
    )
    users_df = create_baskets_df(spark, map(" ".join, BASKETS))
    report_df = serve_from_pruned_rules(rules_df, users_df, str(tmp_path))

    top_rules = [
        matches[0] if matches else None for matches in bf.matches(BASKETS, rule_set)
    ]
    serving_ranks = {
        rule: n for n, rule in enumerate(rule for rule in ranked if rule in top_rules)
    }
    assert 5 < len(serving_ranks) < len(ranked) - 5
    expected_report = [
        (n, serving_ranks.get(rule), top_rules.count(rule))
        for n, rule in enumerate(ranked)
    ]
    assert_rows_equal(
        report_df.select("rule_no", "serving_no", "n_users"), expected_report
    )
    expected_recs = [
        (n, rule[1] if rule else "0", serving_ranks.get(rule))
        for n, rule in enumerate(top_rules)
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answers"), expected_recs)


@pytest.mark.parametrize(("shortcut_at", "n_served"), [(0, 7), (5, 7), (6, 6)])
def test_transitive_rule_is_pruned_only_when_entire_chain_outranks_it(
    spark, shortcut_at, n_served
):
    chain = [
        ([antecedent], consequent) for antecedent, consequent in zip(ITEMS, ITEMS[1:])
    ]
    chain.insert(shortcut_at, (["a"], "g"))
    schema = "antecedent array<string>, consequent string, rule_no long"
    ranked_rules_df = create_df(
        spark, [(*rule, n) for n, rule in enumerate(chain)], schema
    )
    assert serving_rules(ranked_rules_df).count() == n_served


def test_empty_rule_set_returns_fallback_marker(spark, tmp_path):
    users_df = create_baskets_df(spark, ["a"])
    assert_rows_equal(
        serve_from_pruned_rules(
            create_df(spark, [], RULE_SCHEMA), users_df, str(tmp_path)
        ),
        [],
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answers"), [(0, "0", None)])
