from itertools import combinations, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from basketloom import Support, count_support, frequent_pairs, mine
from basketloom.operators import mining, search, top_k
from basketloom.operators.baskets import compact_baskets
from basketloom.operators.candidates import generate_candidates
from basketloom.operators.codebook import Codebook
from basketloom.operators.dictionary import (
    decode_itemsets,
    encode_baskets,
    filter_items,
)
from basketloom.operators.incremental import (
    model_from_rows,
    model_to_rows,
    update_model,
)
from basketloom.operators.revenue import mine_high_revenue_itemsets
from basketloom.operators.top_k import mine_top_k_itemsets
from basketloom.queries import common, rules
from tests import brute_force as bf
from tests import examples
from tests.helpers import (
    assert_rows_equal,
    create_baskets_df,
    collect_itemset_counts,
    create_df,
    jobs_run,
    random_lines,
    collect_rows,
)


def reference_itemsets(lines, support):
    return bf.itemsets([bf.tokens(line) for line in lines], support)


@pytest.mark.parametrize(
    ("lines", "support", "expected"),
    [
        pytest.param(
            ["1 1 1 2", "1 2", "2 3", "2 3", "7 7"],
            0.4,
            {"1": 4, "2": 4, "3": 2, "7": 2, "1 2": 2, "2 3": 2},
            id="single items count occurrences",
        ),
        pytest.param(
            ["", "  ", "\t1  2\t", "1 2"],
            0.5,
            {"": 2, "1": 2, "2": 2, "1 2": 2},
            id="a blank line is an item",
        ),
        pytest.param(
            ["1 2"] * 85 + ["1 3"] * 8 + ["1 4"] * 7,
            0.07,
            {"1": 100, "2": 85, "3": 8, "1 2": 85, "1 3": 8},
            id="the threshold is a double product",
        ),
        pytest.param(
            ["1 2", "3"], 0, {"1": 1, "2": 1, "3": 1, "1 2": 1}, id="no set of count 0"
        ),
        pytest.param([], 0.5, {}, id="no baskets"),
    ],
)
def test_support_counting_edge_cases(spark, lines, support, expected):
    actual = collect_itemset_counts(
        mine(create_baskets_df(spark, lines), support).itemsets
    )
    assert {bf.text(items): freq for items, freq in actual.items()} == expected


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 99), st.floats(0.02, 0.4), st.integers(0, 7))
def test_mining_matches_brute_force_for_any_partitioning(
    spark, seed, support, num_partitions
):
    lines = random_lines(seed, 60)
    model = mine(
        create_baskets_df(spark, lines), support, num_partitions=num_partitions
    )
    assert collect_itemset_counts(model.itemsets) == reference_itemsets(lines, support)


@pytest.mark.parametrize("sets_per_pass", [0, 150, 10**6])
def test_levels_per_pass_do_not_affect_results(spark, monkeypatch, sets_per_pass):
    monkeypatch.setattr(search, "SETS_PER_PASS", sets_per_pass)
    lines = random_lines(1, 20_000)
    assert collect_itemset_counts(
        mine(create_baskets_df(spark, lines), 0.001).itemsets
    ) == reference_itemsets(lines, 0.001)


def reference_candidates(frequent):
    singletons = [itemset for itemset in frequent if len(itemset) == 1]
    supersets = {
        itemset | singleton
        for itemset in frequent
        for singleton in singletons
        if not singleton <= itemset
    }
    return {
        candidate
        for candidate in supersets
        if all(candidate - {item} in frequent for item in candidate)
    }


def test_single_level_pass_counts_only_apriori_candidates(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(search, "SETS_PER_PASS", 0)
    lines = random_lines(3, 300, n_items=12, longest=10)
    frequent = reference_itemsets(lines, 0.04)
    model = mine(create_baskets_df(spark, lines), 0.04)
    assert collect_itemset_counts(model.itemsets) == frequent
    # Only observed pairs are generated, and the empty item from a blank line is never in a pair.
    expected = {items for items in reference_candidates(frequent) if "" not in items}
    assert set(collect_itemset_counts(model.counted)) == expected


def test_nearly_all_counted_itemsets_are_apriori_candidates_at_low_support(
    spark, medium
):
    model = mine(common.transactions(spark, medium.folder), 0.04)
    assert model.counted.count() < 1.1 * generate_candidates(model.itemsets).count()


def test_candidates_match_brute_force_for_mixed_sizes_and_groups(spark, either_join):
    # Drop every ninth itemset (except singletons) so that some itemsets are missing a subset.
    groups = [
        sorted(reference_itemsets(random_lines(n, 80), 0.03), key=sorted)
        for n in range(2)
    ]
    groups = [
        set(group) - {itemset for itemset in group[4::9] if len(itemset) > 1}
        for group in groups
    ]
    rows = [(n, sorted(items)) for n, group in enumerate(groups) for items in group]
    expected = [
        (n, sorted(items)) for n in (0, 1) for items in reference_candidates(groups[n])
    ]
    itemsets = create_df(spark, rows, "n int, items array<string>")
    assert_rows_equal(generate_candidates(itemsets, ["n"]), expected)


@pytest.mark.parametrize("n_partitions", [1, 12])
def test_merges_duplicate_baskets_across_partitions(spark, either_join, n_partitions):
    store_lines = [
        (0, "a b x"),
        (0, "b a a"),
        (1, "a b"),
        (0, "c b"),
        (0, "a x"),
        (0, ""),
    ]
    rows = [(store, line.split(), 10) for _ in range(12) for store, line in store_lines]
    baskets = create_df(spark, rows, "store int, items array<string>, paid int")
    codebook = Codebook(create_df(spark, "abc", "item string"), ["item"])
    merged = codebook.decode(
        codebook.shrink(baskets.repartition(n_partitions), ["store"], ["paid"])
    )
    expected = [
        (0, ["a", "b"], 24, 240),
        (1, ["a", "b"], 12, 120),
        (0, ["b", "c"], 12, 120),
    ]
    assert_rows_equal(merged, expected)


def test_rule_mining_runs_fewer_than_20_spark_jobs(spark, medium):
    with jobs_run(spark) as jobs:
        rules.association_rules(spark, medium.folder).toArrow()
    assert 0 < len(jobs) < 20


def test_task_retries_do_not_double_count(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lines = random_lines(2, 100)
    baskets = create_baskets_df(spark, lines)
    model = mine(baskets.mapInArrow(fail_once, baskets.schema), 0.1)
    assert collect_itemset_counts(model.itemsets) == reference_itemsets(lines, 0.1)


def test_handles_non_string_items_and_nulls(spark):
    baskets = create_df(
        spark, [([1, 2, None],), ([2, 1],), (None,), ([],)], "items array<int>"
    )
    model = mine(baskets, 0.5)
    assert_rows_equal(model.itemsets, [(["1"], 2), (["2"], 2), (["1", "2"], 2)])
    assert model.census.n_baskets == 4


def test_composed_levelwise_operators_match_mined_model(spark):
    baskets = create_baskets_df(spark, examples.TRANSACTIONS)
    model = mine(baskets, examples.SUPPORT)
    weighted = compact_baskets(filter_items(baskets, model.dictionary))
    pairs = frequent_pairs(weighted, Support(floor=3), weight="weight")
    pairs = pairs.select(F.array("item_a", "item_b").alias("items"), "freq")
    triples = count_support(weighted, generate_candidates(pairs), 3, weight="weight")

    assert generate_candidates(mining.to_singletons(model.frequent_items)).count() == 6
    assert collect_itemset_counts(pairs.union(triples)) == collect_itemset_counts(
        model.itemsets.filter("size(items) > 1")
    )


def test_encoding_preserves_all_baskets_and_round_trips_known_items(spark, either_join):
    dictionary = create_df(spark, [("b", 0), ("a", 1)], "item string, rank int")
    encoded = encode_baskets(
        create_baskets_df(spark, ["a x b a", "x", "a"]), dictionary
    )
    assert_rows_equal(encoded, [(0, [0, 1]), (1, []), (2, [1])])
    assert_rows_equal(
        decode_itemsets(encoded, dictionary), [(0, ["a", "b"]), (2, ["a"])]
    )


def updated(spark, initial, added, support):
    """Replace the last line with ``added``; return the updated itemsets and whether history was scanned."""
    model_rows = model_to_rows(mine(create_baskets_df(spark, initial), support))
    delta = create_baskets_df(spark, initial[-1:] + added).withColumn(
        "weight", F.when(F.col("user_id") == 0, -1).otherwise(1)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history = create_baskets_df(spark, initial[:-1] + added)
    restored_model = model_from_rows(model_rows, Support(support))
    model = update_model(
        restored_model, delta, history.mapInArrow(count_rows_read, history.schema)
    )
    return collect_itemset_counts(model.itemsets), rows_read.value > 0


@pytest.mark.parametrize(
    ("added", "reads_history"),
    [(["1 2"], False), (["4 5 6 2"] * 6, True)],
    ids=["small", "drift"],
)
def test_update_scans_history_only_when_negative_border_changes(
    spark, added, reads_history
):
    initial = examples.TRANSACTIONS
    support = examples.SUPPORT
    expected = reference_itemsets(initial[:-1] + added, support)
    assert updated(spark, initial, added, support) == (expected, reads_history)


def test_600_item_model_handles_unseen_pair_without_history_scan(spark):
    initial = [f"a{n} b{n} c{n}" for n in range(200)] * 5
    added = ["a1 a2"] * 4 + ["b7 stranger"]
    expected = reference_itemsets(initial[:-1] + added, 0.0035)
    assert expected[frozenset(["a1", "a2"])] == 4
    assert updated(spark, initial, added, 0.0035) == (expected, False)


def test_top_k_is_bounded_when_a_billion_itemsets_tie(spark):
    line = " ".join(f"{number:02d}" for number in range(30))
    top_itemsets = mine_top_k_itemsets(create_baskets_df(spark, [line] * 4), 3).orderBy(
        "place"
    )
    assert collect_rows(top_itemsets) == [
        (["00", "01", f"0{n + 1}"], 4, n) for n in (1, 2, 3)
    ]


def test_top_k_enumerates_only_required_ties_from_long_basket(spark):
    tokens = [f"x{number:04d}" for number in range(1_000)]
    top_itemsets = mine_top_k_itemsets(
        create_baskets_df(spark, ["1 2 3"] * 20 + [" ".join(tokens)]), 1_500
    )
    ties = ((list(items), 1) for items in islice(combinations(tokens, 3), 1_499))
    expected = [
        (*row, rank) for rank, row in enumerate([(["1", "2", "3"], 20), *ties], 1)
    ]
    assert_rows_equal(top_itemsets, expected)


def test_top_k_expands_search_when_initial_limit_is_too_low(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_FIRST_TRIPLES_PER_SET", 1)
    lines = random_lines(4, 80)
    itemsets = [
        (sorted(items), n)
        for items, n in reference_itemsets(lines, 0).items()
        if len(items) >= 3
    ]
    itemsets.sort(key=lambda row: (-row[1], len(row[0]), row[0]))
    expected = [(*row, rank) for rank, row in enumerate(itemsets[:40], 1)]
    assert_rows_equal(
        mine_top_k_itemsets(create_baskets_df(spark, lines), 40), expected
    )


def test_single_long_high_revenue_basket_generates_no_candidates(spark):
    sales = [(n, item, 100) for n in range(10) for item in "ab"]
    sales += [(99, f"x{number}", 1) for number in range(50_000)]
    sales = create_df(spark, sales, "basket_id long, item string, amount long")
    expected = [(["a"], 10, 1_000), (["b"], 10, 1_000), (["a", "b"], 10, 2_000)]
    assert_rows_equal(
        mine_high_revenue_itemsets(sales, min_share=0.01, min_baskets=5), expected
    )
