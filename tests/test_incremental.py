"""Incremental updates must match a full recompute while minimizing history scans."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from basketloom import Support
from basketloom.operators import incremental
from basketloom.operators.incremental import (
    mine_with_slack,
    model_from_rows,
    model_to_rows,
    update_model,
)
from basketloom.queries import maintenance, streams
from basketloom.runtime.workspace import carry_over
from basketloom.sources.inputs import read_table
from tests import brute_force as bf
from tests.helpers import (
    assert_rows_equal,
    create_baskets_df,
    collect_itemset_counts,
    create_df,
    random_lines,
    collect_rows,
)


@contextmanager
def counted_over_history():
    """Record the itemsets counted over the history, one list per update that scans it."""
    scans = []
    original_expand = incremental._widen
    original_carry_over = incremental.carry_over

    def expand_spy(*args):
        scans.append([])
        return original_expand(*args)

    def carry_over_spy(counts):
        materialized = original_carry_over(counts)
        scans[-1] += collect_itemset_counts(materialized)
        return materialized

    with patch.multiple(incremental, _widen=expand_spy, carry_over=carry_over_spy):
        yield scans


def mine_incrementally(spark, batches, min_support):
    """Mine the first batch, apply the rest in order, and return the itemsets counted per history scan."""
    support = Support(min_support)
    lines = list(batches[0])
    model = mine_with_slack(create_baskets_df(spark, lines), support)
    initial_itemsets = list(collect_itemset_counts(model.counted))
    with counted_over_history() as scans:
        for batch in batches[1:]:
            lines += batch
            restored_model = model_from_rows(carry_over(model_to_rows(model)), support)
            delta = create_baskets_df(spark, batch).withColumn("weight", F.lit(1))
            model = update_model(restored_model, delta, create_baskets_df(spark, lines))
            assert collect_itemset_counts(model.itemsets) == bf.itemsets(
                list(map(bf.tokens, lines)), min_support
            )
    assert (
        max(
            Counter(
                items for itemsets in [initial_itemsets, *scans] for items in itemsets
            ).values()
        )
        == 1
    )
    return scans


def test_ten_sample_batches_require_no_history_scan(spark, medium):
    table = read_table(spark, medium.folder, "transaction_lines")
    lines = [line for _, line in sorted(collect_rows(table))]
    batch_size = -(-len(lines) // 10)
    assert (
        mine_incrementally(
            spark, [lines[n * batch_size :][:batch_size] for n in range(10)], 0.092
        )
        == []
    )


def test_history_scan_counts_only_itemsets_with_newly_frequent_items(
    spark, either_join
):
    base_lines = random_lines(0, 200)
    drifted_lines = [f"{line} x y z" for line in base_lines]
    (counted_itemsets,) = mine_incrementally(
        spark, [base_lines * 3, drifted_lines, base_lines], 0.1
    )
    assert frozenset("xyz") in counted_itemsets and all(
        items & set("xyz") for items in counted_itemsets
    )


def test_item_becomes_frequent_again_without_history_scan(spark):
    batches = [["a b c", "alone", "d e"] * 20, ["d e"] * 200, ["a b c", "alone"] * 99]
    assert mine_incrementally(spark, batches, 0.2) == []


def test_near_threshold_itemset_becomes_frequent_without_history_scan(spark):
    assert (
        mine_incrementally(
            spark, [["a b c d"] * 16 + ["e"] * 84, ["a b c d"] * 10], 0.2
        )
        == []
    )


def test_expands_model_independently_per_group(spark):
    def create_store_baskets(rows):
        weighted_rows = [(store, line.split(), 1) for store, line in rows]
        return create_df(
            spark, weighted_rows, "store int, items array<string>, weight int"
        )

    initial = [
        (store, line) for store in (1, 2) for line in random_lines(store, 40, 4 * store)
    ]
    added = [(1, "5 6 7 new")] * 15 + [(3, "0 1 2")] * 3
    model = mine_with_slack(create_store_baskets(initial), Support(0.2), ["store"])
    itemsets = update_model(
        model, create_store_baskets(added), create_store_baskets(initial + added)
    ).itemsets
    expected = [
        (store, sorted(items), freq)
        for store in (1, 2, 3)
        for store_baskets in [
            [line.split() for row_store, line in initial + added if row_store == store]
        ]
        for items, freq in bf.itemsets(store_baskets, 0.2).items()
    ]
    assert_rows_equal(itemsets, expected)


@pytest.mark.parametrize(
    "query",
    [streams.stream_frequent_itemsets, maintenance.update_itemsets_after_changes],
)
def test_jobs_on_sample_tables_mine_once_without_history_scan(spark, medium, query):
    with patch.object(incremental, "mine", wraps=incremental.mine) as mine_spy:
        with counted_over_history() as scans:
            result = query(spark, medium.folder)
    assert (mine_spy.call_count, scans) == (1, [])
    assert_rows_equal(result, getattr(medium, query.__name__)())
