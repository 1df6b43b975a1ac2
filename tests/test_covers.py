from basketloom.operators.covers import select_compressing_itemsets
from tests.costs import baskets_counted
from tests.helpers import assert_rows_equal, create_df

SCHEMA = "items array<string>"


def test_recounts_only_baskets_covered_by_selected_itemset(spark):
    itemsets = [([f"a{n:02d}", f"b{n:02d}"],) for n in range(50)]
    baskets = create_df(spark, itemsets * 5, SCHEMA)
    candidates = create_df(spark, itemsets * 2, SCHEMA)
    with baskets_counted() as basket_counts:
        selected = select_compressing_itemsets(baskets, candidates, n_picks=3)
    assert_rows_equal(
        selected, [(n + 1, *itemsets[n], 5, 2, 498 - 2 * n) for n in range(3)]
    )
    assert basket_counts == [50, 1, 1]


def test_selects_nothing_without_eligible_candidates(spark):
    baskets = create_df(spark, [(["a"],)], SCHEMA)
    assert_rows_equal(select_compressing_itemsets(baskets, baskets, n_picks=3), [])
