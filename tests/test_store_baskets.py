from unittest.mock import patch

import pytest

from basketloom.operators.mining import mine_rows
from basketloom.queries import tills
from tests.costs import checkpoints, rows_shuffled
from tests.helpers import assert_rows_equal, create_df


def test_only_one_shuffle_exceeds_frequent_item_and_basket_row_count(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scans_df = spark.range(4_000, numPartitions=2).selectExpr(
        "1L as store_id",
        "id div 20 as basket_id",
        "string(if(id % 20 = 0, -1, id)) as item",
    )

    def count_shuffled_basket_rows(source_df, checkpoint_df):
        return (
            rows_shuffled(source_df, checkpoint_df)
            if "basket_id" in checkpoint_df.columns
            else 0
        )

    with (
        patch.object(tills, "scans", return_value=scans_df),
        checkpoints(spark, count_shuffled_basket_rows) as shuffled_row_counts,
    ):
        result_df = tills.recommend_per_store(spark, "")
    assert [n for n in shuffled_row_counts if n > 400] == [4_000]
    assert_rows_equal(result_df, [(1, basket, "0", None) for basket in range(200)])


@pytest.mark.parametrize("scattered", [False, True])
def test_handles_nulls_duplicates_and_baskets_of_infrequent_items(
    spark, either_join, scattered
):
    rows = [(1, basket, item) for basket in (1, 2, None) for item in ("a", "")] * 2
    rows += [(1, 3, "rare"), (1, 4, None), (2, 1, "a"), (None, 1, "a")]
    rows = create_df(spark, rows, "store long, basket long, item string").distinct()
    model, baskets_df = mine_rows(rows, "basket", 0.5, ["store"], scattered)

    expected_baskets = [(1, basket, ["", "a"]) for basket in (1, 2, None)]
    expected_baskets += [(1, 3, []), (1, 4, []), (2, 1, ["a"]), (None, 1, [])]
    assert_rows_equal(
        baskets_df.selectExpr("store", "basket", "sort_array(items)"), expected_baskets
    )
    assert_rows_equal(model.census.totals, [(1, 5), (2, 1), (None, 1)])
    expected_itemsets = [(1, [""], 3), (1, ["a"], 3), (1, ["", "a"], 3), (2, ["a"], 1)]
    assert_rows_equal(
        model.itemsets.select("store", "items", "freq"), expected_itemsets
    )


def test_empty_input_returns_no_baskets(spark):
    empty_df = create_df(spark, [], "store long, basket long, item string").distinct()
    model, baskets_df = mine_rows(empty_df, "basket", 0.5, ["store"], scattered=True)
    assert baskets_df.isEmpty() and model.itemsets.isEmpty()
