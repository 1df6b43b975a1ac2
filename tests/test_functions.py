import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least
from basketloom.functions.tokens import item_sort_keys, tokenize
from basketloom.operators.support import Support
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, create_df, collect_rows

EDGE_CASE_CHARS = "a1 \t\x0b\x0c\x00\x1a\x1f\x7f\x85\xa0\N{LINE SEPARATOR}\N{EM SPACE}"


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=8), min_size=30, max_size=30))
def test_tokenize_splits_only_on_ascii_whitespace(spark, lines):
    df = create_df(spark, [(line,) for line in lines], "line string")
    assert_rows_equal(
        df.select("line", tokenize("line")), [(line, bf.tokens(line)) for line in lines]
    )


def test_integers_sort_numerically_before_other_items(spark):
    expected = ["-3", "+7", "007", "7", "9", "10", "9223372036854775807"]
    expected += ["", "1.0", "5\x01", "5\x85", "9223372036854775808", "DEP", "dep"]
    items = create_df(spark, [(item,) for item in reversed(expected)], "item string")
    assert collect_rows(items.orderBy(*item_sort_keys("item"))) == [
        (item,) for item in expected
    ]


def test_ratios_are_compared_without_rounding(spark):
    n = 10**18
    counts = create_df(
        spark, [(3 * n, 5 * n), (3 * n - 1, 5 * n)], "part long, whole long"
    )
    assert collect_rows(counts.select(ratio_at_least("part", "whole", 0.6))) == [
        (True,),
        (False,),
    ]


@pytest.mark.parametrize(
    ("support", "min_count"),
    [(Support(0.07), 8), (Support(0.07, exact=True), 7), (Support(0.01, floor=5), 5)],
)
def test_min_count_for_100_baskets(spark, support, min_count):
    assert spark.range(1).select(support.min_count(F.lit(100))).first()[0] == min_count


@pytest.mark.parametrize("share", [-0.1, 1.5, float("nan")])
def test_rejects_support_outside_zero_to_one(share):
    with pytest.raises(ValueError, match="within 0 to 1"):
        Support(share)
