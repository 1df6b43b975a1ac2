from unittest.mock import patch

import pytest

from basketloom import Support, frequent_pairs
from basketloom.operators import pairs, similarity
from basketloom.queries import rules
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, create_baskets_df, random_lines


@pytest.mark.parametrize("min_count", [1, 2, 5])
def test_pair_counts_are_exact_for_long_baskets(spark, monkeypatch, min_count):
    monkeypatch.setattr(pairs, "TILE", 4)
    lines = random_lines(3, 25, n_items=30, longest=25)
    lines += lines[:3]
    baskets = [bf.tokens(line) for line in lines]
    item_counts = bf.count_baskets_per_item(baskets)
    expected = [
        (a, b, freq, item_counts[a], item_counts[b], len(lines))
        for (a, b), freq in bf.count_pairs(baskets).items()
        if freq >= min_count
    ]
    assert_rows_equal(
        frequent_pairs(create_baskets_df(spark, lines), Support(floor=min_count)),
        expected,
    )


def test_basket_with_five_billion_pairs_is_not_exploded(spark):
    items = [f"{i:06d}" for i in range(100_000)]
    item_pairs = list(zip(items[::2], items[1::2]))
    baskets_df = create_baskets_df(spark, [" ".join(items), *map(" ".join, item_pairs)])
    counts_df = frequent_pairs(baskets_df, Support(floor=2)).select(
        "item_a", "item_b", "freq"
    )
    assert_rows_equal(counts_df, [(*pair, 2) for pair in item_pairs])


def test_similarity_join_prunes_candidate_pairs_without_false_negatives(spark, medium):
    with patch.object(
        similarity, "pairs_across", wraps=pairs.pairs_across
    ) as pairs_across_spy:
        assert_rows_equal(
            rules.approx_similar_items(spark, medium.folder),
            medium.approx_similar_items(),
        )

    counts = bf.count_baskets_per_item(medium.baskets)
    n_unfiltered = sum(
        n for (a, b), n in medium.line_pairs.items() if min(counts[a], counts[b]) >= 5
    )
    assert (
        pairs.pairs_across(*pairs_across_spy.call_args.args).count() < n_unfiltered / 3
    )
