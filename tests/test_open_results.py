"""Test approximate and ML queries against their error bounds and quality thresholds."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketloom.learning import topics
from basketloom.learning.features import ItemVectorizer
from basketloom.learning.neighbours import nearest_neighbours, search_neighbours
from basketloom.learning.tastes import recommend_for_shoppers
from basketloom.operators import variants
from basketloom.queries import common, itemsets, learned, streams, tills
from tests import brute_force as bf
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import assert_rows_equal, create_baskets_df, create_df, collect_rows

JUNE = datetime(2025, 6, 1)


def test_sampled_itemsets_are_exact_for_small_input(spark, awkward):
    n = len(awkward.baskets)
    model = bf.mine_frequent_itemsets(awkward.baskets, bf.exact_min_count(0.092, n))
    expected = [(bf.text(items), len(items), freq / n) for items, freq in model.items()]
    assert_rows_equal(itemsets.sampled_itemsets(spark, awkward.folder), expected)


def test_sampled_supports_are_within_error_bound(spark, medium):
    max_error, n = 0.04, len(medium.baskets)
    baskets_df = common.transactions(spark, medium.folder)
    sampled_df = variants.mine_sampled_itemsets(
        baskets_df, "txn_id", 0.15, max_error, risk=1e-4
    )
    estimates = {
        frozenset(items): estimate for items, estimate in collect_rows(sampled_df)
    }

    assert set(
        bf.mine_frequent_itemsets(medium.baskets, (0.15 + max_error) * n)
    ) <= set(estimates)
    errors = [
        abs(estimate - medium.holders.count(items) / n)
        for items, estimate in estimates.items()
    ]
    assert 0 < max(errors) <= max_error


def test_compressing_itemsets_are_selected_greedily_with_correct_savings(spark, small):
    code_table = sorted(
        collect_rows(itemsets.compressing_itemsets(spark, small.folder))
    )
    baskets = [set(basket) for basket in small.baskets]
    n_symbols = sum(map(len, baskets))
    for rank, itemset_text, n_uses, n_saved, n_remaining in code_table:
        assert n_remaining == n_symbols - sum(entry[3] for entry in code_table[:rank])
        index = bf.ItemBitmapIndex(baskets)
        assert n_saved == max(
            index.count(s) * (len(s) - 1) - len(s) - 1 for s in small.model
        )
        items = set(itemset_text.split(" "))
        covered = [basket for basket in baskets if items <= basket]
        assert (n_uses, n_saved) == (
            len(covered),
            len(covered) * (len(items) - 1) - len(items) - 1,
        )
        for basket in covered:
            basket -= items
    assert sum(entry[3] for entry in code_table) > 0.25 * n_symbols


def test_approx_item_reach_is_within_tolerance(spark, large):
    shoppers = defaultdict(list)
    for shopper, visits in large.visits.items():
        for paid_at, items in visits:
            for key in [
                (item, period)
                for item in items
                for period in (f"{paid_at:%Y-%m}", "all")
            ]:
                shoppers[key].append(shopper)

    rows = collect_rows(tills.approx_item_reach(spark, large.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(s)) for key, s in shoppers.items()
    )
    for item, period, _, estimate in rows:
        exact_reach = len(set(shoppers[item, period]))
        assert abs(estimate - exact_reach) <= max(2, 0.05 * exact_reach)


def test_heavy_hitter_counts_are_within_error_bounds(spark, large):
    exact_counts = bf.count_item_occurrences(large.baskets)
    total = exact_counts.total()
    rows = collect_rows(streams.stream_heavy_items(spark, large.folder))

    assert {item for item, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for item, estimate, total_tokens in rows:
        assert total_tokens == total
        assert exact_counts[item] >= 0.001 * total
        assert 0 <= exact_counts[item] - estimate <= 0.00025 * total


def test_recommendations_match_reported_model_version(spark, awkward):
    rows = collect_rows(streams.stream_recommend_with_refresh(spark, awkward.folder))
    assert sorted(row[0] for row in rows) == list(awkward.users)
    rows_by_version = bf.group_by_key(rows, lambda row: row[3:])
    assert sorted(version for version, _ in rows_by_version) == [1, 2, 3]
    assert max(n_lines for _, n_lines in rows_by_version) == len(awkward.baskets)
    for (_, n_lines), version_rows in rows_by_version.items():
        expected = awkward.user_answers(
            bf.prune(bf.rules(bf.itemsets(awkward.baskets[:n_lines])))
        )
        assert all(row[1:3] == expected[row[0]] for row in version_rows)


def test_reranker_meets_auc_and_calibration_thresholds_on_held_out_users(spark, medium):
    rows = collect_rows(learned.learned_rule_reranker(spark, medium.folder))
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in medium.match_rules()
    )

    held_out = [row for row in rows if row[0] % 5 == 0 and row[0] in medium.picks]
    labels = np.array([item in medium.picks[user] for user, item, _ in held_out])
    probabilities = pd.Series([row[2] for row in held_out])
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.65
    assert abs(probabilities.mean() - labels.mean()) <= 0.03


def test_held_out_labels_do_not_leak_into_reranker(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    picks = tables["user_picks"]
    tables["user_picks"] = [(user, item if user % 5 else "7") for user, item in picks]
    modified_df = learned.learned_rule_reranker(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        modified_df, collect_rows(learned.learned_rule_reranker(spark, awkward.folder))
    )


def bought(dataset, in_training):
    histories = {
        shopper: set().union(
            *(items for paid_at, items in visits if (paid_at < JUNE) == in_training)
        )
        for shopper, visits in dataset.visits.items()
    }
    return {shopper: items for shopper, items in histories.items() if items}


def validate_recommendation_lists(rows, histories):
    n_items = len(set().union(*histories.values()))
    recs_by_shopper = bf.group_by_key(sorted(rows), lambda row: row[0])
    assert set(recs_by_shopper) <= set(histories)
    for shopper, history in histories.items():
        ranks, items, scores = (
            [row[i] for row in recs_by_shopper[shopper]] for i in (1, 2, 3)
        )
        assert ranks == list(range(1, 1 + min(10, n_items - len(history))))
        assert len(set(items) - history) == len(items)
        assert scores == sorted(scores, reverse=True)
    return {
        shopper: {row[2] for row in recs} for shopper, recs in recs_by_shopper.items()
    }


def test_shopper_recommendations_are_competitive_with_popularity_baseline(spark, large):
    train = bought(large, in_training=True)
    held_out = bought(large, in_training=False)
    rows = collect_rows(learned.learned_shopper_recommendations(spark, large.folder))
    recs_by_shopper = validate_recommendation_lists(rows, train)

    buyer_counts = bf.count_item_occurrences(train.values())
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        shopper: set(
            [item for item in popular_items[: len(items) + 10] if item not in items][
                :10
            ]
        )
        for shopper, items in train.items()
    }
    hits, baseline_hits = (
        sum(
            not items.isdisjoint(held_out.get(shopper, ()))
            for shopper, items in recs.items()
        )
        for recs in (recs_by_shopper, baseline)
    )
    personalization_rate = np.mean(
        [recs_by_shopper[shopper] != baseline[shopper] for shopper in train]
    )
    assert hits >= 0.85 * baseline_hits
    assert personalization_rate >= 0.5


def test_held_out_purchases_do_not_leak_into_shopper_recommendations(
    spark, awkward, tmp_path
):
    rows = collect_rows(learned.learned_shopper_recommendations(spark, awkward.folder))
    validate_recommendation_lists(rows, bought(awkward, in_training=True))

    tables = generate_edge_case_tables()
    tables["basket_checkouts"] = [
        c for c in tables["basket_checkouts"] if c[2] and c[2] < JUNE
    ]
    tables["basket_scans"].reverse()
    modified_df = learned.learned_shopper_recommendations(
        spark, write_tables(tmp_path, tables)
    )
    assert_rows_equal(modified_df, rows)


def assert_nearest_neighbours(items, vectors, neighbours):
    cosine_sims = np.array(vectors) @ np.array(vectors).T
    assert np.diag(cosine_sims) == pytest.approx(1)
    np.fill_diagonal(cosine_sims, -2)
    neighbour_sims = cosine_sims[
        np.arange(len(items)), pd.Index(items).get_indexer(list(neighbours))
    ]
    assert neighbour_sims == pytest.approx(cosine_sims.max(axis=1))


def test_neighbours_tend_to_share_a_category(spark, large):
    rows = collect_rows(learned.learned_item_neighbours(spark, large.folder))
    items, vectors, neighbours, category_matches = zip(*rows)
    item_counts = bf.count_baskets_per_item(large.till.values())

    assert sorted(items) == sorted(item for item, n in item_counts.items() if n >= 20)
    assert set(map(len, vectors)) == {32}
    assert_nearest_neighbours(items, vectors, neighbours)
    for item, neighbour, is_match in zip(items, neighbours, category_matches):
        category = large.categories.get(item)
        other_category = large.categories.get(neighbour)
        assert is_match == (
            None if None in (category, other_category) else category == other_category
        )
    assert category_matches.count(True) >= category_matches.count(False)


def test_nearest_neighbours_searches_across_cells_and_handles_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("basketloom.learning.neighbours.BLOCK_ITEMS", 8)
    vectors = np.random.default_rng(0).normal(size=(150, 4))
    vectors[:50] = vectors[0]
    rows = [
        (str(n), list(vector / np.linalg.norm(vector)))
        for n, vector in enumerate(vectors)
    ]
    schema = "item string, vector array<double>"

    assert_nearest_neighbours(
        *zip(*collect_rows(nearest_neighbours(create_df(spark, rows, schema))))
    )
    assert_rows_equal(
        nearest_neighbours(create_df(spark, rows[:1], schema)), [(*rows[0], None)]
    )
    assert_rows_equal(nearest_neighbours(create_df(spark, [], schema)), [])


def test_neighbour_search_scales_subquadratically(spark):
    def count_comparisons(n_items):
        # Fix the cluster size at 40 items so that a larger catalog has more clusters.
        rng = np.random.default_rng(0)
        vectors = np.repeat(rng.normal(size=(n_items // 40, 32)), 40, axis=0)
        vectors += 0.15 * rng.normal(size=vectors.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = zip(map(str, range(n_items)), vectors.tolist())
        neighbours_df = search_neighbours(
            create_df(spark, rows, "item string, vector array<double>")
        )
        *columns, comparison_counts = zip(*collect_rows(neighbours_df))
        assert_nearest_neighbours(*columns)
        return sum(comparison_counts)

    small_count = count_comparisons(500)
    large_count = count_comparisons(4_000)
    assert large_count < 8**1.6 * small_count and large_count < 0.15 * 4_000**2


def test_segmentation_clusters_similar_baskets(spark, medium):
    rows = collect_rows(learned.learned_basket_segments(spark, medium.folder))
    txn_ids, segment_ids, n_known = zip(*sorted(rows))
    known_items = [medium.known(basket) for basket in medium.baskets]
    assert list(txn_ids) == list(medium.transactions)
    assert list(n_known) == list(map(len, known_items))
    assert set(segment_ids) <= set(range(8))
    assert len(set(zip(known_items, segment_ids))) == len(set(known_items))

    features = pd.DataFrame(
        [[float(item in items) for item in medium.ranks] for items in known_items]
    )
    squared_errors = (
        features - features.groupby(np.array(segment_ids)).transform("mean")
    ) ** 2
    sse_ratio = (
        squared_errors.to_numpy().sum()
        / ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert sse_ratio <= 0.85


def test_fewer_baskets_than_segments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"transaction_lines": enumerate(["a b", "b a", "a c"])}
    )
    rows = sorted(collect_rows(learned.learned_basket_segments(spark, data_dir)))
    assert rows[0][1] == rows[1][1] != rows[2][1]


@pytest.mark.parametrize(
    "owned", [{1: {"a"}}, {1: {"a"}, 2: {"a", "b"}, -(2**40): {"c"}}]
)
def test_fewer_shoppers_than_preference_clusters(spark, owned):
    rows = [(shopper, item) for shopper, items in owned.items() for item in items]
    purchases_df = create_df(spark, rows, "shopper_id long, item string")
    validate_recommendation_lists(
        collect_rows(recommend_for_shoppers(purchases_df, 10)), owned
    )


def test_topic_model_recovers_disjoint_topics(spark, tmp_path):
    rng = np.random.default_rng(0)
    lines = [
        " ".join(f"{'abc'[n % 3]}{k}" for k in rng.permutation(9)[:7])
        for n in range(900)
    ]
    data_dir = write_tables(
        tmp_path, {"transaction_lines": enumerate([*lines, "stranger"])}
    )
    mixtures = bf.group_by_key(
        collect_rows(learned.learned_basket_topics(spark, data_dir)), lambda row: row[0]
    )

    assert sorted(mixtures) == list(range(901))
    assert [
        sum(row[2] for row in mixture) for mixture in mixtures.values()
    ] == pytest.approx([1] * 901)
    assert (
        len({row[2] for row in mixtures.pop(900)}) > 1
    ), "an item seen once is part of the model"
    for txn_id, mixture in mixtures.items():
        top_items = max(mixture, key=lambda row: row[2])[3].split()
        assert {item[0] for item in top_items} == {"abc"[txn_id % 3]}


def test_topic_model_trains_on_every_basket(spark, monkeypatch):
    monkeypatch.setattr(topics, "PASSES", 1)
    baskets_df = create_baskets_df(spark, [f"own{i}" for i in range(20_000)])
    item_weights_df = topics.fit_basket_topics(baskets_df, "user_id", n_topics=10).items
    assert [
        sum(weights) for _, weights in collect_rows(item_weights_df)
    ] == pytest.approx([1] * 20_000)


def test_topics_are_distinct_on_sample_data(spark, medium):
    mixtures_df = learned.learned_basket_topics(spark, medium.folder)
    topic_items = [
        set(line.split())
        for (line,) in collect_rows(mixtures_df.select("top_items").distinct())
    ]
    assert len(topic_items) == 12 and len(set().union(*topic_items)) >= 30


def test_vectorizer_has_no_feature_collisions_with_70000_items(spark):
    items_df = spark.range(70_000).select(F.col("id").cast("string").alias("item"))
    full_basket_df = create_baskets_df(spark, [" ".join(map(str, range(70_000)))])
    assert (
        ItemVectorizer(items_df)
        .transform(full_basket_df)
        .first()
        .features.numNonzeros()
        == 70_000
    )
