import numpy as np
import pytest

from basketloom.learning import topics
from tests.costs import checkpoints, rows_shuffled
from tests.helpers import create_baskets_df, create_df, random_lines, collect_rows

SCHEMA = "id long, items array<string>"


def test_large_model_is_not_shuffled_once_per_basket(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(topics, "PASSES", 1)
    baskets_df = create_baskets_df(spark, random_lines(0, 2_000))
    with checkpoints(spark, rows_shuffled) as shuffle_row_counts:
        topics.fit_basket_topics(baskets_df, "user_id", n_topics=3)
    assert 0 < max(shuffle_row_counts) < 200


def test_multi_block_pass_matches_reference_em_step(spark, monkeypatch):
    monkeypatch.setattr("basketloom.learning.blocks.BLOCK_ENTRIES", 12)
    monkeypatch.setattr("basketloom.learning.blocks.BLOCK_ITEMS", 4)
    baskets = [line.split() for line in random_lines(1, 16)] + [
        list("abcdef"),
        [],
        None,
        [None],
    ]
    baskets_df = create_df(spark, enumerate(baskets), SCHEMA)

    def run_reference_em_step(weights):
        topic_totals = sum(weights.values()) + 0.001 * len(weights)
        updated_weights, mixtures = dict.fromkeys(weights, 0), []
        for basket in baskets:
            mixture = np.ones(3)
            for _ in range(12):
                scores = {
                    item: (weights[item] + 0.001) / topic_totals * mixture
                    for item in basket or []
                    if item
                }
                posteriors = {
                    item: score / score.sum() for item, score in scores.items()
                }
                mixture = sum(posteriors.values(), np.full(3, 0.01))
            updated_weights |= {
                item: updated_weights[item] + posterior
                for item, posterior in posteriors.items()
            }
            mixtures.extend(mixture / mixture.sum())
        return updated_weights, mixtures

    monkeypatch.setattr(topics, "PASSES", 0)
    initial_weights = collect_rows(
        topics.fit_basket_topics(baskets_df, "id", n_topics=3).items
    )
    updated_weights, _ = run_reference_em_step(
        {item: np.array(weights) for item, weights in initial_weights}
    )
    monkeypatch.setattr(topics, "PASSES", 1)
    actual = sorted(
        collect_rows(topics.fit_basket_topics(baskets_df, "id", n_topics=3).mixes)
    )
    assert [proportion for *_, proportion in actual] == pytest.approx(
        run_reference_em_step(updated_weights)[1]
    )


def test_empty_input_produces_no_topic_mixtures(spark, monkeypatch):
    monkeypatch.setattr(topics, "PASSES", 1)
    assert topics.fit_basket_topics(
        create_df(spark, [], SCHEMA), "id", n_topics=3
    ).mixes.isEmpty()
