import numpy as np
import pytest

from basketloom.learning.embeddings import fit_item_embeddings
from tests.costs import checkpoints, rows_shuffled
from tests.helpers import create_baskets_df, random_lines, collect_rows


def test_does_not_shuffle_vectors_per_basket(spark, either_join):
    baskets = create_baskets_df(spark, random_lines(0, 2_000))
    with checkpoints(spark, rows_shuffled) as shuffle_row_counts:
        fit_item_embeddings(baskets, min_baskets=1, dimensions=4, passes=1)
    assert 0 < max(shuffle_row_counts) < 200


def test_block_size_does_not_affect_embeddings(spark, monkeypatch):
    def fit_vectors():
        embeddings = fit_item_embeddings(
            create_baskets_df(spark, random_lines(1, 20)), 1, dimensions=4, passes=1
        )
        return np.array([vector for _, vector in sorted(collect_rows(embeddings))])

    baseline = fit_vectors()
    monkeypatch.setattr("basketloom.learning.blocks.BLOCK_ENTRIES", 12)
    assert fit_vectors() == pytest.approx(baseline)
