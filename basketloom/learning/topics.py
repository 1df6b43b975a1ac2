"""Mixed-membership topic model for baskets, fitted by smoothed EM (Asuncion et al., 2009).

Every pass processes all baskets and items. The model is a table with one row per item, routed to
blocks of baskets, so only one total per topic is ever collected to the driver.

Spark's built-in LDA is unsuitable here. Its online optimizer samples with replacement, missing a
third of the baskets per pass even at a subsampling rate of 1, and its EM optimizer initializes
frequent items uniformly across topics.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.sets import cast_items_to_string
from basketloom.learning.blocks import BatchTransform, basket_blocks
from basketloom.runtime.joins import materialize_and_measure
from basketloom.runtime.workspace import materialize, materialize_with_metrics

PASSES = 12

# Updates to a basket's topic mixture per pass, followed by the topic and item pseudo-counts.
_MIX_STEPS = 12
_TOPIC_PRIOR = 0.01
_ITEM_PRIOR = 0.001


@dataclass(frozen=True)
class Topics:
    """A fitted topic model.

    ``mixes`` has each basket's ``share`` of each ``topic``.
    ``themes`` has each topic's ``top_items``.
    ``items`` has each item's ``masses``: its expected basket count per topic.
    """

    mixes: DataFrame
    themes: DataFrame
    items: DataFrame


def fit_basket_topics(
    baskets: DataFrame, key: str, n_topics: int, n_top: int = 5, seed: int = 0
) -> Topics:
    """Fit a topic model to baskets with a unique ``key``. Empty baskets get a uniform mixture."""
    sets = baskets.select(
        key, F.array_distinct(cast_items_to_string(baskets)).alias("items")
    )
    draws = (
        F.xxhash64("item", F.lit(topic), F.lit(seed)) / 2.0**64
        for topic in range(n_topics)
    )
    initial_vector = F.array(*((0.5 + draw) * F.col("freq") for draw in draws)).alias(
        "vector"
    )
    sum_exprs = {f"topic_{n}": F.expr(f"sum(vector[{n}])") for n in range(n_topics)}
    infer_responsibilities, infer_mixtures = _build_inference_functions(n_topics)

    with basket_blocks(sets, key) as blocks:
        items, n_items, can_broadcast = materialize_and_measure(
            blocks.item_counts().select("item", initial_vector)
        )
        for _ in range(PASSES + 1):
            fitted, totals = materialize_with_metrics(items, **sum_exprs)
            topic_sizes = [
                (totals[name] or 0.0) + n_items * _ITEM_PRIOR for name in sum_exprs
            ]
            smoothed = (
                (F.col("vector")[n] + _ITEM_PRIOR) / size
                for n, size in enumerate(topic_sizes)
            )
            item_probs = fitted.withColumn("vector", F.array(*smoothed))
            items = blocks.sum_per_item(
                item_probs, n_topics, can_broadcast, infer_responsibilities
            )
        mixtures = materialize(
            blocks.per_basket(item_probs, n_topics, can_broadcast, infer_mixtures)
        )

    shares = mixtures.select(
        F.col("key").alias(key), F.posexplode("vector").alias("topic", "share")
    )
    fitted = fitted.withColumnRenamed("vector", "masses")
    return Topics(shares, _get_top_items(fitted, n_top), fitted)


def _build_inference_functions(n_topics: int) -> tuple[BatchTransform, BatchTransform]:
    """Build transforms from item probabilities to topic responsibilities and basket mixtures."""

    def estimate_mixtures(item_probs: np.ndarray, n_steps: int) -> np.ndarray:
        mixtures = np.ones((len(item_probs), 1, n_topics))
        for _ in range(n_steps):
            mixtures *= (1 / (item_probs @ mixtures.mT)).mT @ item_probs
            mixtures += _TOPIC_PRIOR
        return mixtures

    def infer_responsibilities(item_probs: np.ndarray) -> np.ndarray:
        mixtures = estimate_mixtures(item_probs, _MIX_STEPS - 1)
        return item_probs * (mixtures * (1 / (item_probs @ mixtures.mT)))

    def infer_mixtures(item_probs: np.ndarray) -> np.ndarray:
        mixtures = estimate_mixtures(item_probs, _MIX_STEPS)[:, 0]
        return mixtures / mixtures.sum(axis=1, keepdims=True)

    return infer_responsibilities, infer_mixtures


def _get_top_items(items: DataFrame, n_top: int) -> DataFrame:
    masses = items.select("item", F.posexplode("masses").alias("topic", "mass"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("mass"), "item")
    )
    top_ranked = masses.withColumn("place", rank).filter(F.col("place") <= n_top)
    top_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias(
        "top_items"
    )
    return top_ranked.groupBy("topic").agg(top_items)
