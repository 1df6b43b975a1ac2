"""Collaborative filtering that recommends new items to shoppers based on purchase history.

Implicit-feedback ALS learns latent factors for each shopper, and k-means clusters similar shoppers.
Items are ranked once per cluster rather than scored for every shopper, so the cost stays linear in
the number of purchases, and each shopper still gets their cluster's exact top unpurchased items.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.learning.features import materialize_deterministically, build_kmeans
from basketloom.runtime.joins import lookup_join, task_count
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import materialize

# Pseudo-count of shoppers that smooths a cluster's purchase rates towards the global average.
PRIOR_SHOPPERS = 100


def recommend_for_shoppers(
    purchases: DataFrame, n_items: int, n_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return ``place``, ``item`` and ``score`` of each shopper's top ``n_items`` unpurchased items.

    The score estimates the fraction of shoppers in the same cluster who bought the item.
    """
    interactions = materialize(purchases.select("shopper_id", "item").distinct())
    shoppers = _cluster_shoppers(interactions, n_clusters, seed)
    ranking = _rank_by_group(
        interactions.join(shoppers, "shopper_id"), shoppers, n_clusters
    )

    # For a shopper with k purchased items, the top k + n include at least n unpurchased ones.
    positions = F.sequence(F.lit(0).cast("long"), F.col("n_owned") + n_items - 1)
    shopper_positions = shoppers.select(
        "shopper_id", "taste", F.explode(positions).alias("position")
    )
    candidates = lookup_join(shopper_positions, ranking, ["taste", "position"])
    unpurchased = candidates.join(interactions, ["shopper_id", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("shopper_id").orderBy("position"))
    ranked = unpurchased.select("shopper_id", rank.alias("place"), "item", "score")
    return ranked.filter(F.col("place") <= n_items)


def _cluster_shoppers(interactions: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Return each ``shopper_id`` with its item count (``n_owned``) and cluster ID (``taste``)."""
    item_counts = interactions.groupBy("shopper_id").agg(F.count("*").alias("n_owned"))
    if interactions.isEmpty():
        return item_counts.withColumn("taste", F.lit(0))
    shoppers = add_row_numbers(item_counts, ["shopper_id"], "id")
    items = add_row_numbers(interactions.select("item").distinct(), ["item"], "code")
    # Down-weight shoppers who buy nearly everything, as their purchases carry little signal.
    ratings = lookup_join(interactions, items, ["item"]).join(shoppers, "shopper_id")
    ratings = ratings.select("id", "code", F.pow("n_owned", -0.5).alias("rating"))
    als = ALS(
        rank=12, maxIter=5, implicitPrefs=True, alpha=5.0, userCol="id", itemCol="code"
    )
    als.setSeed(seed).setNumBlocks(task_count(interactions))
    factors = als.fit(materialize_deterministically(ratings, "id", "code")).userFactors

    vectors = materialize_deterministically(
        factors.select("id", array_to_vector("features").alias("raw")), "id"
    )
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    clusters = (
        build_kmeans(n_clusters, "taste", seed)
        .setMaxIter(10)
        .fit(normalized)
        .transform(normalized)
    )
    return materialize(
        shoppers.join(clusters, "id").select("shopper_id", "n_owned", "taste")
    )


def _rank_by_group(
    interactions: DataFrame, shoppers: DataFrame, n_clusters: int
) -> DataFrame:
    """Return every item's ``score`` and zero-based ``position`` within each ``taste`` cluster."""
    cluster_sizes = dict(shoppers.groupBy("taste").count().collect())
    prior = PRIOR_SHOPPERS * F.count("*") / max(1, sum(cluster_sizes.values()))
    purchase_rates = [
        (F.count_if(F.col("taste") == cluster) + prior)
        / (cluster_sizes.get(cluster, 0) + PRIOR_SHOPPERS)
        for cluster in range(n_clusters)
    ]
    item_rates = materialize(
        interactions.groupBy("item").agg(F.array(*purchase_rates).alias("shares"))
    )
    scores = item_rates.select("item", F.posexplode("shares").alias("taste", "score"))
    ranked = add_row_numbers(scores, ["taste", F.desc("score"), "item"], "position")
    return ranked.withColumn("position", F.col("position") % max(1, item_rates.count()))
