"""Queries that train machine learning models on baskets and return their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.learning import embeddings, segments, tastes
from basketloom.learning.neighbours import nearest_neighbours
from basketloom.learning.reranker import rerank
from basketloom.learning.topics import fit_basket_topics
from basketloom.operators.baskets import collect_baskets, build_purchases
from basketloom.operators.support import frequent_items
from basketloom.queries import common
from basketloom.queries.recommendations import match_rules
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import materialize
from basketloom.sources.inputs import read_table

TRAINING_ENDS = date(2025, 6, 1)


def learned_rule_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely a user is to pick each candidate item, holding out every fifth user."""
    picks = read_table(spark, data_dir, "user_picks")
    return rerank(
        match_rules(spark, data_dir), picks, held_out=F.col("user_id") % 5 == 0
    )


def learned_shopper_recommendations(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Recommend ten new items per shopper, training on purchases paid before ``training_ends``."""
    checkouts = common.load_checkouts(spark, data_dir).filter(
        F.col("paid_at").cast("date") < training_ends
    )
    purchases = build_purchases(common.scans(spark, data_dir), checkouts)
    return tastes.recommend_for_shoppers(purchases, n_items=10)


def learned_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and nearest neighbour of each item that appears in at least 20 baskets.

    ``same_category`` indicates whether the item and its neighbour share a catalog category.
    """
    baskets = collect_baskets(common.scans(spark, data_dir), ["basket_id"])
    neighbours = nearest_neighbours(
        embeddings.fit_item_embeddings(baskets, min_baskets=20)
    )
    categories = common.load_catalog(spark, data_dir).select("item", "category")
    for key in ("item", "neighbour"):
        neighbours = neighbours.join(
            categories.toDF(key, f"{key}_category"), key, "left"
        )
    same_category = (F.col("item_category") == F.col("neighbour_category")).alias(
        "same_category"
    )
    return neighbours.select("item", "vector", "neighbour", same_category)


def learned_basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transactions into eight segments based on their frequent items."""
    baskets = common.transactions(spark, data_dir)
    return segments.cluster_baskets(
        baskets, frequent_items(baskets), "txn_id", n_segments=8
    )


def learned_basket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's distribution over twelve topics, labelled by their top items."""
    topics = fit_basket_topics(
        common.transactions(spark, data_dir), "txn_id", n_topics=12
    )
    labelled = lookup_join(topics.mixes, materialize(topics.themes), ["topic"], "left")
    return labelled.select("txn_id", "topic", "share", common.format_array("top_items"))
