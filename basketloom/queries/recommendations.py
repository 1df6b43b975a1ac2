"""Queries that generate and evaluate recommendations for in-progress user baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import evaluation
from basketloom.operators import recommend as answering
from basketloom.operators.dictionary import filter_items
from basketloom.operators.mining import mine, mine_rows
from basketloom.operators.recommend import NO_ANSWER, Recommender
from basketloom.operators.rules import kept_rules
from basketloom.operators.support import frequent_items
from basketloom.queries import common
from basketloom.queries.common import (
    mine_default_rules,
    format_array,
    transactions,
    users,
)
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.inputs import read_table
from basketloom.sources.tables import publish_parquet


def recommend(spark: SparkSession, data_dir: str, marker: str = NO_ANSWER) -> DataFrame:
    """Recommend one item per user from the pruned rule set mined on all transactions.

    Users with no matching rule get ``marker``.
    """
    model = mine(transactions(spark, data_dir))
    recommendations = answering.recommend(
        users(spark, data_dir), model.itemsets, marker=marker
    )
    return recommendations.select("user_id", "recommendation")


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five ranked recommendations per user."""
    recommender = Recommender(mine_default_rules(spark, data_dir))
    return recommender.top_items(users(spark, data_dir), ["user_id"], 5)


def recommend_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top in-stock item for each user, falling back to best sellers."""
    model = mine(transactions(spark, data_dir))
    in_stock = common.load_catalog(spark, data_dir).filter("in_stock")
    rules = kept_rules(model.itemsets)
    baskets = users(spark, data_dir)
    return answering.recommend_available(baskets, rules, model.frequent_items, in_stock)


def recommend_held_out_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a product group for every fifth ``lineitem`` order, training on the rest."""
    product_group = (F.pmod("l_partkey", F.lit(10)) + 1).cast("string")
    line_items = read_table(spark, data_dir, "lineitem")
    rows = line_items.select(
        F.col("l_orderkey").alias("user_id"), product_group.alias("item")
    )
    is_held_out = F.col("user_id") % 5 == 0
    model, _ = mine_rows(rows.filter(~is_held_out), "user_id", 0.002)
    orders = (
        rows.filter(is_held_out)
        .groupBy("user_id")
        .agg(F.collect_set("item").alias("items"))
    )
    return answering.recommend(orders, model.itemsets).drop("confidence")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's candidate items from the pruned rule set, with supporting metrics."""
    recommender = Recommender(mine_default_rules(spark, data_dir))
    return recommender.match_rules(users(spark, data_dir), ["user_id"])


def distinct_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per distinct basket after filtering to frequent items."""
    baskets = filter_items(
        users(spark, data_dir), frequent_items(transactions(spark, data_dir))
    )
    return answering.count_distinct_user_baskets(baskets).select(
        format_array("items"), "n_users"
    )


def best_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by their frequent items and return the best matching rule for each group."""
    _, best_rules = _get_reduced_users_and_best_rules(spark, data_dir)
    return best_rules.select(
        format_array("items"),
        "n_users",
        format_array("antecedent"),
        "consequent",
        "confidence",
    )


def expand_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ``best_rule`` group's recommendation and confidence back to its users."""
    return answering.expand_recommendations(
        *_get_reduced_users_and_best_rules(spark, data_dir)
    )


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose baskets contain no frequent items and so cannot match any rule."""
    baskets = users(spark, data_dir).withColumn(
        "n_tokens", F.size(F.array_distinct("items"))
    )
    return answering.find_cold_start_users(
        baskets, frequent_items(transactions(spark, data_dir))
    )


def complete_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rules with confidence >= 0.8 until convergence and return items added per basket."""
    rules = mine_default_rules(spark, data_dir)
    return answering.complete_baskets(users(spark, data_dir), rules, min_confidence=0.8)


def bundle_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users missing exactly one item of a watchlist bundle to an audience table.

    Returns user counts by bundle and missing item.
    """
    bundles = common.load_watched_itemsets(spark, data_dir)
    audience = answering.find_bundle_audiences(users(spark, data_dir), bundles)
    table = publish_parquet(audience, new_scratch_path(spark, "audiences"))
    return table.groupBy("watch_id", "missing_item").agg(F.count("*").alias("n_users"))


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommendation hit rate with a best-seller baseline, by basket size."""
    picks = read_table(spark, data_dir, "user_picks")
    model = mine(transactions(spark, data_dir))
    return evaluation.evaluate_recommendations(users(spark, data_dir), picks, model)


def cross_validate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on transactions only, holding out the last item of each."""
    return evaluation.cross_validate(transactions(spark, data_dir), "txn_id")


def pruning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose recommendation is changed by pruning, with confidence before and after."""
    model = mine(transactions(spark, data_dir))
    return evaluation.pruning_effect(users(spark, data_dir), model.itemsets)


def _get_reduced_users_and_best_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    model = mine(transactions(spark, data_dir))
    baskets = filter_items(users(spark, data_dir), model.frequent_items)
    groups = answering.count_distinct_user_baskets(baskets)
    return baskets, Recommender(kept_rules(model.itemsets)).best_rule(
        groups, ["items", "n_users"]
    )
