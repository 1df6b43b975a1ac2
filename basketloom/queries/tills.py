"""Pattern mining queries on point-of-sale (till) scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import affinity, graph, revenue, sequences, sketches, variants
from basketloom.operators.baskets import (
    collect_baskets,
    build_dated_baskets,
    build_purchases,
    visits,
)
from basketloom.operators.mining import ItemsetModel, mine_rows
from basketloom.operators.recommend import Recommender
from basketloom.operators.replay import replay_suggestions
from basketloom.operators.rules import kept_rules
from basketloom.operators.similarity import find_similar_items
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.plans import table_job
from basketloom.queries.common import (
    TILL_SUPPORT,
    load_catalog,
    load_checkouts,
    scans,
    format_array,
    load_till_baskets,
)
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.tables import publish_parquet


def mine_and_recommend_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all till baskets at 1% minimum support and recommend one more item per basket."""
    output_path = new_scratch_path(spark, "run")
    return table_job.mine_and_recommend_tables(
        scans(spark, data_dir),
        "basket_id",
        "item",
        0.01,
        output_path,
        id_column="scan_id",
    )


def itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets per store, with support relative to that store's basket count."""
    model, _ = _mine_itemsets_per_store(spark, data_dir)
    return model.census.with_totals(model.itemsets).select(
        "store_id",
        format_array("items"),
        "freq",
        F.col("n_baskets").alias("store_baskets"),
    )


def recommend_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one more item per till basket using its own store's rules."""
    group_cols = ["store_id"]
    model, baskets = _mine_itemsets_per_store(spark, data_dir)
    return Recommender(kept_rules(model.itemsets, group_cols), group_cols).recommend(
        baskets, [*group_cols, "basket_id"]
    )


def taxonomy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of items and categories to find patterns too sparse at item level."""
    catalog = load_catalog(spark, data_dir)
    itemsets = variants.mine_taxonomy_itemsets(
        scans(spark, data_dir), catalog, TILL_SUPPORT
    )
    return itemsets.select(
        format_array("items", "labels"), F.size("items").alias("size"), "freq"
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets that occur in five or more baskets and earn at least 1% of total revenue."""
    amount = F.col("amount_cents").alias("amount")
    sales = scans(spark, data_dir).select("scan_id", "basket_id", "item", amount)
    sales = sales.dropna().filter("amount > 0").distinct()
    itemsets = revenue.mine_high_revenue_itemsets(sales, min_share=0.01, min_baskets=5)
    return itemsets.select(
        format_array("items"), "n_baskets", F.col("revenue").alias("revenue_cents")
    )


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets whose support at least doubled month over month."""
    itemsets = variants.mine_emerging_itemsets(
        build_dated_baskets(scans(spark, data_dir)), TILL_SUPPORT
    )
    return itemsets.withColumn("items", format_array("items"))


def replay_till_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each item would have been suggested at the till and how often it was bought."""
    return replay_suggestions(scans(spark, data_dir), TILL_SUPPORT)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent purchase sequences across shoppers' visits."""
    purchases = build_purchases(scans(spark, data_dir), load_checkouts(spark, data_dir))
    frequent_sequences = sequences.purchase_sequences(
        purchases, Support(DEFAULT_SUPPORT, floor=5, exact=True)
    )
    return frequent_sequences.select(
        format_array("sequence", "item_sequence"),
        F.size("sequence").alias("n_steps"),
        F.col("freq").alias("n_shoppers"),
    )


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking an item in one visit to an item in the same shopper's next visit."""
    shopper_visits = visits(scans(spark, data_dir), load_checkouts(spark, data_dir))
    return sequences.next_visit_rules(shopper_visits, min_count=5, min_confidence=0.2)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten co-purchased items, ranked by Jaccard similarity."""
    return affinity.find_bought_together(
        load_till_baskets(spark, data_dir), n_partners=10, min_both=2
    )


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strong co-purchase links, for shelf and bundle planning."""
    edges = find_similar_items(
        load_till_baskets(spark, data_dir), min_similarity=0.1, min_both=3
    )
    return graph.item_communities(edges)


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph using weighted PageRank."""
    return graph.compute_item_centrality(
        collect_baskets(scans(spark, data_dir), ["basket_id"])
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per item, by month and overall, from stored sketches."""
    purchases = build_purchases(scans(spark, data_dir), load_checkouts(spark, data_dir))
    monthly_sketches = publish_parquet(
        sketches.build_monthly_reach_sketches(purchases),
        new_scratch_path(spark, "reach"),
    )
    return sketches.estimate_item_reach(monthly_sketches)


def _mine_itemsets_per_store(
    spark: SparkSession, data_dir: str
) -> tuple[ItemsetModel, DataFrame]:
    basket_items = (
        scans(spark, data_dir)
        .select("store_id", "basket_id", "item")
        .dropna()
        .distinct()
    )
    return mine_rows(
        basket_items, "basket_id", TILL_SUPPORT, by=["store_id"], scattered=True
    )
