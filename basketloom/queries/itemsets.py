"""Frequent itemset mining queries and reports for online orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import (
    covers,
    dictionary,
    evaluation,
    itemsets,
    pairs,
    top_k,
    variants,
)
from basketloom.operators.mining import mine
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.queries import common
from basketloom.queries.common import format_array, format_itemsets, transactions

SWEEP_SUPPORTS = (0.05, 0.07, 0.092, 0.15, 0.3)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Every frequent set with its count. Single items count occurrences, larger sets lines."""
    return format_itemsets(
        mine(transactions(spark, data_dir), min_support).itemsets, "freq"
    )


def decode_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the model's rank-encoded itemsets to text lines, least frequent item first."""
    model = mine(transactions(spark, data_dir))
    encoded_itemsets = dictionary.encode_baskets(model.itemsets, model.dictionary)
    return dictionary.decode_lines(encoded_itemsets, model.dictionary).select(
        "line", "freq"
    )


def low_support_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine at 4% support, which yields many long itemsets. Items count once per transaction."""
    baskets = variants.deduplicate_items(transactions(spark, data_dir))
    return format_itemsets(mine(baskets, 0.04).itemsets, "freq")


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with at least 0.5% support."""
    counts = pairs.frequent_pairs(transactions(spark, data_dir), 0.005)
    return counts.select("item_a", "item_b", "freq")


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts for itemsets whose proper subsets are all frequent.

    Includes infrequent candidates to show which fall just below the support threshold.
    """
    candidates = itemsets.get_candidate_counts(mine(transactions(spark, data_dir)))
    return format_itemsets(candidates, "freq", "is_frequent")


def count_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions containing each watchlist itemset and flag the frequent itemsets."""
    baskets = transactions(spark, data_dir)
    min_count = Support(DEFAULT_SUPPORT).min_count(F.lit(baskets.count()))
    return itemsets.count_support(
        baskets, common.load_watched_itemsets(spark, data_dir)
    ).select(
        "watch_id",
        F.size("items").alias("size"),
        "freq",
        (F.col("freq") >= min_count).alias("is_frequent"),
    )


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates, frequent itemsets, and rules before and after pruning, by itemset size."""
    return evaluation.mining_summary(mine(transactions(spark, data_dir)))


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count threshold, model size and user coverage at five support levels for tuning."""
    users = common.users(spark, data_dir)
    sweep = evaluation.support_sweep(
        transactions(spark, data_dir), users, SWEEP_SUPPORTS
    )
    per_mille = F.round(F.col("support") * 1000).cast("int").alias("per_mille")
    return sweep.select(per_mille, "*").drop("support")


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed frequent itemsets, which determine all counts, and flag the maximal ones."""
    model = mine(variants.deduplicate_items(transactions(spark, data_dir)))
    return format_itemsets(
        itemsets.find_closed_itemsets(model.itemsets), "freq", "is_maximal"
    )


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent itemsets with at least three items."""
    ranked = top_k.mine_top_k_itemsets(transactions(spark, data_dir), 5_000)
    return ranked.select(
        "place", format_array("items"), F.size("items").alias("size"), "freq"
    )


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a random sample, with a support error bound of 0.01."""
    baskets = transactions(spark, data_dir)
    estimates = variants.mine_sampled_itemsets(
        baskets, "txn_id", DEFAULT_SUPPORT, error=0.01
    )
    return format_itemsets(estimates, "support_estimate")


def basket_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by the frequent itemsets it contains. Low scores indicate outliers."""
    baskets = transactions(spark, data_dir)
    return itemsets.compute_outlier_scores(baskets, mine(baskets).itemsets, "txn_id")


def covering_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten frequent itemsets of three or more items to maximize transaction coverage."""
    baskets = transactions(spark, data_dir)
    bundles = mine(baskets).itemsets.filter(F.size("items") >= 3)
    return covers.select_covering_itemsets(baskets, bundles, 10).withColumn(
        "items", format_array("items")
    )


def compressing_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 25 frequent itemsets that best compress the transactions, with their gains."""
    baskets = transactions(spark, data_dir)
    code_table = covers.select_compressing_itemsets(baskets, mine(baskets).itemsets, 25)
    return code_table.withColumn("items", format_array("items"))


def audit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing subsets and inconsistent counts in the saved model.

    These would cause missing or incorrect rules.
    """
    problems = itemsets.audit_itemsets(
        common.load_saved_model(spark, data_dir).itemsets
    )
    return problems.select(
        format_array("items"),
        format_array("subset", "subset_items"),
        "problem",
        "freq",
        "subset_freq",
    )
