"""Association rule queries for online orders and the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import affinity, rules, variants
from basketloom.operators.evaluation import backtest_rules
from basketloom.operators.mining import mine
from basketloom.operators.similarity import find_similar_items
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.plans.serving import serve_from_pruned_rules
from basketloom.queries.common import (
    mine_default_rules,
    load_saved_rules,
    format_array,
    transactions,
    users,
)
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.tables import publish_parquet

# Chi-square critical value at the 0.05 significance level with one degree of freedom.
SIGNIFICANT_CHI_SQUARE = 3.841


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single-consequent rules before pruning, with support count and confidence."""
    all_rules = rules.association_rules(mine(transactions(spark, data_dir)).itemsets)
    return all_rules.select(
        format_array("antecedent"), "consequent", "freq", "confidence"
    )


def prune_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with strictly higher confidence than all of their generalizations."""
    return mine_default_rules(spark, data_dir).select(
        format_array("antecedent"), "consequent", "confidence"
    )


def order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pruned rule set, ranked by priority for first-match evaluation."""
    ordered = rules.order_rules(mine_default_rules(spark, data_dir))
    table = publish_parquet(ordered, new_scratch_path(spark, "rules"))
    return table.select(
        "rule_no", format_array("antecedent"), "consequent", "confidence"
    )


def shrink_served_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules are reachable and how many users each serves in the reduced rule set."""
    output_dir = new_scratch_path(spark, "serving")
    report = serve_from_pruned_rules(
        mine_default_rules(spark, data_dir), users(spark, data_dir), output_dir
    )
    return report.withColumn("antecedent", format_array("antecedent"))


def rule_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence, lift, leverage and conviction for each rule.

    These measures help distinguish true association from item popularity.
    """
    model = mine(variants.deduplicate_items(transactions(spark, data_dir)))
    return rules.compute_rule_measures(model.itemsets, model.census.n_baskets).select(
        format_array("antecedent"),
        "consequent",
        "support",
        F.col("confidence").alias("line_confidence"),
        "lift",
        "leverage",
        "conviction",
    )


def bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with multi-item consequents and confidence >= 0.6."""
    bundles = rules.generate_bundle_rules(
        mine(transactions(spark, data_dir)).itemsets, min_confidence=0.6
    )
    return bundles.select(
        format_array("antecedent"), format_array("consequent"), "freq", "confidence"
    )


def rare_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine strong rules between long-tail items that fall below typical support thresholds."""
    baskets = transactions(spark, data_dir)
    return affinity.mine_rare_item_rules(
        baskets, min_count=5, min_confidence=0.5, min_lift=10
    )


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent items that co-occur significantly less than expected by chance."""
    support = Support(DEFAULT_SUPPORT, exact=True)
    return variants.find_substitute_pairs(
        transactions(spark, data_dir), support, SIGNIFICANT_CHI_SQUARE
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that share at least 30% of their transactions, with no false negatives.

    Each item must appear in at least five transactions.
    """
    return find_similar_items(
        transactions(spark, data_dir), min_similarity=0.3, min_each=5
    )


def backtest_saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved model's pruned rule set against the current transactions."""
    return backtest_rules(
        load_saved_rules(spark, data_dir), transactions(spark, data_dir)
    ).select(
        format_array("antecedent"),
        "consequent",
        F.col("confidence").alias("saved_confidence"),
        "n_antecedent",
        "n_both",
        "observed_confidence",
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules added, dropped or retained in a newly mined model versus the saved model."""
    drift = rules.compare_rules(
        load_saved_rules(spark, data_dir), mine_default_rules(spark, data_dir)
    )
    return drift.withColumn("antecedent", format_array("antecedent"))
