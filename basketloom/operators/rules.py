"""Association rules: deriving, pruning, ordering and scoring them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least, wide
from basketloom.functions.sets import join_items
from basketloom.functions.tokens import item_sort_keys
from basketloom.runtime.joins import (
    coalesce_if_small,
    lookup_join,
    task_count,
    text_size_bytes,
    within_broadcast_limit,
)
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import materialize, materialize_with_metrics


def association_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate all single-consequent rules, with no minimum confidence.

    ``confidence`` is the itemset's ``freq`` divided by ``antecedent_freq``. Antecedents missing
    from ``itemsets`` produce no rule. Each itemset is exploded into one row per antecedent, plus a
    null-consequent row carrying its own count. The model is therefore read once, and no window
    partition has more rules than there are frequent items.
    """
    consequents = F.expr(
        "explode(array_append(if(size(items) > 1, items, array()), null))"
    )
    antecedent = F.expr(
        "if(consequent is null, items, array_remove(items, consequent))"
    )
    antecedent_freq = F.expr("max(if(consequent is null, freq, null))")
    return (
        itemsets.withColumn("consequent", consequents)
        .select(*by, antecedent.alias("antecedent"), "consequent", "freq")
        .withColumn(
            "antecedent_freq",
            antecedent_freq.over(Window.partitionBy(*by, "antecedent")),
        )
        .dropna(subset=["consequent", "antecedent_freq"])
        .withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
    )


def prune_rules(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the rules with strictly higher confidence than all their generalizations.

    A rule's parents have the same consequent and one antecedent item removed. Rules with the
    shortest antecedent present are kept. A longer rule is kept only if every parent is kept and has
    strictly lower confidence, so even a rule with confidence 1 is pruned if any parent is.
    """
    size = F.size("antecedent")
    rules, metrics = materialize_with_metrics(
        rules, min=F.min(size), max=F.max(size), bytes=text_size_bytes()
    )
    shortest, longest = metrics["min"], metrics["max"]
    if shortest == longest:
        return rules

    # Each iteration finalizes one more level. The first prunes most rules, including the long ones.
    is_small = within_broadcast_limit(rules.sparkSession, metrics["bytes"])
    rules = _beating_parents(coalesce_if_small(is_small, rules), shortest, by)
    rules, metrics = materialize_with_metrics(rules, max=F.max(size))
    remaining_levels = range(shortest + 2, metrics["max"] + 1)
    for _ in remaining_levels:
        rules = _beating_parents(coalesce_if_small(is_small, rules), shortest, by)
    return materialize(rules) if remaining_levels else rules


def _beating_parents(rules: DataFrame, shortest: int, by: Sequence[str]) -> DataFrame:
    """Keep the shortest rules and those whose parents are all present with lower confidence."""
    is_shortest = f"size(antecedent) = {shortest}"
    omitted_item = f"explode(array_append(if({is_shortest}, array(), antecedent), null)) as left_out"
    parent_key = F.expr(
        "if(left_out is null, antecedent, array_remove(antecedent, left_out))"
    )
    parent_confidence = F.expr("max(if(left_out is null, confidence, null))")
    exceeds_parent = F.col("confidence") > parent_confidence.over(
        Window.partitionBy(*by, "consequent", parent_key)
    )
    return (
        rules.selectExpr("*", omitted_item)
        .withColumn("beats", exceeds_parent)
        .groupBy(*rules.columns)
        .agg(F.expr("count_if(beats) as n_beaten"))
        .filter(f"{is_shortest} or n_beaten = size(antecedent)")
        .drop("n_beaten")
    )


def kept_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate association rules from ``itemsets`` and prune them."""
    return prune_rules(association_rules(itemsets, by), by)


def rule_priority() -> list[Column]:
    """Return sort keys: descending confidence, then consequent in item order, then antecedent."""
    return [
        F.desc("confidence"),
        *item_sort_keys("consequent"),
        join_items("antecedent"),
    ]


def order_rules(rules: DataFrame) -> DataFrame:
    """Add a 0-based ``rule_no``. A basket's first matching rule gives its recommendation."""
    return add_row_numbers(rules, rule_priority(), "rule_no")


def generate_bundle_rules(
    itemsets: DataFrame, min_confidence: float, min_bundle_size: int = 2
) -> DataFrame:
    """Generate rules meeting ``min_confidence`` with at least ``min_bundle_size`` consequent items.

    Each bitmask splits an itemset into an antecedent and a consequent. All subsets of a frequent
    itemset are frequent, so an itemset has no more splits than the model has rows.
    """
    eligible = itemsets.filter(F.size("items") > min_bundle_size).repartition(
        task_count(itemsets), "items"
    )
    masks = F.sequence(F.lit(1).cast("long"), F.expr("shiftleft(1L, size(items)) - 2"))
    splits = eligible.withColumn("mask", F.explode(masks)).filter(
        F.bit_count("mask") >= min_bundle_size
    )
    consequent = F.filter("items", lambda _, position: F.bit_get("mask", position) == 1)
    splits = splits.withColumn("consequent", consequent).select(
        F.array_except("items", "consequent").alias("antecedent"), "consequent", "freq"
    )
    rules = _with_confidence(splits, itemsets)
    return rules.filter(ratio_at_least("freq", "antecedent_freq", min_confidence))


def compute_rule_measures(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Return all rules with ``support``, ``lift``, ``leverage`` and ``conviction``.

    ``freq`` must be a basket count, even for single items. Conviction is null when confidence is 1.
    """
    singletons = itemsets.filter(F.size("items") == 1)
    consequents = singletons.select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_freq")
    )
    rules = lookup_join(association_rules(itemsets), consequents, ["consequent"])
    n, freq_ac, freq_a, freq_c = map(
        wide, (n_baskets, "freq", "antecedent_freq", "consequent_freq")
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(numerator.cast("double"), denominator.cast("double"))

    return rules.withColumns(
        {
            "support": safe_divide(freq_ac, n),
            "lift": safe_divide(freq_ac * n, freq_a * freq_c),
            "leverage": safe_divide(freq_ac * n - freq_a * freq_c, n * n),
            "conviction": safe_divide(freq_a * (n - freq_c), n * (freq_a - freq_ac)),
        }
    )


def compare_rules(saved_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Diff two rule sets: both confidences and a ``status`` of 'added', 'dropped' or 'kept'."""
    join_keys = ["antecedent", "consequent"]
    before = saved_rules.select(
        *join_keys, F.col("confidence").alias("saved_confidence")
    )
    after = new_rules.select(*join_keys, F.col("confidence").alias("new_confidence"))
    status = (
        F.when(F.col("saved_confidence").isNull(), "added")
        .when(F.col("new_confidence").isNull(), "dropped")
        .otherwise("kept")
    )
    return before.join(after, join_keys, "full").withColumn("status", status)


def _with_confidence(splits: DataFrame, itemsets: DataFrame) -> DataFrame:
    antecedents = itemsets.selectExpr("items as antecedent", "freq as antecedent_freq")
    rules = splits.join(antecedents, "antecedent")
    return rules.withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
