"""Item-to-item affinity metrics computed from exact pair counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least, wide
from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.support import Support


def generate_pair_rules(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each pair into one rule per direction, with ``antecedent``, ``consequent`` and counts."""

    def build_rule(source: str, target: str) -> Column:
        return F.struct(
            F.col(f"item_{source}").alias("antecedent"),
            F.col(f"item_{target}").alias("consequent"),
            F.col(f"freq_{source}").alias("antecedent_freq"),
            F.col(f"freq_{target}").alias("consequent_freq"),
        )

    rule_columns = F.inline(F.array(build_rule("a", "b"), build_rule("b", "a")))
    return pairs.select(*by, rule_columns, "freq", "n_baskets")


def mine_rare_item_rules(
    baskets: DataFrame, min_count: int, min_confidence: float, min_lift: float
) -> DataFrame:
    """Mine two-item rules that meet the count, confidence and lift thresholds, even for rare items.

    A pair's lift is at most the inverse of either item's relative support, so common items, which
    account for most pairs, are pruned up front.
    """
    can_reach_lift = ratio_at_least("n_baskets", "freq", min_lift)
    rules = generate_pair_rules(
        frequent_pairs(baskets, Support(floor=min_count), item_filter=can_reach_lift)
    )
    observed = wide("freq") * wide("n_baskets")
    expected = wide("antecedent_freq") * wide("consequent_freq")
    return rules.filter(
        ratio_at_least("freq", "antecedent_freq", min_confidence)
        & ratio_at_least(observed, expected, min_lift)
    ).select(
        "antecedent",
        "consequent",
        "freq",
        (F.col("freq") / F.col("antecedent_freq")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )


def find_bought_together(
    baskets: DataFrame, n_partners: int, min_both: int
) -> DataFrame:
    """Return each item's top co-purchased items by Jaccard similarity, ranked from 1 in ``place``.

    Spark applies the rank limit within each task before the shuffle, so popular items do not cause
    partition skew.
    """
    union_count = F.col("antecedent_freq") + F.col("consequent_freq") - F.col("freq")
    partners = generate_pair_rules(
        frequent_pairs(baskets, Support(floor=min_both))
    ).select(
        F.col("antecedent").alias("item"),
        F.col("consequent").alias("partner"),
        F.col("freq").alias("n_both"),
        (F.col("freq") / union_count).alias("similarity"),
    )
    rank_window = Window.partitionBy("item").orderBy(F.desc("similarity"), "partner")
    ranked_df = partners.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= n_partners).select(
        "item", "place", "partner", "n_both", "similarity"
    )
