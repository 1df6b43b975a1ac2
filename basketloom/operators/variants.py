"""Itemset mining variants: sampling, taxonomies, emerging patterns and substitute pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.calendar import month_start
from basketloom.functions.ratios import as_written, wide
from basketloom.operators.candidates import generate_candidates
from basketloom.operators.containment import SetMatcher
from basketloom.operators.itemsets import count_support
from basketloom.operators.mining import mine, mine_rows, to_singletons
from basketloom.operators.support import Support, count_items
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import materialize

ITEM_PREFIX = "i:"
CATEGORY_PREFIX = "c:"


def deduplicate_items(baskets: DataFrame) -> DataFrame:
    """Deduplicate each basket's items so they count once per basket, as larger itemsets do."""
    return baskets.withColumn("items", F.array_distinct("items"))


def mine_sampled_itemsets(
    baskets: DataFrame,
    key_col: str,
    support: float,
    error: float,
    risk: float = 1e-12,
    seed: int = 0,
) -> DataFrame:
    """Return ``items`` and ``support_estimate`` for the frequent itemsets in a random sample.

    The sample is sized using Hoeffding's bound, so an itemset's estimation error exceeds ``error``
    with probability below ``risk``. Rows are sampled by hashing ``key_col``, which must be unique.
    """
    sample_size = math.log(2 / risk) / (2 * error**2)
    fraction = min(1.0, sample_size / max(1, baskets.count()))
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key_col, F.lit(seed)), 11) / 2**53
    sample = materialize(deduplicate_items(baskets.filter(normalized_hash < fraction)))
    model = mine(sample, Support(support, exact=True))
    estimate = F.try_divide("freq", F.lit(model.census.n_baskets))
    return model.itemsets.select("items", estimate.alias("support_estimate"))


def mine_taxonomy_itemsets(
    df: DataFrame, categories: DataFrame, support: Support
) -> DataFrame:
    """Mine frequent itemsets of item and category labels from ``basket_id`` and ``item`` rows.

    Itemsets containing both an item and its own category are excluded as redundant.
    """
    item_label = F.concat(F.lit(ITEM_PREFIX), "item").alias("label")
    parents = categories.select(
        item_label, F.concat(F.lit(CATEGORY_PREFIX), "category").alias("parent")
    ).dropna()
    can_broadcast = fits_broadcast(parents)
    labelled = df.select("basket_id", item_label).dropna()
    labelled = lookup_join(labelled, parents, ["label"], "left", can_broadcast)
    labels = F.explode(F.array_compact(F.array("label", "parent"))).alias("item")
    model, _ = mine_rows(
        labelled.select("basket_id", labels).distinct(), "basket_id", support
    )
    itemsets = model.itemsets

    exploded = itemsets.withColumn("label", F.explode("items"))
    redundant = lookup_join(exploded, parents, ["label"], small=can_broadcast).filter(
        F.array_contains("items", F.col("parent"))
    )
    return itemsets.join(redundant, "items", "left_anti")


def mine_emerging_itemsets(
    dated_baskets: DataFrame, support: Support, min_growth: float = 2
) -> DataFrame:
    """Mine monthly frequent itemsets with at least ``min_growth`` times the prior month's support.

    Return ``month_start``, ``items``, ``freq`` and the exact ``previous_freq``, even if it is below
    the minimum support. A month is skipped if the previous month has no baskets.
    """
    baskets = materialize(
        dated_baskets.select(month_start("basket_day").alias("month"), "items")
    )
    model = mine(baskets, support, by=["month"])
    shifted = model.census.with_totals(model.itemsets).select(
        F.col("month").alias("month_start"),
        F.add_months("month", -1).alias("month"),
        "items",
        F.col("freq").alias("now"),
        F.col("n_baskets").alias("n_now"),
    )
    comparison = SetMatcher(model.census.with_totals(shifted), by=["month"]).count(
        baskets
    )
    growth_ratio = as_written(min_growth)
    is_emerging = (
        wide("now") * wide("n_baskets") * growth_ratio.denominator
        >= wide("freq") * wide("n_now") * growth_ratio.numerator
    )
    return comparison.filter(is_emerging).select(
        "month_start",
        "items",
        F.col("now").alias("freq"),
        F.col("freq").alias("previous_freq"),
    )


def find_substitute_pairs(
    baskets: DataFrame, support: Support, min_chi_square: float
) -> DataFrame:
    """Find pairs of frequent items that co-occur significantly less often than expected by chance.

    Pairs that never co-occur are also tested. The pair count is bounded by support, not input size.
    """
    baskets = deduplicate_items(baskets)
    item_counts = count_items(baskets)
    frequent = item_counts.frequent(item_counts.items, support).filter(
        F.col("freq") < item_counts.n_baskets
    )
    pairs = count_support(baskets, generate_candidates(to_singletons(frequent))).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq"
    )
    can_broadcast = fits_broadcast(frequent)
    for side in "ab":
        counts = frequent.toDF(f"item_{side}", f"freq_{side}")
        pairs = lookup_join(pairs, counts, [f"item_{side}"], small=can_broadcast)

    n, freq_ab, freq_a, freq_b = map(
        wide, (item_counts.n_baskets, "freq", "freq_a", "freq_b")
    )
    observed, expected = freq_ab * n, freq_a * freq_b
    denominator = expected.cast("double") * ((n - freq_a) * (n - freq_b)).cast("double")
    chi_square = (
        n.cast("double") * F.pow((observed - expected).cast("double"), 2) / denominator
    )
    return pairs.filter((observed < expected) & (chi_square >= min_chi_square)).select(
        "item_a",
        "item_b",
        "freq",
        (observed.cast("double") / expected.cast("double")).alias("lift"),
        chi_square.alias("chi_square"),
    )
