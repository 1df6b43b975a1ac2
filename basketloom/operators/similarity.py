"""Exact Jaccard similarity join of items using length and prefix filtering (Bayardo et al., 2007).

Length filter: similar items must have similar counts, so items are banded by count and paired only
with their own band and the next. Prefix filter: candidate generation skips an item's longest
baskets if they are too few to reach the threshold alone, since any similar pair must also co-occur
in a shorter basket. Long baskets contain most pairs but therefore generate few candidates. Exact
counts are then computed for the candidates that can still reach the threshold.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least
from basketloom.functions.sets import cast_items_to_string
from basketloom.operators.itemsets import count_support
from basketloom.operators.pairs import pairs_across
from basketloom.runtime.joins import lookup_join, materialize_and_measure
from basketloom.runtime.workspace import materialize


def find_similar_items(
    baskets: DataFrame, min_similarity: float, min_both: int = 1, min_each: int = 1
) -> DataFrame:
    """Find all item pairs with a Jaccard ``similarity`` of at least ``min_similarity``.

    Similarity is the number of baskets with both items divided by the number with either. A pair
    must co-occur in at least ``min_both`` baskets, and each item must occur in at least ``min_each``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    basket_sets = baskets.select(
        F.array_distinct(cast_items_to_string(baskets)).alias("items")
    )
    basket_sets = materialize(
        basket_sets.withColumn("basket", F.monotonically_increasing_id())
    )
    postings = basket_sets.selectExpr(
        "basket", "size(items) as length", "explode(items) as item"
    )
    profiles, _, can_broadcast = materialize_and_measure(
        _build_item_profiles(postings, min_similarity, min_both, min_each)
    )

    prefix_postings = lookup_join(
        postings, profiles, ["item"], small=can_broadcast
    ).filter("length <= longest")
    candidates = (
        pairs_across(_build_band_cells(prefix_postings))
        .groupBy("code_a", "code_b")
        .count()
    )
    for side in "ab":
        side_profiles = profiles.select(
            F.col("code").alias(f"code_{side}"), F.struct("*").alias(side)
        )
        candidates = lookup_join(
            candidates, side_profiles, [f"code_{side}"], small=can_broadcast
        )

    # Any uncounted co-occurrences are in the skipped baskets of the item with the lower cutoff.
    max_uncounted = F.expr("if(a.longest <= b.longest, a.n_longer, b.n_longer)")
    max_overlap = F.least(F.col("count") + max_uncounted, "a.freq", "b.freq")
    candidate_bounds = candidates.select(
        F.sort_array(F.array("a.item", "b.item")).alias("items"),
        (F.col("a.freq") + F.col("b.freq")).alias("total"),
        max_overlap.alias("freq"),
    )
    union_size = F.col("total") - F.col("freq")
    is_similar = (F.col("freq") >= min_both) & ratio_at_least(
        "freq", union_size, min_similarity
    )
    return (
        count_support(basket_sets, candidate_bounds.filter(is_similar))
        .filter(is_similar)
        .select(F.col("items")[0], F.col("items")[1], F.col("freq") / union_size)
        .toDF("item_a", "item_b", "similarity")
    )


def _build_item_profiles(
    postings: DataFrame, min_similarity: float, min_both: int, min_each: int
) -> DataFrame:
    """Compute ``freq``, ``longest``, ``n_longer``, ``band`` and ``code`` for each item.

    ``longest`` is the basket length cutoff for candidate generation, and ``n_longer`` counts the
    baskets above it. Codes are assigned by ascending frequency. Window partitions stay small
    because they have one row per basket length.
    """
    item_window = Window.partitionBy("item")
    cumulative_count = F.sum("count").over(item_window.orderBy(F.desc("length")))
    lengths = postings.groupBy("item", "length").count()
    lengths = lengths.withColumns(
        {"freq": F.sum("count").over(item_window), "n_as_long": cumulative_count}
    )
    in_prefix = (F.col("n_as_long") >= min_both) & ratio_at_least(
        "n_as_long", "freq", min_similarity
    )
    # Bands are slightly wider than the maximum count ratio of similar items to allow for rounding.
    band = F.floor(F.log("freq") / (0.01 - math.log(min_similarity)))
    return (
        lengths.filter(in_prefix & (F.col("freq") >= min_each))
        .groupBy("item", "freq")
        .agg(
            F.max("length").alias("longest"),
            F.min(F.expr("n_as_long - count")).alias("n_longer"),
        )
        .orderBy("freq", "item")
        .withColumns({"band": band, "code": F.monotonically_increasing_id()})
    )


def _build_band_cells(postings: DataFrame) -> DataFrame:
    """Group codes by basket and band: ``left`` has the band's codes, ``right`` adds the next's."""
    exploded = postings.withColumn(
        "cell", F.explode(F.array("band", F.col("band") - 1))
    )
    band_codes = F.collect_list(F.when(F.col("band") == F.col("cell"), F.col("code")))
    cells = exploded.groupBy("basket", "cell")
    cells = cells.agg(band_codes.alias("left"), F.collect_list("code").alias("right"))
    return materialize(
        cells.select("left", "right").filter("size(left) > 0 and size(right) > 1")
    )
