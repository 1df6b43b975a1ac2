"""Mergeable, bounded-size sketches for distinct shopper counts and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.support import count_items
from basketloom.runtime.workspace import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def build_monthly_reach_sketches(purchases: DataFrame) -> DataFrame:
    """Compute exact ``n_visits`` and a ``shoppers`` HLL sketch per ``item`` and month ``period``."""
    period = F.format_string("%04d-%02d", F.year("paid_at"), F.month("paid_at")).alias(
        "period"
    )
    return purchases.groupBy("item", period).agg(
        F.count("*").alias("n_visits"),
        F.hll_sketch_agg("shopper_id", HLL_PRECISION).alias("shoppers"),
    )


def estimate_item_reach(sketches: DataFrame) -> DataFrame:
    """Compute each item's monthly and overall ('all') ``shoppers_estimate`` from sketches alone."""
    overall = sketches.groupBy("item", F.lit("all").alias("period")).agg(
        F.sum("n_visits").alias("n_visits"),
        F.hll_union_agg("shoppers").alias("shoppers"),
    )
    estimate = F.least(F.hll_sketch_estimate("shoppers"), "n_visits").alias(
        "shoppers_estimate"
    )
    return sketches.unionByName(overall).select("item", "period", "n_visits", estimate)


def merge_heavy_hitters(
    summary: DataFrame | None, baskets: DataFrame, capacity: int
) -> DataFrame:
    """Add baskets to a Misra-Gries summary of at most ``capacity`` items (Agarwal et al., 2012).

    An item's ``freq`` underestimates its true count by at most ``1 / capacity`` of the total count.
    The exact total is stored in the row with a null ``item``.
    """
    counts = count_items(baskets).items
    total = counts.agg(F.coalesce(F.sum("freq"), F.lit(0)).alias("freq"))
    counts = counts.unionByName(total, allowMissingColumns=True)
    if summary is not None:
        counts = (
            counts.unionByName(summary).groupBy("item").agg(F.sum("freq").alias("freq"))
        )
    counts = materialize(counts)
    items = counts.filter(F.col("item").isNotNull())
    first_evicted = items.orderBy(F.desc("freq")).offset(capacity).first()
    decrement = first_evicted.freq if first_evicted else 0
    decremented = items.withColumn("freq", F.col("freq") - decrement)
    return decremented.filter("freq > 0").unionByName(
        counts.filter(F.col("item").isNull())
    )


def heavy_items(summary: DataFrame, min_share: float, capacity: int) -> DataFrame:
    """Return ``item``, ``estimate`` and ``total_tokens`` for items that may reach ``min_share``."""
    total = summary.filter(F.col("item").isNull()).first().freq
    heavy_hitters = summary.dropna().filter(
        F.col("freq") >= (min_share - 1 / capacity) * total
    )
    return heavy_hitters.select(
        "item",
        F.col("freq").alias("estimate"),
        F.lit(total).cast("long").alias("total_tokens"),
    )
