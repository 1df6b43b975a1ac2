"""High-utility itemset mining, with revenue as the utility.

Revenue is not anti-monotone, so it cannot be used to prune the search. Transaction-weighted
utilization (TWU), the total value of the baskets containing an itemset, can: it is an upper bound
on the revenue of the itemset and all its supersets. Candidates are found using this bound, and one
more pass computes their exact revenue (Liu, Liao and Choudhary, 2005).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least
from basketloom.operators.containment import SetMatcher
from basketloom.operators.mining import to_singletons
from basketloom.operators.search import search
from basketloom.runtime.joins import lookup_join, materialize_and_measure, skewed_join
from basketloom.runtime.workspace import materialize


def mine_high_revenue_itemsets(
    sales: DataFrame, min_share: float, min_baskets: int
) -> DataFrame:
    """Find itemsets that account for at least ``min_share`` of total revenue.

    ``sales`` has ``basket_id``, ``item`` and a positive integer ``amount``. An itemset's revenue is
    the amount paid for its items in the baskets that contain all of them. It must occur in at least
    ``min_baskets`` baskets. Returns ``items``, ``n_baskets`` and ``revenue``.
    """
    amounts = materialize(
        sales.groupBy("basket_id", "item").agg(F.sum("amount").alias("amount"))
    )
    total_revenue = amounts.agg(F.sum("amount")).first()[0] or 0
    is_frequent = F.col("freq") >= max(min_baskets, 1)

    def filter_high_revenue(
        itemsets: DataFrame, revenue_col: str = "revenue"
    ) -> DataFrame:
        return itemsets.filter(
            is_frequent & ratio_at_least(revenue_col, total_revenue, min_share)
        )

    totals = materialize_and_measure(
        amounts.groupBy("basket_id").agg(F.sum("amount").alias("total"))
    )
    items = skewed_join(
        amounts, totals.rows, ["basket_id"], small=totals.small
    ).groupBy("item")
    items = items.agg(F.count("*").alias("freq"), F.sum("amount"), F.sum("total"))
    candidate_items = materialize(
        filter_high_revenue(items.toDF("item", "freq", "revenue", "bound"), "bound")
    )

    # Pruning items that cannot qualify shortens the baskets and tightens the upper bound.
    baskets = _build_revenue_baskets(amounts, candidate_items)
    candidates = search(
        baskets, candidate_items, filter_high_revenue, weights=["revenue"]
    ).qualified.select("items")

    members = candidates.withColumn("item", F.explode("items"))
    multi_item_baskets = _build_revenue_baskets(amounts, members).filter(
        F.size("items") > 1
    )
    member_revenue = SetMatcher(members, by=["item"]).count(
        multi_item_baskets.select("items", F.inline("sales")), revenue=F.col("amount")
    )
    itemset_revenue = member_revenue.groupBy("items").agg(
        F.max("freq").alias("freq"), F.sum("revenue").alias("revenue")
    )
    itemset_revenue = itemset_revenue.unionByName(
        to_singletons(candidate_items.drop("bound"))
    )
    return filter_high_revenue(itemset_revenue).withColumnRenamed("freq", "n_baskets")


def _build_revenue_baskets(amounts: DataFrame, selected_items: DataFrame) -> DataFrame:
    """Build baskets limited to ``selected_items``, with those items' ``sales`` and ``revenue``."""
    filtered_amounts = lookup_join(
        amounts, selected_items.select("item"), ["item"], "left_semi"
    )
    baskets = filtered_amounts.groupBy("basket_id").agg(
        F.collect_list(F.struct("item", "amount")).alias("sales"),
        F.sum("amount").alias("revenue"),
    )
    return baskets.select("sales", "revenue", F.col("sales.item").alias("items"))
