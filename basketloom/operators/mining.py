"""Exact frequent-itemset mining: one pass counts items, then ``search`` finds larger itemsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import cast_items_to_string
from basketloom.operators.dictionary import rank_items
from basketloom.operators.search import search
from basketloom.operators.support import (
    DEFAULT_SUPPORT,
    ItemCounts,
    Support,
    count_item_rows,
    count_items,
)
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import materialize


@dataclass(frozen=True)
class ItemsetModel:
    """The result of frequent-itemset mining.

    ``counted`` holds the exact count of every evaluated itemset of two or more items, frequent or
    not. This includes every itemset whose proper subsets are all frequent, except pairs that appear
    in no basket. Single items are counted by occurrence, so duplicates within a basket increase the
    count; deduplicate before mining for standard support counts. ``larger`` optionally holds the
    frequent rows of ``counted``. ``paired`` optionally lists additional items; counts are known for
    all pairs drawn from these and the frequent items.
    """

    census: ItemCounts
    support: Support
    counted: DataFrame
    larger: DataFrame | None = None
    paired: DataFrame | None = None

    @cached_property
    def frequent_items(self) -> DataFrame:
        """``item`` and ``freq`` of the frequent items."""
        return self.census.frequent(self.census.items, self.support)

    @cached_property
    def itemsets(self) -> DataFrame:
        """``items`` and ``freq`` of every frequent itemset, including singletons."""
        larger_itemsets = self.larger
        if larger_itemsets is None:
            larger_itemsets = self.census.frequent(self.counted, self.support)
        return to_singletons(self.frequent_items).unionByName(larger_itemsets)

    @cached_property
    def dictionary(self) -> DataFrame:
        """The frequent items with their ``rank``, where 0 is the most frequent."""
        if self.census.by:
            raise ValueError(
                "a model that was mined per group has no single dictionary"
            )
        return rank_items(self.frequent_items)


def to_singletons(items: DataFrame) -> DataFrame:
    """Convert each ``item`` to a single-element ``items`` array."""
    return items.withColumn("item", F.array("item")).withColumnRenamed("item", "items")


def mine(
    baskets: DataFrame,
    support: Support | float = DEFAULT_SUPPORT,
    by: Sequence[str] = (),
    num_partitions: int = 0,
) -> ItemsetModel:
    """Find all frequent itemsets of any size, separately for each ``by`` group.

    The baskets are scanned twice, so materialize them first if they are expensive to compute.
    A positive ``num_partitions`` repartitions them; otherwise the existing partitioning is kept.
    """
    support = Support.of(support)
    baskets = baskets.select(*by, cast_items_to_string(baskets).alias("items"))
    if num_partitions > 0:
        baskets = materialize(baskets.repartition(num_partitions))
    return mine_with_item_counts(baskets, count_items(baskets, by), support)


def mine_rows(
    item_rows: DataFrame,
    key_col: str,
    support: Support | float = DEFAULT_SUPPORT,
    by: Sequence[str] = (),
    scattered: bool = False,
) -> tuple[ItemsetModel, DataFrame]:
    """Mine a long-format table with one row per ``item`` occurrence and basket key ``key_col``.

    Returns the model and the baskets. Only frequent items are collected, so baskets stay small even
    for skewed keys. A basket whose items are all null still counts.

    Set ``scattered`` for the output of a ``distinct()``, which spreads each basket across
    partitions. The rows are then scanned twice, but far fewer of them are shuffled.
    """
    support = Support.of(support)
    # Distinct basket keys do not need distinct items, so Spark computes them before that shuffle.
    basket_keys = (
        materialize(item_rows.select(*by, key_col).distinct()) if scattered else None
    )
    item_rows = materialize(
        item_rows.select(*by, key_col, F.col("item").cast("string"))
    )
    item_counts = count_item_rows(item_rows, key_col, by, basket_keys)
    frequent_items = item_counts.frequent(item_counts.items, support).select(
        *by, "item", F.col("item").alias("known")
    )
    basket_items = lookup_join(item_rows, frequent_items, [*by, "item"], "left")
    if scattered:
        # Map-side aggregation saves little here, and rows per key are bounded by the frequent items.
        basket_items = basket_items.filter(F.col("known").isNotNull())
        basket_items = basket_items.unionByName(
            basket_keys, allowMissingColumns=True
        ).repartition(*by, key_col)
    baskets = materialize(
        basket_items.groupBy(*by, key_col).agg(F.collect_set("known").alias("items"))
    )
    return mine_with_item_counts(baskets, item_counts, support), baskets


def mine_with_item_counts(
    baskets: DataFrame, item_counts: ItemCounts, support: Support
) -> ItemsetModel:
    """Mine baskets using precomputed item counts."""
    filter_frequent = partial(item_counts.frequent, support=support)
    result = search(
        baskets,
        filter_frequent(item_counts.items),
        filter_frequent,
        item_counts.by,
        small=item_counts.small,
    )
    return ItemsetModel(item_counts, support, result.counted, result.qualified)
