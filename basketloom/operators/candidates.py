"""Apriori candidate generation: derive potentially frequent itemsets from smaller frequent ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import lookup_join, task_count


def generate_candidates(
    itemsets: DataFrame, by: Sequence[str] = (), small: bool | None = None
) -> DataFrame:
    """Generate the distinct k-itemsets whose (k-1)-subsets are all in ``itemsets``.

    The input may mix itemset sizes; all levels are extended together. Pass ``small`` if the
    1-itemsets have already been checked against the broadcast limit.
    """
    singletons = itemsets.filter(F.size("items") == 1)
    singletons = singletons.select(
        *by, F.col("items")[0].alias("item"), F.size("items").alias("level")
    )
    left_df = singletons.repartition(task_count(singletons), *by, "item")
    right_df = singletons.withColumnRenamed("item", "other")
    pairs = lookup_join(left_df, right_df, [*by, "level"], small=small).filter(
        "item < other"
    )
    pairs = pairs.select(*by, F.array("item", "other").alias("items"))
    return pairs.unionByName(generate_larger_candidates(itemsets, by))


def generate_larger_candidates(
    itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Generate the candidates with three or more items. See ``generate_candidates``."""
    extensions = find_prefix_extensions(itemsets.filter(F.size("items") > 1), by)
    exploded_df = extensions.select(*by, "prefix", F.explode("endings").alias("ending"))
    return exploded_df.select(
        *by, F.array_append("prefix", F.col("ending")).alias("items")
    )


def find_prefix_extensions(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each extendable itemset as a ``prefix``, with the sorted ``endings`` that extend it.

    An ending is an item that sorts after the prefix and forms a candidate when appended to it.
    Endings are found by intersecting the known extensions of all the prefix's (k-1)-subsets, which
    avoids materializing candidates that would later be pruned.
    """
    subset_expr = "array_remove(items, item) as subset"
    extensions_expr = "sort_array(collect_list(item)) as grows"
    n_earlier_expr = "size(filter(grows, g -> g < element_at(subset, -1))) as n_earlier"
    offset_expr = "greatest(position + 1, n_earlier)"
    # Explode a single-element array so Spark does not recompute the intersection for the filter.
    intersection_expr = "explode(array(aggregate(answers, answers[0], (a, b) -> array_intersect(a, b))))"
    return (
        itemsets.select(*by, "items", F.explode("items").alias("item"))
        .groupBy(*by, F.expr(subset_expr))
        .agg(F.expr(extensions_expr))
        .selectExpr("*", n_earlier_expr)
        .selectExpr("*", "posexplode(grows) as (position, item)")
        .filter(f"{offset_expr} < size(grows)")
        .groupBy(*by, F.expr("sort_array(array_append(subset, item)) as prefix"))
        .agg(
            F.expr(
                f"collect_list(slice(grows, {offset_expr} + 1, size(grows))) as answers"
            )
        )
        .filter("size(answers) = size(prefix)")
        .select(*by, "prefix", F.expr(f"{intersection_expr} as endings"))
        .filter("size(endings) > 0")
    )
