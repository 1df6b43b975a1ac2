"""Top-k frequent itemset mining without a minimum support threshold.

Itemsets are sorted by descending count, then size, then text, so each ranks after its own prefix.
The search therefore extends only the top items and pairs, and widens until no pruned candidate
could enter the top k. This avoids enumerating the millions of tied triples in one large basket.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketloom.functions.sets import join_items
from basketloom.operators.candidates import generate_candidates
from basketloom.operators.dictionary import filter_items
from basketloom.operators.itemsets import count_support
from basketloom.operators.mining import to_singletons
from basketloom.operators.pairs import pairs_across
from basketloom.operators.support import count_items
from basketloom.runtime.joins import lookup_join, materialize_and_measure
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import materialize

# Factor by which an incomplete search lowers its count threshold or increases its width.
_STEP = 4
# The initial search width enumerates about this many triples per requested itemset.
_FIRST_TRIPLES_PER_SET = 128


def mine_top_k_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets of size 3 or more, with a 1-based rank in ``place``.

    Ties are broken by smaller size, then by text. An itemset therefore ranks after all its subsets,
    so each level can be generated from just the current top ``k``, regardless of ties.
    """
    baskets, top_k = _find_top_triples(
        baskets.select(F.array_distinct("items").alias("items")), k
    )
    size = 3
    while True:
        n_found, min_freq = top_k.agg(F.count("*"), F.min("freq")).first()
        cutoff = min_freq if n_found == k else 0
        frontier = top_k.filter((F.size("items") == size) & (F.col("freq") > cutoff))
        if frontier.isEmpty():
            ranked = add_row_numbers(top_k, _sort_keys(), "place")
            return ranked.withColumn("place", (F.col("place") + 1).cast("int"))
        next_level = count_support(
            baskets, generate_candidates(frontier), min_count=cutoff + 1
        )
        top_k = materialize(_first(top_k.unionByName(next_level), k))
        size = size + 1


def _sort_keys() -> list[Column]:
    return [F.desc("freq"), F.size("items"), join_items("items")]


def _first(itemsets: DataFrame, n: int) -> DataFrame:
    return itemsets.orderBy(*_sort_keys()).limit(n)


def _take_top_n(itemsets: DataFrame, n: int) -> tuple[DataFrame, Row | None]:
    """Return the top ``n`` same-size itemsets and the last sort key (None if fewer than ``n``)."""
    top_n, n_rows, _ = materialize_and_measure(_first(itemsets, n))
    if n_rows < n:
        return top_n, None
    sort_key = F.struct(-F.col("freq"), join_items("items").cast("binary"))
    return top_n, top_n.agg(F.max(sort_key)).first()[0]


def _find_top_triples(baskets: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the baskets with infrequent items pruned, and the top ``k`` triples."""
    all_items = count_items(baskets).items
    # Forming k triples takes about this many items, so the rarest one bounds the k-th triple's count.
    top_items = all_items.orderBy(F.desc("freq")).limit(math.ceil((6 * k) ** (1 / 3)))
    min_count = top_items.agg(F.min("freq")).first()[0] or 1
    while True:
        min_count = max(min_count // _STEP, 1)
        items, n_items, _ = materialize_and_measure(
            all_items.filter(F.col("freq") >= min_count)
        )
        pruned_baskets = materialize(
            filter_items(baskets, items).filter(F.size("items") >= 3)
        )
        width = _FIRST_TRIPLES_PER_SET * k // max(n_items, 1) + 1
        while True:
            triples, bounds = _count_leading_triples(
                pruned_baskets, items, min_count, width
            )
            top_triples, last_key = _take_top_n(triples, k)
            if all(last_key is not None and last_key <= bound for bound in bounds):
                break
            width *= _STEP
        if last_key is not None or min_count == 1:
            return pruned_baskets, top_triples


def _count_leading_triples(
    baskets: DataFrame, items: DataFrame, min_count: int, width: int
) -> tuple[DataFrame, list[Row]]:
    """Count the triples that extend the top ``width`` pairs starting with a top ``width`` item.

    Also return sort key bounds. Every pruned triple sorts after at least one of them.
    """
    top_singletons, item_bound = _take_top_n(to_singletons(items), width)
    top_items = top_singletons.select(F.col("items")[0].alias("item"))
    item_arrays = filter_items(
        baskets.select("items", F.col("items").alias("right")), top_items
    )
    counts = (
        pairs_across(item_arrays.toDF("left", "right"))
        .groupBy("code_a", "code_b")
        .count()
    )
    pairs, _, can_broadcast = materialize_and_measure(
        counts.filter(F.col("count") >= min_count)
    )

    pair_itemsets = pairs.select(F.array("code_a", "code_b"), "count").toDF(
        "items", "freq"
    )
    prefixes, pair_bound = _take_top_n(pair_itemsets, width)
    prefixes = prefixes.withColumn("code_a", F.col("items")[0])
    candidates = (
        lookup_join(prefixes, pairs, ["code_a"], small=can_broadcast)
        .filter(F.col("code_b") > F.col("items")[1])
        .select(F.array_append("items", F.col("code_b")).alias("items"))
    )
    bounds = [bound for bound in (item_bound, pair_bound) if bound is not None]
    return count_support(baskets, candidates, min_count), bounds
