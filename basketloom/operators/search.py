"""Level-wise Apriori itemset search (Agrawal and Srikant, 1994), with multiple levels per pass.

Baskets are filtered to the candidate items, dictionary-encoded and deduplicated once; after that,
only partial counts are shuffled. The first pass counts co-occurring pairs. Each qualifying itemset
then forms a prefix family with its extensions (``endings``): the later items for which all subsets
of the extended itemset also qualify. Every larger qualifying itemset is such a prefix plus some of
its extensions. A pass counts these candidates for as many levels as fit its budget (Lin, Lee and
Hsueh, 2012). Codes are assigned by ascending item frequency to keep families small (Zaki, 2000).
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import comb, isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from basketloom.operators.candidates import find_prefix_extensions
from basketloom.operators.codebook import Codebook
from basketloom.operators.containment import SetMatcher
from basketloom.operators.pairs import generate_basket_pairs
from basketloom.runtime.broadcasts import releasing_broadcasts
from basketloom.runtime.joins import coalesce_if_small, task_count
from basketloom.runtime.workspace import materialize, materialize_with_metrics

# A pass counts one full level, and further levels while its total candidates stay within this
# limit. Testing that many is cheaper than rescanning the baskets, and one task can extend them.
SETS_PER_PASS = 12_000
_SETS_PER_LISTING_TASK = 1_000_000


class SearchResult(NamedTuple):
    """Counts for itemsets of two or more ``items``: qualifying itemsets and all candidates."""

    qualified: DataFrame
    counted: DataFrame


def search(
    baskets: DataFrame,
    items: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    weights: Sequence[str] = (),
    small: bool = False,
) -> SearchResult:
    """Find all qualifying itemsets over ``items``, which has ``item`` and ``freq`` columns.

    Itemsets are counted per ``by`` group: ``freq`` is the number of baskets containing the itemset,
    and each integer column in ``weights`` is summed over those baskets. ``filter_fn`` selects the
    qualifying itemsets. It must be anti-monotone (an itemset passes only if its subsets do) and
    reject itemsets that occur in no basket. Set ``small`` if the items are known to be small enough
    to broadcast.
    """
    if by:
        items = items.groupBy("item").agg(F.sum("freq").alias("freq"))
    with releasing_broadcasts():
        codebook = Codebook(items.select("item", "freq"), ["freq", "item"], small)
        encoded_baskets = codebook.shrink(baskets, by, weights)
        passes = _run_counting_passes(
            encoded_baskets, codebook.n_items, filter_fn, by, ["freq", *weights]
        )
        counts = reduce(DataFrame.unionByName, passes)
        return SearchResult(
            materialize(codebook.decode(filter_fn(counts))), codebook.decode(counts)
        )


def count_pairs(
    pairs: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``generate_basket_pairs`` into itemsets, summing ``weights``."""
    sums = (F.sum(name).alias(name) for name in weights)
    counts = pairs.groupBy(*by, "code_a", "code_b").agg(*sums)
    return counts.select(*by, F.array("code_a", "code_b").alias("items"), *weights)


def _run_counting_passes(
    encoded_baskets: DataFrame,
    n_items: int,
    filter_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    weights: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the itemset counts from each pass over the encoded baskets."""
    pairs = count_pairs(
        generate_basket_pairs(encoded_baskets, [*by, *weights], n_items), by, weights
    )
    counts, metrics = materialize_with_metrics(pairs, n_sets=F.count("*"))
    yield counts
    size = 2
    n_candidates = metrics["n_sets"]
    stats_exprs = _family_stats_exprs(by)
    while True:
        level = filter_fn(counts).filter(F.size("items") == size)
        families = find_prefix_extensions(
            coalesce_if_small(n_candidates <= SETS_PER_PASS, level), by
        )
        families, metrics = materialize_with_metrics(families, **stats_exprs)
        if not metrics["n_unions"]:
            return
        n_levels, n_candidates = _plan_next_pass(metrics)
        size += n_levels
        max_bytes = n_candidates * (metrics["group_bytes"] + size * len(f"{n_items}, "))
        candidates = _expand_families(families, size, n_candidates, by)
        matcher = SetMatcher(
            candidates, by=by, item_type=IntegerType(), max_bytes=max_bytes
        )
        counts = materialize(
            matcher.count(encoded_baskets, **{name: F.col(name) for name in weights})
        )
        yield counts
        if n_levels == metrics["largest"]:
            return


def _family_stats_exprs(by: Sequence[str]) -> dict[str, Column]:
    """Return aggregate expressions for the prefix family statistics used to plan a pass.

    The histogram is exact whenever there are few enough families for a multi-level pass.
    """
    n_bins = isqrt(2 * SETS_PER_PASS) + 2
    return {
        "n_unions": F.expr("sum(size(endings))"),
        "largest": F.expr("max(size(endings))"),
        "histogram": F.expr(
            f"to_json(histogram_numeric(double(size(endings)), {n_bins}))"
        ),
        "group_bytes": F.max(F.octet_length(F.struct(*by, F.lit(0)).cast("string"))),
    }


def _plan_next_pass(metrics: dict) -> tuple[int, int]:
    """Return the number of levels and the total number of candidates for the next pass."""
    bins = [
        (round(bucket["x"]), round(bucket["y"]))
        for bucket in json.loads(metrics["histogram"])
    ]
    n_levels, n_candidates = 1, metrics["n_unions"]
    while n_levels < metrics["largest"]:
        n_additional = sum(
            n_families * comb(size, n_levels + 1) for size, n_families in bins
        )
        if n_candidates + n_additional > SETS_PER_PASS:
            break
        n_levels, n_candidates = n_levels + 1, n_candidates + n_additional
    return n_levels, n_candidates


def _expand_families(
    families: DataFrame, max_size: int, n_unions: int, by: Sequence[str]
) -> DataFrame:
    """Generate all candidates of up to ``max_size`` items: a prefix plus one or more extensions."""
    if n_unions > _SETS_PER_LISTING_TASK:
        n_partitions = max(task_count(families), n_unions // _SETS_PER_LISTING_TASK)
        families = families.repartition(n_partitions, *by, "prefix")
    # Append each later extension to every accumulated itemset that is smaller than max_size.
    candidates_expr = f"""
        aggregate(
            if(size(prefix) + 1 < {max_size}, slice(endings, position + 2, size(endings)), array()),
            array(array_append(prefix, ending)),
            (sets, later) -> concat(
                sets,
                transform(filter(sets, s -> size(s) < {max_size}), s -> array_append(s, later))
            )
        )"""
    extensions = families.selectExpr("*", "posexplode(endings) as (position, ending)")
    return extensions.select(*by, F.expr(f"explode({candidates_expr}) as items"))
