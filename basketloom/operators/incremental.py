"""Incrementally maintain an exact itemset model as baskets are added and removed.

A model stores exact counts for its frequent itemsets, its near-frequent itemsets and their
negative border. A delta only needs to be counted against these. The history is rescanned only when
an uncounted itemset becomes a candidate (Thomas et al., 1997). Even then, only itemsets beyond the
previous border are counted, until the model's support margin is restored. Counts are never
discarded, so no itemset is counted over the history twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from basketloom.operators.candidates import (
    generate_candidates,
    generate_larger_candidates,
)
from basketloom.operators.codebook import Codebook
from basketloom.operators.containment import SetMatcher
from basketloom.operators.mining import ItemsetModel, mine, to_singletons
from basketloom.operators.pairs import generate_basket_pairs
from basketloom.operators.search import count_pairs
from basketloom.operators.support import (
    ItemCounts,
    Support,
    count_items,
    materialize_item_counts,
)
from basketloom.runtime.joins import lookup_join, materialize_and_measure
from basketloom.runtime.workspace import carry_over, materialize

# Track itemsets from this fraction of the minimum support to avoid a rescan if they turn frequent.
_NEARLY = 0.75
# No margin applies below this count, since almost any subset of a few long baskets would qualify.
_MIN_TRACKED_COUNT = 10


class _NearFrequentSupport(Support):
    """Relaxed threshold for near-frequent itemsets, derived from the same share and floor."""

    def min_count(self, n_baskets: Column) -> Column:
        threshold = super().min_count(n_baskets)
        return F.least(
            threshold,
            F.greatest(F.ceil(_NEARLY * threshold), F.lit(_MIN_TRACKED_COUNT)),
        )


def mine_with_slack(
    baskets: DataFrame, support: Support, by: Sequence[str] = ()
) -> ItemsetModel:
    """Run ``mine``, also tracking near-frequent itemsets for later incremental updates."""
    relaxed = mine(baskets, _NearFrequentSupport(*astuple(support)), by)
    return ItemsetModel(
        relaxed.census, support, relaxed.counted, paired=_get_paired_items(relaxed)
    )


def model_to_rows(model: ItemsetModel) -> DataFrame:
    """Serialize a model to a single table of ``items`` and ``freq``.

    The empty itemset stores the basket count, and a null ``freq`` marks a ``paired`` item.
    """
    singletons = to_singletons(model.census.counts).withColumn(
        "items", F.array_compact("items")
    )
    rows = singletons.unionByName(model.counted)
    if model.paired is None:
        return rows
    return rows.unionByName(to_singletons(model.paired), allowMissingColumns=True)


def model_from_rows(
    rows: DataFrame, support: Support, by: Sequence[str] = ()
) -> ItemsetModel:
    """Deserialize a model from the output of ``model_to_rows``."""
    items = rows.filter(F.size("items") < 2).select(
        *by, F.get("items", 0).alias("item"), "freq"
    )
    item_counts = ItemCounts(items.filter(F.col("freq").isNotNull()), tuple(by))
    paired = items.filter(F.col("freq").isNull()).select("item")
    return ItemsetModel(
        item_counts, support, rows.filter(F.size("items") > 1), paired=paired
    )


def update_model(
    model: ItemsetModel, delta: DataFrame, baskets: DataFrame | Callable[[], DataFrame]
) -> ItemsetModel:
    """Apply ``delta`` to ``model`` and return the model for the updated history, ``baskets``.

    ``delta`` contains added baskets with ``weight`` 1 and removed baskets with -1. If even listing
    the history is expensive, pass ``baskets`` as a callable that loads it lazily.
    """
    by = list(model.census.by)
    paired, _, can_broadcast = materialize_and_measure(_get_paired_items(model))
    codebook = Codebook(paired, ["item"], can_broadcast)
    encoded_delta = codebook.shrink(delta, by, ["weight"]).selectExpr(
        *by, "items", "weight as freq"
    )
    pair_counts = count_pairs(
        generate_basket_pairs(encoded_delta, [*by, "freq"], codebook.n_items),
        by,
        ["freq"],
    )
    larger_counts = _count_itemsets(
        codebook, model.counted.filter(F.size("items") > 2), encoded_delta, by
    )
    counts = model.counted.unionByName(
        codebook.decode(pair_counts.unionByName(larger_counts))
    )
    merged_counts = materialize(
        counts.groupBy(*by, "items").agg(F.sum("freq").alias("freq"))
    )
    updated = ItemsetModel(
        _update_item_counts(model, delta), model.support, merged_counts, paired=paired
    )

    support = model.support
    if (
        _find_unpaired_items(updated, support).isEmpty()
        and _find_uncounted_candidates(updated, support).isEmpty()
    ):
        return updated
    return _widen(updated, baskets() if callable(baskets) else baskets)


def _widen(model: ItemsetModel, baskets: DataFrame) -> ItemsetModel:
    """Count missing candidates at the near-frequent threshold, scanning the raw baskets once."""
    by = list(model.census.by)
    relaxed_support = _NearFrequentSupport(*astuple(model.support))
    new_items, n_new, _ = materialize_and_measure(
        _find_unpaired_items(model, relaxed_support)
    )
    item_dfs = (
        new_items.selectExpr("item", "0 as age"),
        model.paired.selectExpr("item", "1"),
    )
    codebook = Codebook(DataFrame.union(*item_dfs), ["age", "item"])
    history = codebook.shrink(baskets, by, [])

    def append_counts(model: ItemsetModel, encoded_counts: DataFrame) -> ItemsetModel:
        return replace(
            model,
            counted=model.counted.unionByName(
                carry_over(codebook.decode(encoded_counts))
            ),
        )

    if n_new:
        pairs = generate_basket_pairs(history, [*by, "freq"], codebook.n_items).filter(
            F.col("code_a") < n_new
        )
        model = replace(model, paired=model.paired.union(new_items))
        model = append_counts(model, count_pairs(pairs, by, ["freq"]))
    while (
        missing := materialize_and_measure(
            _find_uncounted_candidates(model, relaxed_support)
        )
    ).n_rows:
        model = append_counts(
            model, _count_itemsets(codebook, missing.rows, history, by)
        )
    return model


def _count_itemsets(
    codebook: Codebook,
    itemsets: DataFrame,
    encoded_baskets: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    matcher = SetMatcher(
        codebook.encode(itemsets.select(*by, "items")), by=by, item_type=IntegerType()
    )
    return matcher.count(encoded_baskets, freq=F.col("freq"))


def _get_paired_items(model: ItemsetModel) -> DataFrame:
    """Return the items needed by any group. Their pairs are counted in every group."""
    items = model.frequent_items.select("item")
    return (items if model.paired is None else items.union(model.paired)).distinct()


def _find_unpaired_items(model: ItemsetModel, support: Support) -> DataFrame:
    """Return the items that meet ``support`` but whose pairs have not been counted."""
    items = model.census.frequent(model.census.items, support).select("item").distinct()
    return items.join(model.paired, "item", "left_anti")


def _find_uncounted_candidates(model: ItemsetModel, support: Support) -> DataFrame:
    """Return the uncounted candidates of three or more items at the given ``support``."""
    by = model.census.by
    candidates = generate_larger_candidates(
        model.census.frequent(model.counted, support), by
    )
    return candidates.join(model.counted, [*by, "items"], "left_anti")


def update_pair_model(
    model: ItemsetModel,
    delta: DataFrame,
    baskets: Callable[[list], DataFrame],
    panes: DataFrame,
) -> ItemsetModel:
    """Apply ``delta`` as ``update_model`` does, to a pairs-only model whose groups may overlap.

    Each basket belongs to one ``pane``, and the small ``panes`` table maps groups to their panes.
    Baskets are counted per pane, and only the counts are replicated to groups (Li et al., 2005).
    ``baskets`` loads the history for a list of panes.
    """
    support, by = model.support, list(model.census.by)
    model = _apply_pane_delta(model, delta, panes)
    item_counts = model.census

    def find_uncounted_pairs(items: DataFrame) -> DataFrame:
        pairs = generate_candidates(to_singletons(items), by)
        return pairs.join(model.counted, [*by, "items"], "left_anti")

    stale_groups = materialize(
        find_uncounted_pairs(model.frequent_items).select(*by).distinct()
    )
    panes_to_scan = sorted(
        {row.pane for row in stale_groups.join(F.broadcast(panes), by).collect()}
    )
    if not panes_to_scan:
        return model
    near_frequent = item_counts.frequent(
        item_counts.items, Support(support.share * _NEARLY, support.floor)
    )
    missing = materialize(
        find_uncounted_pairs(near_frequent.join(stale_groups, by, "left_semi"))
    )
    new_counts = _count_by_pane(missing, baskets(panes_to_scan), panes, F.lit(1))
    return replace(
        model, counted=model.counted.unionByName(_sum_counts(new_counts, by))
    )


def _apply_pane_delta(
    model: ItemsetModel, delta: DataFrame, panes: DataFrame
) -> ItemsetModel:
    by = list(model.census.by)
    pair_counts = model.counted
    item_deltas = count_items(delta, ["pane"], "weight").counts.join(
        F.broadcast(panes), "pane"
    )
    if not pair_counts.isEmpty():
        tracked_panes = model.census.totals.join(F.broadcast(panes), by).select("pane")
        changed_baskets = delta.join(F.broadcast(tracked_panes), "pane", "left_semi")
        pair_deltas = _count_by_pane(
            pair_counts.drop("freq"), changed_baskets, panes, F.col("weight")
        )
        pair_counts = _sum_counts(pair_counts.unionByName(pair_deltas), by)
    return ItemsetModel(
        _merge_item_counts(model.census, item_deltas.drop("pane")),
        model.support,
        pair_counts,
    )


def _count_by_pane(
    itemsets: DataFrame, baskets: DataFrame, panes: DataFrame, weight: Column
) -> DataFrame:
    """Return one row per group, itemset and pane, with the itemset's ``freq`` in that pane."""
    pane_itemsets = itemsets.join(F.broadcast(panes), panes.drop("pane").columns)
    matcher = SetMatcher(pane_itemsets.select("pane", "items").distinct(), by=["pane"])
    return pane_itemsets.join(
        matcher.count(baskets, freq=weight), ["pane", "items"]
    ).drop("pane")


def _sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return materialize(counts.groupBy(*by, "items").agg(F.sum("freq").alias("freq")))


def _update_item_counts(model: ItemsetModel, delta: DataFrame) -> ItemCounts:
    return _merge_item_counts(
        model.census, count_items(delta, model.census.by, "weight").counts
    )


def _merge_item_counts(item_counts: ItemCounts, item_deltas: DataFrame) -> ItemCounts:
    merged_counts = (
        item_counts.counts.unionByName(item_deltas)
        .groupBy(*item_counts.by, "item")
        .agg(F.sum("freq").alias("freq"))
        .filter("freq > 0")
    )
    return materialize_item_counts(merged_counts, item_counts.by)
