"""Exact co-occurrence counts for item pairs.

The number of pairs is quadratic in basket size, so the work is reduced up front:

* items that cannot meet the minimum support are pruned, and the rest are encoded as integers;
* the longest baskets, too few to make a pair frequent on their own, are never exploded and only
  contribute to pairs found in other baskets;
* other long baskets are split into tiles of bounded size and repartitioned across the cluster;
* pairs feed directly into a map-side aggregate, so only partial counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import cast_items_to_string
from basketloom.operators.dictionary import encode_baskets
from basketloom.operators.support import ItemCounts, Support, count_items
from basketloom.runtime.joins import fits_broadcast, lookup_join, task_count
from basketloom.runtime.workspace import materialize

TILE = 256


def tiles(items: str) -> Column:
    """Split an array column into consecutive chunks of at most ``TILE`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(TILE))
    return F.transform(starts, lambda start: F.slice(items, start, TILE))


def frequent_pairs(
    baskets: DataFrame,
    support: Support | float,
    by: Sequence[str] = (),
    weight: str | None = None,
    item_filter: Column | None = None,
) -> DataFrame:
    """Return the pairs of distinct items that meet ``support``, with ``item_a < item_b``.

    ``freq`` counts the baskets containing both items, ``freq_a`` and ``freq_b`` those containing
    each item, and ``n_baskets`` all baskets in the group. ``weight`` names a column of positive
    basket multiplicities. ``item_filter`` is a predicate on an item's ``freq`` and ``n_baskets``
    that both items must satisfy.
    """
    support = Support.of(support)
    basket_weight = (F.col(weight) if weight else F.lit(1)).cast("long")
    distinct_items = F.array_distinct(cast_items_to_string(baskets))
    weighted_baskets = baskets.select(
        *by, distinct_items.alias("items"), basket_weight.alias("weight")
    )
    item_counts = count_items(weighted_baskets, by, "weight")
    items = item_counts.with_totals(item_counts.items)
    items = items.filter(support.reached_by(F.col("freq"), F.col("n_baskets")))
    if item_filter is not None:
        items = items.filter(item_filter)
    codes = (
        items.select("item")
        .distinct()
        .withColumn("code", F.monotonically_increasing_id())
    )
    codes = materialize(codes)

    encoded_baskets = materialize(
        encode_baskets(weighted_baskets, codes, "code").filter(F.size("items") > 1)
    )
    pairs = _explode_pairs(
        encoded_baskets.filter(F.size("items") <= TILE), [*by, "weight"]
    )
    long_baskets = encoded_baskets.filter(F.size("items") > TILE)
    items = items.join(codes, "item")
    if long_baskets.isEmpty():
        items = items.withColumn("unexpanded", F.lit(0).cast("long"))
    else:
        baskets_to_tile, deferred_masks = _split_longest_baskets(
            long_baskets, item_counts, support
        )
        pairs = pairs.unionByName(
            _generate_tiled_pairs(baskets_to_tile, [*by, "weight"])
        )
        items = items.join(deferred_masks, [*by, "code"], "left").fillna(
            {"unexpanded": 0}
        )

    counts = pairs.groupBy(*by, "code_a", "code_b").agg(F.sum("weight").alias("freq"))
    return _decode_frequent_pairs(counts, materialize(items), support, by)


def generate_basket_pairs(
    baskets: DataFrame, passthrough_cols: Sequence[str], n_items: int
) -> DataFrame:
    """Explode sorted baskets over ``n_items`` into ``passthrough_cols`` and ``code_a < code_b``."""
    pairs = _explode_pairs(baskets.filter(F.size("items") <= TILE), passthrough_cols)
    if n_items > TILE:
        pairs = pairs.unionByName(
            _generate_tiled_pairs(
                baskets.filter(F.size("items") > TILE), passthrough_cols
            )
        )
    return pairs


def pairs_across(cells: DataFrame) -> DataFrame:
    """Pair each ``code_a`` in a row's ``left`` array with each larger ``code_b`` in ``right``."""
    is_large = F.size("left").cast("long") * F.size("right") > TILE * TILE
    tiled = cells.filter(is_large)
    for side in ("left", "right"):
        tiled = tiled.withColumn(side, F.explode(tiles(side)))
    return _expand_cell_pairs(
        cells.filter(~is_large).unionByName(_repartition_cells(tiled)), []
    )


def _explode_pairs(baskets: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    exploded = baskets.select("*", F.posexplode("items").alias("position", "code_a"))
    remaining_items = F.slice("items", F.col("position") + 2, TILE)
    return exploded.select(
        *passthrough_cols, "code_a", F.explode(remaining_items).alias("code_b")
    )


def _generate_tiled_pairs(
    baskets: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    tiled = baskets.select(*passthrough_cols, tiles("items").alias("tiles"))
    exploded = tiled.select("*", F.posexplode("tiles").alias("position", "left"))
    right_tiles = F.slice("tiles", F.col("position") + 1, F.size("tiles"))
    cells = exploded.select(
        *passthrough_cols, "left", F.explode(right_tiles).alias("right")
    )
    return _expand_cell_pairs(_repartition_cells(cells), passthrough_cols)


def _repartition_cells(cells: DataFrame) -> DataFrame:
    return cells.repartition(task_count(cells), "left", "right")


def _expand_cell_pairs(cells: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    exploded = cells.withColumn("code_a", F.explode("left"))
    pairs = exploded.select(
        *passthrough_cols, "code_a", F.explode("right").alias("code_b")
    )
    return pairs.filter("code_a < code_b")


def _split_longest_baskets(
    baskets: DataFrame, item_counts: ItemCounts, support: Support
) -> tuple[DataFrame, DataFrame]:
    """Defer the longest baskets, taking fewer than the minimum support count.

    Returns the remaining baskets with duplicates merged, and a 63-bit ``unexpanded`` mask per item
    marking the deferred baskets that contain it.
    """
    by = item_counts.by
    merged = baskets.groupBy(*by, "items").agg(F.sum("weight").alias("weight"))
    merged = materialize(merged.withColumn("id", F.monotonically_increasing_id()))
    min_count = item_counts.totals.agg(
        F.min(support.min_count(F.col("n_baskets")))
    ).first()[0]
    longest = merged.filter("weight = 1").orderBy(F.size("items").desc()).select("id")
    max_deferred = min(max(min_count - 1, 0), 63)
    deferred_ids = F.lit([row.id for row in longest.take(max_deferred)]).cast(
        "array<long>"
    )

    indexed = merged.withColumn(
        "place", F.array_position(deferred_ids, F.col("id")).cast("int")
    )
    deferred_items = indexed.filter("place > 0").select(
        *by, "place", F.explode("items").alias("code")
    )
    mask = F.bit_or(F.expr("shiftleft(1L, place - 1)")).alias("unexpanded")
    return indexed.filter("place = 0"), deferred_items.groupBy(*by, "code").agg(mask)


def _decode_frequent_pairs(
    counts: DataFrame, items: DataFrame, support: Support, by: Sequence[str]
) -> DataFrame:
    """Decode item codes, add the counts from deferred baskets and filter by ``support``."""
    can_broadcast = fits_broadcast(items)
    item_details = F.struct("item", "freq", "unexpanded", "n_baskets")
    for side in "ab":
        item_lookup = items.select(
            *by, F.col("code").alias(f"code_{side}"), item_details.alias(side)
        )
        counts = lookup_join(
            counts, item_lookup, [*by, f"code_{side}"], small=can_broadcast
        )

    deferred_count = F.bit_count(
        F.col("a.unexpanded").bitwiseAND(F.col("b.unexpanded"))
    )
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return (
        counts.withColumn("freq", F.col("freq") + deferred_count)
        .filter(support.reached_by(F.col("freq"), F.col("a.n_baskets")))
        .select(
            *by,
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            "freq",
            first["freq"].alias("freq_a"),
            second["freq"].alias("freq_b"),
            "a.n_baskets",
        )
    )
