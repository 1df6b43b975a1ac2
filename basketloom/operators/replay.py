"""Backtest point-of-sale recommendations by replaying scans against the previous month's rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.calendar import month_start
from basketloom.operators.dictionary import filter_items
from basketloom.operators.mining import mine
from basketloom.operators.recommend import Recommender
from basketloom.operators.rules import kept_rules
from basketloom.operators.support import Support
from basketloom.runtime.joins import lookup_join, materialize_and_measure
from basketloom.runtime.workspace import materialize

# Baskets with up to this many scans are aggregated without being deduplicated first.
SHORT_BASKET_SCANS = 10_000


def replay_suggestions(scans: DataFrame, support: Support) -> DataFrame:
    """Return ``n_shown``, ``n_baskets`` and ``n_taken`` per ``month_start`` and suggested ``item``.

    A suggestion is computed after each distinct item in a basket, in scan order. It counts towards
    ``n_taken`` if the suggested item is scanned later in the same basket.
    """
    baskets = materialize(_collect_items_in_scan_order(scans))
    rules = kept_rules(
        mine(baskets, support, by=["month_start"]).itemsets, by=["month_start"]
    )
    rules = rules.withColumn("month_start", F.add_months("month_start", 1))

    key = ["month_start", "basket_id", "step", "n_shown", "held"]
    suggestions = Recommender(rules, by=["month_start"]).best_item(
        _build_basket_states(baskets, rules), key
    )
    is_accepted = F.array_contains("held", F.col("consequent")).alias("taken")
    return (
        suggestions.filter(F.col("consequent").isNotNull())
        .groupBy(
            "month_start", F.col("consequent").alias("item"), "basket_id", is_accepted
        )
        .agg(F.sum("n_shown").alias("n_shown"))
        .groupBy("month_start", "item")
        .agg(F.sum("n_shown"), F.count("*"), F.count_if("taken"))
        .toDF("month_start", "item", "n_shown", "n_baskets", "n_taken")
    )


def _collect_items_in_scan_order(scans: DataFrame) -> DataFrame:
    """Return each basket's month and its distinct ``items``, ordered by first scan."""
    valid_scans = scans.dropna(subset=["basket_id", "item", "scanned_at"]).select(
        "basket_id", "item", "scan_id", F.col("scanned_at").cast("date").alias("day")
    )
    # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
    baskets = (
        _deduplicate_long_baskets(valid_scans, scans)
        .repartition("basket_id")
        .groupBy("basket_id")
    )
    ordered_items = F.sort_array(F.collect_list(F.struct("scan_id", "item")))["item"]
    items = F.array_distinct(ordered_items).alias("items")
    return baskets.agg(items, month_start(F.min("day")).alias("month_start"))


def _deduplicate_long_baskets(valid_scans: DataFrame, scans: DataFrame) -> DataFrame:
    """Keep only the first scan of each item in long baskets to limit the collected array size.

    This needs an extra shuffle, so short baskets skip it. Baskets with a null ``scan_id`` are also
    deduplicated, because a null must not sort before a non-null ID for the same item.
    """
    scan_counts = scans.groupBy("basket_id").agg(
        F.count("*").alias("n_scans"), F.count("scan_id").alias("n_numbered")
    )
    to_dedupe = scan_counts.filter(
        f"n_scans > {SHORT_BASKET_SCANS} or n_numbered < n_scans"
    )
    to_dedupe, n_to_dedupe, can_broadcast = materialize_and_measure(
        to_dedupe.select("basket_id").dropna()
    )
    if not n_to_dedupe:
        return valid_scans
    first_scans = (
        lookup_join(valid_scans, to_dedupe, ["basket_id"], "left_semi", can_broadcast)
        .groupBy("basket_id", "item")
        .agg(F.min("scan_id").alias("scan_id"), F.min("day").alias("day"))
    )
    return lookup_join(
        valid_scans, to_dedupe, ["basket_id"], "left_anti", can_broadcast
    ).unionByName(first_scans)


def _build_basket_states(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a basket's cumulative ``items`` after each item that appears in a rule.

    ``n_shown`` is the number of scans for which the state is current. Other items cannot change
    the suggestion, so even a long basket has few states.
    """
    rule_items = rules.select(
        F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item")
    )
    filtered_baskets = filter_items(
        baskets.withColumn("scanned", F.col("items")), rule_items.distinct()
    )
    positions = F.sort_array(
        F.transform("items", lambda item: F.array_position("scanned", item))
    )
    step = F.col("step")
    next_position = F.coalesce(F.get("places", step + 1), F.size("scanned") + 1)
    return (
        filtered_baskets.withColumn("places", positions)
        .withColumn("held", F.array_intersect("scanned", "items"))
        .select("*", F.posexplode("places").alias("step", "place"))
        .withColumns(
            {
                "items": F.slice("held", 1, step + 1),
                "n_shown": next_position - F.col("place"),
            }
        )
    )
