"""Sequential pattern mining across shopper visits. No single task collects a long history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least
from basketloom.operators.histories import count_next_items, collect_histories
from basketloom.operators.pairs import TILE, tiles
from basketloom.operators.support import Support, count_item_rows
from basketloom.runtime.broadcasts import releasing_broadcasts
from basketloom.runtime.joins import lookup_join, materialize_and_measure, task_count
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import cached, carry_over, materialize

# Histories of up to this many purchases are collected into one row. In longer histories, each
# item's purchases are salted across enough join keys to keep every key below this size.
PURCHASES_PER_SALT = 10_000
# A shopper's sequences are salted, with one join key per this many distinct items purchased.
ITEMS_PER_PART = 32

_PROFILE_KEY = ["shopper_id", "part"]
_TIMES_KEY = ["shopper_id", "code", "salt"]


def purchase_sequences(purchases: DataFrame, support: Support) -> DataFrame:
    """Return each frequent ``sequence`` of two or more items, with its shopper count as ``freq``.

    ``purchases`` has ``shopper_id``, ``item`` and ``paid_at``. Timestamps within a sequence must be
    strictly increasing; other purchases may occur in between. Each pass extends sequences by one
    item. Only the earliest end time is kept per shopper and sequence, since anything that follows a
    later match also follows the earliest (Pei et al., 2001). Short histories are matched map-side,
    so only counts are shuffled. Long histories are distributed across the cluster and joined.
    """
    purchases = materialize(purchases.select("shopper_id", "item", "paid_at"))
    with cached(purchases):
        item_counts = count_item_rows(
            purchases.select("shopper_id", "item").distinct(), "shopper_id"
        )
        items = item_counts.frequent(item_counts.items, support).select("item")
        items = items.withColumn("code", F.monotonically_increasing_id())
        items, _, can_broadcast = materialize_and_measure(items)
        encoded = lookup_join(
            purchases.dropna(), items, ["item"], small=can_broadcast
        ).drop("item")
        short_histories, skewed_purchases = _split_by_length(encoded)

    spans = skewed_purchases.groupBy("shopper_id", "code").agg(
        F.min("paid_at").alias("first"),
        F.max("paid_at").alias("last"),
        F.ceil(F.count("*") / PURCHASES_PER_SALT).cast("int").alias("salts"),
    )
    spans, n_spans, _ = materialize_and_measure(spans)
    span_list = F.collect_list(F.struct("code", "first", "last", "salts")).alias(
        "latest"
    )
    n_parts = F.ceil(F.count("*") / ITEMS_PER_PART).alias("parts")
    shoppers = materialize(spans.groupBy("shopper_id").agg(span_list, n_parts))
    profiles = shoppers.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    purchase_times = _salt_purchase_times(skewed_purchases, spans)

    sequences = items.select("code", F.array("code"), F.array("item"))
    sequences = sequences.toDF("prefix", "codes", "sequence")
    end_times = shoppers.select("shopper_id", "parts", F.inline("latest")).select(
        "shopper_id",
        "parts",
        F.col("code").alias("prefix"),
        F.col("first").alias("end"),
    )
    levels = []
    # Partition, sort and cache both static join inputs once, so only the end times are shuffled.
    with (
        cached(_repartition_and_sort(profiles.drop("parts"), _PROFILE_KEY)) as profiles,
        cached(_repartition_and_sort(purchase_times, _TIMES_KEY)) as purchase_times,
        releasing_broadcasts(),
    ):
        while True:
            extensions, counts = _extend_sequences(
                end_times, profiles
            ), count_next_items(short_histories, sequences)
            if n_spans:
                counts = counts.unionByName(
                    extensions.selectExpr("prefix", "code", "1L as freq")
                )
            counts = counts.groupBy("prefix", "code").agg(F.sum("freq").alias("freq"))
            decoded = lookup_join(
                item_counts.frequent(counts, support),
                items,
                ["code"],
                small=can_broadcast,
            )
            next_level = carry_over(
                decoded.join(sequences, "prefix")
                .withColumn("codes", F.array_append("codes", F.col("code")))
                .withColumn("sequence", F.array_append("sequence", F.col("item")))
                .withColumn("id", F.monotonically_increasing_id())
            )
            levels.append(next_level.select("sequence", "freq"))
            if next_level.isEmpty():
                return reduce(DataFrame.unionByName, levels)
            sequences = next_level.select(
                F.col("id").alias("prefix"), "codes", "sequence"
            )
            if n_spans:
                frequent_extensions = lookup_join(
                    extensions,
                    next_level.select("prefix", "code", "id"),
                    ["prefix", "code"],
                )
                end_times = carry_over(
                    _find_earliest_end_times(frequent_extensions, purchase_times)
                )


def _split_by_length(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return short histories as one row per shopper, and the remaining purchases unaggregated."""
    join_keys = ["shopper_id"]
    hot_keys = (
        purchases.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > PURCHASES_PER_SALT)
    )
    hot_keys, _, can_broadcast = materialize_and_measure(hot_keys.select(*join_keys))
    short_histories = collect_histories(
        lookup_join(purchases, hot_keys, join_keys, "left_anti", can_broadcast)
    )
    skewed_purchases = lookup_join(
        purchases, hot_keys, join_keys, "left_semi", can_broadcast
    )
    return materialize(short_histories), materialize(skewed_purchases)


def _repartition_and_sort(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.repartition(*key).sortWithinPartitions(*key)


def _extend_sequences(end_times: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each shopper's sequences with every item the shopper buys after the sequence ends."""
    salted = end_times.withColumn("part", F.pmod(F.xxhash64("prefix"), "parts"))
    joined = salted.join(profiles.hint("merge"), _PROFILE_KEY)
    return joined.select(*end_times.columns, F.inline("latest")).filter("last > end")


def _salt_purchase_times(purchases: DataFrame, spans: DataFrame) -> DataFrame:
    join_keys = ["shopper_id", "code"]
    hot_keys = spans.filter("salts > 1").select(*join_keys, "salts")
    salt = F.pmod(F.hash("paid_at"), F.coalesce("salts", F.lit(1))).alias("salt")
    return lookup_join(purchases, hot_keys, join_keys, "left").select(
        *join_keys, salt, "paid_at"
    )


def _find_earliest_end_times(
    extensions: DataFrame, purchase_times: DataFrame
) -> DataFrame:
    salted = extensions.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return (
        salted.join(purchase_times.hint("merge"), _TIMES_KEY)
        .filter("paid_at > end")
        .groupBy("shopper_id", "parts", F.col("id").alias("prefix"))
        .agg(F.min("paid_at").alias("end"))
    )


def next_visit_rules(
    visits: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine rules from an item in one visit to an item (possibly the same) in the shopper's next.

    Visits are numbered with a range-partitioned sort and joined to their successors. A window per
    shopper would cause skew by sending all visits on a widely shared card to a single task.
    """
    numbered = add_row_numbers(
        visits, ["shopper_id", "paid_at", "basket_id"], "visit_no"
    )
    earlier = numbered.select("shopper_id", "visit_no", F.col("items").alias("earlier"))
    later = numbered.select(
        "shopper_id",
        (F.col("visit_no") - 1).alias("visit_no"),
        F.col("items").alias("later"),
    )
    visit_pairs = earlier.join(later.hint("merge"), ["shopper_id", "visit_no"]).select(
        "earlier", "later"
    )
    visit_pairs = materialize(visit_pairs)

    is_large = F.size("earlier").cast("long") * F.size("later") > TILE * TILE
    tiled = (
        visit_pairs.filter(is_large)
        .withColumn("earlier", F.explode(tiles("earlier")))
        .withColumn("later", F.explode(tiles("later")))
        .repartition(task_count(visit_pairs), "earlier", "later")
    )
    counts = (
        visit_pairs.filter(~is_large)
        .unionByName(tiled)
        .withColumn("antecedent", F.explode("earlier"))
        .withColumn("consequent", F.explode("later"))
        .groupBy("antecedent", "consequent")
        .agg(F.count("*").alias("freq"))
        .filter(F.col("freq") >= min_count)
    )
    antecedent_counts = (
        visit_pairs.select(F.explode("earlier").alias("antecedent"))
        .groupBy("antecedent")
        .count()
    )
    rules = lookup_join(counts, materialize(antecedent_counts), ["antecedent"])
    rules = rules.filter(ratio_at_least("freq", "count", min_confidence))
    return rules.withColumn("confidence", F.col("freq") / F.col("count")).drop("count")
