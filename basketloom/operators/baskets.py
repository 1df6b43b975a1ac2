"""Build baskets from text lines or long-format tables, and compact them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.tokens import tokenize


def tokenize_baskets(lines: DataFrame, text_column: str = "line") -> DataFrame:
    """Replace a text column with an ``items`` array of tokens, preserving order and duplicates."""
    other_columns = [column for column in lines.columns if column != text_column]
    return lines.select(*other_columns, tokenize(text_column).alias("items"))


def collect_baskets(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` into baskets of distinct ``item`` values, plus any ``extra_aggs``.

    Rows with a null key or item are ignored. Items are deduplicated map-side, so a hot key shuffles
    only one short list per task. Also supports streaming DataFrames.
    """
    valid_df = df.dropna(subset=[*keys, "item"])
    return valid_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("items"), *extra_aggs
    )


def build_dated_baskets(scans: DataFrame) -> DataFrame:
    """Return ``basket_id``, ``items`` and ``basket_day`` (date of the basket's earliest scan)."""
    timestamped_scans = scans.filter(F.col("scanned_at").isNotNull())
    first_scan_date = F.min(F.col("scanned_at").cast("date")).alias("basket_day")
    return collect_baskets(timestamped_scans, ["basket_id"], first_scan_date)


def build_purchases(scans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return one row per distinct item in each paid basket.

    The columns are ``basket_id``, ``item``, ``shopper_id`` and ``paid_at``.
    """
    items = scans.select("basket_id", "item").dropna().distinct()
    return items.join(_filter_card_checkouts(checkouts), "basket_id")


def visits(scans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return ``basket_id``, ``items``, ``shopper_id`` and ``paid_at`` per basket paid by card."""
    return collect_baskets(scans, ["basket_id"]).join(
        _filter_card_checkouts(checkouts), "basket_id"
    )


def compact_baskets(encoded_baskets: DataFrame, min_size: int = 2) -> DataFrame:
    """Deduplicate baskets, counting copies in ``weight`` and dropping those below ``min_size``."""
    eligible_baskets = encoded_baskets.filter(F.size("items") >= min_size)
    return eligible_baskets.groupBy("items").agg(F.count("*").alias("weight"))


def build_item_postings(weighted_baskets: DataFrame) -> DataFrame:
    """Build an inverted index of weighted baskets: ``item``, ``basket`` and ``weight``.

    The basket id is a hash of its items, so it is deterministic across runs.
    """
    digest = F.unhex(F.sha2(F.to_json("items"), 224))
    keyed_baskets = weighted_baskets.withColumn("basket", digest)
    return keyed_baskets.select(F.explode("items").alias("item"), "basket", "weight")


def _filter_card_checkouts(checkouts: DataFrame) -> DataFrame:
    return checkouts.select("basket_id", "shopper_id", "paid_at").dropna()
