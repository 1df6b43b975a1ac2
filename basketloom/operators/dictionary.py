"""Dictionary encoding and decoding of frequent items, ranked by descending frequency."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from basketloom.functions.sets import to_sorted_set, join_items
from basketloom.functions.tokens import item_sort_keys
from basketloom.operators import kernels
from basketloom.runtime.broadcasts import share
from basketloom.runtime.joins import fits_broadcast, lookup_join, salted_join
from basketloom.runtime.numbering import add_model_row_numbers
from basketloom.runtime.workspace import materialize


def rank_items(frequent_items: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by descending ``freq``, breaking ties by item sort order."""
    ranked = add_model_row_numbers(
        frequent_items, [F.desc("freq"), *item_sort_keys("item")], "rank"
    )
    return ranked.rows.withColumn("rank", F.col("rank").cast("int"))


def encode_baskets(
    baskets: DataFrame,
    dictionary: DataFrame,
    code: str = "rank",
    small: bool | None = None,
) -> DataFrame:
    """Replace ``items`` with the sorted set of their ``code`` values from the dictionary.

    Items missing from the dictionary are dropped. Every basket is kept, even if it becomes empty.
    Pass ``small`` to skip the broadcast size check if the result is already known.
    """
    baskets = baskets.withColumn("items", F.col("items").cast("array<string>"))
    codes = dictionary.select(F.col("item").cast("string"), F.col(code).alias("_code"))
    if small is None:
        small = fits_broadcast(codes)
    return (_encode_with_arrow if small else _encode_with_join)(baskets, codes)


def filter_items(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Filter ``items`` to those in the dictionary, deduplicated and sorted."""
    return encode_baskets(baskets, dictionary, code="item")


def with_itemset_ranks(itemsets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``ranked``: each itemset as (rank, item) pairs, most frequent first."""
    exploded = itemsets.withColumn("item", F.explode("items"))
    return _collect_ranked(
        lookup_join(exploded, dictionary.select("item", "rank"), ["item"])
    )


def decode_itemsets(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode rank-encoded itemsets back to items."""
    ranked = _decode_ranks(encoded, dictionary)
    return ranked.withColumn("items", to_sorted_set("ranked.item")).drop("ranked")


def with_itemset_lines(itemsets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``line``: each itemset as a space-separated string, least frequent item first."""
    return _with_line(with_itemset_ranks(itemsets, dictionary))


def decode_lines(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``line`` to rank-encoded itemsets, in the same format as ``with_itemset_lines``."""
    return _with_line(_decode_ranks(encoded, dictionary))


def _decode_ranks(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    exploded = encoded.withColumn("rank", F.explode("items"))
    return _collect_ranked(
        lookup_join(exploded, dictionary.select("item", "rank"), ["rank"])
    )


def _with_line(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("line", join_items(F.reverse("ranked.item"))).drop(
        "ranked"
    )


def _collect_ranked(exploded: DataFrame) -> DataFrame:
    group_cols = [
        column for column in exploded.columns if column not in ("rank", "item")
    ]
    ranked = F.sort_array(F.collect_list(F.struct("rank", "item")))
    return exploded.groupBy(*group_cols).agg(ranked.alias("ranked"))


def _encode_with_arrow(baskets: DataFrame, codes: DataFrame) -> DataFrame:
    items, code_values = (
        column.combine_chunks() for column in codes.toArrow().sort_by("_code")
    )
    broadcast_lookup = share(
        baskets.sparkSession, (items, code_values.dictionary_encode())
    )
    items_index = baskets.columns.index("items")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_items = kernels.translate(batch["items"], *broadcast_lookup.value)
            yield batch.set_column(items_index, "items", encoded_items)

    typed_null = F.lit(None).cast(ArrayType(codes.schema["_code"].dataType))
    return baskets.mapInArrow(
        encode_batches, baskets.withColumn("items", typed_null).schema
    )


def _encode_with_join(baskets: DataFrame, codes: DataFrame) -> DataFrame:
    baskets_with_id = materialize(
        baskets.withColumn("_row", F.monotonically_increasing_id())
    )
    exploded = baskets_with_id.select("_row", F.explode_outer("items").alias("item"))
    encoded_items = salted_join(exploded, codes, ["item"], "left")
    regrouped = encoded_items.groupBy("_row").agg(
        to_sorted_set(F.collect_set("_code")).alias("items")
    )
    return (
        baskets_with_id.drop("items").join(regrouped, "_row").select(*baskets.columns)
    )
