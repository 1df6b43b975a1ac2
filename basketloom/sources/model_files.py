"""Text file formats for models and recommendations.

A saved model consists of three files: counted itemsets, an item list and item ranks. They may be
edited by hand, so the readers accept valid lines and report a reason for each rejected line.
Whitespace is not trimmed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.sets import to_sorted_set
from basketloom.functions.tokens import item_sort_keys
from basketloom.operators.dictionary import with_itemset_lines, filter_items
from basketloom.runtime.session import run_concurrently
from basketloom.runtime.workspace import materialize
from basketloom.sources.folders import Location
from basketloom.sources.text import read_numbered_lines, write_lines

# Input and output file names used by the jobs.
TRANSACTIONS_FILE = "D.dat"
USERS_FILE = "U.dat"
ITEMSETS_FILE = "freqItemset"
COUNTED_ITEMSETS_FILE = "freqItems"
RECOMMENDATIONS_FILE = "recommends"
ITEM_LIST_FILE = "FreqItems"
ITEM_RANKS_FILE = "ItemsToRank"

# "3 2 1[12]" is an itemset with its count; "3 2" is an item with its rank.
COUNTED_LINE = r"(?s)\A(.*)\[([0-9]{1,18})\]\z"
RANK_LINE = r"\A([^ ]*) ([0-9]{1,9})\z"


@dataclass(frozen=True)
class ParseResult:
    """Accepted records, and rejected lines with ``file_name``, ``line_no``, ``line``, ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from text, with the rejected lines from all three files."""

    itemsets: DataFrame
    dictionary: DataFrame
    rejected: DataFrame


def write_itemsets(
    itemsets: DataFrame, dictionary: DataFrame, path: str, single_file: bool = True
) -> None:
    """Write one line per itemset, least frequent item first, with lines in lexicographic order."""
    write_lines(with_itemset_lines(itemsets, dictionary), path, ["line"], single_file)


def write_counted_itemsets(
    itemsets: DataFrame, dictionary: DataFrame, path: str, single_file: bool = True
) -> None:
    """Like ``write_itemsets``, but append ``[count]`` to each line before sorting."""
    line_with_count = F.concat(
        "line", F.lit("["), F.col("freq").cast("string"), F.lit("]")
    )
    lines = with_itemset_lines(itemsets, dictionary).select(
        line_with_count.alias("line")
    )
    write_lines(lines, path, ["line"], single_file)


def write_recommendations(
    recommendations: DataFrame,
    path: str,
    user: str = "line_no",
    single_file: bool = True,
) -> None:
    """Write recommendations in user order, without IDs. Output line i matches user line i."""
    # Checkpoint first, or sampling for range partitioning would compute each recommendation twice.
    lines = materialize(
        recommendations.select(user, F.col("recommendation").alias("line"))
    )
    write_lines(lines, path, [user], single_file)


def save_model(itemsets: DataFrame, dictionary: DataFrame, folder: str) -> None:
    """Write the three files that ``load_model`` reads."""
    write_counted_itemsets(itemsets, dictionary, f"{folder}/{ITEMSETS_FILE}")
    for file_name, line_expr in (
        (ITEM_LIST_FILE, F.col("item")),
        (ITEM_RANKS_FILE, F.concat_ws(" ", "item", "rank")),
    ):
        write_lines(
            dictionary.withColumn("line", line_expr),
            f"{folder}/{file_name}",
            ["rank"],
            True,
        )


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """Load a model from the three files in ``folder``."""
    file_names = (ITEMSETS_FILE, ITEM_RANKS_FILE, ITEM_LIST_FILE)
    for file_name in file_names:
        (Location(spark, folder) / file_name).require_present()
    paths = [f"{folder}/{file_name}" for file_name in file_names]
    return parse_model(
        *run_concurrently(spark, lambda path: read_numbered_lines(spark, path), paths)
    )


def read_item_dictionary(
    spark: SparkSession, ranks_path: str, items_path: str
) -> ParseResult:
    """Load ``item`` and ``rank`` from a rank file and an item list, in rank order."""
    parsed = parse_item_dictionary(
        read_numbered_lines(spark, ranks_path), read_numbered_lines(spark, items_path)
    )
    return ParseResult(
        parsed.accepted.orderBy("rank", *item_sort_keys("item")), parsed.rejected
    )


def read_counted_itemsets(
    spark: SparkSession, path: str, dictionary: DataFrame
) -> ParseResult:
    """Load ``items`` and ``freq`` from a file of counted itemsets."""
    return parse_counted_itemsets(read_numbered_lines(spark, path), dictionary)


def parse_model(
    itemset_lines: DataFrame, rank_lines: DataFrame, item_lines: DataFrame
) -> SavedModel:
    """Parse a model from the ``line_no`` and ``line`` rows of its three files."""
    dictionary = parse_item_dictionary(rank_lines, item_lines)
    itemsets = parse_counted_itemsets(itemset_lines, dictionary.accepted)
    rejected_df = itemsets.rejected.unionByName(dictionary.rejected)
    return SavedModel(itemsets.accepted, dictionary.accepted, rejected_df)


def parse_item_dictionary(rank_lines: DataFrame, item_lines: DataFrame) -> ParseResult:
    """Parse items found in both the item list and rank file, using each item's last valid rank."""
    is_valid = F.col("line").rlike(RANK_LINE)
    ranked_df = rank_lines.filter(is_valid).withColumns(
        {
            "item": F.regexp_extract("line", RANK_LINE, 1),
            "rank": F.regexp_extract("line", RANK_LINE, 2).try_cast("int"),
        }
    )
    listed_df = item_lines.withColumn("item", F.col("line"))
    latest_ranks = ranked_df.groupBy("item").agg(
        F.max_by("rank", "line_no").alias("rank")
    )
    distinct_items = listed_df.select("item").distinct()
    unlisted_df = ranked_df.join(distinct_items, "item", "left_anti")
    unranked_df = listed_df.join(latest_ranks, "item", "left_anti")
    rejected_df = (
        _to_rejected_rows(rank_lines.filter(~is_valid), ITEM_RANKS_FILE, "malformed")
        .unionByName(_to_rejected_rows(unlisted_df, ITEM_RANKS_FILE, "not_listed"))
        .unionByName(_to_rejected_rows(unranked_df, ITEM_LIST_FILE, "not_ranked"))
    )
    return ParseResult(
        materialize(latest_ranks.join(distinct_items, "item")), rejected_df
    )


def parse_counted_itemsets(lines: DataFrame, dictionary: DataFrame) -> ParseResult:
    """Parse itemsets that have a positive count and contain only known items.

    Itemsets are deduplicated by keeping the first valid line.
    """
    parsed_df = lines.withColumns(
        {
            "items": to_sorted_set(
                F.split(F.regexp_extract("line", COUNTED_LINE, 1), " ")
            ),
            "freq": F.regexp_extract("line", COUNTED_LINE, 2).try_cast("long"),
        }
    )
    checked_df = filter_items(parsed_df.withColumn("size", F.size("items")), dictionary)
    rejection_reason = F.when(F.coalesce("freq", F.lit(0)) == 0, "malformed").when(
        F.size("items") < F.col("size"), "unknown_item"
    )
    checked_df = checked_df.withColumn("reason", rejection_reason)

    valid_df = checked_df.filter(F.col("reason").isNull())
    deduplicated_df = valid_df.groupBy("items").agg(
        F.min_by("freq", "line_no").alias("freq"), F.min("line_no").alias("line_no")
    )
    deduplicated_df = materialize(deduplicated_df)
    rejected_lines = checked_df.join(deduplicated_df, "line_no", "left_anti")
    rejected_df = _to_rejected_rows(
        rejected_lines, ITEMSETS_FILE, F.coalesce("reason", F.lit("repeated_set"))
    )
    return ParseResult(deduplicated_df.select("items", "freq"), rejected_df)


def _to_rejected_rows(
    lines: DataFrame, file_name: str, reason: Column | str
) -> DataFrame:
    return lines.select(
        F.lit(file_name).alias("file_name"),
        "line_no",
        "line",
        F.lit(reason).alias("reason"),
    )
