"""Shared input loaders and itemset formatting helpers for queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.sets import to_sorted_set, join_items
from basketloom.functions.tokens import is_blank, tokenize
from basketloom.operators.baskets import collect_baskets, tokenize_baskets
from basketloom.operators.mining import mine
from basketloom.operators.rules import kept_rules
from basketloom.operators.support import Support
from basketloom.runtime.session import run_concurrently
from basketloom.runtime.workspace import materialize, new_scratch_path
from basketloom.sources import model_files as files
from basketloom.sources.inputs import read_line_table, read_table
from basketloom.sources.text import write_lines

# Point-of-sale (POS) baskets are sparse and some groups are small, so require 2% support and at
# least 5 baskets.
TILL_SUPPORT = Support(0.02, floor=5, exact=True)

# Maps each line table to its text file name.
TEXT_FILES = {
    "transaction_lines": files.TRANSACTIONS_FILE,
    "user_lines": files.USERS_FILE,
    "saved_itemsets": files.ITEMSETS_FILE,
    "saved_item_ranks": files.ITEM_RANKS_FILE,
    "saved_item_list": files.ITEM_LIST_FILE,
}
MODEL_TABLES = ("saved_itemsets", "saved_item_ranks", "saved_item_list")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load completed online orders as ``txn_id`` and ``items``."""
    return tokenize_baskets(read_line_table(spark, data_dir, "transaction_lines"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-progress user baskets as ``user_id`` and ``items``."""
    return tokenize_baskets(read_line_table(spark, data_dir, "user_lines"))


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw POS scans."""
    return read_table(spark, data_dir, "basket_scans")


def load_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment records for POS baskets."""
    return read_table(spark, data_dir, "basket_checkouts")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item catalog."""
    return read_table(spark, data_dir, "item_catalog")


def load_till_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS scans into distinct ``items`` per ``basket_id``."""
    return materialize(collect_baskets(scans(spark, data_dir), ["basket_id"]))


def load_watched_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-blank watchlist lines as ``watch_id`` and ``items``."""
    lines = read_table(spark, data_dir, "watched_itemsets").filter(~is_blank("line"))
    return lines.select("watch_id", to_sorted_set(tokenize("line")).alias("items"))


def mine_default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the pruned rule set from online orders at the default minimum support."""
    return kept_rules(mine(transactions(spark, data_dir)).itemsets)


def load_saved_model(spark: SparkSession, data_dir: str) -> files.SavedModel:
    """Load the saved model from its three tables."""
    tables = (
        read_table(spark, data_dir, name).toDF("line_no", "line")
        for name in MODEL_TABLES
    )
    return files.parse_model(*tables)


def load_saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the pruned rule set from the saved model."""
    return kept_rules(load_saved_model(spark, data_dir).itemsets)


def export_text_files(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Export line tables to text files in ID order and return the output directory."""
    output_dir = new_scratch_path(spark, "text")

    def export_table(name: str) -> None:
        table = read_table(spark, data_dir, name)
        write_lines(table, f"{output_dir}/{TEXT_FILES[name]}", table.columns[:1])

    run_concurrently(spark, export_table, table_names)
    return output_dir


def format_array(column: str, alias: str | None = None) -> Column:
    """Format an array column as a space-separated string."""
    return join_items(column).alias(alias or column)


def format_itemsets(itemsets: DataFrame, *columns: str) -> DataFrame:
    """Select ``items`` as a string, the item count as ``size``, and the given columns."""
    return itemsets.select(
        format_array("items"), F.size("items").alias("size"), *columns
    )
