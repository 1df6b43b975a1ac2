"""Repair a manually edited saved model so that it satisfies the invariants of a mined model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.tokens import item_sort_keys
from basketloom.operators.itemsets import audit_itemsets
from basketloom.plans.file_job import REJECTED_LINES_FOLDER
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import carry_over
from basketloom.sources import model_files as files
from basketloom.sources.folders import Location

DROPPED_SETS_FOLDER = "dropped_sets"


def repair_saved_model(
    spark: SparkSession, model_folder: str, output_folder: str
) -> None:
    """Atomically write a consistent copy of a saved model to a new folder.

    Ranks are renumbered consecutively from 0, with ties broken by item. Counts and items are unchanged.
    Invalid lines and dropped itemsets are written with a ``reason`` to Parquet tables in that folder.
    """

    def write_repaired_model(folder: str) -> None:
        model = files.load_model(spark, model_folder)
        dictionary = add_row_numbers(
            model.dictionary, ["rank", *item_sort_keys("item")], "rank"
        )
        itemsets, dropped = split_consistent_itemsets(model.itemsets)
        files.save_model(itemsets, dictionary, folder)
        model.rejected.write.parquet(f"{folder}/{REJECTED_LINES_FOLDER}")
        dropped.write.parquet(f"{folder}/{DROPPED_SETS_FOLDER}")

    Location(spark, output_folder).publish_folder(write_repaired_model)


def split_consistent_itemsets(itemsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split itemsets into those that satisfy downward closure and those that must be dropped.

    An itemset is retained only if all its subsets are retained with counts at least as high.
    Dropping one invalidates its supersets, so the audit repeats until no violations remain.
    """
    dropped: list[DataFrame] = []
    while True:
        reason = F.lit("dropped_subset") if dropped else F.min("problem")
        invalid = (
            audit_itemsets(itemsets)
            .groupBy("items", "freq")
            .agg(reason.alias("reason"))
        )
        dropped.append(carry_over(invalid))
        if dropped[-1].isEmpty():
            return itemsets, reduce(DataFrame.unionByName, dropped)
        itemsets = carry_over(itemsets.join(dropped[-1], "items", "left_anti"))
