"""Itemset expressions. Sets are sorted, deduplicated arrays, usable as join and grouping keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def to_sorted_set(items: Column | str) -> Column:
    """Return an item array in canonical form: deduplicated and sorted in ascending order."""
    return F.sort_array(F.array_distinct(items))


def join_items(items: Column | str) -> Column:
    """Concatenate items into a space-separated string, preserving array order."""
    return F.array_join(items, " ")


def contains_all(basket: Column | str, items: Column | str) -> Column:
    """Check whether the basket contains all of the given items."""
    return F.size(F.array_except(items, basket)) == 0


def empty_item_array() -> Column:
    """Return an empty array of non-nullable strings."""
    return F.array().cast(ArrayType(StringType(), containsNull=False))


def cast_items_to_string(df: DataFrame, column: str = "items") -> Column:
    """Cast array elements to strings, dropping nulls. A null array becomes empty."""
    return cast_items(df, column, StringType())


def cast_items(df: DataFrame, column: str, item_type: DataType) -> Column:
    """Cast array elements to ``item_type``, dropping nulls. A null array becomes empty."""
    contains_null = df.schema[column].dataType.containsNull
    items = F.col(column).cast(ArrayType(item_type, contains_null))
    empty = F.array().cast(ArrayType(item_type, containsNull=False))
    return F.coalesce(F.array_compact(items) if contains_null else items, empty)
