"""Column expressions and DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies rows even with null or repeated ids. Equal keys mean duplicate rows.
ROW_KEY = ["doc_id", "text_key"]


def extract_words(text: Column) -> Column:
    """Split a text into words. A null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def row_key(id_column: str = "doc_id") -> list[Column]:
    """Return the ``ROW_KEY`` columns, computed from ``id_column`` and ``text``."""
    return [
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def pack(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Undo ``pack`` and add result columns, each replacing any column of the same name."""
    columns = []
    for name in packed.schema["row"].dataType.names:
        if name.lower() in results:
            columns.append(results.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(F.col("row").getField(name).alias(name))
    return packed.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )
