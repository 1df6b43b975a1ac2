"""Column expressions for tokenizing text lines and sorting items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines are trimmed of all characters up to U+0020, then split on runs of ASCII whitespace.
TRIM_CHARS = "".join(map(chr, range(0x21)))
SEPARATOR_PATTERN = r"[\t\n\x0B\f\r ]+"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def tokenize(line: Column | str) -> Column:
    """Split a line into tokens, keeping order and duplicates. A blank line gives ``[""]``."""
    # Splitting on a space is several times faster than on a regex, and works for most lines.
    needs_regex = F.rlike(line, F.lit(r"[\x00-\x1F]")) | F.contains(line, F.lit("  "))
    regex_tokens = F.split(F.btrim(line, F.lit(TRIM_CHARS)), SEPARATOR_PATTERN)
    return F.when(needs_regex, regex_tokens).otherwise(F.split(F.trim(line), " "))


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty after trimming."""
    return F.btrim(line, F.lit(TRIM_CHARS)) == ""


def parse_integer(token: Column | str, integer_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits, returning null on invalid input or overflow."""
    digits = F.regexp_substr(token, F.lit(INTEGER_PATTERN))
    return digits.try_cast(integer_type)


def item_sort_keys(item_column: str) -> list[Column]:
    """Return tie-breaking sort keys: integers first, by value, then other items by UTF-8 bytes."""
    value = parse_integer(item_column)
    return [value.isNull(), value, F.col(item_column)]
