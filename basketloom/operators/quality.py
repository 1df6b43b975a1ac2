"""Data quality checks that catch issues in raw input before they affect a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import join_items
from basketloom.functions.tokens import is_blank, tokenize
from basketloom.operators.recommend import NO_ANSWER

LINE_ISSUES = (
    "blank",
    "repeated_token",
    "not_integer",
    "marker_token",
    "uneven_spacing",
)


def flag_lines(lines: DataFrame, marker: str = NO_ANSWER) -> DataFrame:
    """Return a row per line and ``issue`` affecting counts, tie-breaks or the no-answer marker."""
    tokens = F.col("tokens")
    checks = {
        "blank": is_blank("line"),
        "repeated_token": F.size(F.array_distinct(tokens)) < F.size(tokens),
        "not_integer": ~is_blank("line") & _has_non_integer(tokens),
        "marker_token": F.array_contains(tokens, marker),
        "uneven_spacing": join_items(tokens) != F.col("line"),
    }
    issues = F.array_compact(
        F.array(*(F.when(checks[issue], issue) for issue in LINE_ISSUES))
    )
    tokenized = lines.withColumn("tokens", tokenize("line"))
    return tokenized.select(*lines.columns, F.explode(issues).alias("issue"))


def summarize_issues(flagged_lines: DataFrame, sources: list[str]) -> DataFrame:
    """Return ``n_lines`` and ``first_id`` per ``source`` and ``issue``, including zero counts."""
    expected = flagged_lines.sparkSession.range(1).select(
        F.explode(F.lit(sources)).alias("source")
    )
    expected = expected.withColumn("issue", F.explode(F.lit(list(LINE_ISSUES))))
    rows = flagged_lines.select("source", "issue", "id").unionByName(
        expected, allowMissingColumns=True
    )
    return rows.groupBy("source", "issue").agg(
        F.count("id").alias("n_lines"), F.min("id").alias("first_id")
    )


def _has_non_integer(tokens: Column) -> Column:
    """Detect non-integer tokens, using a regex to catch control characters that a cast ignores."""
    has_invalid_chars = join_items(tokens).rlike("[^0-9+ -]")
    return has_invalid_chars | F.exists(
        tokens, lambda token: token.try_cast("int").isNull()
    )
