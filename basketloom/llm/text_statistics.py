"""Text quality statistics, computed per row with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import WORD_PATTERN, extract_words

REPEAT_WINDOW = 5


def compute_text_statistics(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the following counts over each full ``text`` (all 0 if null).

    - ``n_words``, ``word_chars``: words, and the code points they contain.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters.
    - ``n_non_letters``: non-letter characters within words.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and those that repeat an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    text = F.col("text")
    df = docs.select(
        F.struct(*keep_cols).alias("row"), F.coalesce(text, F.lit("")).alias("text")
    )
    df = df.withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    return _with_repeat_starts(df).select(
        "row.*", *(value.cast("long").alias(name) for name, value in counts.items())
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start positions of duplicate windows in ``words``.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) for a text of n words.
    Each step is a separate column so that Spark evaluates it only once.
    """
    n_windows = F.greatest(F.size("words") - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = (
        F.slice("words", offset + 1, n_windows) for offset in range(REPEAT_WINDOW)
    )
    windows = F.transform(
        F.arrays_zip(*shifted),
        lambda words: F.concat_ws(" ", *(words[str(i)] for i in range(REPEAT_WINDOW))),
    )
    indexed = F.transform(
        "windows", lambda words, i: F.struct(words.alias("words"), i.alias("at"))
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    adjacent_duplicates = F.zip_with(
        "sorted",
        F.slice("sorted", 2, F.size("sorted")),
        lambda left, right: F.when(
            left["words"] == right["words"], F.array(left.at, right.at)
        ),
    )
    return (
        df.withColumn("windows", windows)
        .withColumn("sorted", F.when(has_repeats, F.sort_array(indexed)))
        .withColumn(
            "starts", F.sort_array(F.flatten(F.array_compact(adjacent_duplicates)))
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at these sorted start positions."""

    def merge_window(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        covered = acc["covered"] + end - F.greatest(start, acc["end"])
        return F.struct(covered.alias("covered"), end.alias("end"))

    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.coalesce(F.aggregate(starts, initial, merge_window)["covered"], F.lit(0))
