"""Substring deduplication by iteratively doubling the window length.

A window can only repeat if all the shorter windows inside it do. The search therefore starts with
short windows, keeps the passages made of repeated ones, and retests only those at twice the length
until no candidates remain. Each level reads the previous level's output from the shared directory.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.batches import SLICE_BYTES
from basketloom.llm.cuts import remove_word_spans, total_length
from basketloom.llm.frames import ROW_KEY, row_key, unpack
from basketloom.llm.repeated_windows import RUN_SCHEMA, WindowLevel, shared_runs
from basketloom.llm.screening import join_findings
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import carry_over, releasing_shuffles

# Nearly all shorter windows repeat somewhere, so testing them would not prune any candidates.
FIRST_LENGTH = 4


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    first_length: int = FIRST_LENGTH,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, so the first occurrence of a passage is always
    kept, as are repeats within one document. Windows are compared by their 128-bit hashes.

    Returns every input row, with these columns added or replaced:

    - ``text``: the remaining text; each retained word keeps its trailing whitespace.
    - ``removed_spans``: the removed word positions, as sorted, disjoint ``[start, end)`` ranges.
    - ``n_removed``: the number of removed words.
    - ``longest_repeat``: the largest window length (``min_words`` times 1, 2, 4, ...) shared with
      any other document, or 0. This distinguishes boilerplate from large-scale copying.

    Null, empty and short texts are unchanged. Rows with a null id are excluded from matching. Rows
    with the same id are not deduplicated against each other; if their text is also equal, they are
    searched once and get the same edits. Texts are never truncated, and empty input gives an empty
    result.
    """
    return unpack(
        _with_repeats_removed(
            docs, _repeats_by_level(docs, min_words, first_length, block_bytes)
        ),
        text=F.coalesce("cut.text", "row.text"),
        removed_spans=F.col("cut.spans"),
        n_removed=total_length(F.col("cut.spans")),
        longest_repeat=F.coalesce("longest", F.lit(0)),
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like ``remove_repeated_passages``, but return only the columns of ``docs``.

    Documents that have all their words removed are dropped. If present, ``n_chars`` is recomputed
    for modified rows. The search stops at ``min_words``, since longer windows would not remove any
    more words.
    """
    levels = _repeats_by_level(docs, min_words, FIRST_LENGTH, block_bytes)
    edited_df = _with_repeats_removed(docs, islice(levels, 1))
    updated_cols = {"text": F.coalesce("cut.text", "row.text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.coalesce(F.length("cut.text"), "row.n_chars")
    return unpack(edited_df.filter(~F.col("cut.text").eqNullSafe("")), **updated_cols)


def _with_repeats_removed(docs: DataFrame, levels: Iterable[DataFrame]) -> DataFrame:
    """Return packed rows with ``longest`` and ``cut`` added. ``cut.text`` is null if unchanged."""
    empty_runs = docs.sparkSession.createDataFrame([], f"{RUN_SCHEMA}, length long")
    edits = (
        reduce(DataFrame.unionByName, levels, empty_runs.limit(0))
        .groupBy(*ROW_KEY)
        .agg(
            F.flatten(F.collect_list("copied")).alias("edges"),
            F.max("length").alias("longest"),
        )
    )
    return join_findings(docs, edits).withColumn(
        "cut", remove_word_spans(F.col("row.text"), F.col("edges"))
    )


def window_lengths(first_length: int, min_words: int) -> Iterator[int]:
    """Yield doubling window lengths indefinitely, clamping one step to include ``min_words``."""
    length = min(first_length, min_words)
    while True:
        yield length
        length = min(2 * length, min_words) if length < min_words else 2 * length


def _repeats_by_level(
    docs: DataFrame, min_words: int, first_length: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield the shared runs of each level from ``min_words`` up, until no candidates remain."""
    if min_words < 1 or first_length < 1:
        raise ValueError("window lengths must be at least 1")
    passages = _deduplicate_documents(docs).withColumn("start", F.lit(0).cast("long"))
    for length, next_length in pairwise(window_lengths(first_length, min_words)):
        n_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0]
        if not n_bytes:
            return
        level = WindowLevel(
            length, next_length, length < min_words, length == min_words
        )
        with releasing_shuffles(docs.sparkSession):
            runs = carry_over(
                shared_runs(passages, level, n_blocks=n_bytes // block_bytes + 1)
            )
        if not level.screening:
            yield runs.withColumn("length", F.lit(length))
        passages = runs.filter(F.col("text").isNotNull())


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``ROW_KEY``. Only the texts of duplicate rows are aggregated."""
    texts = docs.select(*row_key(), "text").dropna()
    dup_keys = carry_over(
        texts.groupBy(*ROW_KEY).count().filter("count > 1").select(*ROW_KEY)
    )
    if dup_keys.isEmpty():
        return texts
    broadcast = fits_broadcast(dup_keys)
    dups = lookup_join(texts, dup_keys, ROW_KEY, "left_semi", broadcast)
    return lookup_join(texts, dup_keys, ROW_KEY, "left_anti", broadcast).unionByName(
        dups.distinct()
    )
