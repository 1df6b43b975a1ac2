"""Index of a benchmark's windows, with its items grouped into equivalence classes.

Many items share an instruction or a whole template. Windows that occur in many items are *common*.
Items with the same common windows, including which slots repeat a value, form a class. If a
document contains none of an item's other windows, matching it against the item or its class gives
the same result. Each document is therefore aligned once per class, and individually only with the
items whose other windows it contains.

Items are numbered so that each class, and each text within it, covers a contiguous range.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.frames import row_key
from basketloom.llm.screening import BitFilter
from basketloom.llm.templates import digest, rebase_positions, extract_item_windows
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.numbering import add_model_row_numbers
from basketloom.runtime.workspace import carry_over

# Shorter phrases occur in ordinary prose, so matching one is not evidence of a leak.
MIN_ITEM_TOKENS = 4
# A window is common if it occurs in more texts than this. Affects performance, never results.
FEW_HOLDERS = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Lookup tables for matching documents against a benchmark.

    - ``items``: the ``number``, ``item_id`` and ``item_tokens`` of every indexed item.
    - ``windows``: the windows of each distinct text, keyed by ``text_key``.
    - ``templates``: each window ``template``, and whether it is ``common``.
    - ``nominations``: maps each ``template`` to every candidate ``probe``. A probe is a text, or a
      class for a ``common`` template, and covers item numbers ``first_item`` to ``last_item``.
    - ``lengths`` and ``screen``: the distinct window lengths, and a prefilter on window hashes.
    - ``small``: whether the tables were measured to be small enough to broadcast.
    """

    items: DataFrame
    windows: DataFrame
    templates: DataFrame
    nominations: DataFrame
    lengths: list[int]
    screen: BitFilter
    small: bool


def index_benchmark(
    benchmark: DataFrame, window: int, min_tokens: int
) -> BenchmarkIndex:
    """Index rows of ``item_id`` and ``text``, and log how many are skipped as too short."""
    texts = benchmark.select(F.col("text").alias("text")).distinct()
    texts = texts.withColumn("doc_id", F.lit(None)).select(*row_key(), "text")
    windows = carry_over(
        extract_item_windows(texts, window, MIN_ITEM_TOKENS).drop("doc_id")
    )
    small = fits_broadcast(windows)
    templates = carry_over(_build_templates(windows, small))
    flagged_windows = lookup_join(windows, templates, ["template"], small=small)

    item_keys = (
        benchmark.select(*row_key("item_id")).toDF("item_id", "text_key").distinct()
    )
    items, n_indexed = _number_items(
        item_keys, _assign_item_classes(flagged_windows, max(window, min_tokens))
    )
    if n_indexed < (n_items := item_keys.count()):
        message = "%d of %d benchmark items have fewer than %d tokens and are not searched for"
        _log.warning(
            message, n_items - n_indexed, n_items, min(MIN_ITEM_TOKENS, window)
        )

    candidates = flagged_windows.join(_build_probes(items), ["text_key", "common"])
    candidates = carry_over(candidates.select("template", "common", "probe").distinct())
    return BenchmarkIndex(
        items=items.select("number", "item_id", F.col("n_tokens").alias("item_tokens")),
        windows=windows,
        templates=templates,
        nominations=candidates,
        lengths=sorted(windows.agg(F.collect_set("length")).first()[0]),
        screen=BitFilter.of(windows, F.col("hash")),
        small=small and fits_broadcast(candidates),
    )


def _build_templates(windows: DataFrame, small: bool) -> DataFrame:
    """Flag common templates, excluding less frequent variants that would split a class."""
    text_counts = windows.groupBy("template").agg(
        F.count_distinct("text_key").alias("holders")
    )
    max_variant_count = F.max("holders").over(Window.partitionBy("text_key", "first"))
    is_common = (F.max("holders") > FEW_HOLDERS) & (
        2 * F.max("holders") > F.max("rivals")
    )
    with_counts = lookup_join(
        windows, text_counts, ["template"], small=small
    ).withColumn("rivals", max_variant_count)
    return with_counts.groupBy("template").agg(is_common.alias("common"))


def _assign_item_classes(windows: DataFrame, length_cap: int) -> DataFrame:
    """Assign each text an ``item_class``: a digest of all inputs to common-window alignment."""
    window_cols = ["first", "last", "start", "caseless", "template"]
    common_windows = F.sort_array(
        F.collect_list(F.when(F.col("common"), F.struct(*window_cols, "slots")))
    )
    n_terms = F.min("n_terms").alias("n_terms")
    texts = windows.groupBy("text_key", "n_tokens").agg(
        n_terms, common_windows.alias("shared")
    )
    layout = rebase_positions(
        F.transform("shared", lambda window: window.dropFields("slots"))
    )
    repeat_pattern = F.transform(
        F.array(F.flatten("shared.slots")),
        lambda values: F.transform(
            values, lambda value: F.array_position(values, value)
        ),
    )
    capped_lengths = (
        F.least(name, F.lit(length_cap)) for name in ("n_tokens", "n_terms")
    )
    return texts.withColumn(
        "item_class", digest(layout, repeat_pattern, *capped_lengths)
    ).drop("shared")


def _number_items(item_keys: DataFrame, classes: DataFrame) -> tuple[DataFrame, int]:
    """Number items so that any range of whole texts within a class starts at its smallest id."""
    first_ids = item_keys.groupBy("text_key").agg(F.min("item_id").alias("first_id"))
    items = item_keys.join(first_ids.join(classes, "text_key"), "text_key")
    sort_keys = [
        "item_class",
        F.asc_nulls_last("first_id"),
        "text_key",
        F.asc_nulls_last("item_id"),
    ]
    numbered = add_model_row_numbers(items, sort_keys, "number")
    return carry_over(numbered.rows), numbered.n_rows


def _build_probes(items: DataFrame) -> DataFrame:
    """Build a ``probe`` per text, plus a ``common`` probe per class keyed by its first text."""

    def build_ranges(key: str, common: bool) -> DataFrame:
        first_item = F.min(
            F.struct("number", "text_key", "item_class", "n_tokens", "n_terms")
        )
        ranges = items.groupBy(key).agg(
            first_item.alias("first"), F.max("number").alias("last_item")
        )
        ranges = ranges.select("first.*", "last_item").withColumnRenamed(
            "number", "first_item"
        )
        return ranges.select(
            "text_key", F.lit(common).alias("common"), F.struct("*").alias("probe")
        )

    return build_ranges("text_key", common=False).unionByName(
        build_ranges("item_class", common=True)
    )
