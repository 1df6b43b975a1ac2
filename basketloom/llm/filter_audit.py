"""Audit document filters: report what each filter removes under every possible filter order.

A document fails the same filters regardless of their order, so a single scan assigns it a failure
bitmask. Document counts per mask are small and additive, and the report for every order can be
derived from them without rescanning the corpus.

Only the duplicate filter depends on other rows. A counting Bloom filter first excludes texts that
are definitely unique. Only the remaining candidates are shuffled, to find the minimum id for each
full text.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.counting_bloom import COUNTERS_PER_VALUE, CountingBloom
from basketloom.llm.frames import ROW_KEY, row_key, extract_words
from basketloom.llm.screening import BitFilter
from basketloom.runtime.workspace import carry_over

# A report for n filters has n! * n rows per part.
MAX_ORDERED_FILTERS = 7
TALLIES = ("n_docs", "n_good", "n_toxic")

_SITUATIONS = (
    "array<struct<bit: long, earlier: long, step: int, orders: array<string>>>"
)


def too_short(text: Column, min_words: int) -> Column:
    """Return whether a text has fewer than ``min_words`` words."""
    return F.size(extract_words(text)) < min_words


def too_repetitive(text: Column, min_percent: int) -> Column:
    """Return whether a text's distinct word count is below ``min_percent`` of its word count."""
    words = extract_words(text)
    n_distinct, n_words = (
        F.size(col).cast("long") for col in (F.array_distinct(words), words)
    )
    return 100 * n_distinct < min_percent * n_words


def too_many_capitals(text: Column, max_percent: int) -> Column:
    """Return whether the letters A to Z exceed ``max_percent`` of a text's code points."""
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return 100 * n_capitals > max_percent * F.length(text).cast("long")


def contains_any(text: Column, characters: str) -> Column:
    """Return whether a text contains any of the given characters."""
    return text.rlike(
        "[" + "".join(rf"\x{{{ord(char):X}}}" for char in characters) + "]"
    )


@dataclass(frozen=True)
class FilterAudit:
    """``counts`` has the ``TALLIES`` per ``part`` and ``mask``. Bit i means ``filters[i]`` failed."""

    filters: tuple[str, ...]
    counts: DataFrame

    def merge(self, other: "FilterAudit") -> "FilterAudit":
        """Merge audits of separately filtered corpora. Cross-corpus duplicates are not detected."""
        if other.filters != self.filters:
            raise ValueError("only audits of the same filters can be merged")
        return FilterAudit(
            self.filters, _aggregate_counts(self.counts.unionByName(other.counts))
        )

    def orders(self, separator: str = " > ") -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

        Each metric counts documents within the part:

        - ``kept``: remaining after this step.
        - ``removed``: removed at this step; ``good_lost`` and ``toxic_lost`` count those labelled
          good and toxic.
        - ``redundant``: failing this step's filter, but already removed by an earlier one.
        - ``unique_fails``: failing only this filter.
        - ``shapley``: this filter's ``removed``, summed over all orders. Divide by the number of
          orders to get the filter's Shapley value (Shapley, 1953).
        """
        if len(self.filters) > MAX_ORDERED_FILTERS:
            raise ValueError(
                f"orders can be listed for {MAX_ORDERED_FILTERS} filters at most"
            )
        mask = F.col("mask")
        bit = F.col("at.bit")
        earlier_mask = F.col("at.earlier")
        fails = mask.bitwiseAND(bit) != 0
        already_removed = mask.bitwiseAND(earlier_mask) != 0

        def sum_if(condition: Column, value: Column = F.col("n_docs")) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, value)))

        # Among the filters that a document fails, each runs first in the same number of orders.
        n_orders_first = F.call_function(
            "div", F.lit(factorial(len(self.filters))), F.bit_count(mask)
        )
        metrics = {
            "kept": sum_if(~fails & ~already_removed),
            "removed": sum_if(fails & ~already_removed),
            "redundant": sum_if(fails & already_removed),
            "unique_fails": sum_if(mask == bit),
            "good_lost": sum_if(fails & ~already_removed, F.col("n_good")),
            "toxic_lost": sum_if(fails & ~already_removed, F.col("n_toxic")),
            "shapley": sum_if(fails, F.col("n_docs") * n_orders_first),
        }
        return (
            self.counts.withColumn(
                "at", F.explode(_enumerate_filter_orderings(self.filters, separator))
            )
            .groupBy("part", "at")
            .agg(*(count.alias(name) for name, count in metrics.items()))
            .select(
                "part",
                F.explode("at.orders").alias("filter_order"),
                "at.step",
                *metrics,
            )
        )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    labels: DataFrame | None = None,
    duplicate_filter: str | None = "duplicate",
    part: str = "source",
    counters_per_text: float = COUNTERS_PER_VALUE,
) -> FilterAudit:
    """Count documents, grouped by the ``part`` column and the set of filters that they fail.

    ``filters`` maps each name to a row-level failure condition; null counts as passing.
    ``duplicate_filter`` names an extra filter, which a document fails if a smaller ``doc_id`` in any
    part has identical text. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good
    or toxic if any of its corresponding labels is 1. ``counters_per_text`` sizes the sketch and only
    affects how many texts are shuffled.

    Null texts and parts are treated as empty strings, and ``filters`` also see a null text as empty.
    Texts are not truncated. Repeated rows are each counted, and rows with the same id are not
    duplicates of each other. Rows with a null id have no labels and are excluded from duplicate
    detection. Other columns are only used by ``filters``. An empty input has no parts, so it
    produces no rows.
    """
    names = (*filters, *([duplicate_filter] if duplicate_filter else []))
    if not 0 < len(names) == len(set(names)) < 64:
        raise ValueError("an audit needs 1 to 63 filters with different names")
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    bits = (
        F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    mask = sum(bits, F.lit(0).cast("long")).alias("mask")
    part_name = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    doc_masks = carry_over(docs.select(*row_key(), part_name, mask))

    # Aggregate before each join so that repeated rows and shared ids do not cause key skew.
    rows = doc_masks.groupBy(*doc_masks.columns).agg(F.count("*").alias("n_docs"))
    if duplicate_filter:
        duplicates = _find_duplicate_keys(docs, doc_masks, counters_per_text)
        rows = rows.join(
            duplicates.withColumn("bit", F.lit(1 << len(filters))), ROW_KEY, "left"
        )
        rows = rows.withColumn("mask", F.col("mask") + F.zeroifnull("bit"))
    rows = rows.groupBy("doc_id", "part", "mask").agg(F.sum("n_docs").alias("n_docs"))
    return FilterAudit(names, carry_over(_aggregate_counts(_with_labels(rows, labels))))


def _find_duplicate_keys(
    docs: DataFrame, doc_masks: DataFrame, counters_per_text: float
) -> DataFrame:
    """Return the ``ROW_KEY`` of each document whose full text also appears under a smaller id."""
    keys = doc_masks.select(*ROW_KEY).dropna()
    sketch = CountingBloom.of(keys, "text_key", keys.count(), counters_per_text)
    candidates = carry_over(sketch.possible_repeats(keys, "text_key").distinct())
    canonical_docs = (
        _suspect_texts(docs, candidates)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return candidates.join(canonical_docs.select(*row_key()), ROW_KEY, "left_anti")


def _suspect_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    prefilter = BitFilter.of(suspects, F.col("text_key"))
    return docs.select(*row_key(), "text").filter(prefilter.may_hold(F.col("text_key")))


def _with_labels(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    label_columns = {"n_good": "quality", "n_toxic": "toxic"}
    if labels is None:
        return rows.withColumns(dict.fromkeys(label_columns, F.lit(0)))
    label_flags = (
        F.bool_or(F.col(label) == 1).alias(label) for label in label_columns.values()
    )
    labelled = rows.join(labels.groupBy("doc_id").agg(*label_flags), "doc_id", "left")
    counts = {
        name: F.expr(f"if({label}, n_docs, 0)") for name, label in label_columns.items()
    }
    return labelled.withColumns(counts)


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "mask").agg(
        *(F.sum(name).alias(name) for name in TALLIES)
    )


def _enumerate_filter_orderings(names: Sequence[str], separator: str) -> Column:
    """Build an array of every filter ``bit`` and ``earlier`` mask pair, with its ``orders``."""
    orders = defaultdict(list)
    for order in permutations(range(len(names))):
        earlier_mask = 0
        for i in order:
            orders[1 << i, earlier_mask].append(separator.join(names[j] for j in order))
            earlier_mask |= 1 << i
    steps = [
        {
            "bit": bit,
            "earlier": earlier_mask,
            "step": earlier_mask.bit_count() + 1,
            "orders": order_names,
        }
        for (bit, earlier_mask), order_names in orders.items()
    ]
    return F.from_json(F.lit(json.dumps(steps)), _SITUATIONS)
