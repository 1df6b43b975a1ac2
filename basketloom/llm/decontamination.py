"""Benchmark decontamination that also detects questions with changed numbers, names or units.

Documents and benchmark items are converted to templates and joined on their windows. Windows that
match an item at the same offset in a document form an alignment. An alignment is valid if its slots
are substituted consistently: a value repeated in the item always maps to the same replacement, and
distinct people remain distinct, though "Mary Jane" may be shortened to "Mary". It must also contain
at least half a window of fixed words in total, otherwise any table of numbers would match. Verbatim
window matches are always valid.

A bit filter of bounded size discards nearly all corpus windows during the scan. It has no false
negatives, and the join compares the actual templates. A document's remaining windows form its
excerpt, and identical excerpts are evaluated once. Items that share a text, an instruction or a
template are evaluated as a class where that gives the same result, so no match is lost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.benchmark_index import BenchmarkIndex, index_benchmark
from basketloom.llm.frames import ROW_KEY, row_key, unpack
from basketloom.llm.screening import BitFilter, join_findings
from basketloom.llm.slots import NAME, PLACEHOLDERS
from basketloom.llm.templates import digest, extract_document_windows, rebase_positions
from basketloom.runtime.joins import lookup_join, skewed_join
from basketloom.runtime.workspace import carry_over

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"

_RANGE = ["first_item", "last_item"]
_MATCH = ["matched_tokens", "match_kind"]
_PLACE = ["first", "last", "start", "slots"]


@dataclass(frozen=True)
class Leaks:
    """All matches between documents and benchmark items, stored compactly as item ranges.

    ``links`` maps a document (``doc_id`` and ``text_key``, the hash of its text) to all items
    numbered from ``first_item`` to ``last_item``, with ``matched_tokens`` and a ``match_kind``:
    verbatim or reparameterised. A document's ranges do not overlap. ``items`` maps each ``number``
    to its ``item_id`` and ``item_tokens``.
    """

    links: DataFrame
    items: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row per matching document and item."""
        item_number = F.explode(F.sequence(*_RANGE)).alias("number")
        joined = lookup_join(
            self.links.select(*ROW_KEY, *_MATCH, item_number), self.items, ["number"]
        )
        return joined.select(*ROW_KEY, "item_id", "item_tokens", *_MATCH)

    def per_document(self) -> DataFrame:
        """Return each contaminated document's ``n_items``, plus its longest match and ``item_id``.

        Ties are broken by verbatim match first, then by smallest id with nulls last.
        """
        first_items = self.items.select(F.col("number").alias("first_item"), "item_id")
        sort_keys = [
            -F.col("matched_tokens"),
            F.col("match_kind") != VERBATIM,
            F.isnull("item_id"),
        ]
        return (
            lookup_join(self.links, first_items, ["first_item"])
            .groupBy(*ROW_KEY)
            .agg(
                F.expr("sum(last_item - first_item + 1) as n_items"),
                F.min(F.struct(*sort_keys, "item_id", *_MATCH)).alias("best"),
            )
            .select(
                *ROW_KEY, "n_items", *(f"best.{name}" for name in ["item_id", *_MATCH])
            )
        )

    def per_item(self) -> DataFrame:
        """Return every indexed item with its document counts, ``n_docs`` and ``n_verbatim``."""
        counts = {
            "n_docs": F.count("*"),
            "n_verbatim": F.count_if(F.col("match_kind") == VERBATIM),
        }
        totals = (
            self.links.groupBy(*_RANGE)
            .agg(*(count.alias(name) for name, count in counts.items()))
            .withColumn("number", F.explode(F.sequence(*_RANGE)))
            .groupBy("number")
            .agg(*(F.sum(name).alias(name) for name in counts))
        )
        return (
            self.items.join(totals, "number", "left")
            .fillna(0, list(counts))
            .drop("number")
        )


def trace_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> Leaks:
    """Find all benchmark items in each document. ``benchmark`` has ``item_id`` and ``text``.

    A document contains an item when valid matching windows of ``window`` tokens or terms cover
    ``min_tokens`` tokens of both, or all of a shorter item. Verbatim matching ignores case,
    punctuation and spacing. An item shorter than a window is matched whole, as one window of its
    own length. If it also has fewer than four tokens it is skipped, and a warning reports the
    number of skipped items.

    Null and empty texts match nothing. Duplicate rows count once; ids may be null or non-unique.
    Texts are never truncated, other columns are ignored, and either DataFrame may be empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    index = index_benchmark(benchmark, window, min_tokens)
    doc_excerpts = carry_over(_build_excerpts(docs, index))
    excerpts = doc_excerpts.select("excerpt", "windows").dropDuplicates(["excerpt"])
    common_windows = rebase_positions(F.filter("windows", lambda hit: hit["common"]))
    excerpts = excerpts.withColumn("shared", common_windows)
    excerpts = carry_over(excerpts.withColumn("view", digest("shared")))

    views = carry_over(_build_excerpt_views(excerpts))
    candidates = lookup_join(
        views, index.nominations, ["template", "common"], small=index.small
    )
    candidates = candidates.filter(
        F.col("covered") >= F.least("probe.n_terms", F.lit(min_tokens))
    )
    candidates = carry_over(candidates.select("view", "common", "probe").distinct())
    verified = carry_over(
        _contained(_match_windows(candidates, views, index), window, min_tokens)
    )

    text_links = verified.filter(~F.col("common")).withColumnRenamed("view", "excerpt")
    class_links = _build_class_links(
        excerpts.select("excerpt", "view"), verified, candidates
    )
    links = carry_over(text_links.select(*class_links.columns).unionByName(class_links))
    links = skewed_join(doc_excerpts.select(*ROW_KEY, "excerpt"), links, ["excerpt"])
    return Leaks(links.drop("excerpt"), index.items)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings: int) -> DataFrame:
    """Run ``trace_leaks`` with ``settings`` and return one row per matching document and item."""
    return trace_leaks(docs, benchmark, **settings).pairs()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add ``contaminated`` and the columns of ``Leaks.per_document`` to every row.

    Clean rows get 0 for the counts and null for the rest. Same-named columns are overwritten.
    """
    return unpack(
        join_findings(docs, trace_leaks(docs, benchmark, **settings).per_document()),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.zeroifnull("n_items"),
        item_id=F.col("item_id"),
        matched_tokens=F.zeroifnull("matched_tokens"),
        match_kind=F.col("match_kind"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    **settings: int,
) -> DataFrame:
    """Drop the rows in which ``trace_leaks`` finds a match, and return the rest unchanged.

    An upstream step may have removed part of a question from a text, leaving the rest of it and the
    answer. Pass that step's input as ``originals``. A row not in ``originals`` is treated as edited,
    and is also dropped if an original with the same non-null id contains a benchmark item.
    """
    if originals is None:
        leak_keys = trace_leaks(docs, benchmark, **settings).links.select(*ROW_KEY)
    else:
        original_keys = carry_over(originals.select(*row_key()).distinct())
        edited_keys = carry_over(
            docs.select(*row_key()).distinct().join(original_keys, ROW_KEY, "left_anti")
        )
        id_hash = F.xxhash64(F.col("doc_id").cast("long"))
        pre_edit_docs = originals.filter(
            BitFilter.of(edited_keys, id_hash).may_hold(id_hash)
        )
        texts = docs.select("doc_id", "text").union(
            pre_edit_docs.select("doc_id", "text")
        )
        leak_keys = (
            trace_leaks(texts, benchmark, **settings).links.select(*ROW_KEY).distinct()
        )
        contaminated_ids = (
            leak_keys.join(original_keys, ROW_KEY, "left_semi")
            .select("doc_id")
            .distinct()
        )
        leak_keys = leak_keys.unionByName(
            edited_keys.join(contaminated_ids, "doc_id", "left_semi")
        )
    flagged_docs = join_findings(
        docs, leak_keys.distinct().withColumn("leaks", F.lit(True))
    )
    return unpack(flagged_docs.filter(F.col("leaks").isNull()))


def _build_excerpts(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Collect each document's ``windows`` that match an item, with their digest as ``excerpt``."""
    texts = docs.select(*row_key(), F.col("text").alias("text"))
    windows = extract_document_windows(texts, index.lengths, index.screen)
    hits = lookup_join(windows, index.templates, ["template"], small=index.small)
    sorted_hits = F.sort_array(
        F.collect_set(F.struct(*_PLACE, "again", "template", "common"))
    )
    doc_excerpts = hits.groupBy(*ROW_KEY).agg(sorted_hits.alias("hits"))
    doc_excerpts = doc_excerpts.select(
        *ROW_KEY, rebase_positions(F.col("hits")).alias("windows")
    )
    return doc_excerpts.withColumn("excerpt", digest("windows"))


def _build_excerpt_views(excerpts: DataFrame) -> DataFrame:
    """Explode the windows of each full excerpt and of each distinct ``common`` subset."""
    full_views = excerpts.select(
        F.col("excerpt").alias("view"), F.lit(False).alias("common"), "windows"
    )
    common_views = excerpts.select("view", F.lit(True), "shared").dropDuplicates(
        ["view"]
    )
    positions = F.transform(
        "windows", lambda hit: F.sequence(hit["first"], hit["last"])
    )
    views = full_views.union(common_views).withColumn(
        "covered", F.size(F.array_distinct(F.flatten(positions)))
    )
    views = views.select(
        "view", "common", "covered", F.explode("windows").alias("found")
    )
    return views.select("*", "found.template", "found.again")


def _match_windows(
    candidates: DataFrame, views: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Join each candidate's windows (``item``) to the matching windows in the view (``found``).

    Verbatim windows need no alignment, so repeats on one side join only to the first on the other.
    """
    item = F.struct("caseless", *_PLACE).alias("item")
    repeat_join_key = F.expr(
        "explode(if(again, array(false), array(false, true))) as again"
    )
    item_windows = index.windows.select("text_key", "template", item, "again")
    keyed_candidates = candidates.withColumn("text_key", F.col("probe.text_key"))
    windows = lookup_join(
        keyed_candidates, item_windows, ["text_key"], small=index.small
    )
    windows = windows.select(
        "view", "common", "probe", "template", "item", repeat_join_key
    )
    return windows.join(views, ["view", "common", "template", "again"])


def _contained(matches: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Return the view and probe pairs whose consistent or verbatim matches cover enough tokens."""

    def collect_union(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    terms = F.split("template", " ")
    start = F.col("item.start")
    fixed_positions = F.transform(
        terms, lambda term, i: F.when(~term.startswith("<"), start + i)
    )
    substitutions = F.transform(
        F.filter(terms, lambda term: term.startswith("<")),
        lambda term, i: F.concat_ws(
            "|", term, F.col("item.slots")[i], F.col("found.slots")[i]
        ),
    )
    shift = (F.col("found.start") - start).alias("shift")
    alignments = matches.groupBy("view", "common", "probe", "item.caseless", shift).agg(
        collect_union(F.sequence("item.first", "item.last")).alias("in_item"),
        collect_union(F.sequence("found.first", "found.last")).alias("in_document"),
        F.size(collect_union(F.array_compact(fixed_positions))).alias("n_fixed"),
        collect_union(substitutions).alias("fillings"),
    )
    is_verbatim = F.col("shift").isNull()
    has_enough_fixed = 2 * F.col("n_fixed") >= F.least("probe.n_tokens", F.lit(window))
    match_kind = F.when(F.col("unchanged") == F.col("in_item"), VERBATIM).otherwise(
        REPARAMETERISED
    )
    return (
        alignments.filter(
            is_verbatim | has_enough_fixed & _slots_consistent(F.col("fillings"))
        )
        .groupBy("view", "common", "probe")
        .agg(
            F.size(collect_union("in_item")).alias("in_item"),
            F.size(collect_union("in_document")).alias("in_document"),
            F.size(collect_union(F.when(is_verbatim, F.col("in_item")))).alias(
                "unchanged"
            ),
        )
        .filter(F.col("in_item") >= F.least("probe.n_tokens", F.lit(min_tokens)))
        .filter(F.col("in_document") >= F.least("probe.n_terms", F.lit(min_tokens)))
        .withColumn("matched_tokens", F.least("in_item", "in_document").cast("long"))
        .select(
            "view",
            "common",
            "probe.*",
            "matched_tokens",
            match_kind.alias("match_kind"),
        )
    )


def _slots_consistent(substitutions: Column) -> Column:
    """Check that distinct ``placeholder|item value|document value`` strings are consistent."""

    def maps_consistently(slots: Column, key: int, value: int) -> Column:
        """Check that each value of a key, ordered by length, is a substring of the next."""
        entries = F.transform(
            slots,
            lambda s: F.struct(
                s[key].alias("key"), F.length(s[value]), s[value].alias("value")
            ),
        )
        entries = F.sort_array(entries)
        conflicts = F.zip_with(
            entries,
            F.slice(entries, 2, F.size(entries)),
            lambda a, b: a["key"].eqNullSafe(b["key"])
            & ~b["value"].contains(a["value"]),
        )
        return ~F.array_contains(conflicts, True)

    slots = F.transform(
        substitutions, lambda substitution: F.split(substitution, r"\|")
    )
    name_slots = F.filter(slots, lambda slot: slot[0].startswith(PLACEHOLDERS[NAME]))
    return maps_consistently(slots, key=1, value=2) & maps_consistently(
        name_slots, key=2, value=1
    )


def _build_class_links(
    excerpts: DataFrame, verified: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Link each excerpt to its matching classes, excluding texts aligned with it individually."""
    excluded_ranges = (
        candidates.filter(~F.col("common"))
        .select(F.col("view").alias("excerpt"), "probe.*")
        .groupBy("excerpt", "item_class")
        .agg(F.sort_array(F.collect_list(F.struct(*_RANGE))).alias("apart"))
    )
    gaps_sql = """
        inline(zip_with(
            array_prepend(coalesce(transform(apart, a -> a.last_item + 1), array()), first_item),
            array_append(coalesce(transform(apart, a -> a.first_item - 1), array()), last_item),
            (first, last) -> struct(first as first_item, last as last_item)
        ))"""
    links = skewed_join(excerpts, verified.filter("common"), ["view"])
    links = links.join(excluded_ranges, ["excerpt", "item_class"], "left")
    return links.select("excerpt", F.expr(gaps_sql), *_MATCH).filter(
        "first_item <= last_item"
    )
