"""Greedy selection of representative itemsets by basket coverage or compression."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from basketloom.functions.sets import contains_all, join_items
from basketloom.operators.baskets import compact_baskets
from basketloom.operators.containment import SetMatcher
from basketloom.operators.dictionary import encode_baskets, filter_items
from basketloom.runtime.numbering import add_model_row_numbers
from basketloom.runtime.workspace import cached, materialize


def select_covering_itemsets(
    baskets: DataFrame, candidates: DataFrame, n_picks: int
) -> DataFrame:
    """Greedily select the itemsets that cover the most previously uncovered baskets.

    Returns ``pick_no``, ``items``, ``n_new`` and ``n_covered``. Ties are broken by descending size,
    then lexicographically. Each pick requires one pass over the uncovered baskets.
    """
    matcher = SetMatcher(candidates.select("items"))
    uncovered = _build_weighted_baskets(baskets, candidates)
    order = [F.desc("freq"), F.size("items").desc(), join_items("items")]
    picks, n_covered = [], 0
    for pick_no in range(1, n_picks + 1):
        best = matcher.count(uncovered, freq=F.col("weight")).orderBy(*order).first()
        if best is None or best.freq == 0:
            break
        n_covered += best.freq
        picks.append((pick_no, best["items"], best.freq, n_covered))
        uncovered = uncovered.filter(~contains_all("items", F.lit(best["items"])))
    schema = "pick_no int, items array<string>, n_new long, n_covered long"
    return _picks_to_df(baskets.sparkSession, picks, schema)


def select_compressing_itemsets(
    baskets: DataFrame, candidates: DataFrame, n_picks: int
) -> DataFrame:
    """Greedily build a code table of the itemsets that best compress the baskets.

    Each selected itemset is encoded as one symbol. Returns ``pick_no``, ``items``, ``n_uses``,
    ``symbols_saved`` (net of the code table entry) and ``symbols_left`` (baskets plus code table).
    Itemsets are applied in pick order and each basket item is covered at most once, so a
    near-duplicate of an earlier pick saves little. Each pick is the best of all candidates on the
    residual baskets, with ties broken by item names.

    All baskets are materialized and counted once. Counts are then updated incrementally: only the
    baskets that use a pick are recounted and subtracted from the candidates that overlap it.
    """
    candidates = candidates.select("items").filter(F.size("items") > 1).distinct()
    vocabulary = candidates.select(F.explode("items").alias("item")).distinct()
    codes, _, small = add_model_row_numbers(vocabulary, ["item"], "code")
    codes = codes.withColumn("code", F.col("code").cast("int"))
    encoded_candidates = encode_baskets(
        candidates.withColumn("names", F.col("items")), codes, "code", small
    )
    matcher = SetMatcher(encoded_candidates, item_type=IntegerType())
    encoded_baskets = compact_baskets(
        encode_baskets(baskets.select("items"), codes, "code", small)
    )
    symbols_left = baskets.agg(F.sum(F.size(F.array_distinct("items")))).first()[0]
    symbols_saved = F.col("freq") * (F.size("names") - 1) - F.size("names") - 1
    picks, applied_itemsets = [], []
    with cached(materialize(encoded_baskets)) as encoded_baskets:
        counts = matcher.count(encoded_baskets, freq=F.col("weight"))
        for pick_no in range(1, n_picks + 1):
            counts = materialize(counts)
            scored = counts.withColumn("saving", symbols_saved)
            best = (
                scored.filter("saving > 0").orderBy(F.desc("saving"), "names").first()
            )
            if best is None:
                break
            symbols_left -= best.saving
            picks.append((pick_no, best.names, best.freq, best.saving, symbols_left))
            if pick_no == n_picks:
                break
            affected_baskets = _find_baskets_using_pick(
                best["items"], tuple(applied_itemsets), encoded_baskets
            )
            applied_itemsets.append(best["items"])
            deltas = matcher.count(affected_baskets, freq=-F.col("weight"))
            counts = counts.unionByName(
                deltas.filter(F.arrays_overlap("items", F.lit(best["items"])))
            )
            counts = counts.groupBy("items", "names").agg(F.sum("freq").alias("freq"))
    schema = "pick_no int, items array<string>, n_uses long, symbols_saved long, symbols_left long"
    return _picks_to_df(baskets.sparkSession, picks, schema)


def _find_baskets_using_pick(
    pick: list[int], prior_picks: Sequence[list[int]], baskets: DataFrame
) -> DataFrame:
    """Apply ``prior_picks`` and return the residual weighted baskets that contain ``pick``."""

    def compute_residual_baskets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["items"].flatten().to_numpy()
            row_indices = batch["items"].value_parent_indices().to_numpy()
            item_positions = {
                item: np.flatnonzero(items == item)
                for item in set(pick).union(*prior_picks)
            }
            is_uncovered = np.ones(len(items), bool)
            covered_positions = []
            for itemset in (*prior_picks, pick):
                is_uncovered[covered_positions] = False
                positions = np.concatenate([item_positions[item] for item in itemset])
                positions = positions[is_uncovered[positions]]
                is_match = np.bincount(
                    row_indices[positions], minlength=batch.num_rows
                ) == len(itemset)
                covered_positions = positions[is_match[row_indices[positions]]]
            offsets = np.searchsorted(
                row_indices[is_uncovered], np.arange(batch.num_rows + 1)
            )
            residual_items = pa.ListArray.from_arrays(
                offsets.astype(np.int32), items[is_uncovered]
            )
            yield pa.record_batch(
                {"items": residual_items, "weight": batch["weight"]}
            ).filter(is_match)

    matching_baskets = baskets.filter(
        reduce(and_, (F.array_contains("items", item) for item in pick))
    )
    return matching_baskets.mapInArrow(
        compute_residual_baskets, "items array<int>, weight long"
    )


def _picks_to_df(spark: SparkSession, picks: list[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals, as ``createDataFrame`` would start Python workers."""
    rows = F.array(*(F.struct(*map(F.lit, pick)) for pick in picks))
    return spark.range(1).select(
        F.inline(rows.cast(ArrayType(StructType.fromDDL(schema))))
    )


def _build_weighted_baskets(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Restrict baskets to the candidates' items, merge duplicates and materialize for reuse."""
    vocabulary = candidates.select(F.explode("items").alias("item")).distinct()
    return materialize(
        compact_baskets(filter_items(baskets.select("items"), vocabulary), min_size=1)
    )
