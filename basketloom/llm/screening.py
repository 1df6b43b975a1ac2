"""Bloom filter pre-filtering, so that only candidate rows of a corpus are shuffled."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import ROW_KEY, pack, row_key
from basketloom.runtime.joins import fits_broadcast
from basketloom.runtime.workspace import carry_over

# Allocate about four 64-bit words per hash, capped at 64 MB per filter.
WORDS_PER_HASH = 4
MAX_WORDS = 1 << 23

_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BitFilter:
    """A blocked Bloom filter: a hash's high bits select a word, and its low bits set three bits.

    There are no false negatives. The size is capped, so the false positive rate rises beyond tens
    of millions of hashes, which affects performance but not correctness.
    """

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column) -> "BitFilter":
        """Build a filter from a 64-bit hash of each row. Scans ``rows`` twice."""
        hashes = rows.select(hash_col.alias("hash"))
        size = min(WORDS_PER_HASH * hashes.count() + 1, MAX_WORDS)
        word_idx = F.shiftrightunsigned(
            F.shiftrightunsigned("hash", 32) * size, 32
        ).alias("word")
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
        )
        word_masks = (
            hashes.groupBy(word_idx).agg(F.bit_or(F.expr(mask)).alias("bits")).toArrow()
        )
        words = np.zeros(size, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        words = self.words[(hashes >> 32) * len(self.words) >> 32]
        indices = np.arange(len(hashes))
        for shift in _BIT_SHIFTS:
            is_set = words >> (hashes >> shift & 63) & 1 == 1
            indices = indices[is_set]
            words = words[is_set]
            hashes = hashes[is_set]
        return indices

    def may_hold(self, hash_col: Column) -> Column:
        """Return the ``passing`` membership test as a predicate. Only the hashes leave the JVM."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            mask = np.zeros(len(hashes), bool)
            mask[self.passing(hashes.to_numpy().view(np.uint64))] = True
            return pa.array(mask)

        return F.arrow_udf(might_contain, "boolean")(hash_col)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the packed ``docs`` to ``findings``, which must be unique on ``ROW_KEY``.

    The join is null-safe, and unmatched rows get nulls. If the measured size of ``findings`` allows
    a broadcast, no text is shuffled. Otherwise ``docs`` is scanned twice, and only rows that pass a
    ``BitFilter`` of the findings are shuffled; adaptive query execution handles skewed keys.
    """
    lookup_df = carry_over(
        findings.withColumn("key", F.struct(*ROW_KEY)).drop(*ROW_KEY)
    )
    packed_df = pack(docs, F.struct(*row_key()).alias("key"))
    if fits_broadcast(lookup_df):
        return packed_df.join(F.broadcast(lookup_df), "key", "left")
    is_candidate = BitFilter.of(lookup_df, F.xxhash64("key")).may_hold(
        F.xxhash64("key")
    )
    joined_df = packed_df.filter(is_candidate).join(
        lookup_df.hint("merge"), "key", "left"
    )
    return joined_df.unionByName(
        packed_df.filter(~is_candidate), allowMissingColumns=True
    )
