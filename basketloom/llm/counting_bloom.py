"""A counting Bloom filter (Fan et al., 2000) that identifies values that are definitely unique.

Each value increments one counter in each of the four lanes of a block. Counters never decrease, so
a value with any counter below two has no duplicate. Each task counts its own rows, and the partial
sketches are merged by addition. The counters are stored in a DataFrame, so the filter can scale
with the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import carry_over

# Gives a false positive rate of about 1 in 200 unique values.
COUNTERS_PER_VALUE = 16

_LANES, _LANE_BITS = 4, 4
_LANE_COUNTERS = 1 << _LANE_BITS
_BLOCK_COUNTERS = _LANES * _LANE_COUNTERS


@dataclass(frozen=True)
class CountingBloom:
    """A sketch of ``n_blocks`` blocks, storing non-zero counters as ``(block, counter, count)``."""

    counters: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: str, n_values: int, counters_per_value: float
    ) -> "CountingBloom":
        """Build a sketch sized for ``n_values`` from a column of 64-bit hashes."""
        n_blocks = int(n_values * counters_per_value) // _BLOCK_COUNTERS + 1
        increments = df.select(
            _block(hash_col, n_blocks).alias("block"),
            F.explode(F.array(*_counter_positions(hash_col))).alias("counter"),
        )
        return cls(increments.groupBy("block", "counter").count(), n_blocks)

    def merge(self, other: "CountingBloom") -> "CountingBloom":
        """Merge two sketches of the same size by summing their counters."""
        if other.n_blocks != self.n_blocks:
            raise ValueError("only sketches of the same size can be merged")
        grouped = self.counters.unionByName(other.counters).groupBy("block", "counter")
        return CountingBloom(grouped.agg(F.sum("count").alias("count")), self.n_blocks)

    def possible_repeats(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return rows whose hash may have been counted more than once, with no false negatives."""
        duplicate_mask = F.bit_or(_bit_mask(F.col("counter"))).alias("_crowded")
        blocks = self.counters.filter("count > 1").groupBy(
            F.col("block").alias("_block")
        )
        blocks = carry_over(
            blocks.agg(duplicate_mask).filter(F.bit_count("_crowded") >= _LANES)
        )
        with_block = df.withColumn("_block", _block(hash_col, self.n_blocks))
        candidates = lookup_join(with_block, blocks, ["_block"])
        for counter in _counter_positions(hash_col):
            candidates = candidates.filter(F.bit_get("_crowded", counter) == 1)
        return candidates.drop("_block", "_crowded")


def _block(hash_col: str, n_blocks: int) -> Column:
    return F.shiftrightunsigned(hash_col, _LANES * _LANE_BITS) % n_blocks


def _counter_positions(hash_col: str) -> list[Column]:
    offsets = (
        F.shiftright(hash_col, lane * _LANE_BITS)
        .bitwiseAND(_LANE_COUNTERS - 1)
        .cast("int")
        for lane in range(_LANES)
    )
    return [offset + lane * _LANE_COUNTERS for lane, offset in enumerate(offsets)]


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
