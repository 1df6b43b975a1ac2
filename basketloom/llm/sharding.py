"""Stable, balanced sharding with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev" (2016). Each shard derives a permutation of the
slots from its name, and shards claim their next free slot in round-robin order. Slot counts differ
by at most one, and adding or removing a shard reassigns few other slots.
"""

from collections.abc import Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import pack, unpack
from basketloom.sources.folders import Location

TABLE_SIZE = 65_537
# The lookup table is broadcast, so cap its size regardless of data volume.
MAX_TABLE_SIZE = 1 << 21


def make_shard_names(n_shards: int) -> list[str]:
    """Return numbered names that are stable as ``n_shards`` grows, so shards keep their slots."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``.

    ``size`` must be prime, so that any stride visits every slot. About a hundred slots per shard
    keep the shards balanced to within one percent.
    """
    names = sorted(set(shards))
    if not 0 < len(names) == len(shards) <= size:
        raise ValueError(
            "shards must be distinct, and from one to as many as there are slots"
        )
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    next_slot = {
        name: xxhash.xxh64_intdigest(name.encode(), 0) % size for name in names
    }
    stride = {
        name: xxhash.xxh64_intdigest(name.encode(), 1) % (size - 1) + 1
        for name in names
    }
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(names), size):
        while next_slot[name] in shard_by_slot:
            next_slot[name] = (next_slot[name] + stride[name]) % size
        shard_by_slot[next_slot[name]] = name
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on ``key_cols``, so rows with equal keys, including duplicates, share a
    shard. Null is a valid key. Text is not inspected, and empty input gives an empty result.
    """
    shard_by_slot = build_lookup_table(shards, table_size)
    lookup = pa.table(
        {"slot": pa.array(range(table_size), pa.int64()), "shard": shard_by_slot}
    )
    packed_df = pack(df, F.pmod(F.xxhash64(*key_cols), F.lit(table_size)).alias("slot"))
    sharded_df = packed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup)), "slot"
    )
    return unpack(sharded_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path``, and return the written rows.

    Large shards are split across several tasks and files. The output is published atomically.
    """
    spark = sharded_df.sparkSession
    writer = sharded_df.hint("rebalance", "shard").write.partitionBy("shard")
    target = Location(spark, path)
    target.publish_folder(writer.option("compression", "zstd").parquet)
    return spark.read.schema(sharded_df.schema).parquet(target.path)
