"""Skew-tolerant joins: broadcast small inputs, and salt or split larger ones into blocks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from basketloom.runtime.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.basketloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SALTS = 16

# Approximate ratio of stored row size to raw value size, due to offsets, null bits and padding.
_STORAGE_OVERHEAD = 3
_PARTITION_BYTES = 128 * 1024 * 1024
# Skew detection: the number of hash buckets, and the fraction of rows above which a bucket is hot.
_KEY_CELLS = 1 << 16
_HOT_SHARE = 0.001


class MeasuredFrame(NamedTuple):
    """A materialized DataFrame, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    n_rows: int
    small: bool


def within_broadcast_limit(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` of values plus storage overhead is below the broadcast limit."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return n_bytes * _STORAGE_OVERHEAD < limit


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame can be broadcast. This evaluates it, so pass a cheap one."""
    return within_broadcast_limit(
        frame.sparkSession, frame.agg(text_size_bytes()).first()[0]
    )


def materialize_and_measure(frame: DataFrame) -> MeasuredFrame:
    """Checkpoint a DataFrame and collect its row count and size without an extra job."""
    rows, metrics = materialize_with_metrics(
        frame, rows=F.count("*"), bytes=text_size_bytes()
    )
    return MeasuredFrame(
        rows,
        metrics["rows"],
        within_broadcast_limit(frame.sparkSession, metrics["bytes"]),
    )


def text_size_bytes() -> Column:
    """Return an aggregate that estimates size as the total bytes of all rows cast to strings."""
    return F.expr("coalesce(sum(octet_length(string(struct(*)))), 0)")


def coalesce_if_small(small: bool, frame: DataFrame) -> DataFrame:
    """Coalesce a materialized DataFrame to one partition if it is small, to avoid shuffles."""
    return frame.coalesce(1) if small else frame


def broadcast_if_small(small: bool, frame: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``small``, otherwise a sort-merge join. Assumes no key skew."""
    return frame.hint("broadcast" if small else "merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_salts: Column | int = SALTS,
) -> DataFrame:
    """Shuffle join with a salt that spreads each join key of ``rows`` over ``n_salts`` partitions.

    The salt comes from the input partition ID, so even duplicate rows are distributed. Adaptive
    execution splits any partitions that are still too large. ``how`` is inner or any left join.
    """
    left = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    right = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table, broadcasting it if it is small and salting otherwise.

    Pass ``small`` if ``fits_broadcast`` already checked the table that ``lookup`` is derived from.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def skewed_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Like ``lookup_join``, when ``other`` grows with the data and cannot be replicated per salt.

    Broadcasts ``other`` if ``small`` is set. Otherwise, only the hot keys of ``rows`` are salted.
    """
    if small:
        return rows.join(F.broadcast(other), list(on), how)
    return salted_join(rows, other, on, how, estimate_salt_count(rows, on))


def estimate_salt_count(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return an expression that is ``SALTS`` for potentially hot join keys and 1 otherwise.

    Runs a job to count the keys of ``rows`` by hash bucket. At most 1/60 of the buckets can be hot.
    """
    key_cols = (F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_KEY_CELLS))
    buckets, counts = (
        column.to_numpy() for column in rows.groupBy(bucket).count().toArrow()
    )
    hot_buckets = buckets[counts > max(_HOT_SHARE * counts.sum(), 1)].tolist()
    return F.when(bucket.isin(hot_buckets), SALTS).otherwise(1)


def cogroup_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_block_size: int,
    right_block_size: int,
) -> PandasCogroupedOps:
    """Cogroup on a key in blocks of roughly the given row counts, regardless of skew.

    Each key's rows are hashed into blocks on both sides, and every left block is paired with every
    right block once. Unmatched left rows are paired with an empty block. Duplicate rows hash to
    the same block, so rows must be distinct to be distributed evenly.
    """

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / block_size).cast("int").alias(output_col)
        )

    block_counts = count_blocks(left, left_block_size, "_left")
    block_counts = block_counts.join(
        count_blocks(right, right_block_size, "_right"), key, "left"
    ).fillna(1)
    block_counts, _, small = materialize_and_measure(block_counts)

    def group_by_block(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated_df = (
            lookup_join(df, block_counts, [key], small=small)
            .withColumn(block_col, F.pmod(F.hash(*df.columns), F.col(block_col)))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
            )
        )
        # Re-alias the columns to avoid ambiguity when both sides come from the same DataFrame.
        return replicated_df.toDF(*replicated_df.columns).groupBy(*block_counts.columns)

    return group_by_block(left, "_left", "_right").cogroup(
        group_by_block(right, "_right", "_left")
    )


def task_count(frame: DataFrame) -> int:
    """Return the default parallelism, for work that is compute-heavy relative to its input size."""
    return frame.sparkSession.sparkContext.defaultParallelism


def partition_count(frame: DataFrame, partition_bytes: int | None = None) -> int:
    """Return the number of size-bounded partitions to use, at least one per core. Runs a job."""
    n_bytes = frame.agg(text_size_bytes()).first()[0] * _STORAGE_OVERHEAD
    return max(task_count(frame), n_bytes // (partition_bytes or _PARTITION_BYTES) + 1)
