"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import (
    MeasuredFrame,
    lookup_join,
    materialize_and_measure,
    within_broadcast_limit,
)
from basketloom.runtime.workspace import materialize_with_metrics


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number column, ordered by ``order``."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_row_numbers_from_runs(
        sorted_df.withColumn("_range", F.spark_partition_id()), ["_range"], output_col
    )


def add_model_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> MeasuredFrame:
    """Like ``add_row_numbers``, but skip range partitioning if ``df`` is small enough to broadcast.

    ``order`` must have no ties, because a small DataFrame is re-sorted every time it is evaluated.
    """
    materialized_df, n_rows, small = materialize_and_measure(df)
    if not small:
        return MeasuredFrame(
            add_row_numbers(materialized_df, order, output_col), n_rows, small
        )
    sorted_df = materialized_df.coalesce(1).sortWithinPartitions(*order)
    numbered_df = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    return MeasuredFrame(numbered_df, n_rows, small)


def add_row_numbers_from_runs(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows that are already in sorted runs, such as file splits or sorted range partitions.

    ``run_cols`` identify and order the runs, and are dropped from the result. One summary row per
    run is collected to the driver to compute offsets. This is skipped if there is only one run.
    """
    indexed_df, metrics = materialize_with_metrics(
        df.withColumn("_position", F.monotonically_increasing_id()),
        one_run=F.min(F.struct(*run_cols)) == F.max(F.struct(*run_cols)),
        first=F.min("_position"),
    )
    if metrics["one_run"]:
        return indexed_df.withColumn(
            output_col, F.col("_position") - metrics["first"]
        ).drop(*run_cols, "_position")
    run_stats = indexed_df.groupBy(*run_cols).agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    run_stats = run_stats.toArrow().sort_by(
        [(column, "ascending") for column in run_cols]
    )
    offsets = pc.subtract(
        pc.cumulative_sum(run_stats["rows"]), pc.add(run_stats["last"], 1)
    )
    offsets_df = df.sparkSession.createDataFrame(
        run_stats.select(run_cols).append_column("_shift", offsets)
    )
    small = within_broadcast_limit(df.sparkSession, run_stats.nbytes)
    return (
        lookup_join(indexed_df, offsets_df, run_cols, small=small)
        .withColumn(output_col, F.col("_position") + F.col("_shift"))
        .drop(*run_cols, "_position", "_shift")
    )
