"""Schemas and readers for input tables, each a Parquet file or directory in the data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.runtime.joins import task_count
from basketloom.sources.folders import Location

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "transaction_lines": "txn_id long, line string",
    "user_lines": "user_id long, line string",
    "user_picks": "user_id long, item string",
    "transaction_changes": (
        "change_id long, txn_id long, change_kind string, line string, changed_at timestamp_ntz"
    ),
    "basket_scans": (
        "scan_id long, basket_id long, store_id long, item string, quantity int,"
        " amount_cents long, scanned_at timestamp_ntz, uploaded_at timestamp_ntz"
    ),
    "basket_checkouts": "basket_id long, shopper_id long, paid_at timestamp_ntz",
    "item_catalog": "item string, item_name string, category string, in_stock boolean",
    "watched_itemsets": "watch_id long, line string",
    "saved_itemsets": "line_id long, line string",
    "saved_item_ranks": "line_id long, line string",
    "saved_item_list": "line_id long, line string",
    "lineitem": "l_orderkey long, l_partkey long",
}

# Thresholds in compressed bytes per task: the minimum that justifies a task, the size below which
# repartitioning is cheaper than counting splits, and the size at which every core has a split.
_MIN_TASK_BYTES = 64 * 1024
_CHEAP_TASK_BYTES = 1024 * 1024
_LARGE_TASK_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, failing on missing columns instead of reading nulls."""
    require_columns(spark.read.parquet(path), StructType.fromDDL(schema).names)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_line_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of text lines, repartitioning it if it has too few splits to use the cores.

    Tokenizing lines costs far more than reading them. Large tables keep their partitioning.
    """
    df = read_table(spark, data_dir, table_name)
    n_bytes = Location(spark, table_path(data_dir, table_name)).size()
    n_cores = task_count(df)
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    if n_partitions < 2 or n_bytes >= n_cores * _LARGE_TASK_BYTES:
        return df
    if (
        n_bytes >= n_cores * _CHEAP_TASK_BYTES
        and 2 * _count_nonempty_splits(df) > n_cores
    ):
        return df
    return df.repartition(n_partitions, df.columns[0])


def _count_nonempty_splits(df: DataFrame) -> int:
    """Count non-empty splits. Parquet splits only at row group boundaries, so some may be empty."""
    return df.select(F.spark_partition_id()).distinct().count()
