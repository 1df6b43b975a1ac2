"""Append-only tables stored as plain Parquet, compatible with any Parquet reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.runtime.workspace import materialize
from basketloom.sources.folders import Location

_PREFIX = "batch="


class BatchTable:
    """A single-writer table that commits each numbered batch atomically to its own directory.

    ``schema`` is required to read a partitioned table whose batches are all empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    @property
    def version(self) -> int:
        """The number of committed batches."""
        return len(self._batches())

    def read(self) -> DataFrame:
        """Read a snapshot of all committed batches. Later batches do not affect the result."""
        self._root.require_present()
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(self._root.path).drop("batch")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write a batch unless it already exists, so retries after a failure are idempotent."""
        target = self._root / f"{_PREFIX}{batch}"
        if target.exists():
            return
        if self._partition_by is None:
            target.publish_folder(rows.write.parquet)
        else:
            rebalanced_df = rows.hint("rebalance", self._partition_by)
            target.publish_folder(
                rebalanced_df.write.partitionBy(self._partition_by).parquet
            )

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Append any rows whose ``key`` is not already in the table as the next batch.

        Existing keys are filtered to the incoming key range, so predicate pushdown skips old files.
        """
        batch_ids = self._batches()
        if batch_ids:
            min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
            existing_keys = self.spark.read.schema(rows.select(key).schema).parquet(
                self._root.path
            )
            existing_keys = existing_keys.filter(F.col(key).between(min_key, max_key))
            rows = materialize(
                rows.join(existing_keys, key, "left_anti").select(*rows.columns)
            )
            if rows.isEmpty():
                return
        self.append(rows, max(batch_ids, default=-1) + 1)

    def _batches(self) -> list[int]:
        return [int(name.removeprefix(_PREFIX)) for name in self._root.names()]
