"""Versioned Parquet tables that are updated incrementally in batches.

Each write goes to a new directory and is committed by publishing a small manifest that lists the
active directories. Readers never see a partial write, a failure leaves the last version readable,
and the cost of a batch depends on the affected partitions rather than the table size. Data is
never deleted: directories that the latest manifest does not reference can be expired by storage
retention policies. Each table supports one writer at a time.
"""

from collections.abc import Collection, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.sources.folders import Location

# Range widths for partitioning by ID. Ranges beyond the partition limit wrap around.
IDS_PER_RANGE = 1 << 20
SCATTERED_IDS_PER_RANGE = 1 << 10
MAX_ID_PARTITIONS = 1 << 14


def id_range_partition(id_col: str, scattered: bool = False) -> Column:
    """Return an ID range partition expression, so a batch of increasing IDs spans few partitions.

    When a batch's IDs are ``scattered``, each may affect a different partition, so narrower ranges
    are used to keep the partitions small.
    """
    range_width = SCATTERED_IDS_PER_RANGE if scattered else IDS_PER_RANGE
    return F.pmod(F.expr(f"{id_col} div {range_width}"), F.lit(MAX_ID_PARTITIONS))


class Table:
    """A versioned table with full and partition overwrites. For appends, see ``BatchTable``.

    Every write takes an optional ``batch`` number, which must increase. Batches that are already
    committed are skipped, so retries after a failure are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._versions = self._root / "versions"
        self._partition_by = partition_by
        versions = (int(name.removesuffix(".json")) for name in self._versions.names())
        self._seen_version = max(versions, default=0)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        version = self._seen_version
        while self._version_file(version + 1).exists():
            version += 1
        self._seen_version = version
        return version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version > 0

    @property
    def last_batch(self) -> int:
        """The highest committed batch number, or -1 if there is none."""
        return self._state()["batch"]

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch is not None and batch <= self.last_batch

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest). Later writes do not affect it."""
        manifest = self._existing_state(version)
        return self._read_folders(manifest["folders"], manifest)

    def read_or_empty(
        self, schema: StructType | str, version: int | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` for an unwritten table."""
        if self._state(version)["version"] > 0:
            return self.read(version)
        return _create_empty_df(self.spark, schema)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        if not self.has_batch(batch):
            self._commit(self._state(), self._write(rows), rows.schema, batch)

    def partitions(self, version: int | None = None) -> dict[str, list[str]]:
        """Map each partition value, as a string, to its directories in the given version."""
        partition_folders: dict[str, list[str]] = {}
        for folder in self._state(version)["folders"]:
            partition_folders.setdefault(folder.rpartition("=")[2], []).append(folder)
        return partition_folders

    def read_partitions(
        self,
        values: Collection[date | str],
        schema: StructType | str,
        version: int | None = None,
    ) -> DataFrame:
        """Like ``read_or_empty``, with partition pruning: no other partition is read or listed."""
        manifest = self._state(version)
        partition_folders = self.partitions(version)
        folders = [
            folder
            for value in set(values)
            for folder in partition_folders.get(str(value), [])
        ]
        return (
            self._read_folders(folders, manifest)
            if folders
            else _create_empty_df(self.spark, schema)
        )

    def replace_partitions(
        self, rows: DataFrame, values: Collection[date | str], batch: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving all others unchanged."""
        if not self.has_batch(batch):
            replaced = set(map(str, values))
            existing = self.partitions()
            retained_folders = [
                folder
                for value in existing
                if value not in replaced
                for folder in existing[value]
            ]
            self._commit(
                self._state(), retained_folders + self._write(rows), rows.schema, batch
            )

    def _version_file(self, version: int) -> Location:
        return self._versions / f"{version:010d}.json"

    def _state(self, version: int | None = None) -> dict:
        version = self.version if version is None else version
        if version == 0:
            return {"version": 0, "batch": -1, "folders": []}
        return self._version_file(version).read_json()

    def _existing_state(self, version: int | None) -> dict:
        manifest = self._state(version)
        if manifest["version"] == 0:
            raise FileNotFoundError(f"no table at {self._root.path}")
        return manifest

    def _write(self, rows: DataFrame) -> list[str]:
        """Write uncommitted data files and return the relative paths of the new directories."""
        # Use Hive-style partition naming so Spark reads directories from many commits as one table.
        relative_path = f"data/change={uuid4()}"
        target = self._root / relative_path
        if self._partition_by is None:
            rows.write.parquet(target.path)
            return [relative_path]
        rebalanced_df = rows.hint("rebalance", self._partition_by)
        rebalanced_df.write.partitionBy(self._partition_by).parquet(target.path)
        return [f"{relative_path}/{partition}" for partition in target.names()]

    def _commit(
        self, manifest: dict, folders: list[str], schema: StructType, batch: int | None
    ) -> None:
        version = manifest["version"] + 1
        self._version_file(version).publish_json(
            {
                "version": version,
                "batch": manifest["batch"] if batch is None else batch,
                "folders": folders,
                "schema": schema.toNullable().jsonValue(),
            }
        )

    def _read_folders(self, folders: Sequence[str], manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._root.path}/data"
        )
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)


class KeyedTable(Table):
    """A copy-on-write table with one row per non-null key. Only affected partitions are rewritten.

    ``partition`` is an expression that computes a row's partition value as a number, date or plain
    string. It must not change over the lifetime of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], partition: Column
    ) -> None:
        super().__init__(spark, path, partition_by="partition")
        self.key = list(key)
        self._partition = partition.cast("string")

    def read_around(self, rows: DataFrame, schema: StructType | str) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read_partitions(
            distinct_partition_values(rows, self._partition), schema
        )

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Atomically remove the keys in ``delete`` and upsert ``rows``.

        Both DataFrames are evaluated multiple times. If a row moves to another partition, include
        its previous version in ``delete``.
        """
        if self.has_batch(batch):
            return
        changes_df = (
            rows
            if delete is None
            else rows.unionByName(delete, allowMissingColumns=True)
        )
        affected_partitions = distinct_partition_values(changes_df, self._partition)
        unchanged_df = self.read_partitions(affected_partitions, rows.schema).join(
            changes_df, self.key, "left_anti"
        )
        self.replace_partitions(
            rows.unionByName(unchanged_df), affected_partitions, batch
        )

    def accumulate(
        self, rows: DataFrame, totals: Sequence[Column], batch: int | None = None
    ) -> None:
        """Atomically merge ``rows`` into the table by aggregating new and existing rows per key.

        ``totals`` aggregate the non-key columns and must leave a single-row group unchanged, as sum
        and max do. ``rows`` is evaluated twice.
        """
        if self.has_batch(batch):
            return
        affected_partitions = distinct_partition_values(rows, self._partition)
        combined_df = self.read_partitions(
            affected_partitions, rows.schema
        ).unionByName(rows)
        self.replace_partitions(
            combined_df.groupBy(*self.key).agg(*totals), affected_partitions, batch
        )

    def _write(self, rows: DataFrame) -> list[str]:
        return super()._write(rows.withColumn(self._partition_by, self._partition))


def distinct_partition_values(rows: DataFrame, partition: Column) -> list:
    """Collect the sorted distinct values of a low-cardinality partition expression."""
    return sorted(value for (value,) in rows.select(partition).distinct().collect())


def publish_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet directory, backing up any existing one, and read the result back."""
    target = Location(rows.sparkSession, path)
    target.publish_folder(rows.write.parquet, replace=True)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_schema(struct_type).empty_table(), struct_type
    )
