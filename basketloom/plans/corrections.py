"""A transaction store fed by change data capture (CDC), and its incrementally updated model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import tokenize_baskets
from basketloom.operators.incremental import (
    mine_with_slack,
    model_from_rows,
    model_to_rows,
    update_model,
)
from basketloom.operators.itemsets import get_exact_counts
from basketloom.operators.mining import ItemsetModel, to_singletons
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.runtime.workspace import materialize
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.tables import KeyedTable, Table, id_range_partition

_SCHEMA = "txn_id long, line string, changed_at timestamp_ntz, change_id long"


class TransactionStore:
    """Transactions keyed by ``txn_id``, tolerating late, duplicate and out-of-order changes.

    Each row records its latest change, and deleted rows remain as tombstones with a null ``line``.
    Batch order and boundaries therefore do not matter, and a stale upsert cannot undo a delete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/transactions", ["txn_id"], id_range_partition("txn_id")
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def start(self, transactions: DataFrame) -> None:
        """Initialize the store from ``txn_id`` and ``line`` rows. No-op if it already exists."""
        if not self.table.exists():
            null_change_cols = {
                "changed_at": F.lit(None).cast("timestamp_ntz"),
                "change_id": F.lit(None).cast("long"),
            }
            self.table.replace(
                transactions.select("txn_id", "line").withColumns(null_change_cols)
            )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch, keeping each row's latest change by ``changed_at``, then ``change_id``."""
        validated = changes.withColumn("reason", _invalid_reason())
        self.quarantine.append_new(
            validated.dropna(subset="reason").distinct(), "change_id"
        )

        sequence_key = F.struct("changed_at", "change_id")
        latest_changes = materialize(
            validated.filter(F.col("reason").isNull())
            .withColumn("line", F.when(F.col("change_kind") == "upsert", F.col("line")))
            .groupBy("txn_id")
            .agg(
                F.max_by("line", sequence_key).alias("line"),
                F.max(sequence_key).alias("offered"),
            )
        )
        existing = self.table.read_around(latest_changes, _SCHEMA).filter(
            F.col("change_id").isNotNull()
        )
        updates = materialize(
            latest_changes.join(
                existing.select("txn_id", sequence_key.alias("stored")),
                "txn_id",
                "left",
            )
            .filter(F.col("stored").isNull() | (F.col("offered") > F.col("stored")))
            .select("txn_id", "line", "offered.*")
        )
        if not updates.isEmpty():
            self.table.upsert(updates)

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``txn_id``, ``line`` and the latest ``change_id`` of each non-deleted transaction."""
        return (
            self.table.read(version)
            .dropna(subset="line")
            .select("txn_id", "line", "change_id")
        )

    def delta(self, from_version: int, to_version: int) -> DataFrame:
        """Return the lines added (``weight`` 1) and removed (``weight`` -1) between two versions."""
        old_parts = self.table.partitions(from_version)
        new_parts = self.table.partitions(to_version)
        rewritten = [
            value for value in new_parts if new_parts[value] != old_parts.get(value)
        ]
        before, after = (
            self.table.read_partitions(rewritten, _SCHEMA, v)
            for v in (from_version, to_version)
        )
        is_corrected = F.col("change_id").isNotNull()
        join_keys = ["txn_id", "change_id"]
        added = after.filter(is_corrected).join(
            before.filter(is_corrected), join_keys, "left_anti"
        )
        added = materialize(added)
        removed = before.join(added, "txn_id", "left_semi")
        weighted = added.select("line", F.lit(1)).union(
            removed.select("line", F.lit(-1))
        )
        return weighted.toDF("line", "weight").dropna()


class StoredModel:
    """A store's persisted itemset model, including the transaction count and border itemsets."""

    def __init__(
        self,
        store: TransactionStore,
        path: str,
        support: Support | float = DEFAULT_SUPPORT,
    ) -> None:
        self._store = store
        self._support = Support.of(support)
        self.table = Table(store.table.spark, path)

    def read(self) -> ItemsetModel:
        """Load the model as of its last refresh."""
        return model_from_rows(self.table.read(), self._support)

    def refresh(self) -> None:
        """Incrementally update the model to the store's current version. No-op if up to date."""
        version = self._store.table.version
        if self.table.has_batch(version):
            return
        baskets = self._baskets(version)
        if self.table.exists():
            delta = tokenize_baskets(self._store.delta(self.table.last_batch, version))
            model = update_model(self.read(), materialize(delta), baskets)
        else:
            model = mine_with_slack(baskets, self._support)
        self.table.replace(model_to_rows(model), batch=version)

    def refresh_and_compare(self) -> DataFrame:
        """Refresh, then return exact counts and a ``status`` for itemsets frequent before or after."""
        old_model = self.read()
        old_version = self.table.last_batch
        self.refresh()
        new_model = self.read()
        new_version = self.table.last_batch

        before = old_model.itemsets.toDF("items", "was")
        after = new_model.itemsets.toDF("items", "is")
        status = (
            F.when(F.isnull("was"), "added")
            .when(F.isnull("is"), "dropped")
            .otherwise("kept")
        )
        itemsets = materialize(
            before.join(after, "items", "full").withColumn("status", status)
        )
        return (
            itemsets.join(
                self._counts(itemsets, old_model, old_version, "old_freq"),
                "items",
                "left",
            )
            .join(
                self._counts(itemsets, new_model, new_version, "new_freq"),
                "items",
                "left",
            )
            .select("items", "old_freq", "new_freq", "status")
            .fillna(0)
        )

    def _counts(
        self, itemsets: DataFrame, model: ItemsetModel, version: int, freq_col: str
    ) -> DataFrame:
        counts = get_exact_counts(
            self._baskets(version), itemsets.filter("size(items) > 1"), model.counted
        )
        return counts.unionByName(to_singletons(model.census.items)).toDF(
            "items", freq_col
        )

    def _baskets(self, version: int) -> DataFrame:
        return tokenize_baskets(self._store.read(version).select("line"))


def _invalid_reason() -> Column:
    kind = F.col("change_kind")
    return (
        F.when(F.col("txn_id").isNull(), "no_transaction")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(kind.isNull() | ~kind.isin("upsert", "delete"), "unknown_kind")
        .when((kind == "upsert") & F.col("line").isNull(), "no_line")
    )
