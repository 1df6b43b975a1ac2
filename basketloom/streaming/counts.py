"""Streaming jobs that maintain running counts over point-of-sale scans."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.calendar import week_start
from basketloom.functions.sets import empty_item_array
from basketloom.runtime.joins import materialize_and_measure, skewed_join
from basketloom.runtime.workspace import cached, materialize
from basketloom.sources.tables import KeyedTable, id_range_partition
from basketloom.streaming.job import StreamJob

_SCAN_COLUMNS = ["basket_id", "item", "scanned_at"]
_PAID_SCHEMA = (
    "basket_id long, shopper_id long, paid_at timestamp_ntz, counted array<string>"
)


class DailyItemCountsJob(StreamJob):
    """Maintains ``n_scans`` and ``n_late`` per ``scan_day`` and ``item`` over deduplicated scans."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, late_after_minutes: int = 60
    ) -> None:
        super().__init__(spark, folder)
        self._delay = F.make_dt_interval(mins=F.lit(late_after_minutes))

    def open_output(self, path: str) -> KeyedTable:
        return KeyedTable(
            self.spark, path, ["scan_day", "item"], week_start("scan_day")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        scans = stream.dropna(subset=["item", "scanned_at"]).select(
            "scan_id",
            "item",
            F.col("scanned_at").cast("date").alias("scan_day"),
            (F.col("uploaded_at") > F.col("scanned_at") + self._delay).alias("late"),
        )
        return (
            _deduplicate_within_partitions(scans)
            .dropDuplicates(["scan_id"])
            .groupBy("scan_day", "item")
            .agg(F.count("*").alias("n_scans"), F.count_if("late").alias("n_late"))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch must be fully consumed to commit its state, even if the table already has it.
        self.output.upsert(materialize(batch_df), batch=batch_id)


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, as streaming ``dropDuplicates`` shuffles every row."""

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class ShopperItemsJob(StreamJob):
    """Maintains ``n_baskets`` and ``last_day`` per ``shopper_id`` and ``item``.

    Scans are joined to checkouts, and either side may arrive first. A scan is counted if its basket
    is paid within ``pay_within_minutes`` after it. Scans are buffered only until their checkout
    arrives. Each paid basket is stored as one row that lists the items already counted for it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pay_within_minutes: int = 30
    ) -> None:
        super().__init__(spark, folder)
        self._patience = F.make_dt_interval(mins=F.lit(pay_within_minutes))
        self.paid = KeyedTable(
            spark, f"{folder}/paid", ["basket_id"], id_range_partition("basket_id")
        )
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting", _SCAN_COLUMNS, id_range_partition("basket_id")
        )

    def open_output(self, path: str) -> KeyedTable:
        shopper_partition = id_range_partition("shopper_id", scattered=True)
        return KeyedTable(self.spark, path, ["shopper_id", "item"], shopper_partition)

    def transform(self, scans: DataFrame, checkouts: DataFrame) -> DataFrame:
        return (
            scans.select(*_SCAN_COLUMNS)
            .dropna()
            .unionByName(checkouts, allowMissingColumns=True)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the reused DataFrames. This is safe because they derive from immutable files.
        with cached(batch_df):
            paid_baskets, _, can_broadcast = materialize_and_measure(
                self._paid_baskets(batch_df)
            )
            with cached(
                self._judged_scans(batch_df, paid_baskets, can_broadcast)
            ) as scans:
                added_items = scans.filter("counts").groupBy("basket_id")
                added_items = added_items.agg(F.collect_set("item").alias("added"))
                baskets = materialize(
                    paid_baskets.join(added_items.hint("merge"), "basket_id", "left")
                )
                # Buffer new scans that are unpaid, and evict buffered scans that are now paid.
                buffer_changes = materialize(
                    scans.filter("paid = waited")
                    .select(*_SCAN_COLUMNS, "paid")
                    .distinct()
                )

        # On restart, each of these three writes is correct whether or not the earlier ones committed.
        self._add_to_output(baskets, batch_id)
        counted_items = F.concat("counted", F.coalesce("added", empty_item_array()))
        self.paid.upsert(
            baskets.withColumn("counted", counted_items).drop("added"), batch=batch_id
        )
        inserts = buffer_changes.filter("NOT paid")
        deletes = buffer_changes.filter("paid")
        self.waiting.upsert(
            inserts.select(_SCAN_COLUMNS), deletes.select(_SCAN_COLUMNS), batch_id
        )

    def _judged_scans(
        self, batch_df: DataFrame, paid_baskets: DataFrame, can_broadcast: bool
    ) -> DataFrame:
        """Return new and buffered scans with the flags ``waited``, ``paid`` and ``counts``."""
        new_scans = batch_df.filter(F.col("item").isNotNull()).select(*_SCAN_COLUMNS)
        buffered_scans = self.waiting.read_around(
            paid_baskets, new_scans.schema
        ).withColumn("waited", F.lit(True))
        scans = new_scans.withColumn("waited", F.lit(False)).unionByName(buffered_scans)
        deadline = F.col("scanned_at") + self._patience
        should_count = (
            F.col("shopper_id").isNotNull()
            & F.col("paid_at").between(F.col("scanned_at"), deadline)
            & ~F.array_contains("counted", F.col("item"))
        )
        return skewed_join(
            scans, paid_baskets, ["basket_id"], "left", can_broadcast
        ).select(
            *scans.columns,
            F.col("counted").isNotNull().alias("paid"),
            should_count.alias("counts"),
        )

    def _paid_baskets(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's baskets that have a new or stored checkout, preferring the stored one."""
        checkout = F.struct("shopper_id", "paid_at")
        stored_checkouts = self.paid.read_around(batch_df, _PAID_SCHEMA)
        stored_checkouts = stored_checkouts.select(
            "basket_id", checkout.alias("earlier"), "counted"
        )
        scanned_basket_ids = (
            batch_df.filter(F.col("item").isNotNull()).select("basket_id").distinct()
        )
        new_checkouts = batch_df.filter(F.col("item").isNull()).select(
            "basket_id", checkout.alias("fresh")
        )
        return (
            new_checkouts.unionByName(scanned_basket_ids, allowMissingColumns=True)
            .groupBy("basket_id")
            .agg(F.max("fresh").alias("fresh"))
            .join(stored_checkouts.hint("merge"), "basket_id", "left")
            .withColumn("checkout", F.coalesce("earlier", "fresh"))
            .filter(F.col("checkout").isNotNull())
            .select(
                "basket_id",
                "checkout.*",
                F.coalesce("counted", empty_item_array()).alias("counted"),
            )
        )

    def _add_to_output(self, baskets: DataFrame, batch_id: int) -> None:
        increments = baskets.selectExpr(
            "shopper_id",
            "explode(added) as item",
            "1L as n_baskets",
            "date(paid_at) as last_day",
        )
        aggregations = [
            F.sum("n_baskets").alias("n_baskets"),
            F.max("last_day").alias("last_day"),
        ]
        self.output.accumulate(increments, aggregations, batch_id)
