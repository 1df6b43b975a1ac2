"""Build baskets incrementally from late-arriving and out-of-order scans."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.calendar import week_start
from basketloom.functions.sets import to_sorted_set
from basketloom.operators.baskets import build_dated_baskets
from basketloom.runtime.workspace import materialize
from basketloom.sources.tables import (
    KeyedTable,
    distinct_partition_values,
    id_range_partition,
)

_SCHEMA = "basket_id long, items array<string>, basket_day date"


@dataclass(frozen=True)
class BasketChanges:
    """The before and after state of each basket changed by a batch of scans."""

    changed: DataFrame

    @property
    def updated(self) -> DataFrame:
        """The new state of each changed basket."""
        return self.changed.select("basket_id", "after.*")

    @property
    def outdated(self) -> DataFrame:
        """The previous state of each changed basket, excluding newly inserted baskets."""
        return self.changed.filter(F.col("before").isNotNull()).select(
            "basket_id", "before.*"
        )

    @property
    def delta(self) -> DataFrame:
        """``items`` and ``basket_day``, with ``weight`` 1 for new states and -1 for previous states."""
        added = F.struct("after.items", "after.basket_day", F.lit(1).alias("weight"))
        removed = F.struct(
            "before.items", "before.basket_day", F.lit(-1).alias("weight")
        )
        return self.changed.select(F.inline(F.array(added, removed))).dropna(
            subset="basket_day"
        )

    def dates(self, period: Column) -> list[date]:
        """Return the affected values of ``period``, a date expression derived from ``basket_day``."""
        return distinct_partition_values(self.delta, period)


class BasketStore:
    """``items`` and ``basket_day`` keyed by ``basket_id``. Late scans can add items or change the day.

    The table is partitioned by ID range and week, so lookups by ID or day avoid a full table scan.
    Write all outputs derived from ``changes`` before calling ``commit``. If the job is interrupted
    in between, retrying the batch produces the same changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition = F.concat_ws(
            "_", id_range_partition("basket_id"), week_start("basket_day")
        )
        self.table = KeyedTable(spark, path, ["basket_id"], partition)

    def changes(self, scans: DataFrame) -> BasketChanges:
        """Diff a batch of scans against the stored baskets. Replayed scans produce no changes."""
        incoming = materialize(build_dated_baskets(scans))
        id_ranges = set(
            distinct_partition_values(
                incoming, id_range_partition("basket_id").cast("string")
            )
        )
        before = F.struct("items", "basket_day").alias("before")
        existing = self._read(lambda id_range, _: id_range in id_ranges).select(
            "basket_id", before
        )
        merged_items = to_sorted_set(F.concat("items", "before.items"))
        after = F.struct(
            F.when(F.col("before").isNull(), F.col("items"))
            .otherwise(merged_items)
            .alias("items"),
            F.least("basket_day", "before.basket_day").alias("basket_day"),
        )
        comparison = incoming.join(existing, "basket_id", "left")
        comparison = comparison.select("basket_id", "before", after.alias("after"))
        return BasketChanges(materialize(comparison.filter("NOT before <=> after")))

    def baskets_in_weeks_of(
        self, days: Collection[date], changes: BasketChanges
    ) -> DataFrame:
        """Return baskets for the weeks containing ``days``, with uncommitted ``changes`` applied."""
        week_starts = {str(day - timedelta(day.weekday())) for day in days}
        existing = self._read(lambda _, week: week in week_starts)
        week_literals = [F.lit(start).cast("date") for start in week_starts]
        updated = changes.updated.filter(week_start("basket_day").isin(week_literals))
        return existing.join(changes.changed, "basket_id", "left_anti").unionByName(
            updated
        )

    def commit(self, changes: BasketChanges, batch_id: int | None = None) -> None:
        """Upsert the changed baskets."""
        self.table.upsert(changes.updated, changes.outdated, batch_id)

    def _read(self, partition_filter: Callable[[str, str], bool]) -> DataFrame:
        partitions = [
            name
            for name in self.table.partitions()
            if partition_filter(*name.split("_"))
        ]
        return self.table.read_partitions(partitions, _SCHEMA)
