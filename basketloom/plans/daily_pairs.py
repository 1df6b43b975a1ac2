"""Daily item-pair counts, updated incrementally to include late-arriving scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.support import Support
from basketloom.plans.ledger import BasketStore
from basketloom.runtime.workspace import materialize
from basketloom.sources.tables import Table


class DailyPairCounts:
    """``n_baskets`` per ``basket_day``, ``item_a`` and ``item_b``, partitioned by day.

    Each batch recomputes only the affected days from the stored baskets. Pairs below ``min_count``
    (the majority) therefore need not be stored for their counts to be exact later.
    """

    def __init__(self, spark: SparkSession, folder: str, min_count: int = 2) -> None:
        self.counts = Table(spark, f"{folder}/counts", partition_by="basket_day")
        self._ledger = BasketStore(spark, f"{folder}/baskets")
        self._support = Support(floor=min_count)

    def load(self, scans: DataFrame, batch_id: int | None = None) -> None:
        """Ingest a batch of scans, skipping it if ``batch_id`` has already been committed."""
        if self._ledger.table.has_batch(batch_id):
            return
        changes = self._ledger.changes(scans)
        affected_days = changes.dates(F.col("basket_day"))
        if not affected_days and self.counts.exists():
            return
        baskets = self._ledger.baskets_in_weeks_of(affected_days, changes)
        baskets = materialize(baskets.filter(F.col("basket_day").isin(affected_days)))
        pairs = frequent_pairs(baskets, self._support, by=["basket_day"])
        counts = pairs.select(
            "basket_day", "item_a", "item_b", F.col("freq").alias("n_baskets")
        )
        self.counts.replace_partitions(counts, affected_days)
        self._ledger.commit(changes, batch_id)
