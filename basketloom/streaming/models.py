"""Streaming jobs that mine frequent itemsets and heavy hitters from transaction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import tokenize_baskets
from basketloom.operators.incremental import (
    mine_with_slack,
    model_from_rows,
    model_to_rows,
    update_model,
)
from basketloom.operators.mining import ItemsetModel
from basketloom.operators.sketches import heavy_items, merge_heavy_hitters
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.tables import Table
from basketloom.streaming.job import StreamJob


class FrequentItemsetsJob(StreamJob):
    """Publishes the frequent itemsets (``items``, ``freq``) of all ``n_baskets`` lines seen so far.

    Each batch updates the counts of the itemsets that the model tracks. Historical lines are
    retained, and are rescanned only when an untracked itemset may have become frequent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        support: Support | float = DEFAULT_SUPPORT,
    ) -> None:
        super().__init__(spark, folder)
        self._support = Support.of(support)
        self._history = BatchTable(spark, f"{folder}/history", "line string")
        self._counts = Table(spark, f"{folder}/counts")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.select("line")
        self._history.append(lines, batch_id)
        if not self._counts.has_batch(batch_id):
            if self._counts.exists():
                delta = tokenize_baskets(lines).withColumn("weight", F.lit(1))
                model = update_model(self._stored_model(), delta, self._all_baskets)
            else:
                model = mine_with_slack(self._all_baskets(), self._support)
            self._counts.replace(model_to_rows(model), batch_id)
        model = self._stored_model()
        self.output.replace(model.census.with_totals(model.itemsets), batch_id)

    def _all_baskets(self) -> DataFrame:
        return tokenize_baskets(self._history.read())

    def _stored_model(self) -> ItemsetModel:
        return model_from_rows(self._counts.read(), self._support)


class HeavyItemsJob(StreamJob):
    """Tracks heavy hitters, the items with at least ``min_share`` of all occurrences.

    The sketch holds ``capacity`` rows. It has no false negatives, and underestimates counts by at
    most ``1 / capacity`` of all occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.002,
        capacity: int = 4_000,
    ) -> None:
        if min_share * capacity <= 1:
            raise ValueError(f"{capacity} counters cannot track a share of {min_share}")
        super().__init__(spark, folder)
        self._min_share = min_share
        self._capacity = capacity

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        sketch = self.output.read() if self.output.exists() else None
        merged_sketch = merge_heavy_hitters(
            sketch, tokenize_baskets(batch_df), self._capacity
        )
        self.output.replace(merged_sketch, batch_id)

    def result(self) -> DataFrame:
        return heavy_items(self.output.read(), self._min_share, self._capacity)
