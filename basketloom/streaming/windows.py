"""Streaming jobs that track weekly itemset counts over point-of-sale scans.

A late scan can add items to a basket or move it to an earlier week. Both jobs therefore retract
the basket's old state from their counts and add its new state, leaving other baskets untouched.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.calendar import week_start
from basketloom.operators.containment import SetMatcher
from basketloom.operators.incremental import (
    model_from_rows,
    model_to_rows,
    update_pair_model,
)
from basketloom.operators.mining import ItemsetModel
from basketloom.operators.support import Support
from basketloom.plans.ledger import BasketStore
from basketloom.runtime.workspace import materialize
from basketloom.sources.tables import Table
from basketloom.streaming.job import StreamJob


class SlidingPairsJob(StreamJob):
    """Maintains frequent pairs over sliding windows of ``weeks`` weeks, one starting every Monday.

    Outputs ``window_start``, ``item_a``, ``item_b``, ``freq`` and ``window_baskets``. Baskets are
    counted in weekly panes, and each window sums the counts of its panes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, support: Support, weeks: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self._support = support
        self._weeks = weeks
        self._ledger = BasketStore(spark, f"{folder}/baskets")
        self._counts = Table(spark, f"{folder}/counts", partition_by="window_start")

    def open_output(self, path: str) -> Table:
        return Table(self.spark, path, partition_by="window_start")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._ledger.changes(batch_df)
        basket_week = week_start("basket_day")
        affected_weeks = changes.dates(basket_week)
        window_starts = sorted(
            {
                day - timedelta(weeks=n)
                for day in affected_weeks
                for n in range(self._weeks)
            }
        )

        def load_baskets(weeks: list[date]) -> DataFrame:
            return self._ledger.baskets_in_weeks_of(weeks, changes).withColumn(
                "pane", basket_week
            )

        if not self._counts.has_batch(batch_id):
            delta = changes.delta.withColumn("pane", basket_week)
            panes = self._weeks_of(window_starts)
            model = update_pair_model(
                self._stored_model(window_starts), delta, load_baskets, panes
            )
            self._counts.replace_partitions(
                model_to_rows(model), window_starts, batch_id
            )

        model = self._stored_model(window_starts)
        pairs = model.census.with_totals(
            model.itemsets.filter(F.size("items") == 2)
        ).select(
            "window_start",
            F.col("items")[0].alias("item_a"),
            F.col("items")[1].alias("item_b"),
            "freq",
            F.col("n_baskets").alias("window_baskets"),
        )
        self.output.replace_partitions(pairs, window_starts, batch_id)
        self._ledger.commit(changes, batch_id)

    def _weeks_of(self, window_starts: list[date]) -> DataFrame:
        """Return one row per ``window_start`` and week, with the week's Monday as ``pane``."""
        window_start = F.explode(
            F.lit([str(start) for start in window_starts]).cast("array<date>")
        )
        offsets = self.spark.range(self._weeks, numPartitions=1).withColumn(
            "window_start", window_start
        )
        return offsets.selectExpr(
            "window_start", "date_add(window_start, int(7 * id)) as pane"
        )

    def _stored_model(self, window_starts: list[date]) -> ItemsetModel:
        schema = "window_start date, items array<string>, freq long"
        stored_counts = materialize(self._counts.read_partitions(window_starts, schema))
        return model_from_rows(stored_counts, self._support, ["window_start"])


class WatchedSupportJob(StreamJob):
    """Maintains ``freq`` and ``support`` of each watched itemset for every week with a basket."""

    def __init__(
        self, spark: SparkSession, folder: str, watched_itemsets: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._watched = watched_itemsets.select("watch_id", "items")
        self._ledger = BasketStore(spark, f"{folder}/baskets")

    def open_output(self, path: str) -> Table:
        return Table(self.spark, path, partition_by="week_start")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._ledger.changes(batch_df)
        affected_weeks = changes.dates(week_start("basket_day"))
        delta = changes.delta.withColumn("week_start", week_start("basket_day"))
        exploded_weeks = F.explode(F.lit(affected_weeks).cast("array<date>"))
        watched_by_week = self._watched.withColumn("week_start", exploded_weeks)
        freq_deltas = SetMatcher(watched_by_week, by=["week_start"]).count(
            delta, freq=F.col("weight")
        )
        basket_count_deltas = delta.groupBy("week_start").agg(
            F.sum("weight").alias("n_baskets")
        )
        weekly_deltas = freq_deltas.join(basket_count_deltas, "week_start").drop(
            "items"
        )

        totals = (
            self.output.read_partitions(affected_weeks, weekly_deltas.schema)
            .drop("support")
            .unionByName(weekly_deltas)
            .groupBy("watch_id", "week_start")
            .agg(F.sum("freq").alias("freq"), F.sum("n_baskets").alias("n_baskets"))
            .filter("n_baskets > 0")
            .withColumn("support", F.col("freq") / F.col("n_baskets"))
        )
        self.output.replace_partitions(totals, affected_weeks, batch_id)
        self._ledger.commit(changes, batch_id)

    def result(self) -> DataFrame:
        return self.output.read().select("watch_id", "week_start", "freq", "support")
