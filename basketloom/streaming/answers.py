"""Streaming jobs that generate recommendations for incoming baskets."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import collect_baskets, tokenize_baskets
from basketloom.operators.recommend import Recommender
from basketloom.operators.rules import kept_rules
from basketloom.runtime.workspace import materialize
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.tables import KeyedTable, Table, id_range_partition
from basketloom.streaming.job import StreamJob


class RecommendJob(StreamJob):
    """Appends ``recommendation`` and ``confidence`` for each new user line, using static rules."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        self._recommender = Recommender(rules)

    def open_output(self, path: str) -> BatchTable:
        return BatchTable(self.spark, path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return tokenize_baskets(stream)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(self._recommender.recommend(batch_df, ["user_id"]), batch_id)


class RefreshingRecommendJob(StreamJob):
    """Recommends items for user lines using the latest itemset table published by another job.

    The model is reloaded only between micro-batches. Each recommendation records the
    ``model_version`` and the number of lines the model was mined from (``model_lines``). Until the
    first model is published, users get the no-recommendation marker and version 0.
    """

    def __init__(self, spark: SparkSession, folder: str, model_table: Table) -> None:
        super().__init__(spark, folder)
        self._models = model_table
        self._model = lru_cache(maxsize=1)(self._load_model)

    def open_output(self, path: str) -> BatchTable:
        return BatchTable(self.spark, path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return tokenize_baskets(stream)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        recommender, model_metadata = self._model(self._models.version)
        self.output.append(
            recommender.recommend(batch_df, ["user_id"]).withColumns(model_metadata),
            batch_id,
        )

    def _load_model(self, version: int) -> tuple[Recommender, dict[str, Column]]:
        schema = "items array<string>, freq long, n_baskets long"
        itemsets = self._models.read_or_empty(schema, version)
        n_lines = itemsets.agg(F.max("n_baskets")).first()[0]
        model_metadata = {
            "model_version": F.lit(version),
            "model_lines": F.lit(n_lines).cast("long"),
        }
        return Recommender(kept_rules(itemsets)), model_metadata


class BasketSuggestionsJob(StreamJob):
    """Aggregates scans into baskets and upserts their ``n_items`` and ``recommendation``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame) -> None:
        super().__init__(spark, folder)
        self._recommender = Recommender(rules)

    def open_output(self, path: str) -> KeyedTable:
        return KeyedTable(
            self.spark, path, ["basket_id"], id_range_partition("basket_id")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return collect_baskets(stream, ["basket_id"]).withColumn(
            "n_items", F.size("items")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        recommendations = self._recommender.recommend(
            batch_df, ["basket_id", "n_items"]
        )
        self.output.upsert(
            materialize(recommendations.drop("confidence")), batch=batch_id
        )
