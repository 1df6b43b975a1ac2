"""Feature preparation for training Spark ML models on baskets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.operators.dictionary import encode_baskets
from basketloom.runtime.joins import partition_count
from basketloom.runtime.numbering import add_model_row_numbers
from basketloom.runtime.workspace import materialize

# Spark ML caches rows as objects several times their stored size and reads them every iteration.
FIT_PARTITION_BYTES = 24 * 1024 * 1024


class ItemVectorizer:
    """Multi-hot encoder with one feature per item in ``items`` and no vocabulary size limit."""

    def __init__(self, items: DataFrame) -> None:
        vocabulary = add_model_row_numbers(items.select("item"), ["item"], "feature")
        self._features, self.size, self._small = vocabulary

    def transform(self, baskets: DataFrame) -> DataFrame:
        """Add ``features``: a sparse vector with a 1 for each in-vocabulary item in the basket."""
        with_original_items = baskets.withColumn("_items", F.col("items"))
        encoded = encode_baskets(
            with_original_items, self._features, "feature", self._small
        )
        # Spark's sparse vector fields. A JSON round trip is the only way to set them without a UDF.
        fields = F.struct(
            F.lit(0).alias("type"),
            F.lit(max(self.size, 1)).alias("size"),
            F.col("items").alias("indices"),
            F.array_repeat(F.lit(1.0), F.size("items")).alias("values"),
        )
        vector_json = F.to_json(F.struct(fields.alias("vector")))
        vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        return encoded.withColumns({"features": vector, "items": F.col("_items")}).drop(
            "_items"
        )


def build_kmeans(k: int, prediction_column: str, seed: int) -> KMeans:
    """Build k-means with the row solver, as the block solver fails on fewer than ``k`` points."""
    return KMeans(k=k, predictionCol=prediction_column, seed=seed, solver="row")


def materialize_deterministically(df: DataFrame, *key_columns: str) -> DataFrame:
    """Materialize rows partitioned and sorted by key so that seeded training is reproducible."""
    df = materialize(df)
    n_partitions = partition_count(df, FIT_PARTITION_BYTES)
    return materialize(
        df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
    )
