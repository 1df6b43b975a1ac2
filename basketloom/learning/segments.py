"""Basket segmentation using k-means clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.learning.features import (
    ItemVectorizer,
    materialize_deterministically,
    build_kmeans,
)
from basketloom.operators.baskets import compact_baskets
from basketloom.operators.dictionary import filter_items
from basketloom.runtime.workspace import materialize


def cluster_baskets(
    baskets: DataFrame, items: DataFrame, key: str, n_segments: int, seed: int = 0
) -> DataFrame:
    """Assign each basket a k-means ``segment``, using ``items`` as the feature vocabulary.

    ``n_known`` is the number of in-vocabulary items in the basket.
    """
    filtered = materialize(filter_items(baskets.select(key, "items"), items))
    n_known = F.size("items").alias("n_known")
    distinct_baskets = materialize_deterministically(
        compact_baskets(filtered, min_size=0), "items"
    )
    if distinct_baskets.count() < 2:
        return filtered.select(key, F.lit(0).alias("segment"), n_known)
    vectorizer = ItemVectorizer(items)
    kmeans = (
        build_kmeans(n_segments, "segment", seed).setWeightCol("weight").setTol(0.01)
    )
    model = kmeans.fit(vectorizer.transform(distinct_baskets))
    return model.transform(vectorizer.transform(filtered)).select(
        key, "segment", n_known
    )
