"""Item embeddings learned from co-occurrence in baskets.

The vectors span the leading eigenvectors of the normalized co-occurrence matrix, found by subspace
iteration (Halko, Martinsson and Tropp, 2011). The matrix is never materialized: a basket's
contribution to an item is the basket's vector sum minus the item's own vector, so every
co-occurrence is counted and a pass is linear in basket size. Only a Gram matrix, with one row and
column per dimension, is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import cast_items
from basketloom.learning.blocks import BasketBlocks, basket_blocks
from basketloom.runtime.joins import materialize_and_measure
from basketloom.runtime.workspace import materialize

# Self-loop weight applied in each pass, so items with no co-occurrences keep a nonzero vector.
_SELF_WEIGHT = 0.05
# Added to every degree so that small, isolated groups of rare items do not dominate a dimension.
_DEGREE_PRIOR = 20


def fit_item_embeddings(
    baskets: DataFrame,
    min_baskets: int,
    dimensions: int = 32,
    passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a unit ``vector`` for each ``item`` that occurs in at least ``min_baskets`` baskets.

    Less frequent items are used in training but omitted from the output.
    """
    items = cast_items(baskets, "items", baskets.schema["items"].dataType.elementType)
    axes = F.sequence(F.lit(1), F.lit(dimensions))
    initial_vector = F.transform(
        axes, lambda axis: F.xxhash64("item", axis, F.lit(seed)) / 2.0**63
    )
    with basket_blocks(
        baskets.select(F.array_distinct(items).alias("items"))
    ) as blocks:
        vectors, _, can_broadcast = materialize_and_measure(
            blocks.item_counts().withColumn("vector", initial_vector)
        )
        for _ in range(passes):
            vectors = materialize(_orthonormalize(vectors, dimensions))
            vectors = materialize(
                _multiply_cooccurrence(blocks, vectors, dimensions, can_broadcast)
            )

    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + value * value)
    )
    frequent_items = vectors.where(F.col("freq") >= min_baskets).withColumn(
        "length", norm
    )
    unit_vector = F.transform("vector", lambda value: value / F.col("length"))
    return frequent_items.select("item", unit_vector.alias("vector"))


def _multiply_cooccurrence(
    blocks: BasketBlocks, vectors: DataFrame, dimensions: int, can_broadcast: bool
) -> DataFrame:
    """Multiply the vectors by the normalized co-occurrence matrix in one pass over the baskets."""

    def average_other_items(item_vectors: np.ndarray) -> np.ndarray:
        # An item's edge weights sum to one per basket, so its degree equals its frequency.
        return (item_vectors.sum(axis=1, keepdims=True) - item_vectors) / max(
            item_vectors.shape[1] - 1, 1
        )

    scale = 1 / F.sqrt(F.col("freq") + _DEGREE_PRIOR)
    scaled = vectors.withColumn(
        "vector", F.transform("vector", lambda value: scale * value)
    )
    neighbour_sums = blocks.sum_per_item(
        scaled, dimensions, can_broadcast, average_other_items
    ).toDF("item", "received")
    product = F.zip_with(
        "received",
        "vector",
        lambda neighbour_sum, value: scale * neighbour_sum + _SELF_WEIGHT * value,
    )
    return vectors.join(neighbour_sums, "item").select(
        "item", "freq", product.alias("vector")
    )


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalize the dimensions so that they do not all converge to the first eigenvector."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = np.stack(batch["vector"])
            gram += matrix.T @ matrix
        yield pd.DataFrame({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = vectors.mapInPandas(compute_partial_gram, "cell long, value double")
    gram_entries = partial_grams.groupBy("cell").sum("value")
    gram = np.zeros((dimensions, dimensions))
    for flat_index, value in gram_entries.collect():
        gram.flat[flat_index] = value
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > 1e-12 * eigvals.max()
    whitening = (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])) @ eigvecs[
        :, nonzero
    ].T

    @F.pandas_udf("array<double>")
    def whiten(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ whitening))

    return vectors.withColumn("vector", whiten("vector"))
