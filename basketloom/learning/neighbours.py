"""Exact nearest-neighbour search over unit vectors, without an all-pairs comparison.

The unit sphere is partitioned into Voronoi cells around centroids, whose number grows with the
square root of the item count. Each item first probes its closest cells. It then probes only the
cells that could contain a closer neighbour, based on the distance to the cell boundary and the
cell radius. Centroids are fitted on a bounded sample; they affect performance but not the result.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import cogroup_in_blocks
from basketloom.runtime.workspace import materialize

# A task compares two blocks of about this many items. Larger cells are split into several blocks.
BLOCK_ITEMS = 2_048
# Cap the number of centroids because they are sent to every task.
MAX_CENTRES = 8_192
CENTRES_PER_ROOT = 3
SAMPLE_PER_CENTRE = 16

_INITIAL_PROBE_CELLS = 2
_KMEANS_ITERATIONS = 6
_ROWS_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-7


def nearest_neighbours(vectors: DataFrame) -> DataFrame:
    """Add ``neighbour``: the closest other ``item`` by ``vector`` cosine similarity, if any."""
    return search_neighbours(vectors).drop("n_compared")


def search_neighbours(vectors: DataFrame) -> DataFrame:
    """Like ``nearest_neighbours``, plus ``n_compared``: centroid and item comparisons per item."""
    vectors = materialize(vectors)
    centroids = _fit_centres(vectors)

    def find_closest_cells(points: np.ndarray) -> list:
        similarities = points @ centroids.T
        n_cells = min(_INITIAL_PROBE_CELLS, len(centroids))
        return list(np.argpartition(-similarities, range(n_cells))[:, :n_cells])

    assigned = materialize(
        vectors.withColumn("near", _apply_in_batches(find_closest_cells, "array<int>"))
    )
    members = assigned.select("item", "vector", F.col("near")[0].alias("cell"))
    radii = _compute_cell_radii(members, centroids)

    def find_candidate_cells(points: np.ndarray, cosine: np.ndarray) -> list:
        def to_euclidean(cosines: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, 2 - 2 * cosines))

        similarities = np.clip(points @ centroids.T, -1, 1)
        best_cosine = np.clip(cosine, -1, 1)[:, None]
        # The distance to a cell boundary is the nearest centroid's similarity margin divided by
        # the distance between the two centroids.
        margin = similarities.max(axis=1, keepdims=True) - similarities
        centroid_distances = to_euclidean(
            centroids[similarities.argmax(axis=1)] @ centroids.T
        )
        near_boundary = (
            margin
            <= to_euclidean(best_cosine) * centroid_distances + _ROUNDING_TOLERANCE
        )
        overlaps_radius = (
            np.arccos(similarities)
            <= np.arccos(best_cosine) + radii + _ROUNDING_TOLERANCE
        )
        return [np.flatnonzero(row) for row in near_boundary & overlaps_radius]

    initial_probes = assigned.select("item", "vector", F.explode("near").alias("cell"))
    initial_matches = materialize(_find_nearest_in_cells(initial_probes, members))
    candidate_cells = _apply_in_batches(
        find_candidate_cells, "array<int>", F.coalesce("cosine", F.lit(-1.0))
    )
    extra_probes = assigned.join(initial_matches, "item", "left").select(
        "item",
        "vector",
        F.explode(F.array_except(candidate_cells, "near")).alias("cell"),
    )
    best_matches = _select_nearest(
        initial_matches.unionByName(
            _find_nearest_in_cells(materialize(extra_probes), members)
        )
    )
    with_neighbours = vectors.join(best_matches.drop("cosine"), "item", "left")
    return with_neighbours.withColumn(
        "n_compared", F.col("n_compared") + 2 * len(centroids)
    )


def _fit_centres(vectors: DataFrame) -> np.ndarray:
    """Fit spherical k-means on at most ``SAMPLE_PER_CENTRE`` hash-sampled items per centroid."""
    n_centroids = min(MAX_CENTRES, CENTRES_PER_ROOT * math.isqrt(vectors.count()))
    sample_df = vectors.orderBy(F.xxhash64("item")).limit(
        SAMPLE_PER_CENTRE * n_centroids
    )
    sample = np.array(sample_df.select("vector").toArrow()["vector"].to_pylist())
    centroids = sample[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS if n_centroids else 0):
        batches = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
        cells = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, centroids.copy(), where=norms > 0)
    return centroids


def _compute_cell_radii(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cell's largest centroid-to-member angle, or ``-inf`` for an empty cell."""

    def compute_cosines(points: np.ndarray, cell: np.ndarray) -> list:
        return list((points * centroids[cell]).sum(axis=1))

    similarities = members.select(
        "cell",
        _apply_in_batches(compute_cosines, "double", F.col("cell")).alias("cosine"),
    )
    cells, min_cosines = map(
        np.asarray, similarities.groupBy("cell").min("cosine").toArrow()
    )
    radii = np.full(len(centroids), -np.inf)
    radii[cells] = np.arccos(np.clip(min_cosines, -1, 1))
    return radii


def _apply_in_batches(
    func: Callable[..., list], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to small batches of stacked ``vector`` rows and ``columns`` in a pandas UDF."""

    def apply(vectors: pd.Series, *extra_columns: pd.Series) -> pd.Series:
        arrays = [np.stack(vectors), *(column.to_numpy() for column in extra_columns)]
        batches = (
            slice(n, n + _ROWS_PER_BATCH)
            for n in range(0, len(vectors), _ROWS_PER_BATCH)
        )
        return pd.Series(
            [row for batch in batches for row in func(*(a[batch] for a in arrays))]
        )

    return F.pandas_udf(apply, result_type)("vector", *columns)


def _find_nearest_in_cells(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Find each query item's nearest neighbour in the cells it probes, excluding self-matches."""

    def compare_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame()
        cosines = np.stack(left["vector"]) @ np.stack(right["vector"]).T
        self_indices = pd.Index(right["item"]).get_indexer(left["item"])
        cosines[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
            -np.inf
        )
        closest = right["item"].to_numpy()[cosines.argmax(axis=1)]
        cosine = cosines.max(axis=1)
        return left[["item"]].assign(
            neighbour=closest, cosine=cosine, n_compared=len(right)
        )

    cogrouped = cogroup_in_blocks(probes, members, "cell", BLOCK_ITEMS, BLOCK_ITEMS)
    schema = "item string, neighbour string, cosine double, n_compared long"
    return _select_nearest(cogrouped.applyInPandas(compare_blocks, schema))


def _select_nearest(candidates: DataFrame) -> DataFrame:
    closest = F.max(
        F.when(F.col("item") != F.col("neighbour"), F.struct("cosine", "neighbour"))
    )
    best_matches = candidates.groupBy("item").agg(
        closest.alias("best"), F.sum("n_compared").alias("n_compared")
    )
    return best_matches.select("item", "best.neighbour", "best.cosine", "n_compared")
