"""Block-wise passes over baskets for models whose item vectors may be too large to broadcast.

Baskets are packed once into blocks with a fixed partitioning. Each pass sends a block one vector
per distinct item and gets back one partial sum per distinct item, so the shuffle size does not
depend on how many of the block's baskets contain an item.

This module is pickled by value with the tasks, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from basketloom.runtime.joins import broadcast_if_small
from basketloom.runtime.numbering import add_row_numbers_from_runs
from basketloom.runtime.workspace import cached, materialize, releasing_shuffles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum entries and distinct items per block. Only a single-basket block may exceed them.
BLOCK_ENTRIES = 1 << 21
BLOCK_ITEMS = 1 << 17
# Batch size for vector lookups, small enough to keep the vectors in the CPU cache.
_MEMBERS_PER_BATCH = 1 << 13

# Takes the item vectors of equal-length baskets, with shape (baskets, items, dimensions).
BatchTransform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BasketBlocks:
    """Packed baskets and a routing table, ``routes``, of each item's ``slot`` in each ``block``.

    Each pass takes ``vectors``, with a ``vector`` of length ``width`` for every basket ``item``.
    ``can_broadcast`` indicates that their measured size is small enough to broadcast.
    """

    blocks: DataFrame
    routes: DataFrame
    n_blocks: int

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with ``freq``, the number of baskets that contain it."""
        return self.routes.groupBy("item").agg(F.sum("freq").alias("freq"))

    def sum_per_item(
        self,
        vectors: DataFrame,
        width: int,
        can_broadcast: bool,
        transform: BatchTransform,
    ) -> DataFrame:
        """Apply ``transform`` to all baskets and sum the results into a ``vector`` per ``item``."""

        def compute_partial_sums(block: pa.Table, model: pa.Table) -> pa.Table:
            model = model.sort_by("slot")
            matrix = _vectors_to_matrix(model, width)
            sums = np.zeros(matrix.size)
            axes = np.arange(width)
            for _, slots in _iter_equal_length_batches(block):
                flat_indices = slots[:, :, None] * width + axes
                np.add.at(
                    sums,
                    flat_indices.ravel(),
                    transform(matrix.take(slots, axis=0)).ravel(),
                )
            return pa.table(
                {"item": model["item"], "vector": _to_list_array(sums, width)}
            )

        schema = _schema_with_vector(self.routes.select("item"))
        partial_sums = self._with_model(vectors, can_broadcast).applyInArrow(
            compute_partial_sums, schema
        )
        total = F.array(*(F.expr(f"sum(vector[{axis}])") for axis in range(width)))
        return partial_sums.groupBy("item").agg(total.alias("vector"))

    def per_basket(
        self,
        vectors: DataFrame,
        width: int,
        can_broadcast: bool,
        transform: BatchTransform,
    ) -> DataFrame:
        """Reduce item vectors with ``transform`` to one ``key`` and ``vector`` row per basket."""

        def compute_basket_vectors(block: pa.Table, model: pa.Table) -> pa.Table:
            matrix = _vectors_to_matrix(model.sort_by("slot"), width)
            keys = block["keys"][0].values
            basket_vectors = np.empty((len(keys), width))
            for basket_indices, slots in _iter_equal_length_batches(block):
                basket_vectors[basket_indices] = transform(matrix.take(slots, axis=0))
            return pa.table(
                {"key": keys, "vector": _to_list_array(basket_vectors.ravel(), width)}
            )

        schema = _schema_with_vector(self.blocks.select(F.explode("keys").alias("key")))
        return self._with_model(vectors, can_broadcast, "keys").applyInArrow(
            compute_basket_vectors, schema
        )

    def _with_model(
        self, vectors: DataFrame, can_broadcast: bool, *extra_columns: str
    ) -> PandasCogroupedOps:
        routed = self.routes.join(
            broadcast_if_small(can_broadcast, vectors.select("item", "vector")), "item"
        )
        routed = routed.select(F.col("block").alias("target"), "slot", "item", "vector")
        blocks = self.blocks.select(
            "block", "lengths", "slots", *extra_columns
        ).groupBy("block")
        return blocks.cogroup(
            routed.repartitionById(self.n_blocks, "target").groupBy("target")
        )


@contextmanager
def basket_blocks(sets: DataFrame, key: str | None = None) -> Iterator[BasketBlocks]:
    """Pack baskets into cached blocks.

    Each basket's ``items`` must be distinct and non-null. Callers must materialize the result of
    every pass over the blocks.
    """
    sets = sets.select((F.col(key) if key else F.lit(False)).alias("key"), "items")
    schema = (
        StructType()
        .add("keys", ArrayType(sets.schema["key"].dataType))
        .add("items", ArrayType(sets.schema["items"].dataType.elementType))
        .add("counts", ArrayType(LongType()))
        .add("lengths", "binary")
        .add("slots", "binary")
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_entries = [], 0
        for batch in batches:
            size = batch.num_rows + len(batch["items"].flatten())
            if pending and n_entries + size > BLOCK_ENTRIES:
                yield from _pack_blocks(pa.Table.from_batches(pending), arrow_schema)
                pending, n_entries = [], 0
            pending.append(batch)
            n_entries += size
        if n_entries:
            yield from _pack_blocks(pa.Table.from_batches(pending), arrow_schema)

    packed = sets.mapInArrow(pack_partition, schema).withColumn(
        "task", F.spark_partition_id()
    )
    packed = add_row_numbers_from_runs(packed, ["task"], "block").withColumn(
        "block", F.col("block").cast("int")
    )
    exploded = packed.select("block", F.posexplode(F.arrays_zip("items", "counts")))
    routes = exploded.selectExpr(
        "block", "pos as slot", "col.items as item", "col.counts as freq"
    )
    routes = materialize(routes)
    n_blocks = max(packed.count(), 1)
    with (
        cached(
            packed.drop("items", "counts").repartitionById(n_blocks, "block")
        ) as blocks,
        releasing_shuffles(sets.sparkSession),
    ):
        # Spark uses a cached DataFrame's partitioning only after the cache is populated.
        blocks.count()
        yield BasketBlocks(blocks, routes, n_blocks)


def _pack_blocks(
    baskets: pa.Table, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, recursively halving the basket table until each part fits."""
    keys, items = (column.combine_chunks() for column in baskets.columns)
    encoded = items.flatten().dictionary_encode()
    too_large = (
        len(keys) + len(encoded) > BLOCK_ENTRIES
        or len(encoded.dictionary) > BLOCK_ITEMS
    )
    if too_large and len(keys) > 1:
        yield from _pack_blocks(baskets.slice(0, len(keys) // 2), arrow_schema)
        yield from _pack_blocks(baskets.slice(len(keys) // 2), arrow_schema)
        return
    lengths, slots = (
        np.asarray(array, "<i4") for array in (items.value_lengths(), encoded.indices)
    )
    list_values = (keys, encoded.dictionary, pa.array(np.bincount(slots)))
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
    ]
    yield pa.record_batch(
        [*columns, [lengths.tobytes()], [slots.tobytes()]], schema=arrow_schema
    )


def _iter_equal_length_batches(
    block: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length baskets as their indices and one row of slots per basket."""
    lengths, slots = (
        np.frombuffer(block[name][0].as_py(), "<i4") for name in ("lengths", "slots")
    )
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        positions = np.arange(lengths[group[0]])
        batch_size = _MEMBERS_PER_BATCH // (len(positions) + 1) + 1
        for offset in range(0, len(group), batch_size):
            basket_indices = group[offset : offset + batch_size]
            yield basket_indices, slots[
                starts[basket_indices, None] + positions
            ].astype(np.int64)


def _vectors_to_matrix(model: pa.Table, width: int) -> np.ndarray:
    return model["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def _to_list_array(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def _schema_with_vector(df: DataFrame) -> StructType:
    return StructType(list(df.schema)).add("vector", ArrayType(DoubleType()))
