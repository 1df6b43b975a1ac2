"""Prepare baskets for counting passes by encoding items as integers and merging duplicates."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators import kernels
from basketloom.operators.dictionary import encode_baskets
from basketloom.runtime.broadcasts import share
from basketloom.runtime.joins import materialize_and_measure
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import materialize, materialize_with_metrics

# Shuffle to deduplicate baskets only if the estimated fraction of distinct rows is below this.
MERGE_THRESHOLD = 0.5


class Codebook:
    """Map each ``item`` to a zero-based integer code, assigned by sorting on ``order``.

    The item table's size is measured unless ``small`` is set. A small table is broadcast and
    applied during the basket scan; a large one is joined.
    """

    def __init__(
        self, items: DataFrame, order: Sequence[str], small: bool = False
    ) -> None:
        if not small:
            items, self.n_items, small = materialize_and_measure(items)
        self._codes = self._names = None
        if small:
            item_names = items.toArrow().sort_by(
                [(name, "ascending") for name in order]
            )["item"]
            self._names = share(items.sparkSession, item_names.combine_chunks())
            self.n_items = len(item_names)
        else:
            self._codes = add_row_numbers(items, order, "code").selectExpr(
                "item", "int(code) as code"
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``items`` with their sorted codes, dropping items missing from the codebook."""
        if self._names is None:
            return encode_baskets(df, self._codes, "code", small=False)
        return self._translate(df, to_codes=True)

    def decode(self, df: DataFrame) -> DataFrame:
        """Map the codes in ``items`` back to item names."""
        if self._names is None:
            return encode_baskets(
                df, self._codes.toDF("name", "item"), "name", small=False
            )
        return self._translate(df, to_codes=False)

    def shrink(
        self, baskets: DataFrame, by: Sequence[str], weight_cols: Sequence[str]
    ) -> DataFrame:
        """Encode baskets and materialize those with at least two items.

        ``freq`` is the number of baskets each row represents. Duplicates within a ``by`` group are
        merged and their ``weight_cols`` summed. Merging within a batch needs no shuffle; a global
        merge runs only if the approximate distinct count justifies the shuffle.
        """
        sum_cols = ["freq", *weight_cols]
        key_cols = [*by, "items"]
        long_weights = (F.col(name).cast("long") for name in weight_cols)
        weighted = baskets.select(*key_cols, F.expr("1L as freq"), *long_weights)
        if self._names is None:
            encoded = self.encode(weighted)
        else:
            encoded = self._translate(
                weighted, True, _make_batch_merger(list(by), sum_cols)
            )
        encoded, metrics = materialize_with_metrics(
            encoded.filter(F.size("items") > 1),
            rows=F.count("*"),
            distinct=F.approx_count_distinct(F.xxhash64(*key_cols)),
        )
        if metrics["distinct"] >= MERGE_THRESHOLD * metrics["rows"]:
            return encoded
        return materialize(
            encoded.groupBy(*key_cols).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
        )

    def _translate(
        self, df: DataFrame, to_codes: bool, postprocess: Callable | None = None
    ) -> DataFrame:
        broadcast_names = self._names
        items_index = df.columns.index("items")
        array_types = ["array<string>", "array<int>"]
        input_type, output_type = array_types if to_codes else array_types[::-1]

        def translate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays = [
                broadcast_names.value,
                pa.array(np.arange(len(broadcast_names.value), dtype=np.int32)),
            ]
            lookup = pa.record_batch(
                arrays if to_codes else arrays[::-1], ["old", "new"]
            )
            source_values, target_values = lookup.sort_by("new").columns
            target_values = target_values.dictionary_encode()
            for batch in batches:
                items = kernels.translate(batch["items"], source_values, target_values)
                batch = batch.set_column(items_index, "items", items)
                yield from postprocess(batch) if postprocess else [batch]

        schema = df.withColumn("items", F.lit(None).cast(output_type)).schema
        return df.withColumn("items", F.col("items").cast(input_type)).mapInArrow(
            translate_batches, schema
        )


def _make_batch_merger(by: list[str], sum_cols: list[str]) -> Callable:
    """Return a function that merges duplicate baskets in a batch and sorts them by frequency."""

    def merge_duplicates(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        items = batch["items"]
        # Arrow cannot group by a list column, so group by its raw bytes instead.
        offsets = pa.py_buffer(items.offsets.to_numpy() * items.values.type.byte_width)
        buffers = [None, offsets, items.values.buffers()[1]]
        table = pa.table(batch).append_column("_row", [np.arange(len(batch))])
        table = table.append_column(
            "_bytes", pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        )
        grouped = table.group_by([*by, "_bytes"], use_threads=False)
        merged = grouped.aggregate(
            [("_row", "min"), *((name, "sum") for name in sum_cols)]
        )
        merged = merged.sort_by("freq_sum")
        first_rows = table.select([*by, "items"]).take(merged["_row_min"])
        sums = (merged[f"{name}_sum"] for name in sum_cols)
        return pa.table([*first_rows.columns, *sums], batch.schema.names).to_batches()

    return merge_duplicates
