"""Set-containment join between baskets and itemsets or rules.

All callers aggregate the matches immediately, so the join is exposed as three reductions: count the
baskets per set, select the first set per basket, or aggregate the sets per basket.

Sets that fit within the broadcast limit are matched during the basket scan, without shuffling the
baskets. Larger collections are partitioned by the rarest item of each set, and each basket is
replicated to the partitions of its items (Ramasamy et al., 2000).
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from basketloom.functions.sets import cast_items
from basketloom.operators import kernels
from basketloom.runtime.broadcasts import share
from basketloom.runtime.joins import (
    broadcast_if_small,
    cogroup_in_blocks,
    lookup_join,
    materialize_and_measure,
    within_broadcast_limit,
)
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import materialize

# Output column -> (aggregate function, input column of the sets). Supports "sum", "min" and "max".
Measures = Mapping[str, tuple[str, str]]
# Per-task reducer that takes the sets, their index and an iterator of basket blocks.
Reduction = Callable[
    [pa.Table, kernels.SetIndex, Iterator[pa.RecordBatch]], Iterator[pa.Table]
]

# Number of sets and baskets per cogroup block in the partitioned join.
PARTITION_SETS = 100_000
PARTITION_BASKETS = 100_000
# A task aggregates its buffered matches once they exceed this count.
PENDING_MATCHES = 1 << 21

_CONDITION_COLUMNS = ["_all", "_not", "_group"]


class SetMatcher:
    """Prepare sets once and match them against any number of basket DataFrames.

    A basket matches a set if it contains every item in the array ``required_col``, does not contain
    the item in ``excluded_col``, and has the same ``by`` values. ``order`` determines the first
    match. Items on both sides are cast to ``item_type``. The sets are materialized and measured
    unless ``max_bytes``, a guaranteed upper bound on their size as text, is within the broadcast
    limit, in which case they must be distinct.
    """

    def __init__(
        self,
        sets: DataFrame,
        required_col: str = "items",
        excluded_col: str | None = None,
        by: Sequence[str] = (),
        order: Sequence[Column] = (),
        item_type: DataType = StringType(),
        max_bytes: int | None = None,
    ) -> None:
        self._by = list(by)
        self._item_type = item_type
        conditions = {
            "_all": cast_items(sets, required_col, item_type),
            "_not": (F.col(excluded_col) if excluded_col else F.lit(None)).cast(
                item_type
            ),
            "_group": self._group(),
        }
        # Matching is fastest when sets of the same size are adjacent.
        order = order or [F.size(required_col)]
        self._sets = sets.withColumn("_set", F.monotonically_increasing_id())
        self._small = max_bytes is not None and within_broadcast_limit(
            sets.sparkSession, max_bytes
        )
        self._stored = not self._small
        if self._stored:
            self._sets, n_sets, self._small = materialize_and_measure(self._sets)
        if self._small:
            self._join = _BroadcastJoin(self._sets.withColumns(conditions), order)
        else:
            self._sets = add_row_numbers(self._sets, [*order, "_set"], "_set")
            self._join = _PartitionedJoin(self._sets.withColumns(conditions), n_sets)

    def count(self, baskets: DataFrame, **weights: Column) -> DataFrame:
        """Return every set with ``freq``, the number of matching baskets (0 if none).

        Each keyword argument adds or replaces a column summing an integer weight over the matches.
        """
        weights = {"freq": F.lit(1), **weights}
        weight_cols = list(weights)
        sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
        # Unmaterialized sets have no stable ID, so use their own columns as the key.
        key_cols = ["_set"] if self._stored else self._sets.drop("_set").columns

        def sum_weights(sets, index, blocks):
            totals = np.zeros((len(weight_cols), sets.num_rows), np.int64)
            for block in blocks:
                totals += kernels.sum_matching_weights(index, block, weight_cols)
            partial = pa.table(
                [*sets.select(key_cols).columns, *totals], [*key_cols, *weight_cols]
            )
            yield partial.filter(totals.any(axis=0))

        basket_rows = self._rows(
            baskets, {name: weight.cast("long") for name, weight in weights.items()}
        )
        if not self._small:
            basket_rows = basket_rows.groupBy("items", "_group").agg(*sum_exprs)
        schema = _combine_schemas(
            self._sets.select(*key_cols), basket_rows.select(*weight_cols)
        )
        partial_sums = self._join.run(basket_rows, sum_weights, schema)
        if not self._stored:
            zero_counts = self._sets.select(*key_cols, *(F.lit(0) for _ in weight_cols))
            return partial_sums.union(zero_counts).groupBy(*key_cols).agg(*sum_exprs)
        totals = broadcast_if_small(
            self._small, partial_sums.groupBy(*key_cols).agg(*sum_exprs)
        )
        return (
            self._sets.join(totals, "_set", "left").fillna(0, weight_cols).drop("_set")
        )

    def first(
        self, baskets: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return each basket's unique key with ``columns`` of its first match, or nulls if none."""
        set_cols = ["_set", *columns]

        def select_first_matches(sets, index, blocks):
            for block in blocks:
                matched = sets.select(set_cols).take(
                    kernels.find_first_matches(index, block)
                )
                yield pa.table([block["_key"], *matched.columns], ["_key", *set_cols])

        basket_rows = self._rows(baskets, {"_key": F.struct(*key_cols)})
        schema = _combine_schemas(
            basket_rows.select("_key"), self._sets.select(*set_cols)
        )
        first_matches = self._join.run(basket_rows, select_first_matches, schema)
        if not self._small:
            first_match_expr = F.min_by(F.struct(*columns), "_set").alias("_first")
            first_matches = (
                first_matches.groupBy("_key")
                .agg(first_match_expr)
                .select("_key", "_first.*")
            )
        return first_matches.select("_key.*", *columns)

    def aggregate(
        self,
        baskets: DataFrame,
        key_cols: Sequence[str],
        group_cols: Sequence[str],
        measures: Measures,
    ) -> DataFrame:
        """Compute ``n_matches`` and ``measures`` over the sets that each basket matches.

        Results are grouped by the basket's unique ``key_cols`` and the sets' ``group_cols``.
        """
        measures = {"n_matches": ("sum", "_one"), **measures}
        input_cols = [*group_cols, *(column for _, column in measures.values())]
        output_cols = [*group_cols, *measures]
        merge_aggs = [(name, func) for name, (func, _) in measures.items()]

        def merge_partials(partials):
            grouped = pa.concat_tables(partials).group_by(
                ["_row", *group_cols], use_threads=False
            )
            return (
                grouped.aggregate(merge_aggs)
                .rename_columns(["_row", *output_cols])
                .cast(partials[0].schema)
            )

        def aggregate_matches(sets, index, blocks):
            values = sets.append_column("_one", pa.repeat(1, sets.num_rows)).select(
                input_cols
            )
            values = values.rename_columns(output_cols).cast(value_schema)
            for block in blocks:
                partials = []
                for row_indices, set_indices in kernels.iter_matches(index, block):
                    partials.append(
                        values.take(set_indices).add_column(0, "_row", [row_indices])
                    )
                    if (
                        sum(partial.num_rows for partial in partials[1:])
                        > PENDING_MATCHES
                    ):
                        partials = [merge_partials(partials)]
                if partials:
                    merged = merge_partials(partials)
                    yield merged.set_column(
                        0, "_key", block["_key"].take(merged["_row"])
                    )

        def build_agg_exprs(spec: Measures) -> list[Column]:
            return [
                getattr(F, func)(column).alias(name)
                for name, (func, column) in spec.items()
            ]

        template = (
            self._sets.withColumn("_one", F.lit(1))
            .groupBy(*group_cols)
            .agg(*build_agg_exprs(measures))
        )
        value_schema = to_arrow_schema(_combine_schemas(template))
        basket_rows = self._rows(baskets, {"_key": F.struct(*key_cols)})
        aggregated = self._join.run(
            basket_rows,
            aggregate_matches,
            _combine_schemas(basket_rows.select("_key"), template),
        )
        if not self._small:
            final_aggs = build_agg_exprs(
                {name: (func, name) for name, func in merge_aggs}
            )
            aggregated = aggregated.groupBy("_key", *group_cols).agg(*final_aggs)
        return aggregated.select("_key.*", *output_cols)

    def _group(self) -> Column:
        return F.to_json(F.struct(*self._by)) if self._by else F.lit("")

    def _rows(self, baskets: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
        if self._by:
            # Sort so that each block spans few groups and can skip the sets of all other groups.
            baskets = baskets.sortWithinPartitions(*self._by)
        items = F.col("items").cast(ArrayType(self._item_type))
        columns = {**extra_cols, "items": items, "_group": self._group()}
        return baskets.select(*(column.alias(name) for name, column in columns.items()))


class _BroadcastJoin:
    """Broadcast all sets to the tasks that scan the baskets."""

    def __init__(self, sets: DataFrame, order: Sequence[Column]) -> None:
        table = sets.coalesce(1).sortWithinPartitions(*order).toArrow()
        payload = table.drop_columns(_CONDITION_COLUMNS).combine_chunks()
        index = kernels.index_sets(table)
        self._shared = share(sets.sparkSession, (payload, *index))

    def run(
        self, basket_rows: DataFrame, reduction: Reduction, schema: StructType
    ) -> DataFrame:
        broadcast_sets = self._shared

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sets = broadcast_sets.value[0]
            index = kernels.SetIndex(*broadcast_sets.value[1:])
            for table in reduction(sets, index, kernels.blocks(index, batches)):
                yield from table.to_batches()

        return basket_rows.mapInArrow(reduce_partition, schema)


class _PartitionedJoin:
    """Replicate each basket to partitions that may contain its subsets; emit partial results."""

    def __init__(self, sets: DataFrame, n_sets: int) -> None:
        self._n_partitions = max(1, math.ceil(n_sets / PARTITION_SETS))
        # Use item frequency across sets as a proxy for item frequency across baskets.
        set_items = sets.select("_set", F.explode("_all").alias("item"))
        item_counts, _, small = materialize_and_measure(
            set_items.groupBy("item").count()
        )
        rarest_item = F.min(F.struct("count", "item"))["item"].alias("_rarest")
        partition_keys = (
            lookup_join(set_items, item_counts, ["item"], small=small)
            .groupBy("_set")
            .agg(rarest_item)
        )
        partition_id = self._partition_of(F.col("_rarest")).alias("_partition")
        self._sets = materialize(
            sets.join(partition_keys, "_set", "left").select(
                *sets.columns, partition_id
            )
        )

    def run(
        self, basket_rows: DataFrame, reduction: Reduction, schema: StructType
    ) -> DataFrame:
        empty_table = to_arrow_schema(schema).empty_table()

        def reduce_cogroup(baskets: pa.Table, sets: pa.Table) -> pa.Table:
            sets = sets.sort_by("_set")
            index = kernels.index_sets(sets)
            blocks = kernels.blocks(index, baskets.sort_by("_group").to_batches())
            tables = (
                table.cast(empty_table.schema)
                for table in reduction(sets, index, blocks)
            )
            return pa.concat_tables([empty_table, *tables])

        # Every basket contains the empty set, whose partition key (rarest item) is null.
        item_type = basket_rows.schema["items"].dataType.elementType
        partition_keys = F.array_append(
            cast_items(basket_rows, "items", item_type), F.lit(None).cast(item_type)
        )
        partition_ids = F.array_distinct(
            F.transform(partition_keys, self._partition_of)
        )
        replicated = basket_rows.withColumn("_partition", F.explode(partition_ids))
        block_sizes = PARTITION_BASKETS, PARTITION_SETS
        cogrouped = cogroup_in_blocks(
            replicated, self._sets, "_partition", *block_sizes
        )
        return cogrouped.applyInArrow(reduce_cogroup, schema)

    def _partition_of(self, item: Column) -> Column:
        return F.pmod(F.hash("_group", item), F.lit(self._n_partitions))


def _combine_schemas(*dfs: DataFrame) -> StructType:
    fields = [field for df in dfs for field in df.schema]
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()
