"""Minimum support thresholds and single-pass item and basket counting."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import cast_items_to_string
from basketloom.runtime.joins import (
    fits_broadcast,
    lookup_join,
    text_size_bytes,
    within_broadcast_limit,
)
from basketloom.runtime.workspace import materialize_with_metrics

DEFAULT_SUPPORT = 0.092


@dataclass(frozen=True)
class Support:
    """Minimum support as a fraction of all baskets (``share``) and a minimum count (``floor``).

    By default the threshold is computed in double precision and rounded up, so 0.07 of 100 baskets
    is 8. With ``exact`` it uses decimal arithmetic, so 0.07 of 100 is 7.
    """

    share: float = 0.0
    floor: int = 0
    exact: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"minimum support must lie within 0 to 1, not {self.share}"
            )

    @classmethod
    def of(cls, support: "Support | float") -> "Support":
        """Convert a fraction to a ``Support``, returning an existing instance unchanged."""
        return support if isinstance(support, cls) else cls(float(support))

    def min_count(self, n_baskets: Column) -> Column:
        """Return the minimum count for an itemset to be frequent in ``n_baskets`` baskets."""
        fraction = Decimal(str(self.share)) if self.exact else float(self.share)
        return F.greatest(
            F.ceil(F.lit(fraction) * n_baskets).cast("long"), F.lit(self.floor)
        )

    def reached_by(self, freq: Column, n_baskets: Column) -> Column:
        """Check whether ``freq`` meets the threshold. A zero count never does, even at support 0."""
        return (freq > 0) & (freq >= self.min_count(n_baskets))


@dataclass(frozen=True)
class ItemCounts:
    """Item frequencies and basket counts per group.

    ``counts`` has the ``by`` columns, ``item`` and ``freq``; rows with a null item hold the basket
    counts. ``known_total`` is the total basket count, if already computed, and ``small`` indicates
    that ``counts`` was measured to be small enough to broadcast.
    """

    counts: DataFrame
    by: tuple[str, ...] = ()
    known_total: int | None = None
    small: bool = False

    @property
    def items(self) -> DataFrame:
        """The occurrence count of each item."""
        return self.counts.filter(F.col("item").isNotNull())

    @property
    def totals(self) -> DataFrame:
        """The basket count (``n_baskets``) of each group."""
        basket_counts = self.counts.filter(F.col("item").isNull())
        return basket_counts.select(*self.by, F.col("freq").alias("n_baskets"))

    @cached_property
    def n_baskets(self) -> int:
        """The total number of baskets across all groups."""
        if self.known_total is not None:
            return self.known_total
        return self.totals.agg(F.sum("n_baskets")).first()[0] or 0

    @cached_property
    def _few_groups(self) -> bool:
        return self.small or fits_broadcast(self.totals)

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Add an ``n_baskets`` column with the basket count of each row's group."""
        if not self.by:
            return df.withColumn("n_baskets", F.lit(self.n_baskets).cast("long"))
        return lookup_join(df, self.totals, self.by, small=self._few_groups)

    def frequent(self, counts: DataFrame, support: Support | float) -> DataFrame:
        """Return the rows whose ``freq`` meets the minimum support for their group."""
        support, freq = Support.of(support), F.col("freq")
        if not self.by:
            return counts.filter(
                support.reached_by(freq, F.lit(self.n_baskets).cast("long"))
            )
        is_frequent = support.reached_by(freq, F.col("n_baskets"))
        return self.with_totals(counts).filter(is_frequent).drop("n_baskets")


def count_items(
    baskets: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> ItemCounts:
    """Count baskets and item occurrences in one pass, including duplicate items within a basket."""
    items_with_sentinel = F.array_append(
        cast_items_to_string(baskets), F.lit(None).cast("string")
    )
    weights = F.col(weight_col) if weight_col else F.lit(1)
    tokens = baskets.select(
        *by, weights.alias("freq"), F.explode(items_with_sentinel).alias("item")
    )
    counts = tokens.groupBy(*by, "item").agg(F.sum("freq").alias("freq"))
    return materialize_item_counts(counts, by)


def count_item_rows(
    df: DataFrame,
    key_col: str,
    by: Sequence[str] = (),
    basket_keys: DataFrame | None = None,
) -> ItemCounts:
    """Count items and baskets in a long-format table with one row per ``item`` occurrence.

    ``key_col`` identifies the basket. Pass ``basket_keys`` (one row per basket) if already available.
    """
    if basket_keys is None:
        basket_keys = df.select(*by, key_col).distinct()
    sentinel_rows = basket_keys.select(*by, F.lit(None).cast("string").alias("item"))
    tokens = df.select(*by, "item").dropna(subset="item").unionByName(sentinel_rows)
    return materialize_item_counts(
        tokens.groupBy(*by, "item").agg(F.count("*").alias("freq")), by
    )


def materialize_item_counts(counts: DataFrame, by: Sequence[str] = ()) -> ItemCounts:
    """Materialize the counts to avoid recomputation and wrap them in ``ItemCounts``."""
    n_baskets = F.expr("coalesce(sum(if(item is null, freq, 0)), 0)")
    counts, metrics = materialize_with_metrics(
        counts, n_baskets=n_baskets, bytes=text_size_bytes()
    )
    can_broadcast = within_broadcast_limit(counts.sparkSession, metrics["bytes"])
    return ItemCounts(counts, tuple(by), metrics["n_baskets"], can_broadcast)


def support_threshold(
    baskets: DataFrame, support: Support | float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return a single row with ``n_baskets`` and the ``min_count`` required by ``support``."""
    total = baskets.agg(F.count("*").alias("n_baskets"))
    return total.withColumn(
        "min_count", Support.of(support).min_count(F.col("n_baskets"))
    )


def frequent_items(
    baskets: DataFrame, support: Support | float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return ``item`` and ``freq`` for items whose occurrence count meets the minimum support."""
    support = Support.of(support)
    item_counts = count_items(baskets)
    return item_counts.frequent(item_counts.items, support)
