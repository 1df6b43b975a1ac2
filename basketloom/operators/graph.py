"""Connected components and PageRank centrality on the co-purchase graph."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.operators.baskets import compact_baskets
from basketloom.runtime.joins import (
    fits_broadcast,
    lookup_join,
    materialize_and_measure,
    partition_count,
)
from basketloom.runtime.workspace import cached, carry_over, materialize

# A basket's items are co-located in one partition unless the basket exceeds this size.
LONG_BASKET = 4_096


def item_communities(links: DataFrame) -> DataFrame:
    """Find the connected components of ``item_a``, ``item_b`` edges, labelled by minimum item.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node in its
    neighbourhood. This shrinks the graph by a constant factor, so even long paths converge in few
    iterations (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(_symmetrize_edges(links.select("item_a", "item_b")))
    assignments = edges.select(F.col("node").alias("item"), "node").distinct()
    for seed in count():
        if edges.isEmpty():
            break
        hashed_endpoints = [
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("name"))
            for endpoint in ("node", "neighbour")
        ]
        merges = edges.groupBy("node").agg(
            F.min(F.least(*hashed_endpoints))["name"].alias("into")
        )
        merges, _, small = materialize_and_measure(merges)
        assignments = _remap_merged_nodes(assignments, "node", merges, small)
        contracted = _remap_merged_nodes(
            _remap_merged_nodes(edges, "node", merges, small),
            "neighbour",
            merges,
            small,
        )
        edges = carry_over(contracted.filter("node != neighbour").distinct())

    assignments = materialize(assignments)
    communities = assignments.groupBy("node").agg(
        F.min("item").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(assignments, communities, ["node"]).drop("node")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.array(*edges.columns)
    directed = edges.select(
        F.explode(F.array(endpoints, F.reverse(endpoints))).alias("ends")
    )
    return directed.select(
        F.col("ends")[0].alias("node"), F.col("ends")[1].alias("neighbour")
    )


def _remap_merged_nodes(
    df: DataFrame, node_col: str, merges: DataFrame, small: bool
) -> DataFrame:
    joined = lookup_join(df, merges.toDF(node_col, "into"), [node_col], "left", small)
    return joined.withColumn(node_col, F.coalesce("into", node_col)).select(*df.columns)


def compute_item_centrality(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``n_partners`` of each co-occurring item.

    An edge's weight is the number of baskets containing both items. Edges are never enumerated:
    an item receives each basket's total minus its own contribution, so an iteration is linear in
    basket size. Every score is accurate to within the relative ``tolerance``.
    """
    compacted = compact_baskets(baskets).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    basket_items = materialize(compacted).withColumn("item", F.explode("items"))
    degree = F.sum(F.col("weight") * (F.size("items") - 1))
    nodes = basket_items.groupBy("item").agg(degree.alias("degree"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    nodes, _, small = materialize_and_measure(nodes)

    incidence = lookup_join(basket_items, nodes, ["item"], small=small)
    is_long = (F.size("items") > LONG_BASKET).alias("is_long")
    incidence = materialize(incidence.select("basket", "weight", "node", is_long))
    n_partitions = partition_count(incidence)
    short_baskets = incidence.filter("not is_long").repartition(n_partitions, "basket")
    long_baskets = carry_over(
        incidence.filter("is_long").repartition(n_partitions, "node")
    )
    if long_baskets.isEmpty():
        # limit(0) lets the optimizer prune this branch from every iteration's plan.
        long_baskets = long_baskets.limit(0)
    with cached(short_baskets.sortWithinPartitions("basket")) as short_baskets:
        incidence = _Incidence(
            short_baskets, long_baskets, fits_broadcast(long_baskets)
        )
        solution = _solve_conjugate_gradient(
            incidence, nodes, damping, tolerance, small
        )
        partner_counts = materialize(incidence.count_partners())
    score = F.col("solution") * F.col("degree") * (1 - damping) / max(1, nodes.count())
    scored = nodes.join(solution, "node").join(partner_counts, "node")
    return scored.select("item", score.alias("score"), "n_partners")


class _Incidence(NamedTuple):
    """Incidence rows (``basket``, ``weight``, ``node``), split by basket size.

    ``together`` contains short baskets, partitioned by basket. ``scattered`` contains long baskets,
    partitioned by node, and ``few_scattered`` indicates whether it is small enough to broadcast.
    """

    together: DataFrame
    scattered: DataFrame
    few_scattered: bool

    def exchange(self, contributions: DataFrame, small: bool) -> DataFrame:
        """Compute ``received`` per node and basket: the weighted sum of other nodes' ``offer``."""
        short_baskets, long_baskets = (
            lookup_join(df, contributions, ["node"], small=small) for df in self[:2]
        )
        short_baskets = short_baskets.withColumn(
            "total", F.sum("offer").over(Window.partitionBy("basket"))
        )
        totals = long_baskets.groupBy("basket").agg(F.sum("offer").alias("total"))
        long_baskets = lookup_join(
            long_baskets, totals, ["basket"], small=self.few_scattered
        )
        return short_baskets.unionByName(long_baskets).selectExpr(
            "node", "weight * (total - offer) as received"
        )

    def count_partners(self) -> DataFrame:
        """Count each node's neighbours by OR-ing its baskets' bitsets (64 nodes per word)."""

        def build_bitsets(df: DataFrame) -> DataFrame:
            bits = F.bit_or(F.expr("shiftleft(1L, int(node % 64))")).alias("bits")
            return df.groupBy("basket", F.shiftright("node", 6).alias("word")).agg(bits)

        short_baskets = self.together.join(
            build_bitsets(self.together).hint("merge"), "basket"
        )
        long_baskets = lookup_join(
            self.scattered,
            build_bitsets(self.scattered),
            ["basket"],
            small=self.few_scattered,
        )
        node_words = short_baskets.unionByName(long_baskets).groupBy("node", "word")
        node_words = node_words.agg(F.bit_count(F.bit_or("bits")).alias("nodes"))
        return node_words.groupBy("node").agg((F.sum("nodes") - 1).alias("n_partners"))


def _solve_conjugate_gradient(
    incidence: _Incidence,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
    small: bool,
) -> DataFrame:
    """Solve ``(degrees - damping * weights) solution = 1`` with the conjugate gradient method.

    The weight matrix is symmetric, so this converges much faster than power iteration. This variant
    needs one matrix-vector product and one reduction per iteration (Chronopoulos and Gear, 1989).
    """
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("degree")
    zero = F.lit(0.0)
    state = nodes.select("node", "degree").withColumns(
        {
            "solution": zero,
            "residual": F.lit(1.0),
            "direction": zero,
            "direction_image": zero,
        }
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in (*state.columns[1:], "received")
    ]
    matvec = residual - damping * F.col("received")
    prev_sq_norm, alpha = float("inf"), 1.0
    while True:
        messages = incidence.exchange(
            state.select("node", preconditioned.alias("offer")), small
        )
        state = materialize(
            state.unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sum_exprs)
        )
        max_residual, sq_norm, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select("node", "solution")
        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        alpha = sq_norm / (curvature - beta * sq_norm / alpha)
        state = (
            state.withColumn("direction", preconditioned + beta * F.col("direction"))
            .withColumn("direction_image", matvec + beta * F.col("direction_image"))
            .withColumn("solution", F.col("solution") + alpha * F.col("direction"))
            .withColumn("residual", residual - alpha * F.col("direction_image"))
            .drop("received")
        )
