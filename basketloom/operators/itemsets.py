"""Itemset operations: support counting, closed itemsets, validation and outlier scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sets import empty_item_array
from basketloom.operators.candidates import generate_candidates
from basketloom.operators.containment import SetMatcher
from basketloom.operators.mining import ItemsetModel
from basketloom.runtime.workspace import materialize


def count_support(
    baskets: DataFrame,
    itemsets: DataFrame,
    min_count: int = 0,
    weight: str | None = None,
) -> DataFrame:
    """Count the baskets containing each itemset as ``freq``, dropping rows below ``min_count``."""
    weights = {"freq": F.col(weight)} if weight else {}
    counts = SetMatcher(itemsets.drop("freq")).count(baskets, **weights)
    return counts.filter(F.col("freq") >= min_count)


def get_exact_counts(
    baskets: DataFrame, itemsets: DataFrame, known_counts: DataFrame
) -> DataFrame:
    """Return ``items`` and ``freq``, scanning baskets only for itemsets not in ``known_counts``."""
    counts = materialize(itemsets.select("items").join(known_counts, "items", "left"))
    missing = counts.filter(F.col("freq").isNull())
    if missing.isEmpty():
        return counts
    return counts.dropna().unionByName(count_support(baskets, missing))


def get_candidate_counts(model: ItemsetModel) -> DataFrame:
    """Return exact ``freq`` and ``is_frequent`` for itemsets whose proper subsets are all frequent.

    Mining has already counted all of them, except for pairs that appear in no basket.
    """
    candidates = generate_candidates(model.itemsets, small=model.census.small or None)
    counts = candidates.join(model.counted, "items", "left").fillna(0, "freq")
    is_frequent = model.support.reached_by(F.col("freq"), F.lit(model.census.n_baskets))
    return counts.withColumn("is_frequent", is_frequent)


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal ``freq``; ``is_maximal`` means no superset at all.

    Support is anti-monotone, so it is enough to check supersets with one more item.
    """
    supersets = _explode_subsets(itemsets).groupBy(F.col("subset").alias("items"))
    max_superset_counts = supersets.agg(F.max("freq").alias("superset_freq"))
    return (
        itemsets.join(max_superset_counts, "items", "left")
        .filter(~F.col("superset_freq").eqNullSafe(F.col("freq")))
        .select(*itemsets.columns, F.col("superset_freq").isNull().alias("is_maximal"))
    )


def audit_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return each inconsistent itemset and ``subset``, with the violation in ``problem``.

    A missing subset silently drops a rule; a count above a subset's gives a confidence above 1.
    """
    subsets = itemsets.select(
        F.col("items").alias("subset"), F.col("freq").alias("subset_freq")
    )
    problem = F.when(F.col("subset_freq").isNull(), "missing_subset").when(
        F.col("freq") > F.col("subset_freq"), "count_above_subset"
    )
    joined = _explode_subsets(itemsets).join(subsets, "subset", "left")
    return joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def compute_outlier_scores(
    baskets: DataFrame, itemsets: DataFrame, key_col: str
) -> DataFrame:
    """Return each basket's itemset count (``n_sets``) and their share of total support (``score``).

    Baskets with common patterns score high and outliers score low (He et al., 2005).
    """
    total_freq = itemsets.agg(F.sum("freq")).first()[0] or 1
    # The empty itemset matches every basket, so baskets with no other match still get a row.
    empty_itemset = (
        itemsets.sparkSession.range(1)
        .select(empty_item_array(), F.lit(0))
        .toDF("items", "freq")
    )
    matcher = SetMatcher(itemsets.select("items", "freq").unionByName(empty_itemset))
    return matcher.aggregate(baskets, [key_col], [], {"mass": ("sum", "freq")}).select(
        key_col,
        (F.col("n_matches") - 1).alias("n_sets"),
        (F.col("mass") / total_freq).alias("score"),
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "subset", F.explode("items")
    )
    return exploded.withColumn("subset", F.array_remove("items", F.col("subset")))
