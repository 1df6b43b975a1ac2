"""Generate recommendations for baskets from association rules.

A rule matches a basket that contains its entire antecedent but not its consequent. Confidences are
never summed: the highest-priority matching rule determines the recommendation.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.ratios import ratio_at_least
from basketloom.functions.sets import empty_item_array
from basketloom.functions.tokens import item_sort_keys
from basketloom.operators.containment import SetMatcher
from basketloom.operators.dictionary import filter_items
from basketloom.operators.rules import kept_rules, rule_priority
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import carry_over, materialize

NO_ANSWER = "0"


class Recommender:
    """Prepare rules once and match them against any number of basket DataFrames.

    In every method, ``key`` lists the columns that identify a basket; they are kept in the output.
    """

    def __init__(
        self, rules: DataFrame, by: Sequence[str] = (), marker: str | None = NO_ANSWER
    ) -> None:
        rules = rules.select(
            *by,
            "antecedent",
            "consequent",
            "confidence",
            F.size("antecedent").alias("length"),
        )
        self._matcher = SetMatcher(
            rules, "antecedent", "consequent", by, rule_priority()
        )
        self._marker = marker

    def best_rule(self, baskets: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``antecedent``, ``consequent`` and ``confidence`` of each basket's best rule.

        All three are null if no rule matches.
        """
        return self._matcher.first(
            baskets, key, ["antecedent", "consequent", "confidence"]
        )

    def best_item(self, baskets: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each basket's best ``consequent`` and ``confidence``, or nulls if unmatched."""
        return self._matcher.first(baskets, key, ["consequent", "confidence"])

    def recommend(self, baskets: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each basket's ``recommendation`` and ``confidence``.

        Unmatched baskets get ``marker`` as the recommendation and a null confidence.
        """
        return _fill_missing_recommendations(
            self.best_item(baskets, key), key, self._marker
        )

    def match_rules(self, baskets: DataFrame, key: Sequence[str]) -> DataFrame:
        """Aggregate the matching rules per basket and ``consequent``.

        Returns ``n_rules``, ``best_confidence`` and the maximum antecedent length, ``longest``.
        """
        measures = {
            "best_confidence": ("max", "confidence"),
            "longest": ("max", "length"),
        }
        matches = self._matcher.aggregate(baskets, key, ["consequent"], measures)
        return matches.withColumnRenamed("n_matches", "n_rules")

    def top_items(self, baskets: DataFrame, key: Sequence[str], n: int) -> DataFrame:
        """Return each basket's top ``n`` items: 1-based ``place``, ``item`` and ``confidence``."""
        items = self.match_rules(baskets, key).select(
            *key,
            F.col("consequent").alias("item"),
            F.col("best_confidence").alias("confidence"),
        )
        window = Window.partitionBy(*key).orderBy(
            F.desc("confidence"), *item_sort_keys("item")
        )
        ranked = items.withColumn("place", F.row_number().over(window))
        return ranked.filter(F.col("place") <= n).select(
            *key, "place", "item", "confidence"
        )


def recommend(
    users: DataFrame,
    itemsets: DataFrame,
    key: Sequence[str] = ("user_id",),
    marker: str = NO_ANSWER,
) -> DataFrame:
    """Derive and prune rules from ``itemsets``, then return one recommendation per user basket."""
    return Recommender(kept_rules(itemsets), marker=marker).recommend(users, key)


def find_cold_start_users(
    users: DataFrame, dictionary: DataFrame, marker: str = NO_ANSWER
) -> DataFrame:
    """Return users with no items in the dictionary, with ``recommendation`` set to ``marker``."""
    cold_start_users = filter_items(users, dictionary).filter(F.size("items") == 0)
    return cold_start_users.drop("items").withColumn("recommendation", F.lit(marker))


def count_distinct_user_baskets(user_baskets: DataFrame) -> DataFrame:
    """Count users (``n_users``) per distinct non-empty ``items`` set in the filtered baskets."""
    return (
        user_baskets.filter(F.size("items") > 0)
        .groupBy("items")
        .agg(F.count("*").alias("n_users"))
    )


def expand_recommendations(
    user_baskets: DataFrame,
    best_rules: DataFrame,
    key: Sequence[str] = ("user_id",),
    marker: str = NO_ANSWER,
) -> DataFrame:
    """Join the best rule for each distinct filtered basket back to all users with that basket."""
    matches = materialize(
        best_rules.select("items", "consequent", "confidence").dropna()
    )
    return _fill_missing_recommendations(
        lookup_join(user_baskets, matches, ["items"], "left"), key, marker
    )


def build_best_seller_rules(frequent_items: DataFrame) -> DataFrame:
    """Build one rule per frequent item, scored by its count and matching any basket without it."""
    return frequent_items.select(
        empty_item_array().alias("antecedent"),
        F.col("item").alias("consequent"),
        F.col("freq").cast("double").alias("confidence"),
    )


def recommend_available(
    users: DataFrame,
    rules: DataFrame,
    frequent_items: DataFrame,
    available_items: DataFrame,
    key: Sequence[str] = ("user_id",),
    marker: str = NO_ANSWER,
) -> DataFrame:
    """Recommend only ``available_items``, falling back to best sellers if no rule matches.

    ``source`` is 'rule', 'popular' for the fallback, or 'none' if there is no recommendation.
    """
    fallback_rules = build_best_seller_rules(frequent_items)
    candidate_rules = (
        rules.select(*fallback_rules.columns, F.lit("rule").alias("source"))
        .unionByName(fallback_rules.withColumn("source", F.lit("popular")))
        .join(
            available_items.select(F.col("item").alias("consequent")),
            "consequent",
            "left_semi",
        )
    )
    sort_keys = [F.col("source") != "rule", *rule_priority()]
    matcher = SetMatcher(candidate_rules, "antecedent", "consequent", order=sort_keys)
    return matcher.first(users, key, ["consequent", "source"]).select(
        *key,
        F.coalesce("consequent", F.lit(marker)).alias("recommendation"),
        F.coalesce("source", F.lit("none")).alias("source"),
    )


def complete_baskets(
    users: DataFrame,
    rules: DataFrame,
    min_confidence: float,
    key: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Apply rules that meet ``min_confidence`` until the baskets reach a fixed point.

    Returns each added ``item`` with its ``round_no``. Only baskets that gained items in the
    previous iteration are matched again.
    """
    confident_rules = rules.filter(
        ratio_at_least("freq", "antecedent_freq", min_confidence)
    )
    matcher = SetMatcher(
        confident_rules.select("antecedent", "consequent"), "antecedent", "consequent"
    )
    frontier, additions = users, []
    for round_no in count(1):
        matches = matcher.aggregate(frontier, key, ["consequent"], {})
        added = matches.groupBy(*key).agg(F.collect_list("consequent").alias("added"))
        updated = carry_over(
            frontier.select(*key, "items").join(added.hint("merge"), list(key))
        )
        additions.append(
            updated.select(
                *key,
                F.explode("added").alias("item"),
                F.lit(round_no).alias("round_no"),
            )
        )
        if updated.isEmpty():
            return reduce(DataFrame.unionByName, additions)
        frontier = updated.withColumn("items", F.concat("items", "added"))


def find_bundle_audiences(
    users: DataFrame, bundles: DataFrame, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Find users missing exactly one item of a bundle, with ``watch_id`` and ``missing_item``."""
    members = bundles.filter(F.size("items") > 1).withColumn(
        "missing_item", F.explode("items")
    )
    required_items = F.array_remove("items", F.col("missing_item")).alias("held")
    matcher = SetMatcher(
        members.select("watch_id", "missing_item", required_items),
        "held",
        "missing_item",
    )
    return matcher.aggregate(users, key, ["watch_id", "missing_item"], {}).drop(
        "n_matches"
    )


def _fill_missing_recommendations(
    best_rules: DataFrame, key: Sequence[str], marker: str | None
) -> DataFrame:
    recommendation = F.coalesce("consequent", F.lit(marker)).alias("recommendation")
    return best_rules.select(*key, recommendation, "confidence")
