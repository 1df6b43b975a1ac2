"""Model evaluation: size, coverage and recommendation accuracy."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.operators.containment import SetMatcher
from basketloom.operators.dictionary import filter_items
from basketloom.operators.itemsets import get_candidate_counts
from basketloom.operators.mining import ItemsetModel, mine
from basketloom.operators.recommend import Recommender, build_best_seller_rules
from basketloom.operators.rules import association_rules, kept_rules, prune_rules
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import materialize


def mining_summary(model: ItemsetModel) -> DataFrame:
    """Return ``n_candidates``, ``n_itemsets``, ``n_rules`` and ``n_kept`` by size (``level``)."""
    rules = association_rules(model.itemsets)
    itemset_level = F.size("items")
    rule_level = F.size("antecedent") + 1
    return _sum_by_key(
        "level",
        rules.sparkSession.range(1).select(F.lit(1).alias("level")),
        _select_indicator(model.census.items, F.lit(1).alias("level"), "n_candidates"),
        _select_indicator(
            get_candidate_counts(model), itemset_level.alias("level"), "n_candidates"
        ),
        _select_indicator(model.itemsets, itemset_level.alias("level"), "n_itemsets"),
        _select_indicator(rules, rule_level.alias("level"), "n_rules"),
        _select_indicator(prune_rules(rules), rule_level.alias("level"), "n_kept"),
    )


def support_sweep(
    baskets: DataFrame, users: DataFrame, supports: Sequence[float]
) -> DataFrame:
    """Compute minimum count, model size and user coverage per ``support`` from one mining run.

    A rule's parents are at least as frequent as the rule, so the pruning result is the same at
    every support the rule meets. A user is covered if their most frequent matching rule meets it.
    """
    model = mine(baskets, min(supports))
    rules = kept_rules(model.itemsets).select("antecedent", "consequent", "freq")
    matcher = SetMatcher(rules, "antecedent", "consequent", order=[F.desc("freq")])
    n_baskets = F.lit(model.census.n_baskets).cast("long")
    thresholds = F.array(
        *(
            F.struct(
                F.lit(support).alias("support"),
                Support(support).min_count(n_baskets).alias("min_count"),
            )
            for support in supports
        )
    )

    def count_by_threshold(
        df: DataFrame, count_col: str, *extra_aggs: Column
    ) -> DataFrame:
        frequent = df.withColumn("setting", F.explode(thresholds)).filter(
            "freq >= setting.min_count"
        )
        return frequent.groupBy("setting").agg(
            F.count("*").alias(count_col), *extra_aggs
        )

    return _sum_by_key(
        "setting",
        baskets.sparkSession.range(1).select(F.explode(thresholds).alias("setting")),
        count_by_threshold(
            model.itemsets, "n_itemsets", F.max(F.size("items")).alias("max_size")
        ),
        count_by_threshold(rules, "n_kept"),
        count_by_threshold(matcher.first(users, ["user_id"], ["freq"]), "n_answered"),
    ).select(
        "setting.support",
        n_baskets.alias("n_lines"),
        "setting.min_count",
        "n_itemsets",
        F.col("max_size").cast("int"),
        "n_kept",
        "n_answered",
    )


def evaluate_recommendations(
    users: DataFrame, picks: DataFrame, model: ItemsetModel
) -> DataFrame:
    """Count hits for the rules and a best-seller baseline, grouped by ``n_known``.

    ``n_known`` is the number of frequent items in the user's basket. Only users with a pick are
    evaluated. A hit is a recommended item that the user later picked.
    """
    # Only frequent items can be recommended, so other picks need not be collected.
    known_items = model.frequent_items.select("item", F.col("item").alias("known"))
    picks_by_user = lookup_join(picks.dropna(), known_items, ["item"], "left").groupBy(
        "user_id"
    )
    ground_truth = picks_by_user.agg(F.collect_set("known").alias("picked"))
    eval_users = filter_items(users.join(ground_truth, "user_id"), model.frequent_items)
    key_cols = ["user_id", "items", "picked"]
    predictions = Recommender(kept_rules(model.itemsets)).best_item(
        eval_users, key_cols
    )
    predictions = predictions.withColumnRenamed("consequent", "answer")
    baseline = Recommender(build_best_seller_rules(model.frequent_items))
    with_baseline = baseline.best_item(predictions, [*key_cols, "answer"])
    return with_baseline.groupBy(F.size("items").alias("n_known")).agg(
        F.count("*").alias("n_users"),
        F.count("answer").alias("n_answered"),
        F.count_if(F.array_contains("picked", F.col("answer"))).alias("n_hits"),
        F.count_if(F.array_contains("picked", F.col("consequent"))).alias(
            "n_baseline_hits"
        ),
    )


def cross_validate(
    baskets: DataFrame,
    key_col: str,
    n_folds: int = 5,
    support: Support | float = DEFAULT_SUPPORT,
) -> DataFrame:
    """Run k-fold cross-validation, counting hits on each basket's held-out last item per ``fold``.

    A basket's fold is its integer ``key_col`` modulo ``n_folds``. All models are mined in one run.
    """
    folds = F.sequence(F.lit(0), F.lit(n_folds - 1))
    test_fold = F.pmod(key_col, F.lit(n_folds)).cast("int")
    train_baskets = baskets.select(
        "items", F.explode(F.array_remove(folds, test_fold)).alias("fold")
    )
    model = mine(train_baskets, support, by=["fold"])
    rules = kept_rules(model.itemsets, by=["fold"])

    held_out_item = F.element_at("items", -1)
    test_baskets = baskets.select(
        key_col,
        test_fold.alias("fold"),
        held_out_item.alias("hidden"),
        F.array_remove("items", held_out_item).alias("items"),
    ).filter(F.size("items") > 0)
    predictions = Recommender(rules, by=["fold"]).best_item(
        test_baskets, [key_col, "fold", "hidden"]
    )
    return _sum_by_key(
        "fold",
        baskets.sparkSession.range(1).select(F.explode(folds).alias("fold")),
        model.census.totals.withColumnRenamed("n_baskets", "n_train"),
        _select_indicator(rules, F.col("fold"), "n_kept"),
        predictions.groupBy("fold").agg(
            F.count("*").alias("n_tested"),
            F.count("consequent").alias("n_answered"),
            F.count_if(F.col("consequent") == F.col("hidden")).alias("n_hits"),
        ),
    )


def pruning_effect(users: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the users whose recommendation differs between the pruned and unpruned rules."""
    rules = association_rules(itemsets)
    predictions = users
    key_cols = ["user_id", "items"]
    for prefix, rule_set in (("kept", prune_rules(rules)), ("unpruned", rules)):
        renames = {"consequent": f"{prefix}_item", "confidence": f"{prefix}_confidence"}
        predictions = (
            Recommender(rule_set)
            .best_item(predictions, key_cols)
            .withColumnsRenamed(renames)
        )
        key_cols = [*key_cols, *renames.values()]
    return predictions.filter("kept_item != unpruned_item").drop("items")


def backtest_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``n_antecedent``, ``n_both`` and ``observed_confidence``, measured on holdout baskets."""
    rule_items = F.sort_array(F.array_append("antecedent", F.col("consequent")))
    rules = rules.withColumn("whole", rule_items)
    itemsets = rules.select(
        F.explode(F.array("antecedent", "whole")).alias("items")
    ).distinct()
    counts = materialize(SetMatcher(itemsets).count(baskets))
    return (
        rules.join(counts.toDF("antecedent", "n_antecedent"), "antecedent")
        .join(counts.toDF("whole", "n_both"), "whole")
        .withColumn("observed_confidence", F.try_divide("n_both", "n_antecedent"))
        .drop("whole")
    )


def compute_size_quantiles(
    baskets: DataFrame, by: str, per_mille: Sequence[int]
) -> DataFrame:
    """Compute quantiles of the distinct item count per basket, with each group's ``n_lines``.

    Quantiles are derived from a histogram, which stays small regardless of the number of baskets.
    """
    basket_size = F.size(F.array_distinct("items")).alias("size")
    window = Window.partitionBy(by)
    histogram = (
        baskets.groupBy(by, basket_size)
        .count()
        .withColumn("n_lines", F.sum("count").over(window))
        .withColumn("n_no_larger", F.sum("count").over(window.orderBy("size")))
    )
    return (
        histogram.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(F.col("n_no_larger") * 1000 >= F.col("per_mille") * F.col("n_lines"))
        .groupBy(by, "per_mille", "n_lines")
        .agg(F.min("size").alias("size_estimate"))
    )


def _select_indicator(df: DataFrame, key_expr: Column, indicator_col: str) -> DataFrame:
    return df.select(key_expr, F.lit(1).cast("long").alias(indicator_col))


def _sum_by_key(key_col: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum all other columns by ``key_col``; missing values count as 0."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    sum_cols = [column for column in unioned.columns if column != key_col]
    return unioned.groupBy(key_col).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sum_cols)
    )
