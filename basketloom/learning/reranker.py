"""Reranking of recommended items by pick probability, learned from users' later picks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.learning.features import materialize_deterministically
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import materialize

_FEATURE_COLUMNS = ["item", "best_confidence", "n_rules", "longest"]
# Pseudo-count added to both observed and expected picks to smooth the item bias.
PRIOR_PICKS = 10


def rerank(matches: DataFrame, picks: DataFrame, held_out: Column) -> DataFrame:
    """Return ``user_id``, ``item`` and pick ``probability`` for every row of ``match_rules``.

    Fits a logistic regression on rule features and an item bias (``appeal``): the log ratio of
    observed picks to those predicted by the rules. Training uses only users who have a pick and
    for whom ``held_out`` is false. Falls back to the best confidence if there is no training data.
    """
    candidates = matches.withColumnRenamed("consequent", "item")
    examples = _build_training_examples(
        candidates, picks.dropna().filter(~held_out).distinct()
    )
    if examples.isEmpty():
        return candidates.select(
            "user_id", "item", F.col("best_confidence").alias("probability")
        )

    observed, expected = (
        F.sum(F.col("count") * F.col(c)) for c in ("label", "best_confidence")
    )
    item_bias = F.log((observed + PRIOR_PICKS) / (expected + PRIOR_PICKS)).alias(
        "appeal"
    )
    item_biases = materialize(examples.groupBy("item").agg(item_bias))
    can_broadcast = fits_broadcast(item_biases)
    features = [
        F.col("best_confidence"),
        F.log("best_confidence"),
        F.log("n_rules"),
        F.col("longest"),
        F.zeroifnull("appeal"),
    ]

    training = lookup_join(examples, item_biases, ["item"], small=can_broadcast)
    regression = LogisticRegression(weightCol="count", family="binomial", regParam=1e-4)
    model = regression.fit(
        training.withColumn("features", array_to_vector(F.array(*features)))
    )
    weighted = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    probability = F.round(1 / (1 + F.exp(-sum(weighted, model.intercept))), 6)
    scored = lookup_join(candidates, item_biases, ["item"], "left", can_broadcast)
    return scored.select("user_id", "item", probability.alias("probability"))


def _build_training_examples(candidates: DataFrame, picks: DataFrame) -> DataFrame:
    """Label candidates and aggregate identical examples across users into a ``count`` weight."""
    eligible = candidates.join(
        picks.select("user_id").distinct(), "user_id", "left_semi"
    )
    labelled = eligible.join(
        picks.withColumn("label", F.lit(1.0)), ["user_id", "item"], "left"
    )
    aggregated = (
        labelled.fillna({"label": 0.0}).groupBy(*_FEATURE_COLUMNS, "label").count()
    )
    return materialize_deterministically(aggregated, *_FEATURE_COLUMNS, "label")
