"""Build and maintain the recommendation serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.containment import SetMatcher
from basketloom.operators.recommend import NO_ANSWER
from basketloom.operators.rules import order_rules
from basketloom.operators.shrinking import serving_rules
from basketloom.runtime.workspace import materialize
from basketloom.sources.tables import KeyedTable, id_range_partition, publish_parquet


class ServedRecommendations:
    """Serving table with one row per user who has a ``recommendation``.

    ``previous_item`` and ``status`` record the row's latest change: 'inserted', 'updated', or
    'unchanged' since the last full load. Input DataFrames have ``user_id`` and ``recommendation``,
    which is null when no rule matches the user.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["user_id"], id_range_partition("user_id"))

    def fill(self, recommendations: DataFrame) -> None:
        """Overwrite the table with one model's recommendations."""
        defaults = {
            "previous_item": F.col("recommendation"),
            "status": F.lit("unchanged"),
        }
        self.table.replace(
            _drop_null_recommendations(recommendations).withColumns(defaults)
        )

    def merge(self, recommendations: DataFrame) -> None:
        """Merge a new model's recommendations in one upsert, rewriting only changed partitions."""
        target = self.table.read().select(
            "user_id", F.col("recommendation").alias("previous_item")
        )
        status = F.when(F.col("previous_item").isNull(), "inserted").otherwise(
            "updated"
        )
        changes = materialize(
            _drop_null_recommendations(recommendations)
            .join(target, "user_id", "full")
            .filter(~F.col("recommendation").eqNullSafe(F.col("previous_item")))
            .withColumn("status", status)
        )
        if not changes.isEmpty():
            is_deleted = F.col("recommendation").isNull()
            self.table.upsert(
                changes.filter(~is_deleted), delete=changes.filter(is_deleted)
            )


def serve_from_pruned_rules(
    rules: DataFrame, users: DataFrame, output_folder: str, marker: str = NO_ANSWER
) -> DataFrame:
    """Publish reachable rules as ``serving_rules`` and their recommendations as ``answers``.

    Each recommendation row has ``user_id``, ``recommendation`` and the ``serving_no`` of the first
    matching rule. Unmatched users get ``marker`` and a null ``serving_no``. Both tables are
    overwritten on each run. Returns every rule with its ``rule_no``, its ``serving_no`` (null if
    unreachable) and ``n_users``, the number of users for whom it is the first match.
    """
    ordered = materialize(
        order_rules(rules.select("antecedent", "consequent", "confidence"))
    )
    reachable = publish_parquet(
        serving_rules(ordered), f"{output_folder}/serving_rules"
    )
    matcher = SetMatcher(
        reachable, "antecedent", "consequent", order=[F.col("serving_no")]
    )
    first_matches = matcher.first(users, ["user_id"], ["consequent", "serving_no"])
    recommendation = F.coalesce("consequent", F.lit(marker)).alias("recommendation")
    recommendations = first_matches.select("user_id", recommendation, "serving_no")
    recommendations = publish_parquet(recommendations, f"{output_folder}/answers")

    user_counts = recommendations.groupBy("serving_no").agg(
        F.count("*").alias("n_users")
    )
    rule_usage = reachable.select("serving_no", "rule_no").join(
        user_counts, "serving_no", "left"
    )
    return ordered.join(rule_usage, "rule_no", "left").fillna(0, "n_users")


def _drop_null_recommendations(recommendations: DataFrame) -> DataFrame:
    return recommendations.select("user_id", "recommendation").dropna()
