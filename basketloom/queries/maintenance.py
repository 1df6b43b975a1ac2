"""Incremental batch updates to stored tables. Each query returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.baskets import build_dated_baskets
from basketloom.operators.recommend import Recommender
from basketloom.plans.batches import split_by_arrival
from basketloom.plans.corrections import StoredModel, TransactionStore
from basketloom.plans.daily_pairs import DailyPairCounts
from basketloom.plans.rule_history import RuleHistory
from basketloom.plans.serving import ServedRecommendations
from basketloom.queries import common
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.inputs import read_table


def merge_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the transaction store and return the updated transactions."""
    store = _create_store(spark, data_dir)
    for changes in split_by_arrival(
        read_table(spark, data_dir, "transaction_changes"), "change_id"
    ):
        store.apply(changes)
    return store.read()


def update_itemsets_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets added, dropped or retained after the change feed, with old and new counts."""
    store = _create_store(spark, data_dir)
    model = StoredModel(store, new_scratch_path(spark, "model"))
    model.refresh()
    store.apply(read_table(spark, data_dir, "transaction_changes"))
    return model.refresh_and_compare().withColumn("items", common.format_array("items"))


def upsert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new model's recommendations into a serving table initialized from the saved model."""
    users = common.users(spark, data_dir)
    saved_recommendations, new_recommendations = (
        Recommender(rules, marker=None).recommend(users, ["user_id"])
        for rules in (
            common.load_saved_rules(spark, data_dir),
            common.mine_default_rules(spark, data_dir),
        )
    )
    store = ServedRecommendations(spark, new_scratch_path(spark, "served"))
    store.fill(saved_recommendations)
    store.merge(new_recommendations)
    return store.table.read()


def upsert_daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scans in arrival order and return daily counts of pairs in at least two baskets."""
    job = DailyPairCounts(spark, new_scratch_path(spark, "daily-pairs"))
    for batch_id, scans in enumerate(
        split_by_arrival(common.scans(spark, data_dir), "uploaded_at")
    ):
        job.load(scans, batch_id)
    return job.counts.read()


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive months when each item-to-item rule had confidence >= 0.5."""
    history = RuleHistory(spark, new_scratch_path(spark, "rule-history"))
    baskets = build_dated_baskets(common.scans(spark, data_dir))
    history.merge_baskets(baskets, common.TILL_SUPPORT, min_confidence=0.5)
    return history.read()


def _create_store(spark: SparkSession, data_dir: str) -> TransactionStore:
    store = TransactionStore(spark, new_scratch_path(spark, "transactions"))
    store.start(read_table(spark, data_dir, "transaction_lines"))
    return store
