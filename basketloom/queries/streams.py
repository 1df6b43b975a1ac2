"""Queries that backfill the streaming jobs from stored tables and return their final output."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from basketloom.queries import common
from basketloom.runtime.workspace import new_scratch_path
from basketloom.streaming.answers import (
    BasketSuggestionsJob,
    RecommendJob,
    RefreshingRecommendJob,
)
from basketloom.streaming.backfill import backfill, ingest_batches, split_into_batches
from basketloom.streaming.counts import DailyItemCountsJob, ShopperItemsJob
from basketloom.streaming.models import FrequentItemsetsJob, HeavyItemsJob
from basketloom.streaming.windows import SlidingPairsJob, WatchedSupportJob


def stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an item for each incoming user basket using the saved model."""
    job = RecommendJob(
        spark,
        new_scratch_path(spark, "answers"),
        common.load_saved_rules(spark, data_dir),
    )
    return backfill(job, data_dir, "user_lines")


def stream_recommend_with_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items from a continually refreshed model, recording the model version used."""
    mining_job = FrequentItemsetsJob(spark, new_scratch_path(spark, "itemsets"))
    recommend_job = RefreshingRecommendJob(
        spark, new_scratch_path(spark, "answers"), mining_job.output
    )
    for transaction_batch, user_batch in zip_longest(
        split_into_batches(spark, data_dir, "transaction_lines"),
        split_into_batches(spark, data_dir, "user_lines"),
    ):
        ingest_batches(mining_job, transaction_lines=transaction_batch)
        ingest_batches(recommend_job, user_lines=user_batch)
    return recommend_job.result()


def stream_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact frequent itemsets over the transaction stream."""
    job = FrequentItemsetsJob(spark, new_scratch_path(spark, "itemsets"))
    return common.format_itemsets(backfill(job, data_dir, "transaction_lines"), "freq")


def stream_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (at least 0.2% of all tokens) using a fixed number of counters."""
    job = HeavyItemsJob(spark, new_scratch_path(spark, "heavy-items"))
    return backfill(job, data_dir, "transaction_lines")


def stream_daily_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late scans per day and item, handling duplicate and late deliveries."""
    job = DailyItemCountsJob(spark, new_scratch_path(spark, "daily-items"))
    return backfill(job, data_dir, "basket_scans")


def stream_basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each till basket's next-item suggestion from the saved model as its scans arrive."""
    rules = common.load_saved_rules(spark, data_dir)
    job = BasketSuggestionsJob(spark, new_scratch_path(spark, "suggestions"), rules)
    return backfill(job, data_dir, "basket_scans")


def stream_sliding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent item pairs in four-week windows that slide by one week."""
    job = SlidingPairsJob(
        spark, new_scratch_path(spark, "sliding-pairs"), common.TILL_SUPPORT
    )
    return backfill(job, data_dir, "basket_scans")


def stream_watched_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly support of each watched itemset across the till baskets."""
    watched_itemsets = common.load_watched_itemsets(spark, data_dir)
    job = WatchedSupportJob(spark, new_scratch_path(spark, "watched"), watched_itemsets)
    return backfill(job, data_dir, "basket_scans")


def stream_shopper_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scan and checkout streams to aggregate purchases per shopper and item."""
    job = ShopperItemsJob(spark, new_scratch_path(spark, "shopper-items"))
    return backfill(job, data_dir, "basket_scans", "basket_checkouts")
