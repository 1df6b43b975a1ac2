"""Queries for profiling input data and preprocessing baskets for mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import baskets, dictionary, quality, support
from basketloom.operators.evaluation import compute_size_quantiles
from basketloom.plans.scans import ScanIngest
from basketloom.queries import common
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources.inputs import read_line_table, read_table, table_path
from basketloom.sources.tables import publish_parquet

LINE_SOURCES = {"transactions": "transaction_lines", "users": "user_lines"}
SIZE_QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def tokenize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user line into one row per token, with its original position."""
    tokens = F.posexplode("items").alias("token_no", "token")
    return common.users(spark, data_dir).select("user_id", tokens)


def validate_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged lines to a review table and return line counts by source and issue."""
    flagged = quality.flag_lines(_load_all_lines(spark, data_dir))
    review_table = publish_parquet(flagged, new_scratch_path(spark, "review"))
    return quality.summarize_issues(review_table, list(LINE_SOURCES))


def basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size quantiles for both inputs to help estimate mining and matching cost."""
    tokenized = baskets.tokenize_baskets(_load_all_lines(spark, data_dir))
    quantiles = compute_size_quantiles(tokenized, "source", SIZE_QUANTILES_PER_MILLE)
    return quantiles.select("source", "per_mille", "size_estimate", "n_lines")


def ingest_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store or quarantine scans and return distinct and raw counts by upload day and status."""
    job = ScanIngest(spark, new_scratch_path(spark, "scans"))
    return job.load(
        table_path(data_dir, "basket_scans"), common.load_catalog(spark, data_dir)
    )


def support_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and the minimum count required by the default support."""
    return support.support_threshold(read_table(spark, data_dir, "transaction_lines"))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose occurrence count meets the default minimum support."""
    return support.frequent_items(common.transactions(spark, data_dir))


def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent items with their counts, ranked by descending frequency."""
    return dictionary.rank_items(frequent_items(spark, data_dir))


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction as the ranks of its frequent items, in ascending order."""
    ranks = rank_items(spark, data_dir)
    encoded = dictionary.encode_baskets(common.transactions(spark, data_dir), ranks)
    return encoded.select(
        "txn_id", common.format_array("items", "ranks"), F.size("items").alias("size")
    )


def compact_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce transactions to distinct weighted baskets of two or more frequent items."""
    return common.format_itemsets(_build_weighted_baskets(spark, data_dir), "weight")


def item_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index and return posting list size and weights per frequent item."""
    postings = baskets.build_item_postings(_build_weighted_baskets(spark, data_dir))
    return (
        publish_parquet(postings, new_scratch_path(spark, "postings"))
        .groupBy("item")
        .agg(
            F.count("*").alias("n_baskets"),
            F.sum("weight").alias("total_weight"),
            F.max("weight").alias("max_weight"),
        )
    )


def _build_weighted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = common.transactions(spark, data_dir).select("items")
    filtered_baskets = dictionary.filter_items(
        transactions, frequent_items(spark, data_dir)
    )
    return baskets.compact_baskets(filtered_baskets)


def _load_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions, users = (
        read_line_table(spark, data_dir, table)
        .toDF("id", "line")
        .withColumn("source", F.lit(source))
        for source, table in LINE_SOURCES.items()
    )
    return transactions.unionByName(users)
