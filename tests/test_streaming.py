"""Test that streaming jobs produce the same result regardless of arrival order or failure point."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketloom.queries import common
from basketloom.sources.batch_folders import BatchTable
from basketloom.sources.inputs import SCHEMAS, read_table
from basketloom.streaming.answers import (
    BasketSuggestionsJob,
    RecommendJob,
    RefreshingRecommendJob,
)
from basketloom.streaming.backfill import ingest_batches, read_input_stream
from basketloom.streaming.counts import DailyItemCountsJob, ShopperItemsJob
from basketloom.streaming.models import FrequentItemsetsJob, HeavyItemsJob
from basketloom.streaming.windows import SlidingPairsJob, WatchedSupportJob
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    collect_itemset_counts,
    create_df,
    collect_rows,
)


def run_with_a_crash(job, data_dir, *tables):
    """Ingest two out-of-order batches, crash just after the second is written, then restart."""
    batches = [{}, {}]
    for table in tables:
        df = read_table(job.spark, data_dir, table)
        for batch_index, batch in enumerate(batches):
            batch[table] = df.filter(F.col("_metadata.row_index") % 2 == batch_index)
    ingest_batches(job, **batches[0])

    commit_method_name = "append" if isinstance(job.output, BatchTable) else "_commit"
    commit = getattr(job.output, commit_method_name)

    def commit_and_crash(*args):
        commit(*args)
        raise SimulatedCrash

    with (
        patch.object(job.output, commit_method_name, commit_and_crash),
        pytest.raises(StreamingQueryException),
    ):
        ingest_batches(job, **batches[1])
    ingest_batches(job, **dict.fromkeys(tables))
    assert job.output.version == 2
    return job.result()


def test_recommend_job_recovers_from_crash(spark, awkward, tmp_path):
    job = RecommendJob(
        spark, str(tmp_path), common.load_saved_rules(spark, awkward.folder)
    )
    assert_rows_equal(
        run_with_a_crash(job, awkward.folder, "user_lines"), awkward.stream_recommend()
    )


def test_basket_suggestions_job_recovers_from_crash(spark, awkward, tmp_path):
    job = BasketSuggestionsJob(
        spark, str(tmp_path), common.load_saved_rules(spark, awkward.folder)
    )
    result_df = run_with_a_crash(job, awkward.folder, "basket_scans")
    assert_rows_equal(result_df, awkward.stream_basket_suggestions())


def test_frequent_itemsets_job_recovers_from_crash(spark, awkward, tmp_path):
    job = FrequentItemsetsJob(spark, str(tmp_path))
    assert (
        collect_itemset_counts(
            run_with_a_crash(job, awkward.folder, "transaction_lines")
        )
        == awkward.model
    )


def test_daily_item_counts_job_recovers_from_crash(spark, awkward, tmp_path):
    job = DailyItemCountsJob(spark, str(tmp_path))
    result_df = run_with_a_crash(job, awkward.folder, "basket_scans")
    assert_rows_equal(result_df, awkward.stream_daily_item_counts())


def test_sliding_pairs_job_recovers_from_crash(spark, awkward, tmp_path):
    job = SlidingPairsJob(spark, str(tmp_path), common.TILL_SUPPORT)
    result_df = run_with_a_crash(job, awkward.folder, "basket_scans")
    assert_rows_equal(result_df, awkward.stream_sliding_pairs())


def test_watched_support_job_recovers_from_crash(spark, awkward, tmp_path):
    job = WatchedSupportJob(
        spark, str(tmp_path), common.load_watched_itemsets(spark, awkward.folder)
    )
    result_df = run_with_a_crash(job, awkward.folder, "basket_scans")
    assert_rows_equal(result_df, awkward.stream_watched_support())


def test_shopper_items_job_recovers_from_crash(spark, awkward, tmp_path):
    job = ShopperItemsJob(spark, str(tmp_path))
    result_df = run_with_a_crash(
        job, awkward.folder, "basket_scans", "basket_checkouts"
    )
    assert_rows_equal(result_df, awkward.stream_shopper_items())

    paid_basket_ids = {(row.basket_id,) for row in awkward.table("basket_checkouts")}
    assert_rows_equal(job.paid.read().select("basket_id"), paid_basket_ids)
    assert paid_basket_ids.isdisjoint(
        collect_rows(job.waiting.read().select("basket_id"))
    )


def test_upserting_few_shoppers_rewrites_small_fraction_of_table(spark, tmp_path):
    job = ShopperItemsJob(spark, str(tmp_path))
    noon = datetime(2025, 1, 13, 12)

    def ingest_and_measure_bytes(shoppers, first_basket):
        visits = list(enumerate(shoppers, first_basket))
        scans = [(basket, basket, 1, "tea", 1, 100, noon, noon) for basket, _ in visits]
        tables = {
            "basket_scans": scans,
            "basket_checkouts": [(*visit, noon) for visit in visits],
        }
        ingest_batches(
            job,
            **{
                name: create_df(spark, rows, SCHEMAS[name])
                for name, rows in tables.items()
            },
        )
        return sum(file.stat().st_size for file in tmp_path.glob("output/**/*.parquet"))

    table_bytes = ingest_and_measure_bytes(range(0, 100_000, 10), first_basket=0)
    rewritten_bytes = (
        ingest_and_measure_bytes([10, 50_000, 99_990], first_basket=10_000)
        - table_bytes
    )
    assert rewritten_bytes < 0.04 * table_bytes
    assert_rows_equal(job.result().groupBy("n_baskets").count(), [(1, 9_997), (2, 3)])


def test_week_is_removed_when_late_scan_moves_its_only_basket(spark, tmp_path):
    watched_df = create_df(
        spark, [(1, ["a", "b"])], "watch_id long, items array<string>"
    )
    job = WatchedSupportJob(spark, str(tmp_path), watched_df)
    for scan_id, item, ts in [
        (2, "a", datetime(2025, 1, 13)),
        (1, "b", datetime(2025, 1, 12)),
    ]:
        scan = (scan_id, 7, 1, item, 1, 100, ts, ts)
        ingest_batches(
            job, basket_scans=create_df(spark, [scan], SCHEMAS["basket_scans"])
        )
    assert_rows_equal(job.result(), [(1, date(2025, 1, 6), 1, 1.0)])


def test_heavy_hitter_summary_size_is_bounded(spark, tmp_path):
    job = HeavyItemsJob(spark, str(tmp_path), min_share=0.3, capacity=10)
    for start in (0, 500):
        lines = [(n, f"hot once{n} twice{n // 2}") for n in range(start, start + 500)]
        ingest_batches(
            job, transaction_lines=create_df(spark, lines, "txn_id long, line string")
        )
        assert job.output.read().count() <= 11

    ((item, estimate, total),) = job.result().collect()
    assert (item, total) == ("hot", 3_000) and 700 <= estimate <= 1_000


def test_running_job_loads_each_new_model_version(spark, tmp_path):
    mining_job = FrequentItemsetsJob(spark, f"{tmp_path}/miner", support=0.5)
    recommend_job = RefreshingRecommendJob(
        spark, f"{tmp_path}/answerer", mining_job.output
    )
    jobs = {"transaction_lines": mining_job, "user_lines": recommend_job}
    queries = {}
    for table, job in jobs.items():
        (tmp_path / table).mkdir()
        stream_df = read_input_stream(spark, f"{tmp_path}/{table}", table)
        queries[table] = job.start(stream_df, every="500 milliseconds")

    def append_and_wait(table, rows):
        output = jobs[table].output
        previous_version = output.version
        lines_df = create_df(spark, rows, SCHEMAS[table]).coalesce(1)
        lines_df.write.mode("append").parquet(f"{tmp_path}/{table}")
        # Wait twice: a trigger that started before the file was written can end the first wait early.
        for _ in range(2):
            queries[table].processAllAvailable()
        assert output.version == previous_version + 1

    try:
        append_and_wait("user_lines", [(1, "a")])
        append_and_wait("transaction_lines", [(1, "a b")])
        append_and_wait("user_lines", [(2, "a")])
        append_and_wait("transaction_lines", [(2, "a c"), (3, "a c"), (4, "a c")])
        append_and_wait("user_lines", [(3, "a")])
    finally:
        for query in queries.values():
            query.stop()
    expected = [(1, "0", None, 0, None), (2, "b", 1.0, 1, 1), (3, "c", 0.75, 2, 4)]
    assert_rows_equal(recommend_job.result(), expected)
