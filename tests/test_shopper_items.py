from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from basketloom.sources.inputs import SCHEMAS
from basketloom.streaming.backfill import ingest_batches
from basketloom.streaming.counts import ShopperItemsJob
from tests.costs import checkpoints, rows_stored
from tests.helpers import SimulatedCrash, assert_rows_equal, create_df, plan_of

NOON = datetime(2025, 1, 13, 12)
DAY = date(2025, 1, 13)


def send_batch(job, scans, checkouts):
    """Ingest a batch of (basket, item, timestamp) scans and (basket, shopper, timestamp) checkouts."""
    scans = [
        (n, basket, 1, item, 1, 100, ts, NOON)
        for n, (basket, item, ts) in enumerate(scans)
    ]
    tables = {"basket_scans": scans, "basket_checkouts": checkouts}
    ingest_batches(
        job,
        **{
            name: create_df(job.spark, rows, SCHEMAS[name])
            for name, rows in tables.items()
        },
    )


def test_batch_checkpoints_matches_per_basket_not_per_scan(
    spark, no_broadcasts, tmp_path
):
    job = ShopperItemsJob(spark, str(tmp_path))
    noon = datetime(2025, 1, 13, 12)
    scans = [(n, n // 50, 1, f"item{n % 50}", 1, 100, noon, noon) for n in range(1_000)]
    checkouts = [(basket, basket % 10, noon) for basket in range(20)]

    def ingest_tables(**tables):
        ingest_batches(
            job,
            **{
                name: create_df(spark, rows, SCHEMAS[name])
                for name, rows in tables.items()
            },
        )

    with checkpoints(spark, rows_stored) as row_counts:
        ingest_tables(basket_scans=scans, basket_checkouts=checkouts[1:])
    assert 0 < sum(row_counts) < 200

    ingest_tables(basket_scans=scans[:100], basket_checkouts=checkouts[:1])
    expected = [(n // 50, f"item{n % 50}", 2, date(2025, 1, 13)) for n in range(500)]
    assert_rows_equal(job.result(), expected)
    assert job.waiting.read().isEmpty()


def test_batch_looks_up_paid_baskets_in_one_table_scan(spark, either_join, tmp_path):
    job = ShopperItemsJob(spark, str(tmp_path))
    send_batch(job, [(1, "tea", NOON), (2, "tea", NOON)], [(1, 7, NOON)])

    def count_table_scans(source_df, _):
        final_plan = plan_of(source_df).partition("== Initial Plan ==")[0]
        return sum(
            "FileScan" in line and "partition#" in line
            for line in final_plan.splitlines()
        )

    with checkpoints(spark, count_table_scans) as table_scan_counts:
        send_batch(job, [(1, "jam", NOON), (3, "tea", NOON)], [(2, 7, NOON)])
    assert table_scan_counts[0] == 1
    assert len(table_scan_counts) == 3
    assert_rows_equal(job.result(), [(7, "tea", 2, DAY), (7, "jam", 1, DAY)])


def test_handles_nulls_duplicates_and_empty_batches(spark, either_join, tmp_path):
    job = ShopperItemsJob(spark, str(tmp_path))
    scans = [(basket, "tea", NOON) for basket in (1, 2, 3, 4, 5)] * 2
    scans += [(None, "tea", NOON), (1, None, NOON), (1, "jam", None), (1, "", NOON)]
    checkouts = [
        (1, 6, NOON),
        (1, 7, NOON),
        (2, None, NOON),
        (3, 7, None),
        (4, None, None),
    ]
    send_batch(job, scans, checkouts)
    send_batch(job, [], [])
    send_batch(job, scans, [(basket, 8, NOON) for basket in (1, 2, 3, 4)])

    assert_rows_equal(job.result(), [(7, "tea", 1, DAY), (7, "", 1, DAY)])
    assert_rows_equal(job.waiting.read(), [(5, "tea", NOON)])


@pytest.mark.parametrize("table", ["paid", "waiting"])
def test_scans_are_counted_exactly_once_after_crash_between_upserts(
    spark, tmp_path, table
):
    job = ShopperItemsJob(spark, str(tmp_path))
    send_batch(job, [(1, "tea", NOON)], [])
    with (
        patch.object(getattr(job, table), "upsert", side_effect=SimulatedCrash),
        pytest.raises(StreamingQueryException),
    ):
        send_batch(job, [(2, "tea", NOON)], [(1, 7, NOON)])
    send_batch(job, [(1, "tea", NOON)], [(2, 7, NOON)])

    assert_rows_equal(job.result(), [(7, "tea", 2, DAY)])
    assert job.waiting.read().isEmpty()
