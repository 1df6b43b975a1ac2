"""Test that overlapping sliding windows reuse weekly counts and still produce exact results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, count

from basketloom import Support
from basketloom.sources.inputs import SCHEMAS
from basketloom.streaming.backfill import ingest_batches
from basketloom.streaming.windows import SlidingPairsJob
from tests.costs import baskets_counted
from tests.helpers import assert_rows_equal, create_df

MONDAY = datetime(2025, 1, 6)
MIN_COUNT = 5
SCAN_IDS = count()


def send_baskets(job, baskets):
    """Expand (basket_id, week, items) tuples into scans and ingest them as one batch."""
    scans = [
        (
            next(SCAN_IDS),
            basket_id,
            1,
            item,
            1,
            100,
            MONDAY + timedelta(weeks=week),
            MONDAY,
        )
        for basket_id, week, items in baskets
        for item in items
    ]
    ingest_batches(
        job, basket_scans=create_df(job.spark, scans, SCHEMAS["basket_scans"])
    )


def expected_window_pairs(baskets):
    earliest_weeks = {}
    items_by_basket = defaultdict(set)
    windows = defaultdict(list)
    for basket_id, week, items in baskets:
        earliest_weeks[basket_id] = min(week, earliest_weeks.get(basket_id, week))
        items_by_basket[basket_id].update(items)
    for basket_id, week in earliest_weeks.items():
        for start in range(week - 3, week + 1):
            windows[MONDAY.date() + timedelta(weeks=start)].append(
                sorted(items_by_basket[basket_id])
            )
    return [
        (start, *pair, freq, len(window_baskets))
        for start, window_baskets in windows.items()
        for pair, freq in Counter(
            pair for items in window_baskets for pair in combinations(items, 2)
        ).items()
        if freq >= MIN_COUNT
    ]


def test_basket_is_matched_once_across_overlapping_windows(spark, tmp_path):
    job = SlidingPairsJob(spark, str(tmp_path), Support(floor=MIN_COUNT))
    first_batch = [(n, n % 4, "ab") for n in range(40)]
    second_batch = [(n, 3 if n < 50 else 9, "ab") for n in range(40, 60)]
    for batch in (first_batch, second_batch):
        with baskets_counted() as basket_counts:
            send_baskets(job, batch)
        assert sum(basket_counts) == len(batch)
    assert_rows_equal(job.result(), expected_window_pairs(first_batch + second_batch))


def test_overlapping_windows_track_different_pairs(spark, either_join, tmp_path):
    job = SlidingPairsJob(spark, str(tmp_path), Support(floor=MIN_COUNT))
    first_batch = [(n, 0, "ab") for n in range(5)] + [
        (n, 3, "abcd") for n in range(5, 8)
    ]
    first_batch += [(n, 5, "cd") for n in range(8, 13)]
    send_baskets(job, first_batch)
    assert_rows_equal(job.result(), expected_window_pairs(first_batch))

    # Late scans add items to two baskets, so later windows gain frequent pairs. A third basket
    # moves to an earlier week, so one window loses a pair.
    late_batch = [(8, 5, "ab"), (9, 5, "ab"), (10, 1, "c")]
    send_baskets(job, late_batch)
    assert_rows_equal(job.result(), expected_window_pairs(first_batch + late_batch))
    send_baskets(job, late_batch)
    assert_rows_equal(job.result(), expected_window_pairs(first_batch + late_batch))
