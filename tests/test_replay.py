from datetime import date, datetime

import pytest

from basketloom.operators import replay
from basketloom.operators.support import Support
from tests.costs import checkpoints, rows_shuffled
from tests.helpers import assert_rows_equal, create_df, plan_of

SCHEMA = "scan_id long, basket_id long, item string, scanned_at timestamp_ntz"
JANUARY = datetime(2025, 1, 31, 23)
FEBRUARY = datetime(2025, 2, 1, 1)


def test_short_baskets_are_shuffled_once(spark):
    scans = [
        (n, n // 2, "ab"[n % 2], JANUARY if n < 20 else FEBRUARY) for n in range(30)
    ]
    with checkpoints(spark, lambda source_df, _: plan_of(source_df)) as plans:
        result_df = replay.replay_suggestions(
            create_df(spark, scans, SCHEMA), Support(0.5)
        )

    aggregation_plan = next(
        plan for plan in plans if "collect_list(struct(scan_id" in plan
    )
    assert aggregation_plan.partition("== Initial Plan ==")[0].count("Exchange") == 1
    assert_rows_equal(result_df, [(date(2025, 2, 1), "b", 5, 5, 5)])


def test_long_basket_is_deduplicated_before_aggregation(spark):
    n_scans = 3 * replay.SHORT_BASKET_SCANS
    scans_df = spark.range(n_scans).selectExpr(
        "id as scan_id",
        "1L as basket_id",
        "string(id % 3) as item",
        "date'2025-01-31' scanned_at",
    )
    baskets_df = replay._collect_items_in_scan_order(scans_df)
    assert_rows_equal(baskets_df.checkpoint(), [(1, ["0", "1", "2"], date(2025, 1, 1))])
    assert 0 < rows_shuffled(baskets_df, None) < 100


@pytest.mark.parametrize("short", [0, 3, 100])
def test_scan_order_with_nulls_and_duplicates(spark, either_join, monkeypatch, short):
    monkeypatch.setattr(replay, "SHORT_BASKET_SCANS", short)
    scans = [
        *[(5, 1, "a", JANUARY), (3, 1, "b", FEBRUARY), (2, 1, "a", FEBRUARY)] * 2,
        *[(1, 1, "b", None), (0, 1, None, JANUARY), (4, None, "c", JANUARY)],
        *[(7, 2, "b", FEBRUARY), (7, 2, "", FEBRUARY), (6, 2, None, JANUARY)],
        *[(None, 3, "a", FEBRUARY), (9, 3, "a", FEBRUARY), (8, 3, "b", FEBRUARY)],
        *[(None, 3, "c", FEBRUARY), (10, 4, None, JANUARY)],
    ]
    expected = [
        (1, ["a", "b"], date(2025, 1, 1)),
        (2, ["", "b"], date(2025, 2, 1)),
        (3, ["c", "b", "a"], date(2025, 2, 1)),
    ]
    assert_rows_equal(
        replay._collect_items_in_scan_order(create_df(spark, scans, SCHEMA)), expected
    )


def test_empty_input_returns_no_suggestions(spark):
    assert_rows_equal(
        replay.replay_suggestions(create_df(spark, [], SCHEMA), Support(0.5)), []
    )
