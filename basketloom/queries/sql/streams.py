"""Reference SQL that computes each streaming job's expected final output as a batch query."""

from basketloom.queries.sql import itemsets
from basketloom.queries.sql.common import (
    PAIRS,
    SAVED_RULES,
    TILL_BASKETS,
    TILL_THRESHOLD,
    USERS,
    WATCHED,
    WEEK,
    answers,
    dated_baskets_cte,
    dictionary,
    containment_cte,
    build_query,
)

STREAM_RECOMMEND = build_query(
    SAVED_RULES,
    USERS,
    answers(rule_set="old_kept"),
    "SELECT id AS user_id, recommendation, confidence FROM answers",
)

STREAM_FREQUENT_ITEMSETS = itemsets.FREQUENT_ITEMSETS

STREAM_DAILY_ITEM_COUNTS = """
    SELECT scanned_at::DATE AS scan_day, item, count(DISTINCT scan_id) AS n_scans,
        count(DISTINCT scan_id) FILTER (uploaded_at > scanned_at + INTERVAL 1 HOUR) AS n_late
    FROM basket_scans WHERE item NOTNULL AND scanned_at NOTNULL GROUP BY ALL"""

STREAM_BASKET_SUGGESTIONS = build_query(
    SAVED_RULES,
    TILL_BASKETS,
    answers("baskets", "old_kept"),
    "SELECT id AS basket_id, len(items)::INT AS n_items, recommendation FROM answers",
)

STREAM_SLIDING_PAIRS = build_query(
    dated_baskets_cte(f"{WEEK} - unnest([0, 7, 14, 21])"),
    dictionary(TILL_THRESHOLD),
    PAIRS,
    """SELECT grp AS window_start, item_a, item_b, freq, n AS window_baskets
    FROM pairs WHERE item_a < item_b AND freq >= min_count""",
)

STREAM_WATCHED_SUPPORT = build_query(
    dated_baskets_cte(WEEK),
    dictionary(),
    WATCHED,
    "weekly AS (SELECT t.grp, n, watch_id, items FROM totals t, watched)",
    containment_cte("held", "baskets", "weekly"),
    """SELECT watch_id, grp AS week_start, count(id) AS freq, count(id) / w.n AS support
    FROM weekly w LEFT JOIN held USING (grp, watch_id) GROUP BY watch_id, grp, w.n""",
)

STREAM_SHOPPER_ITEMS = """
    SELECT shopper_id, item, count(DISTINCT basket_id) AS n_baskets, max(paid_at)::DATE AS last_day
    FROM basket_scans JOIN basket_checkouts USING (basket_id)
    WHERE item NOTNULL AND shopper_id NOTNULL
        AND paid_at BETWEEN scanned_at AND scanned_at + INTERVAL 30 MINUTE
    GROUP BY ALL"""
