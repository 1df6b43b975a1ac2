"""Reference SQL that fully recomputes the expected state of the incrementally updated tables."""

from basketloom.queries.sql.common import (
    RECOMMENDATIONS,
    MONTH,
    PAIRS,
    SAVED_RULES,
    TILL_THRESHOLD,
    TOKENS,
    answers,
    counted,
    dated_baskets_cte,
    dictionary,
    itemsets,
    format_list,
    build_query,
)

_MERGED = """
    winners AS (
        FROM transaction_changes
        WHERE txn_id NOTNULL AND changed_at NOTNULL
            AND (change_kind = 'delete' OR change_kind = 'upsert' AND line NOTNULL)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC)),
    merged AS (
        SELECT txn_id, line, change_id FROM winners WHERE change_kind = 'upsert'
        UNION ALL SELECT txn_id, line, NULL FROM transaction_lines ANTI JOIN winners USING (txn_id))
"""

MERGE_TRANSACTION_CHANGES = build_query(_MERGED, "FROM merged")

UPDATE_ITEMSETS_AFTER_CHANGES = build_query(
    _MERGED,
    f"""baskets AS MATERIALIZED (
        SELECT 'old' AS grp, txn_id AS id, {TOKENS} AS items FROM transaction_lines
        UNION ALL SELECT 'new', txn_id, {TOKENS} FROM merged)""",
    itemsets(),
    """either AS (
        SELECT items, unnest(['old', 'new']) AS grp, status
        FROM (
            SELECT items, CASE WHEN count(*) = 2 THEN 'kept' WHEN min(grp) = 'new' THEN 'added'
                ELSE 'dropped' END AS status
            FROM itemsets GROUP BY items))""",
    counted("either"),
    """counts AS (
        SELECT items, status, max(times) FILTER (grp = 'old') AS old_freq,
            max(times) FILTER (grp = 'new') AS new_freq
        FROM (
            SELECT e.*, coalesce(i.freq, c.freq) AS times
            FROM either e JOIN counted c USING (grp, items)
            LEFT JOIN item_counts i ON i.grp = e.grp AND [i.item] = e.items)
        GROUP BY ALL)""",
    f"SELECT {format_list('items')}, old_freq, new_freq, status FROM counts",
)

UPSERT_RECOMMENDATIONS = build_query(
    RECOMMENDATIONS,
    SAVED_RULES,
    answers(rule_set="old_kept", prefix="old_"),
    """SELECT id AS user_id, a.recommendation, o.consequent AS previous_item,
        CASE WHEN o.consequent ISNULL THEN 'inserted'
            WHEN o.consequent = a.consequent THEN 'unchanged' ELSE 'updated' END AS status
    FROM answers a JOIN old_answers o USING (id) WHERE a.consequent NOTNULL""",
)

UPSERT_DAILY_PAIR_COUNTS = build_query(
    dated_baskets_cte("day"),
    dictionary(),
    PAIRS,
    """SELECT grp AS basket_day, item_a, item_b, freq AS n_baskets
    FROM pairs WHERE item_a < item_b AND freq >= 2""",
)

RULE_HISTORY = build_query(
    dated_baskets_cte(MONTH),
    dictionary(TILL_THRESHOLD),
    PAIRS,
    """months AS (
        SELECT *, year(grp) * 12 + month(grp)
            - row_number() OVER (PARTITION BY item_a, item_b ORDER BY grp) AS run
        FROM pairs WHERE freq >= min_count AND 2 * freq >= freq_a)""",
    """SELECT item_a AS antecedent, item_b AS consequent, min(grp) AS valid_from,
        if(max(grp) < (SELECT max(grp) FROM totals), last_day(max(grp)) + 1, NULL) AS valid_to,
        sum(freq)::BIGINT AS freq
    FROM months GROUP BY item_a, item_b, run""",
)
