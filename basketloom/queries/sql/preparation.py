"""Reference SQL for input validation and basket preprocessing."""

from basketloom.queries.sql.common import (
    ITEMSET_COLUMNS,
    TOKENS,
    TRANSACTIONS,
    USERS,
    dictionary,
    format_list,
    build_query,
    min_count_sql,
)

_ALL_LINES = f"""
    all_lines AS (
        SELECT 'transactions' AS source, txn_id AS id, line, {TOKENS} AS items
        FROM transaction_lines
        UNION ALL SELECT 'users', user_id, line, {TOKENS} FROM user_lines)"""
_WEIGHTED = f"""{TRANSACTIONS}, {dictionary()},
    weighted AS (
        SELECT items, count(*) AS weight
        FROM (
            SELECT list_sort(list(DISTINCT item)) AS items
            FROM tokens SEMI JOIN dictionary USING (item) GROUP BY id)
        WHERE len(items) > 1 GROUP BY items)"""

TOKENIZE_BASKETS = build_query(
    USERS,
    """SELECT id AS user_id, (generate_subscripts(items, 1) - 1)::INT AS token_no,
        unnest(items) AS token
    FROM users""",
)

VALIDATE_INPUT_LINES = build_query(
    _ALL_LINES,
    """flags AS (
        SELECT source, id, unnest([
            if(items = [''], 'blank', NULL),
            if(list_unique(items) < len(items), 'repeated_token', NULL),
            if([] <> [x FOR x IN items IF x <> '' AND NOT (
                regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) NOTNULL)],
                'not_integer', NULL),
            if(list_contains(items, '0'), 'marker_token', NULL),
            if(array_to_string(items, ' ') <> line, 'uneven_spacing', NULL)]) AS issue
        FROM all_lines)""",
    """SELECT source, issue, count(id) AS n_lines, min(id) AS first_id
    FROM (
        SELECT source, unnest(
            ['blank', 'repeated_token', 'not_integer', 'marker_token', 'uneven_spacing']) AS issue
        FROM (VALUES ('transactions'), ('users')) sources(source))
    LEFT JOIN flags USING (source, issue) GROUP BY ALL""",
)

INGEST_SCANS = """
    SELECT uploaded_at::DATE AS upload_day,
        CASE WHEN basket_id ISNULL THEN 'no_basket' WHEN s.item ISNULL THEN 'no_item'
            WHEN scanned_at ISNULL THEN 'no_time' WHEN c.item ISNULL THEN 'unlisted_item'
            ELSE 'accepted' END AS status,
        count(DISTINCT scan_id) AS n_scans, count(*) AS n_deliveries
    FROM basket_scans s LEFT JOIN item_catalog c ON c.item = s.item GROUP BY ALL"""

BASKET_SIZE_QUANTILES = build_query(
    _ALL_LINES,
    """SELECT source, per_mille, sizes[(per_mille * n_lines + 999) // 1000] AS size_estimate,
        n_lines
    FROM (
        SELECT source, list_sort(list(list_unique(items)::INT)) AS sizes, count(*) AS n_lines,
            unnest([250, 500, 750, 900, 990, 999]) AS per_mille
        FROM all_lines GROUP BY source)""",
)

SUPPORT_THRESHOLD = f"""
    SELECT count(*) AS n_baskets, {min_count_sql(0.092)}::BIGINT AS min_count FROM transaction_lines"""

FREQUENT_ITEMS = build_query(
    TRANSACTIONS, dictionary(), "SELECT item, freq FROM dictionary"
)

RANK_ITEMS = build_query(
    TRANSACTIONS, dictionary(), "SELECT item, freq, rank FROM dictionary"
)

ENCODE_BASKETS = build_query(
    TRANSACTIONS,
    dictionary(),
    f"""SELECT id AS txn_id, {format_list("list_sort(list_distinct(list(rank)))", "ranks")},
        count(DISTINCT rank)::INT AS size
    FROM tokens LEFT JOIN dictionary USING (item) GROUP BY id""",
)

COMPACT_BASKETS = build_query(
    _WEIGHTED, f"SELECT {ITEMSET_COLUMNS}, weight FROM weighted"
)

ITEM_POSTINGS = build_query(
    _WEIGHTED,
    """SELECT item, count(*) AS n_baskets, sum(weight)::BIGINT AS total_weight,
        max(weight) AS max_weight
    FROM (SELECT unnest(items) AS item, weight FROM weighted) GROUP BY item""",
)
