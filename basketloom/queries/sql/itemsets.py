"""Reference SQL for frequent itemset mining and related reports."""

from basketloom.queries.sql.common import (
    MODEL,
    PAIRS,
    RULES,
    SAVED_MODEL,
    ITEMSET_COLUMNS,
    TRANSACTION_SETS,
    TRANSACTIONS,
    WATCHED,
    counted,
    dictionary,
    containment_cte,
    itemsets,
    format_list,
    build_query,
    min_count_sql,
)
from basketloom.queries.sql.files import SET_LINES

_CANDIDATES = """
    candidates AS MATERIALIZED (
        SELECT grp, larger AS items
        FROM (
            SELECT grp, list_sort(list_append(items, item)) AS larger
            FROM itemsets JOIN dictionary USING (grp) WHERE NOT list_contains(items, item))
        GROUP BY ALL HAVING count(*) = len(larger))"""

FREQUENT_ITEMSETS = build_query(MODEL, f"SELECT {ITEMSET_COLUMNS}, freq FROM itemsets")

DECODE_ITEMSETS = build_query(MODEL, SET_LINES, "SELECT line, freq FROM set_lines")

LOW_SUPPORT_ITEMSETS = build_query(
    TRANSACTION_SETS,
    itemsets(min_count_sql(0.04)),
    f"SELECT {ITEMSET_COLUMNS}, freq FROM itemsets",
)

FREQUENT_PAIRS = build_query(
    TRANSACTION_SETS,
    dictionary(min_count_sql(0.005)),
    PAIRS,
    "SELECT item_a, item_b, freq FROM pairs WHERE item_a < item_b AND freq >= min_count",
)

CANDIDATE_ITEMSETS = build_query(
    MODEL,
    _CANDIDATES,
    counted("candidates"),
    f"""SELECT {ITEMSET_COLUMNS}, freq, freq >= min_count AS is_frequent
    FROM counted JOIN totals USING (grp)""",
)

COUNT_SUPPORT = build_query(
    TRANSACTIONS,
    dictionary(),
    WATCHED,
    containment_cte("held", "baskets", "watched"),
    """SELECT watch_id, len(w.items)::INT AS size, count(id) AS freq,
        count(id) >= coalesce((SELECT min_count FROM totals), 0) AS is_frequent
    FROM watched w LEFT JOIN held USING (watch_id) GROUP BY watch_id, size""",
)

MINING_SUMMARY = build_query(
    RULES,
    _CANDIDATES,
    """things(level, kind) AS (
        SELECT 1, 'level' UNION ALL SELECT 1, 'candidate' FROM item_counts
        UNION ALL SELECT len(items), 'candidate' FROM candidates
        UNION ALL SELECT len(items), 'itemset' FROM itemsets
        UNION ALL SELECT len(antecedent) + 1, 'rule' FROM rules
        UNION ALL SELECT len(antecedent) + 1, 'kept' FROM kept)""",
    """SELECT level::INT AS level, count(*) FILTER (kind = 'candidate') AS n_candidates,
        count(*) FILTER (kind = 'itemset') AS n_itemsets,
        count(*) FILTER (kind = 'rule') AS n_rules, count(*) FILTER (kind = 'kept') AS n_kept
    FROM things GROUP BY level""",
)

CLOSED_AND_MAXIMAL_ITEMSETS = build_query(
    TRANSACTION_SETS,
    itemsets(),
    f"""SELECT {ITEMSET_COLUMNS}, freq, superset_freq ISNULL AS is_maximal
    FROM (
        SELECT s.items, s.freq, max(t.freq) AS superset_freq
        FROM itemsets s
        LEFT JOIN itemsets t ON len(t.items) > len(s.items) AND list_has_all(t.items, s.items)
        GROUP BY ALL)
    WHERE superset_freq IS DISTINCT FROM freq""",
)

BASKET_OUTLIER_SCORES = build_query(
    MODEL,
    """held AS (
        SELECT id, freq
        FROM grown JOIN itemsets USING (items)
        JOIN (SELECT DISTINCT id, slot FROM tokens) ON slot // 64 = word
        WHERE (bits >> (slot % 64)::UBIGINT) & 1 = 1)""",
    """SELECT id AS txn_id, count(freq) AS n_sets,
        coalesce(sum(freq) / (SELECT sum(freq) FROM itemsets), 0) AS score
    FROM baskets LEFT JOIN held USING (id) GROUP BY id""",
)

AUDIT_SAVED_MODEL = build_query(
    SAVED_MODEL,
    """subsets AS (
        SELECT items, freq, list_filter(items, lambda x: x <> item) AS subset
        FROM (SELECT *, unnest(items) AS item FROM old_itemsets WHERE len(items) > 1))""",
    f"""SELECT {format_list("s.items", "items")}, {format_list("subset", "subset_items")},
        if(t.freq ISNULL, 'missing_subset', 'count_above_subset') AS problem,
        s.freq, t.freq AS subset_freq
    FROM subsets s LEFT JOIN old_itemsets t ON t.items = subset
    WHERE t.freq ISNULL OR s.freq > t.freq""",
)
