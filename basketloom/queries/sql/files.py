"""Reference SQL for the expected contents of the text files."""

from basketloom.queries.sql.common import (
    RECOMMENDATIONS,
    MODEL,
    SAVED_MODEL,
    SAVED_RULES,
    SCANS,
    ITEMSET_COLUMNS,
    TRANSACTIONS,
    USERS,
    answers,
    format_list,
    build_query,
)

SET_LINES = """
    set_lines AS (
        SELECT items, s.freq, string_agg(item, ' ' ORDER BY rank DESC) AS line,
            string_agg(rank, ' ' ORDER BY rank) AS ranks
        FROM (SELECT *, unnest(items) AS item FROM itemsets) s JOIN dictionary USING (item)
        GROUP BY ALL)"""
_ITEMSET_FILE = (
    "SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line FROM set_lines"
)
_RECOMMENDATION_FILE = (
    "SELECT row_number() OVER (ORDER BY id) - 1 AS line_no, recommendation FROM answers"
)

MINE_AND_RECOMMEND_FILES = WRITE_RECOMMENDATIONS = build_query(
    RECOMMENDATIONS, _RECOMMENDATION_FILE
)

RESUME_STOPPED_RUN = build_query(
    RECOMMENDATIONS,
    SET_LINES,
    f"""SELECT 'freqItemset' AS file_name, * FROM ({_ITEMSET_FILE})
    UNION ALL SELECT 'recommends', * FROM ({_RECOMMENDATION_FILE})""",
)

RECOMMEND_FROM_SAVED_MODEL = build_query(
    SAVED_RULES, USERS, answers(rule_set="old_kept"), _RECOMMENDATION_FILE
)

WRITE_ITEMSETS = build_query(MODEL, SET_LINES, _ITEMSET_FILE)

WRITE_COUNTED_ITEMSETS = build_query(
    MODEL,
    SET_LINES,
    """SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line
    FROM (SELECT line || '[' || freq || ']' AS line FROM set_lines)""",
)

SAVE_AND_RELOAD_MODEL = build_query(
    MODEL, SET_LINES, f"SELECT {format_list('items')}, ranks, freq FROM set_lines"
)

READ_TRANSACTIONS = build_query(
    TRANSACTIONS,
    f"""SELECT {format_list("items", "tokens")}, len(items)::INT AS n_tokens,
        list_unique(items)::INT AS n_distinct
    FROM baskets""",
)

READ_USER_BASKETS = build_query(
    USERS,
    f"SELECT row_number() OVER (ORDER BY id) - 1 AS line_no, {format_list('items', 'tokens')} FROM users",
)

READ_ITEM_DICTIONARY = build_query(SAVED_MODEL, "FROM saved_dictionary")

READ_COUNTED_ITEMSETS = build_query(
    SAVED_MODEL, f"SELECT {ITEMSET_COLUMNS}, freq FROM old_itemsets"
)

EXPORT_SCANS_AS_TRANSACTIONS = build_query(
    SCANS,
    """SELECT row_number() OVER (ORDER BY basket_id) - 1 AS line_no,
        string_agg(item, ' ' ORDER BY scan_id) AS line
    FROM scans GROUP BY basket_id""",
)
