"""Shared common table expressions (CTEs) used to build the reference queries.

Every relation has a grouping column ``grp``, so the same SQL mines one model or one per group.
"""

TOKENS = (
    r"regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),"
    r" '[\x09-\x0d ]+')"
)

TILL_THRESHOLD = "greatest(5, ceil(0.02 * count(*)))"

# Bitmap of the baskets containing each dictionary item, packed 64 baskets per word.
MASKS = """
    masks AS MATERIALIZED (
        SELECT grp, item, slot // 64 AS word, bit_or(1::UBIGINT << (slot % 64)::UBIGINT) AS bits
        FROM tokens SEMI JOIN dictionary USING (item) GROUP BY ALL)"""


def min_count_sql(support: float) -> str:
    """Return SQL converting relative support to a count, multiplying as DOUBLE and rounding up."""
    return f"ceil({support}::DOUBLE * count(*))"


def item_order(item_col: str) -> str:
    """Return sort keys that order integer items first by value, then all others bytewise."""
    is_integer = f"regexp_full_match({item_col}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({item_col} AS BIGINT) END NULLS LAST, {item_col}"


def format_list(list_expr: str, alias: str | None = None) -> str:
    """Return SQL formatting a list as a space-separated string column."""
    return f"array_to_string({list_expr}, ' ') AS {alias or list_expr}"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def lines(cte_name: str, table: str, id_col: str, distinct: bool = False) -> str:
    """Build a CTE that tokenizes a table of text lines into ``grp, id, items`` baskets."""
    items_expr = f"list_distinct({TOKENS})" if distinct else TOKENS
    return f"{cte_name} AS MATERIALIZED (SELECT 0 AS grp, {id_col} AS id, {items_expr} AS items FROM {table})"


def dictionary(min_count: str = min_count_sql(0.092)) -> str:
    """Build ``totals``, ``tokens``, ``item_counts`` and a ranked ``dictionary`` from ``baskets``."""
    return f"""
    totals AS MATERIALIZED (
        SELECT grp, count(*) AS n, {min_count} AS min_count FROM baskets GROUP BY grp),
    tokens AS MATERIALIZED (
        SELECT grp, id, slot, unnest(items) AS item
        FROM (SELECT *, row_number() OVER (PARTITION BY grp) AS slot FROM baskets)),
    item_counts AS MATERIALIZED (SELECT grp, item, count(*) AS freq FROM tokens GROUP BY ALL),
    dictionary AS MATERIALIZED (
        SELECT grp, item, freq,
            (row_number() OVER (PARTITION BY grp ORDER BY freq DESC, {item_order("item")}) - 1)::INT
                AS rank
        FROM item_counts JOIN totals USING (grp) WHERE freq >= min_count)"""


def itemsets(min_count: str = min_count_sql(0.092)) -> str:
    """Build the dictionary and frequent ``itemsets`` of ``baskets`` using bitmap intersection."""
    return f"""{dictionary(min_count)}, {MASKS},
    grown(grp, items, word, bits) AS (
        SELECT grp, [item], word, bits FROM masks SEMI JOIN dictionary USING (grp, item)
        UNION ALL
        SELECT g.grp, list_append(g.items, m.item), g.word, g.bits & m.bits
        FROM grown g
        JOIN masks m ON m.grp = g.grp AND m.word = g.word AND m.item > g.items[-1]
        JOIN totals t ON t.grp = g.grp
        WHERE g.bits & m.bits <> 0
        QUALIFY sum(bit_count(g.bits & m.bits)) OVER (PARTITION BY g.grp, g.items, m.item)
            >= t.min_count),
    itemsets AS MATERIALIZED (
        SELECT grp, [item] AS items, freq FROM dictionary
        UNION ALL
        SELECT grp, items, sum(bit_count(bits))::BIGINT
        FROM grown WHERE len(items) > 1 GROUP BY ALL)
    """


def counted(itemset_table: str) -> str:
    """Build the ``counted`` CTE: the support count of each ``grp, items`` in ``itemset_table``."""
    return f"""
    counted AS (
        SELECT grp, items, coalesce(sum(n_baskets), 0)::BIGINT AS freq
        FROM {itemset_table} LEFT JOIN (
            SELECT grp, items, bit_count(bit_and(bits)) AS n_baskets
            FROM (SELECT grp, items, unnest(items) AS item FROM {itemset_table}) JOIN masks USING (grp, item)
            GROUP BY grp, items, word HAVING count(*) = len(items)) USING (grp, items)
        GROUP BY ALL)"""


def rules(prefix: str = "") -> str:
    """Build association ``rules`` from ``itemsets``, and ``kept`` for those that survive pruning.

    A rule is pruned if it, or any more general rule with the same consequent, is ``weak``: it
    has an immediate generalization that is missing or has equal or higher confidence. Rules
    with the shortest antecedents are never weak.
    """
    return f"""
    {prefix}rules AS MATERIALIZED (
        SELECT s.grp, a.items AS antecedent, consequent, s.freq, a.freq AS antecedent_freq,
            s.freq / a.freq AS confidence
        FROM (SELECT *, unnest(items) AS consequent FROM {prefix}itemsets) s
        JOIN {prefix}itemsets a
            ON a.grp = s.grp AND a.items = list_filter(s.items, lambda x: x <> consequent)),
    {prefix}weak AS MATERIALIZED (
        SELECT DISTINCT r.grp, r.antecedent, r.consequent
        FROM (SELECT *, unnest(antecedent) AS left_out FROM {prefix}rules) r
        LEFT JOIN {prefix}rules p ON p.grp = r.grp AND p.consequent = r.consequent
            AND p.antecedent = list_filter(r.antecedent, lambda x: x <> left_out)
        WHERE len(r.antecedent) > (SELECT min(len(antecedent)) FROM {prefix}rules)
            AND coalesce(p.confidence >= r.confidence, true)),
    {prefix}kept AS MATERIALIZED (
        SELECT r.* FROM {prefix}rules r
        ANTI JOIN (
            SELECT x.grp, x.antecedent, x.consequent
            FROM {prefix}rules x JOIN {prefix}weak w USING (grp, consequent)
            WHERE list_has_all(x.antecedent, w.antecedent)) USING (grp, antecedent, consequent))"""


def containment_cte(
    cte_name: str, basket_table: str, itemset_table: str, items_col: str = "items"
) -> str:
    """Build CTEs joining each itemset row to the ``id`` and ``basket`` of baskets containing it."""
    return f"""
    {cte_name}_slots AS MATERIALIZED (
        SELECT grp, id, items AS basket, slot // 64 AS word,
            1::UBIGINT << (slot % 64)::UBIGINT AS bit
        FROM (SELECT *, row_number() OVER (PARTITION BY grp) AS slot FROM {basket_table})),
    {cte_name}_words AS MATERIALIZED (
        SELECT grp, {items_col}, word, bit_and(bits) AS holders
        FROM (SELECT DISTINCT grp, {items_col}, unnest({items_col}) AS item FROM {itemset_table})
        JOIN (
            SELECT grp, item, word, bit_or(bit) AS bits
            FROM (SELECT grp, word, bit, unnest(basket) AS item FROM {cte_name}_slots)
            GROUP BY ALL) USING (grp, item)
        GROUP BY ALL HAVING count(*) = len({items_col}) AND holders <> 0),
    {cte_name} AS (
        SELECT id, basket, s.*
        FROM {itemset_table} s JOIN {cte_name}_words USING (grp, {items_col}) JOIN {cte_name}_slots USING (grp, word)
        WHERE holders & bit <> 0)"""


def answers(
    basket_table: str = "users", rule_set: str = "kept", prefix: str = ""
) -> str:
    """Build CTEs for all basket-rule ``matches`` and each basket's top rule, if any (``answers``)."""
    return f"""{containment_cte(f"{prefix}held", basket_table, rule_set, "antecedent")},
    {prefix}matches AS (FROM {prefix}held WHERE NOT list_contains(basket, consequent)),
    {prefix}answers AS (
        SELECT b.*, antecedent, consequent, confidence, coalesce(consequent, '0') AS recommendation
        FROM {basket_table} b LEFT JOIN {prefix}matches m USING (grp, id)
        QUALIFY 1 = row_number() OVER (PARTITION BY b.grp, b.id ORDER BY {RULE_PRIORITY}))"""


# Item pair counts in both directions, with each item's count. Baskets must not repeat items.
PAIRS = """
    pairs AS MATERIALIZED (
        SELECT p.*, a.freq AS freq_a, b.freq AS freq_b, n, min_count
        FROM (
            SELECT grp, x.item AS item_a, y.item AS item_b, count(*) AS freq
            FROM tokens x JOIN tokens y USING (grp, id) WHERE x.item <> y.item GROUP BY ALL) p
        JOIN item_counts a ON a.grp = p.grp AND a.item = item_a
        JOIN item_counts b ON b.grp = p.grp AND b.item = item_b
        JOIN totals t ON t.grp = p.grp)"""

RULE_PRIORITY = (
    f"confidence DESC, {item_order('consequent')}, array_to_string(antecedent, ' ')"
)
ITEMSET_COLUMNS = f"{format_list('items')}, len(items)::INT AS size"

TRANSACTIONS = lines("baskets", "transaction_lines", "txn_id")
TRANSACTION_SETS = lines("baskets", "transaction_lines", "txn_id", distinct=True)
USERS = lines("users", "user_lines", "user_id")
MODEL = f"{TRANSACTIONS}, {itemsets()}"
RULES = f"{MODEL}, {rules()}"
RECOMMENDATIONS = f"{RULES}, {USERS}, {answers()}"

WATCHED = f"""
    watched AS (
        SELECT 0 AS grp, watch_id, list_distinct({TOKENS}) AS items
        FROM watched_itemsets WHERE items <> [''])"""

SAVED_MODEL = r"""
    saved_dictionary AS (
        SELECT split_part(line, ' ', 1) AS item,
            arg_max(split_part(line, ' ', 2), line_id)::INT AS rank
        FROM saved_item_ranks
        WHERE regexp_full_match(line, '[^ ]* [0-9]{1,9}')
            AND item IN (SELECT line FROM saved_item_list)
        GROUP BY ALL),
    saved_lines AS (
        SELECT line_id, regexp_extract(line, '(?s)^(.*)\[([0-9]{1,18})\]$', ['head', 'n']) AS parts,
            list_sort(list_distinct(string_split(parts['head'], ' '))) AS items,
            try_cast(parts['n'] AS BIGINT) AS freq
        FROM saved_itemsets),
    old_itemsets AS MATERIALIZED (
        SELECT 0 AS grp, items, arg_min(freq, line_id) AS freq
        FROM saved_lines
        WHERE freq > 0 AND list_has_all((SELECT list(item) FROM saved_dictionary), items)
        GROUP BY items)"""
SAVED_RULES = f"{SAVED_MODEL}, {rules('old_')}"

SCANS = "scans AS (SELECT DISTINCT * FROM basket_scans WHERE basket_id NOTNULL AND item NOTNULL)"
TILL_BASKETS = f"""{SCANS},
    baskets AS MATERIALIZED (
        SELECT 0 AS grp, basket_id AS id, list(DISTINCT item) AS items FROM scans GROUP BY id)
"""


def dated_baskets_cte(group_expr: str) -> str:
    """Build till ``baskets``, grouped by an expression on the ``day`` of their earliest scan."""
    return f"""{SCANS},
    baskets AS MATERIALIZED (
        SELECT {group_expr} AS grp, id, items
        FROM (
            SELECT basket_id AS id, list(DISTINCT item) AS items, min(scanned_at)::DATE AS day
            FROM scans WHERE scanned_at NOTNULL GROUP BY basket_id))"""


MONTH = "date_trunc('month', day)::DATE"
WEEK = "date_trunc('week', day)::DATE"
