"""Reference SQL for pattern mining on point-of-sale (till) scans."""

from basketloom.queries.sql.common import (
    MONTH,
    PAIRS,
    SCANS,
    TILL_BASKETS,
    TILL_THRESHOLD,
    answers,
    dated_baskets_cte,
    dictionary,
    containment_cte,
    itemsets,
    rules,
    format_list,
    build_query,
    min_count_sql,
)

_STORE_MODEL_CTES = f"""{SCANS},
    baskets AS MATERIALIZED (
        SELECT store_id AS grp, basket_id AS id, list(DISTINCT item) AS items
        FROM scans WHERE store_id NOTNULL GROUP BY ALL),
    {itemsets(TILL_THRESHOLD)}"""
_VISIT_CTES = f"""{TILL_BASKETS},
    visits AS MATERIALIZED (
        SELECT shopper_id, paid_at, id, items
        FROM baskets JOIN basket_checkouts ON basket_id = id
        WHERE shopper_id NOTNULL AND paid_at NOTNULL)"""

MINE_AND_RECOMMEND_TABLES = build_query(
    SCANS,
    "baskets AS (SELECT 0 AS grp, basket_id AS id, list(item) AS items FROM scans GROUP BY id)",
    itemsets(min_count_sql(0.01)),
    rules(),
    answers("baskets"),
    "SELECT id AS basket_id, recommendation, confidence FROM answers",
)

ITEMSETS_PER_STORE = build_query(
    _STORE_MODEL_CTES,
    f"""SELECT grp AS store_id, {format_list("items")}, freq, n AS store_baskets
    FROM itemsets JOIN totals USING (grp)""",
)

RECOMMEND_PER_STORE = build_query(
    _STORE_MODEL_CTES,
    rules(),
    answers("baskets"),
    "SELECT grp AS store_id, id AS basket_id, recommendation, confidence FROM answers",
)

TAXONOMY_ITEMSETS = build_query(
    SCANS,
    """baskets AS (
        SELECT 0 AS grp, basket_id AS id,
            list_distinct(flatten(list(['i:' || item, 'c:' || category]))) AS items
        FROM scans LEFT JOIN item_catalog USING (item) GROUP BY id)""",
    itemsets(TILL_THRESHOLD),
    """redundant AS (
        SELECT items
        FROM (SELECT items, unnest(items) AS label FROM itemsets)
        JOIN item_catalog ON label = 'i:' || item WHERE list_contains(items, 'c:' || category))""",
    f"""SELECT {format_list("items", "labels")}, len(items)::INT AS size, freq
    FROM itemsets ANTI JOIN redundant USING (items)""",
)

EMERGING_ITEMSETS = build_query(
    dated_baskets_cte(MONTH),
    itemsets(TILL_THRESHOLD),
    """shifted AS (
        SELECT (s.grp - INTERVAL 1 MONTH)::DATE AS grp, s.grp AS month_start, items, freq,
            n AS n_now
        FROM itemsets s JOIN totals USING (grp))""",
    containment_cte("held", "baskets", "shifted"),
    "earlier AS (SELECT grp, items, count(*) AS n_held FROM held GROUP BY ALL)",
    f"""SELECT month_start, {format_list("items")}, freq, coalesce(n_held, 0) AS previous_freq
    FROM shifted JOIN totals USING (grp) LEFT JOIN earlier USING (grp, items)
    WHERE freq * n >= 2 * previous_freq * n_now""",
)

PURCHASE_SEQUENCES = build_query(
    _VISIT_CTES,
    "bought AS MATERIALIZED (SELECT shopper_id, paid_at, unnest(items) AS item FROM visits)",
    """ends(steps, shopper_id, ended_at) AS (
        SELECT DISTINCT []::VARCHAR[], shopper_id, '-infinity'::TIMESTAMP FROM visits
        UNION ALL
        SELECT list_append(steps, item), shopper_id, min(paid_at)
        FROM ends JOIN bought USING (shopper_id) WHERE paid_at > ended_at
        GROUP BY steps, item, shopper_id
        QUALIFY count(*) OVER (PARTITION BY steps, item)
            >= (SELECT greatest(5, 0.092 * count(DISTINCT shopper_id)) FROM visits))""",
    f"""SELECT {format_list("steps", "item_sequence")}, len(steps)::INT AS n_steps, count(*) AS n_shoppers
    FROM ends WHERE len(steps) > 1 GROUP BY steps""",
)

NEXT_VISIT_RULES = build_query(
    _VISIT_CTES,
    """steps AS (
        SELECT items, lead(items) OVER (PARTITION BY shopper_id ORDER BY paid_at, id) AS later
        FROM visits QUALIFY later NOTNULL)""",
    """starts AS (
        SELECT *, count(*) OVER (PARTITION BY antecedent) AS n_steps
        FROM (SELECT unnest(items) AS antecedent, later FROM steps))""",
    """SELECT antecedent, consequent, count(*) AS freq, count(*) / n_steps AS confidence
    FROM (SELECT antecedent, n_steps, unnest(later) AS consequent FROM starts)
    GROUP BY antecedent, consequent, n_steps HAVING freq >= 5 AND 5 * freq >= n_steps""",
)

BOUGHT_TOGETHER = build_query(
    TILL_BASKETS,
    dictionary(),
    PAIRS,
    """SELECT item_a AS item,
        row_number() OVER (PARTITION BY item_a ORDER BY similarity DESC, item_b)::INT AS place,
        item_b AS partner, freq AS n_both, similarity
    FROM (SELECT *, freq / (freq_a + freq_b - freq) AS similarity FROM pairs WHERE freq >= 2)
    QUALIFY place <= 10""",
)

ITEM_COMMUNITIES = build_query(
    TILL_BASKETS,
    dictionary(),
    PAIRS,
    "links AS MATERIALIZED (FROM pairs WHERE freq >= 3 AND 10 * freq >= freq_a + freq_b - freq)",
    """reach(item, member) AS (
        SELECT item_a, item_a FROM links
        UNION SELECT item, item_b FROM reach JOIN links ON item_a = member)""",
    "SELECT item, min(member) AS community, count(*) AS community_size FROM reach GROUP BY item",
)
