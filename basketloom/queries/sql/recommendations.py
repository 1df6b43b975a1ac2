"""Reference SQL for generating and evaluating user recommendations."""

from basketloom.queries.sql.common import (
    RECOMMENDATIONS,
    RULES,
    TRANSACTIONS,
    USERS,
    WATCHED,
    answers,
    dictionary,
    item_order,
    itemsets,
    lines,
    rules,
    format_list,
    build_query,
    min_count_sql,
)

_USER_GROUPS = """
    known AS (
        SELECT id, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT id, unnest(items) AS item FROM users) SEMI JOIN dictionary USING (item)
        GROUP BY id),
    user_groups AS (
        SELECT 0 AS grp, min(id) AS id, items, count(*) AS n_users FROM known GROUP BY items)"""

RECOMMEND = build_query(
    RECOMMENDATIONS, "SELECT id AS user_id, recommendation FROM answers"
)

EXPAND_RECOMMENDATIONS = build_query(
    RECOMMENDATIONS, "SELECT id AS user_id, recommendation, confidence FROM answers"
)

RECOMMEND_TOP_N = build_query(
    RECOMMENDATIONS,
    f"""SELECT id AS user_id,
        row_number() OVER (PARTITION BY id ORDER BY confidence DESC, {item_order("item")})::INT
            AS place,
        item, confidence
    FROM (SELECT id, consequent AS item, max(confidence) AS confidence FROM matches GROUP BY ALL)
    QUALIFY place <= 5""",
)

RECOMMEND_IN_STOCK = build_query(
    RULES,
    USERS,
    "stock AS (SELECT item FROM item_catalog WHERE in_stock)",
    "usable AS (FROM kept SEMI JOIN stock ON item = consequent)",
    answers(rule_set="usable"),
    """popular AS (
        SELECT id, arg_min(item, rank) AS item
        FROM users JOIN (FROM dictionary SEMI JOIN stock USING (item)) USING (grp)
        WHERE NOT list_contains(items, item) GROUP BY id)""",
    """SELECT id AS user_id, coalesce(consequent, item, '0') AS recommendation,
        CASE WHEN consequent NOTNULL THEN 'rule' WHEN item NOTNULL THEN 'popular' ELSE 'none' END
            AS source
    FROM answers LEFT JOIN popular USING (id)""",
)

RECOMMEND_HELD_OUT_ORDERS = build_query(
    """order_baskets AS (
        SELECT 0 AS grp, l_orderkey AS id,
            list(((l_partkey % 10 + 10) % 10 + 1)::VARCHAR) FILTER (l_partkey NOTNULL) AS items
        FROM lineitem GROUP BY l_orderkey)""",
    "baskets AS (FROM order_baskets WHERE id % 5 <> 0)",
    "users AS (FROM order_baskets WHERE id % 5 = 0)",
    itemsets(min_count_sql(0.002)),
    rules(),
    answers(),
    "SELECT id AS user_id, recommendation FROM answers",
)

MATCH_RULES = build_query(
    RECOMMENDATIONS,
    """SELECT id AS user_id, consequent, count(*) AS n_rules, max(confidence) AS best_confidence,
        max(len(antecedent))::INT AS longest
    FROM matches GROUP BY ALL""",
)

DISTINCT_USER_BASKETS = build_query(
    TRANSACTIONS,
    dictionary(),
    USERS,
    _USER_GROUPS,
    f"SELECT {format_list('items')}, n_users FROM user_groups",
)

BEST_RULE = build_query(
    RULES,
    USERS,
    _USER_GROUPS,
    answers("user_groups"),
    f"SELECT {format_list('items')}, n_users, {format_list('antecedent')}, consequent, confidence FROM answers",
)

COLD_START_USERS = build_query(
    TRANSACTIONS,
    dictionary(),
    USERS,
    _USER_GROUPS,
    """SELECT id AS user_id, list_unique(items)::INT AS n_tokens, '0' AS recommendation
    FROM users ANTI JOIN known USING (id)""",
)

BUNDLE_AUDIENCES = build_query(
    USERS,
    WATCHED,
    """SELECT watch_id, lacking[1] AS missing_item, count(*) AS n_users
    FROM (
        SELECT watch_id, [x FOR x IN w.items IF NOT list_contains(u.items, x)] AS lacking
        FROM watched w JOIN users u USING (grp) WHERE len(w.items) > 1)
    WHERE len(lacking) = 1 GROUP BY ALL""",
)

EVALUATE_RECOMMENDATIONS = build_query(
    RECOMMENDATIONS,
    """picks AS (
        SELECT user_id AS id, list(item) AS picked
        FROM user_picks WHERE item NOTNULL GROUP BY id)""",
    """baselines AS (
        SELECT id, count(*) FILTER (list_contains(items, item))::INT AS n_known,
            arg_min(item, rank) FILTER (NOT list_contains(items, item)) AS best_seller
        FROM users LEFT JOIN dictionary USING (grp) GROUP BY id)""",
    """SELECT n_known, count(*) AS n_users, count(consequent) AS n_answered,
        count(*) FILTER (list_contains(picked, consequent)) AS n_hits,
        count(*) FILTER (list_contains(picked, best_seller)) AS n_baseline_hits
    FROM answers JOIN picks USING (id) JOIN baselines USING (id) GROUP BY n_known""",
)

CROSS_VALIDATE_RECOMMENDER = build_query(
    lines("all_lines", "transaction_lines", "txn_id"),
    "folded AS (SELECT (id % 5 + 5) % 5 AS fold, id, items FROM all_lines)",
    "baskets AS (SELECT grp, id, items FROM folded JOIN range(5) folds(grp) ON grp <> fold)",
    """users AS (
        SELECT fold AS grp, id, hidden, [x FOR x IN items IF x <> hidden] AS items
        FROM (SELECT *, items[-1] AS hidden FROM folded WHERE list_unique(items) > 1))""",
    itemsets(),
    rules(),
    answers(),
    """SELECT f.grp::INT AS fold, (SELECT count(*) FROM baskets b WHERE b.grp = f.grp) AS n_train,
        (SELECT count(*) FROM kept k WHERE k.grp = f.grp) AS n_kept, count(id) AS n_tested,
        count(consequent) AS n_answered, count(*) FILTER (consequent = hidden) AS n_hits
    FROM range(5) f(grp) LEFT JOIN answers USING (grp) GROUP BY f.grp""",
)

PRUNING_EFFECT = build_query(
    RECOMMENDATIONS,
    answers(rule_set="rules", prefix="unpruned_"),
    """SELECT id AS user_id, k.consequent AS kept_item, k.confidence AS kept_confidence,
        u.consequent AS unpruned_item, u.confidence AS unpruned_confidence
    FROM answers k JOIN unpruned_answers u USING (id) WHERE k.consequent <> u.consequent""",
)
