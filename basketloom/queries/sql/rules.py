"""Reference SQL for association rules and item-to-item measures."""

from basketloom.queries.sql.common import (
    MASKS,
    MODEL,
    PAIRS,
    RULE_PRIORITY,
    RULES,
    SAVED_RULES,
    TRANSACTION_SETS,
    TRANSACTIONS,
    counted,
    dictionary,
    itemsets,
    rules,
    format_list,
    build_query,
)

_RULE_COLUMNS = f"{format_list('antecedent')}, consequent"

ASSOCIATION_RULES = build_query(
    RULES, f"SELECT {_RULE_COLUMNS}, freq, confidence FROM rules"
)

PRUNE_RULES = build_query(RULES, f"SELECT {_RULE_COLUMNS}, confidence FROM kept")

ORDER_RULES = build_query(
    RULES,
    f"""SELECT row_number() OVER (ORDER BY {RULE_PRIORITY}) - 1 AS rule_no, {_RULE_COLUMNS}, confidence
    FROM kept""",
)

RULE_MEASURES = build_query(
    TRANSACTION_SETS,
    itemsets(),
    rules(),
    f"""SELECT {_RULE_COLUMNS}, b / n AS support, b / a AS line_confidence, (b * n) / (a * c) AS lift,
        (b * n - a * c) / (n * n) AS leverage, (a * (n - c)) / nullif(n * (a - b), 0) AS conviction
    FROM (
        SELECT antecedent, consequent, antecedent_freq AS a, r.freq AS b, d.freq AS c, n
        FROM rules r JOIN totals USING (grp) JOIN dictionary d ON d.item = consequent)""",
)

BUNDLE_RULES = build_query(
    MODEL,
    f"""SELECT {format_list("a.items", "antecedent")},
        {format_list("[x FOR x IN s.items IF NOT list_contains(a.items, x)]", "consequent")},
        s.freq, s.freq / a.freq AS confidence
    FROM itemsets s
    JOIN itemsets a ON len(a.items) + 2 <= len(s.items) AND list_has_all(s.items, a.items)
    WHERE 5 * s.freq >= 3 * a.freq""",
)

RARE_ITEM_RULES = build_query(
    TRANSACTION_SETS,
    dictionary(),
    PAIRS,
    """SELECT item_a AS antecedent, item_b AS consequent, freq, freq / freq_a AS confidence,
        (freq * n) / (freq_a * freq_b) AS lift
    FROM pairs WHERE freq >= 5 AND 2 * freq >= freq_a AND freq * n >= 10 * freq_a * freq_b""",
)

SUBSTITUTE_PAIRS = build_query(
    TRANSACTION_SETS,
    dictionary("ceil(0.092 * count(*))"),
    PAIRS,
    """tested AS (
        SELECT x.item AS item_a, y.item AS item_b, coalesce(p.freq, 0) AS freq,
            x.freq::HUGEINT AS a, y.freq::HUGEINT AS c, t.n
        FROM dictionary x JOIN totals t USING (grp) JOIN dictionary y ON x.item < y.item
        LEFT JOIN pairs p ON p.item_a = x.item AND p.item_b = y.item
        WHERE x.freq < t.n AND y.freq < t.n)""",
    """SELECT item_a, item_b, freq, (freq * n) / (a * c) AS lift,
        n * (freq * n - a * c) ** 2 / (a * c * (n - a) * (n - c)) AS chi_square
    FROM tested WHERE lift < 1 AND chi_square >= 3.841""",
)

APPROX_SIMILAR_ITEMS = build_query(
    TRANSACTION_SETS,
    dictionary(),
    PAIRS,
    """SELECT item_a, item_b, freq / (freq_a + freq_b - freq) AS similarity
    FROM pairs
    WHERE item_a < item_b AND least(freq_a, freq_b) >= 5
        AND 10 * freq >= 3 * (freq_a + freq_b - freq)""",
)

BACKTEST_SAVED_RULES = build_query(
    SAVED_RULES,
    TRANSACTIONS,
    dictionary("1"),
    MASKS,
    "tested AS (SELECT *, list_sort(list_append(antecedent, consequent)) AS whole FROM old_kept)",
    "sets AS (SELECT DISTINCT grp, unnest([antecedent, whole]) AS items FROM tested)",
    counted("sets"),
    f"""SELECT {_RULE_COLUMNS}, confidence AS saved_confidence, a.freq AS n_antecedent, b.freq AS n_both,
        b.freq / nullif(a.freq, 0) AS observed_confidence
    FROM tested JOIN counted a ON a.items = antecedent JOIN counted b ON b.items = whole""",
)

MODEL_DRIFT = build_query(
    SAVED_RULES,
    RULES,
    f"""SELECT {_RULE_COLUMNS}, o.confidence AS saved_confidence, k.confidence AS new_confidence,
        CASE WHEN o.confidence ISNULL THEN 'added' WHEN k.confidence ISNULL THEN 'dropped'
            ELSE 'kept' END AS status
    FROM old_kept o FULL JOIN kept k USING (antecedent, consequent)""",
)
