"""DuckDB SQL reference implementations of the rule and item pair queries."""

from cartlore.queries.sql_parts import (
    CUTOFF,
    ITEM_COUNTS,
    LINE_BASKETS,
    PAIR_COUNTS,
    RAREST_FIRST,
    RECEIPTS,
    RULES,
    SUPPLIED_RULES,
    USER_DAYS,
    USERS,
    itemsets,
    rule_match_ctes,
    build_query,
    text,
)

_SIDES = f"{text('antecedent')} AS antecedent, consequent"

CONFIDENT_RULES = build_query(
    RECEIPTS,
    itemsets("receipts", 0.02),
    RULES,
    f"SELECT {_SIDES}, freq, antecedent_freq, confidence FROM rules WHERE confidence >= 0.8",
)

RULE_INTEREST_MEASURES = build_query(
    RECEIPTS,
    itemsets("receipts"),
    RULES,
    f"""
    SELECT {_SIDES}, f / a AS confidence, n * f / (a * b) AS lift,
           (n * f - a * b) / (n * n) AS leverage, a * (n - b) / nullif(n * (a - f), 0) AS conviction
    FROM (SELECT antecedent, consequent, r.n, r.freq AS f, antecedent_freq AS a, s.freq AS b
          FROM rules r JOIN itemsets s ON s.items = [consequent])""",
)

UNDOMINATED_RULES = build_query(
    LINE_BASKETS,
    itemsets("line_baskets"),
    RULES,
    f"""
    SELECT {_SIDES}, confidence FROM rules r ANTI JOIN rules s
      ON s.consequent = r.consequent AND s.confidence >= r.confidence
     AND len(s.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, s.antecedent)""",
)

RULE_CHANGES_BETWEEN_PERIODS = build_query(
    RECEIPTS,
    itemsets("receipts", scope=f"bought_at < {CUTOFF}"),
    RULES,
    f"""
    SELECT {_SIDES}, max(confidence) FILTER (scope) AS old_confidence,
           max(confidence) FILTER (NOT scope) AS new_confidence,
           CASE WHEN old_confidence IS NULL THEN 'appeared'
                WHEN new_confidence IS NULL THEN 'vanished' ELSE 'kept' END AS status
    FROM rules GROUP BY rules.antecedent, consequent""",
)

RENDER_MODEL_TEXT = build_query(
    RECEIPTS,
    itemsets("receipts"),
    RULES,
    RAREST_FIRST,
    f"""
    SELECT 'itemset' AS kind, '{{' || {text("members", ",")} || '}}' AS label, freq,
           NULL::DOUBLE AS confidence, label || ': ' || freq AS line
    FROM rarest_first
    UNION ALL
    SELECT 'rule', '{{' || {text("antecedent", ", ")} || '}} => ' || consequent AS label, freq,
           confidence, label || ': ' || confidence
    FROM rules""",
)

USER_DAY_EVENT_RULES = build_query(
    USER_DAYS,
    itemsets("user_days", 0.01),
    RULES,
    f"SELECT {text('antecedent', '|')} AS antecedent, consequent, freq, confidence FROM rules",
)

AUDIT_RULE_BOOK = build_query(
    RECEIPTS,
    SUPPLIED_RULES,
    rule_match_ctes("receipts", "basket_id", "supplied"),
    """
    SELECT rule_id, count(owner) AS antecedent_freq, count(*) FILTER (has_consequent) AS freq,
           s.confidence AS stated_confidence,
           freq / nullif(antecedent_freq, 0) AS observed_confidence
    FROM supplied s LEFT JOIN contained USING (rule_id) GROUP BY rule_id, s.confidence""",
)

RULE_USAGE_REPORT = build_query(
    USERS,
    SUPPLIED_RULES,
    rule_match_ctes("users", "user_id", "supplied"),
    """
    SELECT rule_id, (SELECT count(*) FROM applying a WHERE a.rule_id = s.rule_id) AS n_applies,
           (SELECT count(*) FROM winners w WHERE w.rule_id = s.rule_id) AS n_wins
    FROM supplied s""",
)

BOUGHT_TOGETHER_ITEMS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    PAIR_COUNTS,
    """
    SELECT item AS item_id,
           row_number() OVER (PARTITION BY item ORDER BY together DESC, other)::INT AS place,
           other AS other_id, together AS freq, together / c.freq AS confidence
    FROM pair_counts JOIN item_counts c USING (item) WHERE together >= 3 QUALIFY place <= 5""",
)

SUBSTITUTE_ITEM_PAIRS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    PAIR_COUNTS,
    """
    SELECT a.item AS item_a, b.item AS item_b, a.freq AS freq_a, b.freq AS freq_b,
           coalesce(together, 0) AS freq_both, a.n * freq_both / (a.freq * b.freq) AS lift
    FROM item_counts a JOIN item_counts b ON a.item < b.item AND a.is_frequent AND b.is_frequent
    LEFT JOIN pair_counts p ON p.item = a.item AND p.other = b.item
    WHERE 2 * a.n * freq_both <= a.freq * b.freq""",
)

ITEM_AFFINITY_GROUPS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    PAIR_COUNTS,
    """
    links AS MATERIALIZED (
        SELECT p.item, p.other FROM pair_counts p
        JOIN item_counts a ON a.item = p.item JOIN item_counts b ON b.item = p.other
        WHERE together >= 3 AND 5 * together >= a.freq + b.freq - together),
    reached AS (
        SELECT item, item AS origin FROM links GROUP BY item HAVING item < min(other)
        UNION SELECT l.other, r.origin FROM reached r JOIN links l USING (item))""",
    """
    SELECT item AS item_id, min(origin) AS group_id,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY item""",
)
