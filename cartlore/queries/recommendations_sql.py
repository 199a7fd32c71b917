"""DuckDB SQL reference implementations of the recommendation queries."""

from cartlore.queries.sql_parts import (
    BRAND_BASKETS,
    CUTOFF,
    ITEM_COUNTS,
    LINE_BASKETS,
    RECEIPTS,
    RULES,
    SCAN_BASKETS,
    SUPPLIED_RULES,
    USERS,
    as_set,
    size_band,
    itemsets,
    rule_match_ctes,
    build_query,
    text,
)

_MINED_RULES = RECEIPTS, itemsets("receipts"), RULES
_USER_MATCHES = USERS, rule_match_ctes("users", "user_id")
_SUPPLIED_MATCHES = (
    USERS,
    SUPPLIED_RULES,
    rule_match_ctes("users", "user_id", "supplied"),
)
_BEST_PER_USER = (
    "SELECT user_id, rec, confidence FROM users LEFT JOIN winners ON owner = user_id"
)
_BEST_PER_URGENT_CUSTOMER = (
    RULES,
    """
    customers AS (
        SELECT o_custkey, list_distinct(flatten(list(items))) AS items
        FROM order_baskets JOIN orders ON l_orderkey = o_orderkey
        WHERE o_orderpriority = '1-URGENT' AND o_custkey IS NOT NULL GROUP BY o_custkey)""",
    rule_match_ctes("customers", "o_custkey"),
    """
    SELECT o_custkey, coalesce(rec, 0) AS rec
    FROM customers LEFT JOIN winners ON owner = o_custkey""",
)

MINE_AND_RECOMMEND_TABLES = build_query(*_MINED_RULES, *_USER_MATCHES, _BEST_PER_USER)

RESUME_FROM_SAVED_RULES = build_query(
    LINE_BASKETS, itemsets("line_baskets"), RULES, *_USER_MATCHES, _BEST_PER_USER
)

TOP_RECOMMENDATIONS_EXPLAINED = build_query(
    *_MINED_RULES,
    *_USER_MATCHES,
    f"""
    reasons AS (
        SELECT owner, consequent, confidence, {text("antecedent")} AS because FROM applying
        QUALIFY row_number() OVER (
            PARTITION BY owner, consequent
            ORDER BY confidence DESC, len(antecedent), because) = 1)""",
    """
    SELECT owner AS user_id,
           row_number() OVER (
               PARTITION BY owner ORDER BY confidence DESC, consequent)::INT AS place,
           consequent AS rec, confidence, because AS antecedent
    FROM reasons QUALIFY place <= 5""",
)

AVAILABLE_RECOMMENDATIONS_WITH_FALLBACK = build_query(
    *_MINED_RULES,
    ITEM_COUNTS,
    USERS,
    """
    available AS (SELECT item, freq FROM item_counts JOIN item_catalog ON item = item_id
                  WHERE in_stock),
    offered AS (FROM rules WHERE consequent IN (SELECT item FROM available))""",
    rule_match_ctes("users", "user_id", "offered"),
    """
    popular AS (
        SELECT user_id, arg_min(item, (-freq, item)) AS favourite
        FROM (SELECT user_id, item, freq FROM users, available
              WHERE user_id NOT IN (SELECT owner FROM winners)) o
        ANTI JOIN holdings h ON h.owner = o.user_id AND h.item = o.item GROUP BY user_id)""",
    """
    SELECT user_id, coalesce(w.rec, favourite) AS rec,
           CASE WHEN w.rec IS NOT NULL THEN 'rule' WHEN favourite IS NOT NULL THEN 'popular'
                ELSE 'none' END AS origin
    FROM users LEFT JOIN popular USING (user_id) LEFT JOIN winners w ON owner = user_id""",
)

CHAINED_RECOMMENDATIONS = build_query(
    *_MINED_RULES,
    *_USER_MATCHES,
    """
    bundles AS (
        SELECT owner, 0 AS step, list(item) AS items,
               NULL::BIGINT AS rec, NULL::DOUBLE AS confidence
        FROM holdings SEMI JOIN held USING (item) GROUP BY owner
        UNION ALL
        SELECT owner, step + 1, list_append(items, consequent), consequent, r.confidence
        FROM bundles, rules r
        WHERE step < 5 AND NOT list_contains(items, consequent) AND list_has_all(items, antecedent)
        QUALIFY row_number() OVER (
            PARTITION BY owner ORDER BY r.confidence DESC, consequent) = 1)""",
    "SELECT owner AS user_id, step, rec, confidence FROM bundles WHERE step > 0",
)

RECOMMEND_WITH_STORE_RULES = build_query(
    RECEIPTS,
    itemsets("receipts", floor=10, scope="store_id"),
    RULES,
    USERS,
    """
    homes AS (
        SELECT user_id, store_id FROM receipts WHERE store_id IS NOT NULL
        GROUP BY user_id, store_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, store_id) = 1),
    locals AS (FROM users LEFT JOIN homes USING (user_id))""",
    rule_match_ctes("locals", "user_id", scope="store_id"),
    "SELECT user_id, store_id, rec, confidence FROM locals LEFT JOIN winners ON owner = user_id",
)

RECOMMEND_FROM_PURCHASE_HISTORY = build_query(
    SCAN_BASKETS,
    itemsets("scan_baskets"),
    RULES,
    """
    histories AS (
        SELECT user_id, list(DISTINCT item_id) AS items FROM basket_scans
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id)""",
    rule_match_ctes("histories", "user_id"),
    """
    SELECT user_id, len(items)::INT AS n_items, rec, confidence
    FROM histories LEFT JOIN winners ON owner = user_id""",
)

ORDER_BRAND_RECOMMENDATIONS = build_query(
    BRAND_BASKETS, itemsets("order_baskets", 0.005), *_BEST_PER_URGENT_CUSTOMER
)

ORDER_NATION_RECOMMENDATIONS = build_query(
    """
    order_baskets AS (
        SELECT l_orderkey, list(DISTINCT s_nationkey::BIGINT + 1) AS items
        FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
        WHERE s_nationkey IS NOT NULL GROUP BY l_orderkey)""",
    itemsets("order_baskets", 0.03),
    *_BEST_PER_URGENT_CUSTOMER,
)

GREEDY_ITEM_COVER = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    steps AS (
        SELECT []::BIGINT[] AS chosen, 0::BIGINT AS n_new
        UNION ALL
        SELECT list_append(chosen, item), count(*) FROM steps, bought
        WHERE basket_id NOT IN (
            SELECT basket_id FROM bought
            JOIN (SELECT unnest(chosen) AS item FROM steps) USING (item))
        GROUP BY chosen, item QUALIFY row_number() OVER (ORDER BY count(*) DESC, item) = 1
            AND len(chosen) < 20)""",
    """
    SELECT len(chosen)::INT AS step, chosen[-1] AS item_id, n_new,
           (sum(n_new) OVER (ORDER BY len(chosen)))::BIGINT AS n_covered
    FROM steps WHERE n_new > 0""",
)

APPLICABLE_RULES = build_query(
    *_SUPPLIED_MATCHES,
    "SELECT owner AS user_id, rule_id, consequent, confidence FROM applying",
)

ITEM_AUDIENCES = build_query(
    *_SUPPLIED_MATCHES,
    """
    members AS (
        SELECT consequent AS item_id, owner AS user_id, max(confidence) AS confidence
        FROM applying GROUP BY ALL)""",
    """
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY confidence DESC, user_id)::INT AS place,
           user_id, confidence, count(*) OVER (PARTITION BY item_id) AS audience_size
    FROM members QUALIFY place <= 100""",
)

PROFILE_RULE_CLOSURE = build_query(
    USERS,
    SUPPLIED_RULES,
    """
    needs AS MATERIALIZED (
        SELECT rule_id, consequent, len(antecedent) AS n_needed, unnest(antecedent) AS item
        FROM supplied WHERE confidence >= 0.8),
    growth AS (
        SELECT user_id, 0 AS round_no, items, []::BIGINT[] AS added FROM users
        UNION ALL (
            WITH holdings AS (SELECT user_id, unnest(items) AS item FROM growth),
            implied AS (
                SELECT user_id, consequent FROM holdings JOIN needs USING (item)
                GROUP BY user_id, rule_id, consequent HAVING count(*) = min(n_needed)
                EXCEPT FROM holdings)
            SELECT user_id, round_no + 1, items || gained, gained FROM growth
            JOIN (SELECT user_id, list(consequent) AS gained FROM implied GROUP BY user_id)
            USING (user_id)))""",
    "SELECT user_id, unnest(added) AS item_id, round_no FROM growth",
)

COVERAGE_BY_SIZE_BAND = build_query(
    *_MINED_RULES,
    *_USER_MATCHES,
    f"""
    SELECT {size_band("len(items)")} AS band, count(*) AS n_profiles, count(rec) AS n_served,
           count(DISTINCT rec) AS n_distinct_recs, avg(confidence) AS mean_confidence
    FROM users LEFT JOIN winners ON owner = user_id GROUP BY band""",
)

THRESHOLD_SWEEP = build_query(
    RECEIPTS,
    itemsets("receipts", 0.05),
    RULES,
    *_USER_MATCHES,
    """
    grid AS (
        SELECT *, ceil(min_support * (SELECT count(*) FROM receipts))::BIGINT AS min_count
        FROM unnest([0.05, 0.07, 0.092, 0.2]::DOUBLE[]) s(min_support),
             unnest([0, 0.5, 0.8]::DOUBLE[]) c(min_confidence))""",
    """
    SELECT *, (SELECT count(*) FROM itemsets WHERE freq >= min_count) AS n_itemsets,
           (SELECT count(*) FROM rules
            WHERE freq >= min_count AND confidence >= min_confidence) AS n_rules,
           (SELECT count(DISTINCT owner) FROM applying
            WHERE freq >= min_count AND confidence >= min_confidence) AS n_served
    FROM grid""",
)

BACKTEST_RECOMMENDATIONS = build_query(
    RECEIPTS,
    f"""
    early AS (FROM receipts WHERE bought_at < {CUTOFF}),
    histories AS (
        SELECT user_id, {as_set("flatten(list(items))")} AS items FROM early GROUP BY user_id),
    futures AS (
        SELECT user_id, flatten(list(items)) AS later FROM receipts
        WHERE bought_at >= {CUTOFF} GROUP BY user_id)""",
    itemsets("early"),
    RULES,
    rule_match_ctes("histories", "user_id"),
    """
    SELECT user_id, rec, coalesce(list_contains(later, rec), false) AS hit
    FROM histories JOIN futures USING (user_id) LEFT JOIN winners ON owner = user_id""",
)

# With one item held out, a rule applies if the remaining items contain its antecedent and
# its consequent is either the held-out item or absent from the basket.
LEAVE_ONE_OUT_ACCURACY = build_query(
    RECEIPTS,
    """
    folded AS (SELECT basket_id, (basket_id % 5 + 5) % 5 AS fold, items FROM receipts),
    training AS (SELECT other, items FROM folded, range(5) f(other) WHERE other <> fold)""",
    itemsets("training", scope="other"),
    RULES,
    rule_match_ctes("folded", "basket_id", scope="fold"),
    """
    trials AS (SELECT basket_id, fold, unnest(items) AS hidden FROM folded WHERE len(items) > 1),
    answers AS (
        SELECT basket_id, hidden, arg_min(consequent, (-confidence, consequent)) AS rec
        FROM trials JOIN contained ON owner = basket_id
        WHERE NOT list_contains(antecedent, hidden) AND (NOT has_consequent OR consequent = hidden)
        GROUP BY ALL)""",
    """
    SELECT fold::INT AS fold, count(*) AS n_trials, count(rec) AS n_answered,
           count(*) FILTER (rec = hidden) AS n_hits, n_hits / n_trials AS hit_rate
    FROM trials LEFT JOIN answers USING (basket_id, hidden) GROUP BY trials.fold""",
)
