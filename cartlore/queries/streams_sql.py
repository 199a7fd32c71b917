"""DuckDB SQL reference implementations for the final results of the streaming queries."""

from cartlore.queries.sql_parts import (
    CHANGED_PROFILES,
    RECEIPTS,
    RULES,
    SUPPLIED_RULES,
    USERS,
    as_set,
    itemsets,
    rule_match_ctes,
    build_query,
    text,
    to_utc,
)

_DATED = f"""
    dated AS (
        SELECT basket_id, items, {to_utc("bought_at")}::DATE AS basket_date,
               date_trunc('week', basket_date)::DATE AS week_start
        FROM receipts WHERE bought_at IS NOT NULL)"""

STREAM_RECOMMEND_PROFILES = build_query(
    USERS,
    SUPPLIED_RULES,
    rule_match_ctes("users", "user_id", "supplied"),
    "SELECT user_id, rec, confidence FROM users LEFT JOIN winners ON owner = user_id",
)

STREAM_REFRESH_RECOMMENDATIONS = build_query(
    USERS,
    CHANGED_PROFILES,
    SUPPLIED_RULES,
    rule_match_ctes("changed", "user_id", "supplied"),
    """
    SELECT user_id, len(items)::INT AS n_items, rec
    FROM changed LEFT JOIN winners ON owner = user_id
    WHERE user_id IN (SELECT user_id FROM decisions)""",
)

STREAM_NEXT_ITEM_IN_BASKET = build_query(
    SUPPLIED_RULES,
    """
    firsts AS (
        FROM basket_scans
        WHERE basket_id IS NOT NULL AND item_id IS NOT NULL AND scanned_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY basket_id, item_id ORDER BY scanned_at, scan_id) = 1),
    prefixes AS MATERIALIZED (
        SELECT scan_id, basket_id, item_id,
               list(item_id) OVER (PARTITION BY basket_id ORDER BY scanned_at, scan_id) AS items
        FROM firsts)""",
    rule_match_ctes("prefixes", "scan_id", "supplied"),
    """
    SELECT basket_id, len(items)::INT AS step, item_id, rec
    FROM prefixes LEFT JOIN winners ON owner = scan_id""",
)

STREAM_SESSION_BASKETS = build_query(
    f"""
    scans AS (
        SELECT DISTINCT scan_id, user_id, item_id, {to_utc("scanned_at")} AS moment FROM basket_scans
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND scanned_at IS NOT NULL),
    pauses AS (
        SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause
        FROM scans),
    visits AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY moment) AS visit
        FROM pauses)""",
    f"""
    SELECT user_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_scans,
           {text(as_set("list(item_id)"))} AS itemset
    FROM visits GROUP BY user_id, visit""",
)

STREAM_OFFER_CONVERSIONS = f"""
    SELECT offer_id, count(scanned_at) > 0 AS converted, {to_utc("min(scanned_at)")} AS converted_at
    FROM offer_log o LEFT JOIN basket_scans s
      ON s.user_id = o.user_id AND s.item_id = o.item_id AND scanned_at >= offered_at
     AND {to_utc("scanned_at")} < {to_utc("offered_at")} + INTERVAL 168 HOUR
    GROUP BY offer_id"""

STREAM_DAILY_FREQUENT_ITEMS = build_query(
    RECEIPTS,
    _DATED,
    """
    SELECT basket_date, item_id, count(*) AS freq, n_baskets,
           (row_number() OVER (PARTITION BY basket_date ORDER BY count(*) DESC, item_id) - 1)::INT
               AS item_rank
    FROM (SELECT basket_date, unnest(items) AS item_id,
                 count(*) OVER (PARTITION BY basket_date) AS n_baskets FROM dated)
    GROUP BY basket_date, item_id, n_baskets HAVING count(*) >= 0.092::DOUBLE * n_baskets""",
)

STREAM_WINDOW_ITEMSETS = build_query(
    RECEIPTS,
    _DATED,
    "windowed AS (SELECT week_start - unnest([0, 7, 14, 21]) AS window_start, items FROM dated)",
    itemsets("windowed", floor=10, scope="window_start"),
    f"SELECT scope AS window_start, {text('items')} AS itemset, freq, n AS n_baskets FROM itemsets",
)

STREAM_RULE_CONFIDENCE = build_query(
    RECEIPTS,
    _DATED,
    SUPPLIED_RULES,
    rule_match_ctes("dated", "basket_id", "supplied"),
    """
    SELECT rule_id, week_start, count(*) AS antecedent_freq,
           count(*) FILTER (has_consequent) AS freq,
           antecedent_freq >= 20 AND freq / antecedent_freq < confidence / 2 AS alert
    FROM contained JOIN dated ON owner = basket_id GROUP BY rule_id, week_start, confidence""",
)

STREAM_RETRAIN_AND_RECOMMEND = build_query(
    RECEIPTS,
    f"""
    arrived AS (
        SELECT basket_id, items, date_trunc('week', {to_utc("received_at")})::DATE AS week_start
        FROM receipts)""",
    itemsets("arrived", floor=10, scope="week_start + 7"),
    RULES,
    rule_match_ctes("arrived", "basket_id", scope="week_start"),
    """
    SELECT basket_id, week_start, rec, confidence
    FROM arrived LEFT JOIN winners ON owner = basket_id""",
)
