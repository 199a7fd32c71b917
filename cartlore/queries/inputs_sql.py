"""DuckDB reference SQL for the input queries."""

from cartlore.queries.sql_parts import (
    CHANGED_PROFILES,
    ITEM_COUNTS,
    ITEMSET_AND_SIZE,
    RECEIPTS,
    SUPPLIED_RULES,
    USERS,
    WORD_BASKETS,
    as_set,
    size_band,
    parsed_lines_cte,
    build_query,
    text,
    to_utc,
)

MALFORMED_LINE_REPORT = build_query(
    parsed_lines_cte("basket_text", "basket_lines"),
    parsed_lines_cte("profile_text", "profile_lines"),
    """
    split AS (
        SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
        FROM (SELECT 'baskets' AS input_name, * FROM basket_text
              UNION ALL SELECT 'profiles', * FROM profile_text)
        WHERE items IS NULL)""",
    """
    SELECT input_name, file_name, byte_offset, line_no,
           CASE WHEN tokens = [''] THEN 'blank'
                WHEN token = '' THEN 'empty_token'
                WHEN NOT regexp_full_match(token, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN try_cast(token AS INT) IS NULL THEN 'out_of_range' END AS reason,
           if(tokens = [''], NULL, position)::INT AS token_no
    FROM split WHERE reason IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY input_name, idx)""",
)

VALIDATE_RULE_BOOK = build_query(
    SUPPLIED_RULES,
    """
    best AS (
        FROM supplied QUALIFY row_number() OVER (
            PARTITION BY antecedent, consequent ORDER BY confidence DESC, rule_id) = 1),
    numbered AS (
        SELECT rule_id, row_number() OVER (ORDER BY confidence DESC, consequent, rule_id) AS rule_no
        FROM best)""",
    """
    SELECT rule_id,
           CASE WHEN coalesce(len(antecedent), 0) = 0 OR list_count(antecedent) < len(antecedent)
                     THEN 'bad_antecedent'
                WHEN consequent IS NULL OR list_contains(antecedent, consequent)
                     THEN 'bad_consequent'
                WHEN confidence IS NULL OR confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
                WHEN rule_no IS NULL THEN 'duplicate' ELSE 'ok' END AS status,
           rule_no
    FROM rule_book LEFT JOIN numbered USING (rule_id)""",
)

BASKETS_FROM_SCANS = build_query(
    f"""
    gathered AS (
        SELECT basket_id, min(user_id) AS user_id, {to_utc("min(scanned_at)")} AS started_at,
               {as_set("list(item_id)")} AS items, count(DISTINCT scan_id) AS n_scans
        FROM basket_scans WHERE basket_id IS NOT NULL GROUP BY basket_id)""",
    f"SELECT basket_id, user_id, started_at, {ITEMSET_AND_SIZE}, n_scans FROM gathered",
)

ORDERS_TO_BASKET_FILE = build_query(
    """
    named AS (
        SELECT DISTINCT l_orderkey, p_name FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE p_name IS NOT NULL),
    numbers AS (
        SELECT p_name, row_number() OVER (ORDER BY count(*) DESC, p_name) AS item
        FROM named GROUP BY p_name)""",
    """
    SELECT l_orderkey, string_agg(item, ' ' ORDER BY item) AS line, count(*)::INT AS n_items
    FROM named JOIN numbers USING (p_name) GROUP BY l_orderkey""",
)

ITEM_SUPPORT_RANKS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    SELECT item AS item_id, freq, freq / n AS support, if(is_frequent, item_rank, NULL) AS item_rank
    FROM item_counts""",
)

RANK_ENCODED_BASKETS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    codes AS (
        SELECT basket_id, string_agg(item_rank, ' ' ORDER BY item_rank) AS code
        FROM bought JOIN item_counts USING (item) WHERE is_frequent GROUP BY basket_id)""",
    """
    SELECT coalesce(code, '') AS ranks, count(*) AS weight
    FROM receipts LEFT JOIN codes USING (basket_id) GROUP BY ALL""",
)

MERGE_WEIGHTED_BASKETS = build_query(
    RECEIPTS,
    f"""
    SELECT {text("items")} AS itemset, sum(weight)::BIGINT AS weight
    FROM (SELECT items, 1 AS weight FROM receipts
          UNION ALL SELECT {as_set("item_ids")}, weight FROM weighted_baskets WHERE weight > 0)
    GROUP BY items""",
)

UPSERT_PROFILES = build_query(
    USERS,
    CHANGED_PROFILES,
    """
    compared AS (
        SELECT user_id, c.items, coalesce(u.items, []) AS earlier
        FROM changed c LEFT JOIN users u USING (user_id))""",
    f"""
    SELECT user_id, {ITEMSET_AND_SIZE},
           (list_unique(items || earlier) - len(earlier))::INT AS n_added,
           (list_unique(items || earlier) - len(items))::INT AS n_removed
    FROM compared""",
)

DOCUMENT_SIZE_BANDS = build_query(
    WORD_BASKETS,
    f"""
    SELECT {size_band("len(items)")} AS band, count(*) AS n_sets, max(len(items))::INT AS largest,
           sum(len(items))::BIGINT AS total_items
    FROM word_baskets GROUP BY band""",
)
