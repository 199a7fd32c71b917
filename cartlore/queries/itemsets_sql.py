"""DuckDB reference SQL for the itemset queries."""

from cartlore.queries.sql_parts import (
    BRAND_BASKETS,
    CUTOFF,
    ITEM_COUNTS,
    ITEMSET_AND_SIZE,
    LINE_BASKETS,
    RECEIPTS,
    RULES,
    SCAN_BASKETS,
    USER_DAYS,
    WORD_BASKETS,
    as_set,
    itemsets,
    build_query,
    text,
)

_LISTED = f"SELECT {ITEMSET_AND_SIZE}, freq FROM itemsets"

FREQUENT_ITEMSETS = build_query(
    RECEIPTS,
    itemsets("receipts"),
    f"SELECT {ITEMSET_AND_SIZE}, freq, freq / n AS support FROM itemsets",
)

ITEMSET_COUNTS_BY_SIZE = build_query(
    RECEIPTS,
    itemsets("receipts"),
    RULES,
    """
    SELECT n_items, n_itemsets,
           (SELECT count(*) FROM rules WHERE len(antecedent) + 1 = n_items) AS n_rules,
           n AS n_baskets, min_count
    FROM (SELECT len(items)::INT AS n_items, count(*) AS n_itemsets FROM itemsets GROUP BY ALL),
         sizes""",
)

LOW_SUPPORT_ITEMSETS = build_query(
    SCAN_BASKETS, itemsets("scan_baskets", 0.005, 20), _LISTED
)

WEIGHTED_ITEMSETS = build_query(
    f"""
    tallies AS (
        SELECT {as_set("item_ids")} AS items, weight FROM weighted_baskets WHERE weight > 0)""",
    itemsets("tallies", weight="weight"),
    _LISTED,
)

ITEMSETS_PER_STORE = build_query(
    RECEIPTS,
    itemsets("receipts", floor=10, scope="store_id"),
    f"SELECT scope AS store_id, {text('items')} AS itemset, freq, n AS n_baskets FROM itemsets",
)

CATEGORY_ITEMSETS = build_query(
    RECEIPTS,
    f"""
    listed AS (
        FROM (SELECT basket_id, unnest(items || [NULL]) AS item_id FROM receipts)
        LEFT JOIN item_catalog USING (item_id)),
    levels AS (
        SELECT 'category' AS level_name, {as_set("list(category_id)")} AS items
        FROM listed GROUP BY basket_id
        UNION ALL SELECT 'aisle', {as_set("list(aisle_id)")} FROM listed GROUP BY basket_id)""",
    itemsets("levels", scope="level_name"),
    f"SELECT scope AS level_name, {ITEMSET_AND_SIZE}, freq FROM itemsets",
)

CONDITIONAL_ITEMSETS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    bases AS (
        SELECT item AS anchor, [i FOR i IN r.items IF i <> item] AS items
        FROM receipts r JOIN bought USING (basket_id) JOIN item_counts USING (item)
        WHERE is_frequent)""",
    itemsets("bases", 0.2, 10, scope="anchor"),
    f"SELECT scope AS anchor_id, {text('items')} AS itemset, freq, n AS anchor_freq FROM itemsets",
)

# Pruning by level is safe: an itemset in the overall top 1000 is also in the top 1000 for its size,
# as are its subsets.
TOP_K_ITEMSETS = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    grown AS (
        SELECT basket_id, [item] AS items, freq FROM bought JOIN item_counts USING (item)
        UNION ALL (
            WITH longer AS MATERIALIZED (
                SELECT basket_id, list_append(g.items, b.item) AS items
                FROM grown g JOIN bought b USING (basket_id) WHERE b.item > g.items[-1])
            SELECT basket_id, items, freq FROM longer JOIN (
                SELECT items, count(*) AS freq FROM longer GROUP BY items HAVING count(*) >= 2
                QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 1000) USING (items)))""",
    f"""
    SELECT {ITEMSET_AND_SIZE}, freq, rank() OVER (ORDER BY freq DESC)::INT AS place
    FROM (SELECT DISTINCT items, freq FROM grown WHERE len(items) > 1) QUALIFY place <= 1000""",
)

DOCUMENT_WORD_ITEMSETS = build_query(
    WORD_BASKETS, itemsets("word_baskets", 0.45), _LISTED
)

ORDER_BRAND_ITEMSETS = build_query(
    BRAND_BASKETS, itemsets("order_baskets", 0.005), _LISTED
)

USER_DAY_EVENT_ITEMSETS = build_query(
    USER_DAYS,
    itemsets("user_days", 0.01),
    f"SELECT {text('items', '|')} AS event_types, freq FROM itemsets",
)

TOP_PATTERNS_PER_ITEM = build_query(
    LINE_BASKETS,
    itemsets("line_baskets"),
    f"""
    SELECT item_id, row_number() OVER (
               PARTITION BY item_id ORDER BY freq DESC, n_items, itemset)::INT AS place,
           itemset, freq
    FROM (SELECT unnest(items) AS item_id, {ITEMSET_AND_SIZE}, freq FROM itemsets)
    QUALIFY place <= 10""",
)

CLOSED_ITEMSETS = build_query(
    RECEIPTS,
    itemsets("receipts", 0.02),
    RULES,
    f"""{_LISTED}
    ANTI JOIN (SELECT antecedent FROM rules WHERE freq = antecedent_freq) ON items = antecedent""",
)

MAXIMAL_ITEMSETS = build_query(
    LINE_BASKETS,
    itemsets("line_baskets"),
    RULES,
    f"{_LISTED} ANTI JOIN rules ON items = antecedent",
)

NEGATIVE_BORDER = build_query(
    RECEIPTS,
    itemsets("receipts"),
    """
    longer AS (
        SELECT s.items || o.items AS items
        FROM itemsets s JOIN itemsets o ON len(o.items) = 1 AND o.items[1] > s.items[-1]
        EXCEPT SELECT items FROM itemsets),
    border AS (
        SELECT c.items FROM (SELECT items, unnest(items) AS gone FROM longer) c
        JOIN itemsets s ON s.items = [i FOR i IN c.items IF i <> gone]
        GROUP BY c.items HAVING count(*) = len(c.items)),
    seen AS (
        SELECT list_append(g.items, h.item) AS items, count(*) AS n_seen
        FROM grown g JOIN held h ON h.basket = g.basket AND h.item > g.items[-1] GROUP BY 1)""",
    f"""
    SELECT {ITEMSET_AND_SIZE}, coalesce(n_seen, 0) AS freq,
           (SELECT min_count FROM sizes) - coalesce(n_seen, 0) AS shortfall
    FROM border LEFT JOIN seen USING (items)""",
)

WATCH_SET_SUPPORT = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    f"""
    watched AS (
        SELECT set_id, {as_set("item_ids")} AS items, (SELECT count(*) FROM receipts) AS n
        FROM watch_sets),
    holders AS (
        SELECT items FROM (SELECT DISTINCT items, unnest(items) AS item FROM watched)
        JOIN bought USING (item) GROUP BY items, basket_id HAVING count(*) = len(items))""",
    """
    SELECT set_id, len(items)::INT AS n_items, if(len(items) = 0, n, coalesce(n_held, 0)) AS freq,
           freq / n AS support
    FROM watched
    LEFT JOIN (SELECT items, count(*) AS n_held FROM holders GROUP BY items) USING (items)""",
)

INCREMENTAL_ITEMSET_REFRESH = build_query(
    RECEIPTS,
    f"""
    results AS (
        SELECT 'old' AS age, items FROM receipts WHERE received_at < {CUTOFF}
        UNION ALL SELECT 'new', items FROM receipts)""",
    itemsets("results", scope="age"),
    f"""
    SELECT {text("items")} AS itemset, max(freq) FILTER (scope = 'old') AS old_freq,
           max(freq) FILTER (scope = 'new') AS new_freq,
           CASE WHEN old_freq IS NULL THEN 'added' WHEN new_freq IS NULL THEN 'dropped'
                ELSE 'kept' END AS status
    FROM itemsets GROUP BY items""",
)

MINER_CROSS_CHECK = build_query(
    LINE_BASKETS,
    itemsets("line_baskets"),
    """
    SELECT len(items)::INT AS n_items, count(*) AS n_first, count(*) AS n_second,
           count(*) AS n_agreeing, sum(freq)::BIGINT AS freq_sum
    FROM itemsets GROUP BY n_items""",
)

GROUP_PREFIXES = build_query(
    RECEIPTS,
    ITEM_COUNTS,
    """
    prefixes AS (
        SELECT item_rank % 4 AS group_id,
               list(item_rank) OVER (PARTITION BY basket_id ORDER BY item_rank) AS members
        FROM bought JOIN item_counts USING (item) WHERE is_frequent
        QUALIFY item_rank = max(item_rank) OVER (PARTITION BY basket_id, item_rank % 4))""",
    f"SELECT group_id, {text('members')} AS ranks, count(*) AS weight FROM prefixes GROUP BY ALL",
)

PURCHASE_SEQUENCES = build_query(
    """
    visits AS (FROM baskets WHERE user_id IS NOT NULL AND bought_at IS NOT NULL),
    purchases AS MATERIALIZED (
        SELECT *, (SELECT greatest(10, 0.092::DOUBLE * count(DISTINCT user_id)) FROM visits) AS bar
        FROM (SELECT DISTINCT user_id, bought_at, unnest(item_ids) AS item FROM visits)
        WHERE item IS NOT NULL),
    common AS MATERIALIZED (
        SELECT user_id, item, max(bought_at) AS last_at, bar FROM purchases
        GROUP BY user_id, item, bar QUALIFY count(*) OVER (PARTITION BY item) >= bar),
    followed AS (
        SELECT user_id, [item] AS steps, min(bought_at) AS ended_at
        FROM purchases SEMI JOIN common USING (item) GROUP BY user_id, item
        UNION ALL
        SELECT e.user_id, list_append(e.steps, e.item), p.bought_at
        FROM (SELECT f.*, c.item FROM followed f
              JOIN common c ON c.user_id = f.user_id AND c.last_at > f.ended_at
              QUALIFY count(*) OVER (PARTITION BY f.steps, c.item) >= c.bar) e
        ASOF JOIN purchases p
          ON p.user_id = e.user_id AND p.item = e.item AND e.ended_at < p.bought_at)""",
    f"""
    SELECT {text("steps")} AS item_sequence, len(steps)::INT AS n_steps, count(*) AS n_users
    FROM followed WHERE len(steps) > 1 GROUP BY steps""",
)

HIGH_REVENUE_ITEMSETS = build_query(
    """
    paid AS MATERIALIZED (
        SELECT l_orderkey, p_brand, sum(round(l_extendedprice::DOUBLE * 100)::BIGINT) AS cents
        FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE p_brand IS NOT NULL AND l_extendedprice > 0 AND l_extendedprice < 1e9 GROUP BY ALL),
    subsets AS (
        SELECT l_orderkey, [p_brand] AS items, cents FROM paid
        UNION ALL
        SELECT s.l_orderkey, list_append(s.items, p.p_brand), s.cents + p.cents
        FROM subsets s JOIN paid p ON p.l_orderkey = s.l_orderkey AND p.p_brand > s.items[-1])""",
    """
    SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS n_items, count(*) AS freq,
           sum(cents)::BIGINT AS revenue_cents
    FROM subsets GROUP BY items
    HAVING sum(cents) > 0 AND 1000 * sum(cents) >= (SELECT sum(cents) FROM paid)""",
)
