"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

They implement the definitions as directly as SQL allows and are independent of the Spark code.
"""

from __future__ import annotations

CUTOFF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def build_query(*parts: str) -> str:
    """Build a SQL statement from a sequence of CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def as_set(items: str) -> str:
    """Return SQL that deduplicates a list and sorts it in ascending order."""
    return f"list_sort(list_distinct(coalesce({items}, [])))"


def text(items: str, separator: str = " ") -> str:
    """Return SQL that joins a list into a delimited string."""
    return f"if(len({items}) = 0, '', array_to_string({items}, '{separator}'))"


def size_band(size: str) -> str:
    """Return SQL that maps a set size to its size band."""
    return (
        f"CASE WHEN {size} <= 25 THEN 0 WHEN {size} <= 50 THEN 1 WHEN {size} <= 100 THEN 2"
        f" WHEN {size} <= 500 THEN 3 WHEN {size} > 500 THEN 4 END"
    )


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


ITEMSET_AND_SIZE = f"{text('items')} AS itemset, len(items)::INT AS n_items"

RECEIPTS = f"""
    receipts AS MATERIALIZED (
        SELECT DISTINCT basket_id, user_id, store_id, bought_at, received_at,
               {as_set("item_ids")} AS items
        FROM baskets)"""

USERS = f"users AS (SELECT user_id, {as_set('item_ids')} AS items FROM profiles)"

SCAN_BASKETS = """
    scan_baskets AS (
        SELECT list(DISTINCT item_id) AS items FROM basket_scans
        WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY basket_id)"""

BRAND_BASKETS = """
    order_baskets AS (
        SELECT l_orderkey, list(DISTINCT try_cast(p_brand[7:] AS BIGINT)) AS items
        FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE regexp_full_match(p_brand, 'Brand#[0-9]{1,9}') GROUP BY l_orderkey)"""

USER_DAYS = """
    user_days AS (
        SELECT list(DISTINCT event_type) AS items FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
        GROUP BY user_id, ts::DATE)"""

# Unicode lowercases a dotted capital I to "i" plus a combining dot, which acts as a word boundary.
WORD_BASKETS = """
    word_baskets AS (
        SELECT list_distinct(
            regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS items
        FROM documents WHERE len(items) > 0)"""

SUPPLIED_RULES = f"""
    supplied AS MATERIALIZED (
        SELECT 0 AS scope, rule_id, {as_set("antecedent")} AS antecedent, consequent, confidence
        FROM rule_book b
        WHERE len(b.antecedent) > 0 AND list_count(b.antecedent) = len(b.antecedent)
          AND NOT list_contains(b.antecedent, consequent) AND confidence BETWEEN 0 AND 1)"""

CHANGED_PROFILES = f"""
    decisions AS (
        SELECT user_id, item_id, change_type FROM profile_changes
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND changed_at IS NOT NULL
          AND change_type IN ('add', 'remove')
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1),
    final_items AS (
        SELECT user_id, unnest(items) AS item_id FROM users
        UNION SELECT user_id, item_id FROM decisions WHERE change_type = 'add'
        EXCEPT SELECT user_id, item_id FROM decisions WHERE change_type = 'remove'),
    changed AS (
        SELECT user_id, {as_set("list(item_id)")} AS items
        FROM (SELECT user_id FROM users UNION SELECT user_id FROM decisions)
        LEFT JOIN final_items USING (user_id) GROUP BY user_id)"""


def parsed_lines_cte(name: str, table: str) -> str:
    """Build a CTE parsing lines into ``idx``, ``line_no``, ``tokens`` and, if valid, ``items``."""
    return rf"""
    {name} AS MATERIALIZED (
        SELECT file_name, byte_offset,
               row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS idx,
               row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no,
               tokens, if(list_count(numbers) = len(tokens), {as_set("numbers")}, NULL) AS items
        FROM (
            SELECT *, [if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS INT), NULL)::BIGINT
                       FOR t IN tokens] AS numbers
            FROM (
                SELECT *, string_split(
                    regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS tokens
                FROM {table})))"""


LINE_BASKETS = f"""{parsed_lines_cte("basket_text", "basket_lines")},
    line_baskets AS (FROM basket_text WHERE items IS NOT NULL)"""


def itemsets(
    source: str,
    min_support: float = 0.092,
    floor: int | str = 1,
    scope: str = "0",
    weight: str = "1",
) -> str:
    """Build ``itemsets(scope, items, freq, n)`` by extending frequent itemsets in each basket."""
    return f"""
    mined AS MATERIALIZED (
        SELECT row_number() OVER () AS basket, {scope} AS scope, items, {weight} AS weight
        FROM {source}),
    sizes AS (
        SELECT scope, sum(weight)::BIGINT AS n,
               greatest({floor}, ceil({min_support}::DOUBLE * sum(weight)))::BIGINT AS min_count
        FROM mined GROUP BY scope),
    held AS MATERIALIZED (
        FROM (SELECT scope, basket, weight, n, min_count, unnest(items) AS item
              FROM mined JOIN sizes USING (scope))
        QUALIFY sum(weight) OVER (PARTITION BY scope, item) >= min_count),
    grown AS (
        SELECT scope, basket, weight, n, [item] AS items FROM held
        UNION ALL
        SELECT g.scope, g.basket, g.weight, g.n, list_append(g.items, h.item)
        FROM grown g JOIN held h ON h.basket = g.basket AND h.item > g.items[-1]
        QUALIFY sum(g.weight) OVER (PARTITION BY g.scope, g.items, h.item) >= h.min_count),
    itemsets AS MATERIALIZED (
        SELECT scope, items, sum(weight)::BIGINT AS freq, n FROM grown GROUP BY ALL)"""


RULES = """
    rules AS MATERIALIZED (
        SELECT w.scope, row_number() OVER () AS rule_id, a.items AS antecedent, w.consequent,
               w.freq, a.freq AS antecedent_freq, w.freq / a.freq AS confidence, w.n
        FROM (SELECT *, unnest(items) AS consequent FROM itemsets) w
        JOIN itemsets a
          ON a.scope = w.scope AND a.items = [i FOR i IN w.items IF i <> w.consequent])"""


def rule_match_ctes(
    source: str, key_col: str, rules_table: str = "rules", scope: str = "0"
) -> str:
    """Build CTEs for each key's matches (``contained``, ``applying``) and top rule (``winners``)."""
    return f"""
    holdings AS MATERIALIZED (
        SELECT {key_col} AS owner, {scope} AS scope, unnest(items) AS item FROM {source}),
    needs AS (
        SELECT scope, rule_id, len(antecedent) AS n_needed, unnest(antecedent) AS item
        FROM {rules_table}),
    contained AS (
        SELECT m.owner, r.*, h.item IS NOT NULL AS has_consequent
        FROM (SELECT owner, rule_id FROM holdings JOIN needs USING (scope, item)
              GROUP BY owner, rule_id HAVING count(*) = min(n_needed)) m
        JOIN {rules_table} r USING (rule_id)
        LEFT JOIN holdings h ON h.owner = m.owner AND h.item = r.consequent),
    applying AS (FROM contained WHERE NOT has_consequent),
    winners AS (
        SELECT owner, rule_id, consequent AS rec, confidence FROM applying
        QUALIFY row_number() OVER (
            PARTITION BY owner ORDER BY confidence DESC, consequent, rule_id) = 1)"""


RAREST_FIRST = """
    rarest_first AS (
        SELECT list(m.item ORDER BY s.freq, m.item DESC) AS members, m.freq
        FROM (SELECT items, freq, unnest(items) AS item FROM itemsets) m
        JOIN itemsets s ON s.items = [m.item] GROUP BY m.items, m.freq)"""

ITEM_COUNTS = """
    bought AS MATERIALIZED (SELECT basket_id, unnest(items) AS item FROM receipts),
    item_counts AS (
        SELECT item, count(*) AS freq, (SELECT count(*) FROM receipts) AS n,
               count(*) >= 0.092::DOUBLE * (SELECT count(*) FROM receipts) AS is_frequent,
               (row_number() OVER (ORDER BY count(*) DESC, item) - 1)::INT AS item_rank
        FROM bought GROUP BY item)"""

PAIR_COUNTS = """
    pair_counts AS (
        SELECT a.item, b.item AS other, count(*) AS together
        FROM bought a JOIN bought b ON a.basket_id = b.basket_id AND a.item <> b.item
        GROUP BY ALL)"""
