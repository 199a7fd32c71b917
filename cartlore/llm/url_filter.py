"""Allow or block URLs using an explicit rule list and association rules mined from labels.

A matching listed rule takes precedence. For other URLs, FP-growth mines the sets of URL tokens
associated with each label, and the matching rule with the highest confidence sets the verdict.

Both rule types are matched once per distinct host or token set rather than per URL. The results
are joined back by broadcast if their measured size allows, otherwise by a shuffle join in which
Spark splits skewed partitions.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.operators.lattice import leave_one_out, next_candidates
from cartlore.operators.support import count_occurring
from cartlore.plans.limits import INLINE_ITEMS
from cartlore.plans.materialize import checkpoint, summarized, union_all
from cartlore.plans.sizing import prepare_lookup_table, measured

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://".
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# FP-growth has no length limit and enumerates every subset of a frequent itemset, so it is only
# used for itemsets of up to this many tokens.
MAX_GROWN_TOKENS = 16


def extract_host(url: Column | str) -> Column:
    """Extract the host and port, with A-Z lowercased; empty if the URL is null or lacks ``://``."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, without query or fragment; empty if the URL is null or lacks ``://``."""
    return _url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct tokens in a URL's host, path and query, such as ``host:casino``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the matching ``rule`` and ``verdict`` to rows with a ``url``.

    A ``[host, path, verdict]`` row of ``listed_rules`` matches that host and its subdomains if its
    path is a prefix of the URL's. The longest rule wins, then the longer host, then ``BLOCK``. If
    none matches, ``rule`` and ``verdict`` are null. Rules containing a null are ignored.
    """
    rule_struct = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "path",
        F.concat("host", "path").alias("name"),
    )
    rules = listed_rules.select("host", "path", "verdict").dropna().distinct()
    rules = prepare_lookup_table(
        rules.select(F.col("host").alias("domain"), rule_struct.alias("rule"))
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    rules_by_host = (
        parsed.select("host")
        .distinct()
        .select("host", F.explode(F.array_distinct(domains)).alias("domain"))
        .join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_list("rule").alias("rules"))
    )
    rows = parsed.select(F.struct("*").alias("row"), "host").join(
        prepare_lookup_table(rules_by_host), "host", "left"
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.startswith("row.path", rule["path"])
    )
    rows = rows.select("row", F.array_max(matching_rules).alias("best"))
    return _unpack_row_struct(
        rows, rule=F.col("best.name"), verdict=F.col("best.verdict")
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_count: int = 5,
    max_tokens: int | None = None,
) -> DataFrame:
    """Mine ``[tokens, verdict, confidence, n_urls]`` rules from all ``[url, verdict]`` rows.

    A rule must cover at least the fraction ``min_support`` of the distinct labelled URLs, and at
    least ``min_count`` of them. Its confidence must reach ``min_confidence`` and exceed that of
    each rule with one token removed (the verdict's base rate for a single token). Rule length is
    unlimited unless ``max_tokens`` is given; tokens that always co-occur count as one towards that
    limit. Rows containing a null are dropped and the rest are deduplicated.
    """
    urls = labelled_urls.select("url", "verdict").dropna().distinct()
    urls = measured(
        urls.select(F.xxhash64("url", "verdict").alias("id"), "verdict", "url")
    )
    count_threshold = max(min_count, math.ceil(min_support * urls.n_rows))
    url_tokens = urls.rows.select(
        "id", "verdict", F.explode(tokenize_url("url")).alias("token")
    )
    token_groups = prepare_lookup_table(
        _group_equivalent_tokens(url_tokens, count_threshold)
    )
    baskets = (
        url_tokens.join(token_groups.select("token"), "token")
        .groupBy("id", "verdict")
        .agg(F.array_append(F.collect_list("token"), F.col("verdict")).alias("items"))
    )
    itemsets = _mine_frequent_itemsets(baskets, count_threshold, max_tokens)
    base_rates = urls.rows.groupBy("verdict").agg(
        (F.count("*") / urls.n_rows).alias("confidence")
    )
    rules = _build_class_rules(itemsets, base_rates, min_confidence)
    tokens = F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens")
    expanded = rules.withColumn("token", F.explode("items")).join(token_groups, "token")
    return (
        expanded.groupBy(*rules.columns)
        .agg(tokens)
        .select("tokens", *rules.columns[1:])
    )


def apply_mined_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_tokens``, ``mined_verdict`` and ``confidence`` to rows with a ``url``.

    The values come from the best rule whose tokens all occur in the URL, or are null if there is
    none. Rules are ranked by confidence, then support, then ``BLOCK`` first. An inverted index from
    tokens to rules is used to count each rule's matching tokens.
    """
    rule_struct = F.struct("confidence", "n_urls", "verdict", "tokens").alias("rule")
    index = measured(
        rules.select(rule_struct, F.explode("tokens").alias("token")).distinct()
    )
    url_tokens = tokenize_url("url")
    if index.n_rows <= INLINE_ITEMS.of(pages):
        indexed_tokens = sorted(
            {row.token for row in index.rows.select("token").collect()}
        )
        url_tokens = F.filter(url_tokens, lambda token: token.isin(indexed_tokens))
    rows = pages.select(F.struct("*").alias("row"), url_tokens.alias("held"))
    best_rules = (
        rows.select("held")
        .distinct()
        .select(F.xxhash64("held").alias("key"), F.explode("held").alias("token"))
        .join(index.for_join(), "token")
        .groupBy("key", "rule")
        .count()
        .filter(F.col("count") == F.size("rule.tokens"))
        .groupBy("key")
        .agg(F.max("rule").alias("best"))
    )
    return _unpack_row_struct(
        rows.select("row", F.xxhash64("held").alias("key")).join(
            prepare_lookup_table(best_rules), "key", "left"
        ),
        mined_tokens=F.col("best.tokens"),
        mined_verdict=F.col("best.verdict"),
        confidence=F.col("best.confidence"),
    )


def filter_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Assign each row a ``verdict`` from its listed rule, else its mined rule, else ``ALLOW``.

    If ``mined_rules`` is omitted, rules are mined from the pages labelled by a listed rule. Null
    or malformed URLs are allowed, and duplicate rows get the same verdict.
    """
    labelled = apply_listed_rules(pages, listed_rules)
    classified = apply_mined_rules(
        labelled, mine_url_rules(labelled) if mined_rules is None else mined_rules
    )
    return classified.withColumn(
        "verdict", F.coalesce("verdict", "mined_verdict", F.lit(ALLOW))
    )


def _url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group_index)


def _unpack_row_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, used to avoid column name collisions, and add ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def _group_equivalent_tokens(url_tokens: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same URLs into ``[token, tokens]``.

    Each group is mined as one item, represented by its smallest token; otherwise every subset of
    a long, common URL would be frequent.
    """
    signatures = url_tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor("id").alias("urls")
    )
    grouped = signatures.filter(F.col("n") >= min_count).groupBy("n", "urls")
    token_groups = grouped.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("tokens")
    )
    return token_groups.select("token", "tokens")


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int | None
) -> DataFrame:
    """Mine frequent itemsets as ``[items, freq]``.

    If very long itemsets could be frequent, only those needed to build the rules are mined.
    """
    n_long = F.count_if(F.size("items") > MAX_GROWN_TOKENS)
    baskets = baskets.select(F.sort_array("items").alias("items"))
    baskets, counts = summarized(baskets, baskets=F.count("*"), long=n_long)
    if counts.baskets < min_count:
        return baskets.withColumn("freq", F.lit(0).cast("long")).limit(0)
    if counts.long >= min_count:
        return _mine_with_confidence_pruning(baskets, min_count, max_tokens)
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / counts.baskets)
        .fit(baskets)
        .freqItemsets
    )
    if max_tokens is not None:
        itemsets = itemsets.filter(F.size("items") <= max_tokens + 1)
    return checkpoint(itemsets.withColumn("items", F.sort_array("items")))


def _mine_with_confidence_pruning(
    baskets: DataFrame, min_count: int, max_tokens: int | None
) -> DataFrame:
    """Mine ``[items, freq]`` level by level, extending rules only while confidence can improve.

    Each rule's itemset is counted with and without its verdict. A token raises confidence only by
    excluding a URL with the other verdict. If it excludes none, it excludes none in any longer rule
    either, so pruning there loses no rules.
    """
    tokens = baskets.select(F.explode("items").alias("token")).distinct()
    verdict = F.explode(F.array(F.lit(ALLOW), F.lit(BLOCK))).alias("verdict")
    tokens = tokens.filter(~F.col("token").isin(ALLOW, BLOCK))
    candidates = measured(tokens.select(verdict, F.array("token").alias("items")))
    labelled_items = F.sort_array(F.array_append("items", F.col("verdict")))
    levels, frontier = [], None
    while candidates.n_rows:
        itemsets = candidates.rows.select(
            F.explode(F.array("items", labelled_items)).alias("items")
        )
        counts = count_occurring(baskets, measured(itemsets.distinct()))
        levels.append(checkpoint(counts.filter(F.col("freq") >= min_count)))
        if len(levels) == max_tokens:
            break
        rules = _compute_rule_counts(levels[-1]).filter("freq > n_urls")
        rules = rules.selectExpr("verdict", "items", "freq - n_urls AS n_wrong")
        if frontier is not None:
            parent_rules = frontier.withColumnRenamed("items", "rest")
            redundant = leave_one_out(rules).join(
                parent_rules, parent_rules.columns, "left_semi"
            )
            rules = rules.join(redundant, ["verdict", "items"], "left_anti")
        frontier = checkpoint(rules)
        candidates = measured(next_candidates(frontier, ["verdict"]))
    return union_all(levels)


def _compute_rule_counts(itemsets: DataFrame) -> DataFrame:
    """Return ``[items, verdict, n_urls, freq]``: itemset URL counts per verdict and in total."""
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    with_verdict = itemsets.select(
        F.array_except("items", verdicts).alias("items"),
        F.explode(F.array_intersect("items", verdicts)).alias("verdict"),
        F.col("freq").alias("n_urls"),
    )
    return with_verdict.join(itemsets, "items")


def _build_class_rules(
    itemsets: DataFrame, base_rates: DataFrame, min_confidence: float
) -> DataFrame:
    """Build ``[items, verdict, confidence, n_urls]`` rules, given the verdicts' ``base_rates``."""
    rules = _compute_rule_counts(itemsets).selectExpr(
        "items", "verdict", "n_urls / freq AS confidence", "n_urls"
    )
    parent_rules = rules.selectExpr(
        "items AS shorter", "verdict", "confidence AS rival"
    ).union(base_rates.select(F.array().cast("array<string>"), "verdict", "confidence"))
    parent_itemsets = F.transform("items", lambda item: F.array_remove("items", item))
    return (
        rules.filter(F.col("confidence") >= min_confidence)
        .withColumn("shorter", F.explode(parent_itemsets))
        .join(parent_rules, ["shorter", "verdict"])
        .groupBy(*rules.columns)
        .agg(F.max("rival").alias("rival"))
        .filter("confidence > rival")
        .drop("rival")
    )
